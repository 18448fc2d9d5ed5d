"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from lapforge.llm import ranked_search

DOCS = "doc_id long, text string, score string"


def _words(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _expected(docs: list[tuple], items: dict, k: int) -> set[tuple]:
    counted = [(i, Counter(_words(t))) for i, t, _ in docs if _words(t)]
    n_docs, n_words = len(counted), sum(c.total() for _, c in counted)
    having = Counter(w for _, c in counted for w in c)
    weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for w, n in having.items()}
    rows = set()
    for item, text in items.items():
        scores = []
        for doc_id, words in counted:
            m = 100 - 25 + 25 * words.total() * n_docs // n_words
            score = sum(weight[w] * (10**9 * words[w] // (1000 * words[w] + 12 * m)) for w in _words(text) if words[w])
            scores += [(-score, doc_id is None, doc_id or 0)] if score else []
        rows |= {(item, rank, None if none else d, -s) for rank, (s, none, d) in enumerate(sorted(scores)[:k], 1)}
    return rows


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(3)
    # Made-up words, a few of them very common.
    vocabulary = ["the", "The", "é", "É", "of", "42", *(f"w{i}" for i in range(400))]
    odds = [200, 50, 50, 20, 80, 9, *(300 / (i + 3) for i in range(400))]
    docs = []
    for i in range(1200):
        n = rng.choice([0, 1, 5, 40, 200])
        docs.append((rng.choice([i, i, i, None]), rng.choice([", ", " ", "\n", "\x00"]).join(rng.choices(vocabulary, odds, k=n)), "clash"))
    docs += [(5000, None, None), (5001, "w399 " * 3000, ""), (5002, "w7 w8 w9", ""), *[(6000 + i % 40, "the w11 w12 w13 w14", "copy") for i in range(80)]]
    items = {i: " ".join(rng.choices(vocabulary, odds, k=12)) for i in range(30)}
    items |= {30: None, 31: "", 32: "unheard of", 33: "w399 w399", 34: "w11 w12 W13 w14 w14", None: "the"}
    table = spark.createDataFrame(docs, DOCS).repartition(6)
    asked = spark.createDataFrame([*items.items()], "item_id long, text string")
    found = ranked_search.search(table, asked, 20)
    assert {tuple(r) for r in found.collect()} == _expected(docs, items, 20)
    assert ranked_search.search(table.limit(0), asked).count() == 0
    assert ranked_search.search(table, asked.limit(0)).count() == 0


def test_bounds_are_never_below_the_score(spark):
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choices([f"w{j}" for j in range(60)], k=rng.randint(1, 900))), "") for i in range(300)]
    index = ranked_search.build_index(spark.createDataFrame(docs, DOCS))
    asked = [Counter(f"w{j}".encode() for j in rng.choices(range(60), k=9)) for _ in range(8)]
    having = Counter(w for _, text, _ in docs for w in set(ranked_search.words_of(text)))
    queries = ranked_search._Queries(asked, having, len(docs), sum(len(text.split()) for _, text, _ in docs))
    total = {"bounds": 0.0, "exact": 0.0}
    for block in index.filter("slots IS NOT NULL").collect():
        bounds = queries.bounds(block.asDict())
        words = [Counter(ranked_search.words_of(docs[i][1])) for i in block.ids]
        exact = np.array([[queries.score(w, w.total(), q) for w in words] for q in range(len(asked))])
        assert (bounds >= exact).all()
        total["bounds"] += bounds.sum()
        total["exact"] += exact.sum()
    assert total["bounds"] < 1.2 * total["exact"]
