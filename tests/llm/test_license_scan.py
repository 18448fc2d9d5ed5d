"""Licence scans against a search of every word position, on small made-up texts."""

from __future__ import annotations

import random
import re

from lapforge.llm import license_scan
from lapforge.llm.jobs import LICENSE_PHRASES

DOCS = "doc_id long, text string, labels string"
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"


def _base(text: str | None) -> tuple:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for phrase, label in LICENSE_PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({b for _, b in places}))


def test_phrases_equal_a_search_of_every_position(spark):
    rng = random.Random(8)
    words = [*" ".join(LICENSE_PHRASES).split(), "The", "MIT", "License,", "licenſe", "CC", "BY-NC", "2.0", "K", "é", "\n"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [" ".join(rng.choice([*LICENSE_PHRASES, "the", "mit", "under the"]) for _ in range(9)) for _ in range(100)]
    texts += [None, "", "nc", "word " * 50_000 + "Under the MIT-License", "cc by nc " * 2000]
    docs = [(rng.choice([i, None]), t, "clash") for i, t in enumerate(texts)]
    docs += docs[:20]
    found = license_scan.scan_licenses(spark.createDataFrame(docs, DOCS).repartition(4), LICENSE_PHRASES).collect()
    got = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found]
    assert sorted(got, key=repr) == sorted([(i, *_base(t)) for i, t, _ in docs], key=repr)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found)
    assert all((r.score == 1) == (r.n_base > 0) for r in found)


def test_notices(spark):
    texts = {
        1: f"Copyright 2001.\n{MIT}.", 2: MIT.replace("free of charge", "at no cost"), 3: MIT.replace("hereby", "not"),
        4: "This work is licensed under the GNU General Public License, version 3.", 5: "The general public has no license.",
        6: "Released under the MIT License.",
    }
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs, LICENSE_PHRASES).collect()}
    assert {i: r.labels for i, r in found.items()} == {1: "mit", 2: "mit", 3: "", 4: "gpl", 5: "", 6: "mit"}
    assert {i: r.base_labels for i, r in found.items() if r.base_labels} == {6: "mit"}
    assert found[1].score == 1 and 0.7 < found[2].score < 1 and found[5].score == 0
    assert license_scan.scan_licenses(docs.limit(0), LICENSE_PHRASES).count() == 0
