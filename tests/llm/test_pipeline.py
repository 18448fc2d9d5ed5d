"""The corpus pipeline over a small made-up corpus of which it is known what must go."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def test_each_stage_takes_out_what_it_should(spark, monkeypatch):
    rng = random.Random(11)
    words = [f"{a}{b}" for a in "ba ce di fo gu ha je ki lo mu".split() for b in "n r s t l m".split()]

    def prose(n: int) -> str:
        return ". ".join(" ".join(rng.choices(words, k=12)).capitalize() for _ in range(n // 12)) + "."

    # Made-up junk for the classifier: signs and stuttering.
    junk = lambda: " ".join(rng.choice(["$$$", ">>", "!!", "win win win", "click click"]) for _ in range(80))
    texts = {i: prose(240) for i in range(300)} | {i: junk() for i in range(300, 420)}
    passage = prose(60)
    texts |= {500: texts[0], 501: texts[0], 502: texts[1] + " Once", 503: f"{prose(60)} {passage} {prose(60)}"}
    docs = [(i, text, "en", f"src{i % 3}", len(text)) for i, text in texts.items()]
    labels = [(i, int(i < 300), 0) for i in range(420)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": (labels, "doc_id long, quality int, toxic int"), "benchmark": ([(1, passage)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    came = {}

    def watched(name, stage):
        def run(spark, docs, data_dir):
            came[name] = {r.doc_id for r in docs.select("doc_id").collect()}
            return stage(spark, docs, data_dir)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in corpus_pipeline.STAGES])
    mixed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert came["exact copies"] == set(texts) - set(range(300, 420))
    assert came["exact copies"] - came["near copies"] == {0, 500}
    assert came["near copies"] - came["benchmark passages"] == {502}
    assert came["benchmark passages"] - came["source mix"] == {503}
    assert mixed <= came["source mix"]
