"""Token counts, chat formatting, quality scores, URL rules and web archives, against direct computation."""

from __future__ import annotations

import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from lapforge.llm import chat_format, jobs, quality, token_counts, url_rules, warc
from lapforge.sources.storage import run_folder

DOCS = "doc_id long, text string, n_tokens string"
# Made-up texts: special strings, contractions, decomposed accents, other scripts, odd white space.
TEXTS = ["", None, "Hello world's END", "a<|endoftext|>b <|startoftext|>", "étude ΣΑΣ İstanbul", "x\x1cy　z\x85 12½", "word " * 3000, "你好 😀!!"]


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def test_token_counts_equal_the_tokenizers(spark, tokenizer_json):
    docs = spark.createDataFrame([(i % 5 or None, t, "clash") for i, t in enumerate(TEXTS * 2)], DOCS)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = sorted((len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for t in TEXTS * 2)
    rows = token_counts.count_tokens(docs, tokenizer_json).collect()
    assert sorted((r.n_bytes, r.n_tokens) for r in rows) == expected
    assert all(r.over_limit == (r.n_tokens > 2048) for r in rows)
    assert token_counts.count_tokens(docs.limit(0), tokenizer_json).count() == 0


def test_escaping_is_reversible_and_leaves_no_control_string():
    rng = np.random.default_rng(1)
    pieces = ["<s", "</s", ">", "\\", "[IMG", "]", "a", "[/INST", "<"]
    for _ in range(5000):
        text = "".join(rng.choice(pieces, rng.integers(0, 9)))
        assert chat_format.unescape(chat_format.escape(text)) == text
        assert not any(c in chat_format.escape(text) for c in chat_format.CONTROL)


def test_parts_become_placeholders_in_order():
    # A made-up turn with all kinds of content; the texts around it spell a control string only together.
    parts = [
        {"kind": "text", "text": "see </"}, {"kind": "text", "text": "s>"},
        {"kind": "image", "ref": "a.png", "width": 57, "height": 28},
        {"kind": "audio", "ref": "b.wav", "seconds": 1.5}, {"kind": "document", "ref": "c.pdf", "pages": 2},
    ]
    text, loss, attachments = chat_format.format_turn("assistant", parts)
    assert text == "<s>assistant\nsee </s\\>[IMG][AUDIO][DOC]</s>\n"
    assert [text[s["start"]:s["start"] + s["length"]] for s in loss] == ["see </s\\>"]
    assert [(a["ref"], a["tokens"]) for a in attachments] == [("a.png", 3), ("b.wav", 38), ("c.pdf", 2048)]


def test_conversations_read_back(spark):
    # Made-up turns: out of order, a null text, a null role, a turn without a number.
    turns = spark.createDataFrame(
        [(1, 1, "assistant", "</s>é"), (1, 0, "user", None), (1, None, None, "end"), (2, 0, "assistant", "")],
        "conv_id long, turn int, role string, text string",
    )
    rows = {r.conv_id: r for r in chat_format.read_conversations(chat_format.format_turns(chat_format.text_parts(turns))).collect()}
    assert rows[1].turns_sha256 == sha256("user\n\nassistant\n</s>é\n\nend\n".encode()).hexdigest()
    assert (rows[1].n_turns, rows[1].loss_chars, rows[1].loss_sha256) == (3, 5, sha256("</s>é".encode()).hexdigest())
    assert (rows[2].n_turns, rows[2].loss_chars) == (1, 0)


def test_a_very_long_turn_keeps_its_text(spark):
    # A made-up turn, longer than the strings that Spark's JSON reader takes.
    turns = spark.range(1).selectExpr("id AS conv_id", "0 AS turn", "'assistant' AS role", "repeat('word ', 4200000) AS text")
    row = chat_format.read_conversations(chat_format.format_turns(chat_format.text_parts(turns))).first()
    assert (row.loss_chars, row.loss_sha256) == (21_000_000, sha256(b"word " * 4_200_000).hexdigest())


def test_quality_separates_held_out_labels(spark, sf001):
    labels = {r.doc_id: r.quality for r in jobs.read_table(spark, sf001, "labels").collect()}
    rows = [r for r in jobs.document_quality(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert len(rows) > 40
    assert np.mean([r.predicted == labels[r.doc_id] for r in rows]) >= 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_without_labels_keeps_everything(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, None, "x"), (None, "", "x")], "doc_id long, text string, score string")
    weights = quality.train(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    kept = quality.keep_good(docs, weights, 0.3)
    assert not weights.any() and kept.count() == 3 and kept.columns == docs.columns


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("example.com", "/en/a", "allow")]
    urls = {
        "http://EXAMPLE.com/en/x?q": ("example.com", "/en/x", "example.com/en/", "block"),
        "http://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://example.com/en/abc": ("example.com", "/en/abc", "example.com/en/a", "allow"),
        "http://notexample.com/en": ("notexample.com", "/en", "com/", "allow"),
        "http://example.com#/en/": ("example.com", "", None, "none"),
        "no scheme": ("", "", None, "none"),
        None: ("", "", None, "none"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = sorted(url_rules.judge_urls(pages, rules, default="none").collect())
    assert [tuple(r)[1:] for r in rows] == list(urls.values())


def test_archives_round_trip(spark):
    # Made-up pages: one quotes record headers and spans segments, two share a payload, one is empty.
    quoting = "a WARC/1.1\r\nContent-Length: 3\r\n\r\nWARC/1.1\r\n" * 900
    pages = spark.createDataFrame(
        [(1, "http://a/\r\nX: 1", quoting), (5, None, "same"), (3, "http://b", "same"), (4, "http://c", None)],
        "page_id long, url string, html string",
    )
    folder = run_folder(spark, "archives")
    warc.write_archives(pages, folder)
    rows = {r.page_id: r for r in warc.read_pages(spark, folder).collect()}
    assert bytes(rows[1].payload).decode() == quoting and all(r.intact for r in rows.values())
    assert (rows[5].record_type, rows[5].refers_to, rows[5].payload_bytes) == ("revisit", 3, 4)
    assert (rows[3].record_type, rows[4].payload_bytes, rows[4].record_type) == ("response", 0, "response")
    assert rows[5].payload_digest == rows[3].payload_digest == warc.payload_digest(b"same")


def test_missing_segment_is_reported(spark):
    folder = run_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame([(1, "http://a", "x" * 30000)], "page_id long, url string, html string"), folder)
    records = warc.read_records(spark, folder)
    assert warc.reassemble(records).first().whole
    assert not warc.reassemble(records.filter("segment IS NULL OR segment != 2")).first().whole


def test_features_do_not_depend_on_the_block_size(monkeypatch):
    rng = np.random.default_rng(2)
    for text in ["", "one", "...", *["".join(rng.choice(["ab", "é1", " ", "\n", "!!", ".", "x"], 200)) for _ in range(50)]]:
        found = []
        for block in (1, 7, 40, 1_000_000):
            monkeypatch.setattr(quality, "BLOCK", block)
            found.append(sorted(np.concatenate([np.empty(0, np.int64), *quality._slots(text, quality._WordHashes())])))
        assert all(f == found[-1] for f in found)
