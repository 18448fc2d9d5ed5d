"""Jobs over the corpus tables: each takes ``(spark, data_dir)`` and returns one result DataFrame.

``data_dir`` holds ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations`` as ``<name>.parquet``.  Every job reads its tables whole.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.llm import (
    decontamination, exact_copies, license_scan, line_dedup, mixing, quality, ranked_search, simhash, token_counts, url_rules, warc
)
from lapforge.sources.storage import run_folder

# The share of labels kept back to measure the classifier: ids whose checksum falls on 0 of 5.
HELD_OUT = "crc32(CAST(doc_id AS string)) % 5 = 0"
# Documents scoring at least this are predicted good.
GOOD_SCORE = 0.3
# Hosts and paths that a crawl keeps or leaves out, as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# Phrases that name a licence, and its label.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table, with its files listed anew."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, for budgeting training runs and context windows."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), path.read_text(encoding="utf-8"))


def trained_weights(docs: DataFrame, data_dir: str) -> np.ndarray:
    """The classifier learnt from ``docs`` and the labels that are not held out."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality.train(docs, labels.filter(f"NOT ({HELD_OUT})"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document from a classifier trained on the labels not held out.

    Null ids are never held out; repeated rows are each scored.
    """
    docs = read_table(spark, data_dir, "documents")
    weights = trained_weights(docs, data_dir)
    scored = docs.select(
        "doc_id",
        F.expr(f"coalesce({HELD_OUT}, false)").alias("held_out"),
        quality.quality_score(F.col("text"), weights).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, to keep one document per group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), width=3, distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that is kept and how many there are."""
    return exact_copies.copy_groups(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix takes of every document, with sources weighted 1, 2, 3 in turn."""
    mix = mixing.mix(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which documents to drop for it."""
    docs, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return decontamination.contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages the URL rules allow, and the rule that decided."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as web archives under the shared checkpoint folder, and what reading those returns."""
    folder = run_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that the corpus has before it, exactly or with one word in ten changed, three at most."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every benchmark item, the twenty documents that match its words best, to read beside it."""
    docs, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return ranked_search.search(docs, benchmark)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names, to keep or drop it by."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"), LICENSE_PHRASES)
