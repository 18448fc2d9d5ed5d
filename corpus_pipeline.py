"""From raw documents to a training corpus: quality, exact copies, near copies, benchmark passages, source mix.

``run(spark, data_dir)`` applies the stages to the table ``documents``.  Each
stage's result is written as a table before the next one reads it, so a lost
executor costs no more than the stage in progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapforge.llm import decontamination, exact_copies, jobs, mixing, quality, simhash
from lapforge.sources.storage import materialize, run_folder


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality.keep_good(docs, jobs.trained_weights(docs, data_dir), jobs.GOOD_SCORE)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document per text."""
    return exact_copies.drop_copies(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document per group of near copies."""
    return simhash.drop_near_copies(docs, width=3, distance=3)


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not give away benchmark items."""
    return decontamination.drop_contaminated(docs, jobs.read_table(spark, data_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as the training mix takes them, a row per copy."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_texts),
    ("near copies", distinct_documents),
    ("benchmark passages", unseen_documents),
    ("source mix", mixed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training corpus made from the documents under ``data_dir``."""
    docs = jobs.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), run_folder(spark, name.replace(" ", "-")))
    return docs
