"""Telling documents apart without carrying their texts: keys of id and text, and filters by them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["id", "hash"]


def row_key() -> list[Column]:
    """Columns ``id`` (doc_id, -1 for null) and ``hash`` (of id and text), which hold no nulls.

    Only rows repeated with both their id and their text share a key.
    """
    return [F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64("doc_id", "text").alias("hash")]


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``keys``; all columns stay."""
    return docs.select(F.struct("*").alias("doc"), *row_key()).join(keys, KEY, "left_anti").select("doc.*")


def one_of_each(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One row of ``docs`` for every key in ``keys``; all columns stay."""
    rows = docs.select(F.struct("*").alias("doc"), *row_key()).join(keys, KEY, "left_semi")
    return rows.groupBy(*KEY).agg(F.first("doc").alias("doc")).select("doc.*")
