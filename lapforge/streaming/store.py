"""Stored result tables kept current by streaming jobs.

A stored table is a Parquet folder partitioned by ``year`` and by a bucket of
drivers.  An update replaces the rows of a set of keys: only the partitions those
keys fall in are rewritten, so a micro-batch touching few drivers of one season
leaves the rest alone.

Replacing partitions is not atomic: a crash can leave some deleted and not yet
written.  So the new contents are first written whole to a folder named after the
update, beside the table.  When the same update runs again and finds that folder
complete, it writes those rows once more instead of merging with a table of which
a part may be missing.  The folder goes once the table is written, except where an
earlier run made it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapforge.sources.storage import path_exists, remove_made_here

BUCKET = "driver_bucket"
BUCKETS = 16
PARTITION = ["year", BUCKET]


def _bucketed(rows: DataFrame) -> DataFrame:
    return rows.withColumn(BUCKET, F.coalesce(F.pmod("driverId", F.lit(BUCKETS)), F.lit(0)).cast("int"))


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table at ``path``, or an empty frame of ``schema`` before its first write."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return spark.createDataFrame([], schema)


def update_name(batch: DataFrame, batch_id: int) -> str:
    """A name for the update made by a streaming batch, the same when the batch runs again after a stop."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query}-{batch_id}"


def replace_keys(spark: SparkSession, path: str, keys: list[str], touched: DataFrame, rows: DataFrame, update: str) -> None:
    """Replace every stored row whose ``keys`` appear in ``touched`` by ``rows``.

    ``touched`` lists the keys (with ``year`` and ``driverId``) being rewritten;
    ``rows`` are their new rows, possibly fewer (a key with no new row is
    deleted).  ``update`` names this update; running it again is harmless.
    """
    staging = f"{path}-updates/{update}"
    found = path_exists(spark, f"{staging}/_SUCCESS")
    if not found:
        touched = _bucketed(touched.select(*keys).distinct())
        merged = _bucketed(rows)
        if path_exists(spark, path):
            current = spark.read.parquet(path).select(*merged.columns)
            kept = current.join(touched.select(*PARTITION).distinct(), PARTITION, "left_semi").join(touched, keys, "left_anti")
            merged = kept.unionByName(merged)
        merged.write.mode("overwrite").parquet(staging)
    write_partitions(spark.read.parquet(staging), path)
    if not found:
        remove_made_here(spark, staging)


def write_partitions(rows: DataFrame, path: str) -> None:
    """Replace the partitions of the table at ``path`` that ``rows`` fall in."""
    # Few files for a small partition, and several writers for a large one.
    rows = rows.hint("rebalance", *PARTITION)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION).parquet(path)
