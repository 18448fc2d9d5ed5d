"""All laps stored by season, so that a job about some seasons opens only their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.sources.tables import SCHEMAS, struct_of


def store_laps(lap_times: DataFrame, races: DataFrame, folder: str) -> None:
    """Write the laps of known races to ``folder`` by ``year``, exact copies once; a rerun replaces them all."""
    laps = lap_times.distinct().join(races.select("raceId", "year"), "raceId")
    # Few files for small seasons, and several writers for a large one.
    laps.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(folder)


def stored_laps(spark: SparkSession, folder: str, since: int | None = None) -> DataFrame:
    """The stored laps with their ``year``; those before ``since`` are not opened."""
    laps = spark.read.schema(struct_of([*SCHEMAS["lap_times"], ("year", "int")])).parquet(folder)
    return laps if since is None else laps.filter(F.col("year") >= since)


def season_report(laps: DataFrame) -> DataFrame:
    """Per year of stored laps: laps, distinct races and drivers, and total time.

    Laps are first counted per driver and race, so that distinct counts work on few rows.
    """
    cars = laps.groupBy("year", "raceId", "driverId").agg(F.count(F.lit(1)).alias("laps"), F.sum("milliseconds").alias("ms"))
    return cars.groupBy("year").agg(
        F.sum("laps").alias("laps"), F.count_distinct("raceId").alias("races"), F.count_distinct("driverId").alias("drivers"),
        F.sum("ms").alias("total_ms"),
    )


SEASON_PARTITIONED_LAPS_SQL = """
SELECT year, COUNT(*) AS laps, COUNT(DISTINCT raceId) AS races, COUNT(DISTINCT driverId) AS drivers,
       CAST(SUM(milliseconds) AS BIGINT) AS total_ms
FROM (SELECT DISTINCT * FROM lap_times) l JOIN races USING (raceId) GROUP BY year
"""
