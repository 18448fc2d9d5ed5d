"""Checking the source tables against one another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def source_comparisons(results: DataFrame, races: DataFrame, lap_times: DataFrame, qualifying: DataFrame, standings: DataFrame) -> DataFrame:
    """(check, year, raceId, driverId, stated, found, differs): a row for everything that two tables both speak about.

    The lap table is reduced to one row per car before anything is joined.
    """
    years = races.select("raceId", "year")
    cars = lap_times.groupBy("raceId", "driverId").agg(
        F.max("lap").alias("last_lap"), F.count_distinct(F.when(F.col("lap") >= 1, F.col("lap"))).alias("n_laps"), F.min("milliseconds").alias("best"),
        F.max(F.when(F.col("position") == 1, F.col("lap"))).alias("last_led"),
    ).join(years, "raceId")
    timed = cars.groupBy("raceId").agg(F.max("last_lap").alias("race_laps"), F.min("best").alias("race_best"))
    entries = results.select("raceId", "driverId", "laps", "positionText", "rank", "grid").join(years, "raceId")
    driven = entries.join(cars.drop("year"), ["raceId", "driverId"], "left").join(timed, "raceId")
    first = F.max((F.col("position") == 1).cast("int")).alias("first")
    placed = entries.filter("grid = 1").join(qualifying.groupBy("raceId", "driverId").agg(first), ["raceId", "driverId"])
    raced = entries.groupBy("raceId", "year").agg(F.lit(None).cast("long").alias("driverId"))
    listed = standings.groupBy("raceId").agg(F.count(F.lit(1)).alias("n"))

    def compared(rows: DataFrame, check: str, stated: str | Column, found: str | Column) -> DataFrame:
        stated, found = (F.expr(c).cast("long") for c in (stated, found))
        return rows.select(F.lit(check).alias("check"), "year", "raceId", "driverId", stated.alias("stated"), found.alias("found"), (~stated.eqNullSafe(found)).alias("differs"))

    return reduce(DataFrame.unionAll, [
        compared(driven.filter("last_lap IS NOT NULL"), "laps", "laps", "last_lap"),
        compared(cars, "lap_gaps", "last_lap", "n_laps"),
        compared(driven.filter("positionText = '1'"), "winner", "race_laps", "last_led"),
        compared(driven.filter("rank = 1"), "fastest_lap", "race_best", "best"),
        compared(placed, "pole", "1", "coalesce(first, 0)"),
        compared(raced.join(listed, "raceId", "left"), "standings", "1", "if(n > 0, 1, 0)"),
    ])


def source_agreement(comparisons: DataFrame) -> DataFrame:
    """Per check and year: how much was compared, and how much of it differs."""
    return comparisons.groupBy("check", "year").agg(F.count(F.lit(1)).alias("compared"), F.count_if("differs").alias("differing"))


SOURCE_AGREEMENT_SQL = """
WITH l AS (SELECT DISTINCT l.* FROM lap_times l JOIN races USING (raceId)),
r AS (SELECT results.*, year FROM results JOIN races USING (raceId)),
car AS (SELECT raceId, driverId, MAX(lap) AS last_lap, COUNT(DISTINCT lap) FILTER (lap >= 1) AS n FROM l GROUP BY ALL),
race AS (SELECT raceId, MAX(lap) AS last_lap, MIN(milliseconds) AS best FROM l GROUP BY ALL),
found AS (
  SELECT 'laps' AS "check", year, laps IS DISTINCT FROM last_lap AS differs FROM r JOIN car USING (raceId, driverId)
  UNION ALL SELECT 'lap_gaps', year, n <> last_lap FROM car JOIN races USING (raceId)
  UNION ALL SELECT 'winner', year, (raceId, driverId, last_lap) NOT IN (SELECT (raceId, driverId, lap) FROM l WHERE position = 1)
    FROM r JOIN race USING (raceId) WHERE positionText = '1'
  UNION ALL SELECT 'fastest_lap', year, (raceId, driverId, best) NOT IN (SELECT (raceId, driverId, milliseconds) FROM l)
    FROM r JOIN race USING (raceId) WHERE rank = 1
  UNION ALL SELECT 'pole', year, NOT won FROM r
    JOIN (SELECT raceId, driverId, coalesce(bool_or(position = 1), false) AS won FROM qualifying GROUP BY ALL) USING (raceId, driverId) WHERE grid = 1
  UNION ALL SELECT 'standings', year, raceId NOT IN (SELECT raceId FROM driver_standings WHERE raceId IS NOT NULL)
    FROM (SELECT DISTINCT raceId, year FROM r)
)
SELECT "check", year, COUNT(*) AS compared, COUNT(*) FILTER (differs) AS differing FROM found GROUP BY ALL
"""
