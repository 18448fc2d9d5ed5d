"""Comparisons of drivers in the same car, and of where a drive's places came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapforge.functions.expressions import finishing_place
from lapforge.operators.laps import _PIT_CTE, SINCE
from lapforge.operators.qualifying import _PAIRS_CTE
from lapforge.sources.storage import spread


def constructor_h2h_matrix(pairs: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, team, driver and teammate: qualifying meetings won, lost and level, and whether the team changed drivers.

    ``pairs`` come from ``qualifying.teammate_pairs``.  A team changed drivers
    if its entries of two races in the season name different sets of them.
    """
    ahead, behind = F.col("mate_position") > F.col("position"), F.col("mate_position") < F.col("position")
    record = pairs.groupBy("year", "constructorId", "driverId", "mate_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(ahead).alias("won"), F.count_if(behind).alias("lost")
    )
    seats = (
        results.join(races.select("raceId", "year"), "raceId")
        .groupBy("year", "constructorId", "raceId").agg(F.array_sort(F.collect_set("driverId")).alias("_drivers"))
        .groupBy("year", "constructorId").agg((F.min("_drivers") != F.max("_drivers")).alias("seat_change"))
    )
    return record.join(seats, ["year", "constructorId"], "left").select(
        "year", "constructorId", "driverId", "mate_id", "n", "won", "lost",
        (F.col("n") - F.col("won") - F.col("lost")).alias("level"),
        F.coalesce("seat_change", F.lit(False)).alias("seat_change"),
    )


CONSTRUCTOR_H2H_MATRIX_SQL = f"""
WITH {_PAIRS_CTE},
sets AS (SELECT ra.year, r.constructorId, list_sort(list(DISTINCT r.driverId)) AS ds
         FROM results r JOIN races ra ON r.raceId = ra.raceId GROUP BY ra.year, r.constructorId, r.raceId),
seats AS (SELECT year, constructorId, COUNT(DISTINCT ds) > 1 AS seat_change FROM sets GROUP BY year, constructorId)
SELECT pr.year, pr.constructorId, pr.driverId, pr.mate_id, COUNT(*) AS n,
       COUNT(*) FILTER (WHERE mate_position > position) AS won, COUNT(*) FILTER (WHERE mate_position < position) AS lost,
       COUNT(*) FILTER (WHERE (mate_position = position) IS NOT FALSE) AS level, coalesce(bool_or(seat_change), false) AS seat_change
FROM pr LEFT JOIN seats s ON pr.year = s.year AND pr.constructorId = s.constructorId
GROUP BY pr.year, pr.constructorId, pr.driverId, pr.mate_id
"""


def place_gain_sources(flagged: DataFrame, results: DataFrame) -> DataFrame:
    """Per classified drive from a grid slot: places won at the start, on track, by pit stops and after the last lap row.

    ``flagged`` comes from ``laps.flagged_laps``.  The four parts add up to the
    places between grid and flag.
    """
    move = F.col("prev_position") - F.col("position")
    stop = F.col("pit_in") | F.col("pit_out")
    cars = flagged.groupBy("raceId", "driverId", "year").agg(
        F.min_by("position", "lap").alias("_first"),
        F.max_by("position", "lap").alias("_last"),
        F.coalesce(F.sum(F.when(F.col("has_prev") & ~stop, move)), F.lit(0)).cast("int").alias("track_gain"),
        F.coalesce(F.sum(F.when(F.col("has_prev") & stop, move)), F.lit(0)).cast("int").alias("pit_gain"),
    )
    drives = results.select("resultId", "raceId", "driverId", "grid", finishing_place("positionText").cast("int").alias("_fin"))
    return drives.filter((F.col("grid") > 0) & F.col("_fin").isNotNull()).join(cars, ["raceId", "driverId"]).select(
        "resultId", "raceId", "driverId", "year",
        (F.col("grid") - F.col("_first")).alias("start_gain"), "track_gain", "pit_gain",
        (F.col("_last") - F.col("_fin")).alias("late_gain"), (F.col("grid") - F.col("_fin")).alias("gain"),
    )


PLACE_GAIN_SOURCES_SQL = f"""
WITH {_PIT_CTE},
car AS (
  SELECT raceId, driverId, year, arg_min(position, lap) AS first, arg_max(position, lap) AS last,
         coalesce(SUM(prev_position - position) FILTER (WHERE has_prev AND NOT (pit_in OR pit_out)), 0) AS track,
         coalesce(SUM(prev_position - position) FILTER (WHERE has_prev AND (pit_in OR pit_out)), 0) AS pit
  FROM g GROUP BY raceId, driverId, year
),
d AS (SELECT *, TRY_CAST(positionText AS INTEGER) AS fin FROM results WHERE grid > 0 AND regexp_full_match(positionText, '[0-9]+'))
SELECT d.resultId, d.raceId, d.driverId, car.year, grid - first AS start_gain, CAST(track AS INTEGER) AS track_gain,
       CAST(pit AS INTEGER) AS pit_gain, last - fin AS late_gain, grid - fin AS gain
FROM d JOIN car ON d.raceId = car.raceId AND d.driverId = car.driverId
"""


def race_pace_gap(flagged: DataFrame, results: DataFrame, partitions: int) -> DataFrame:
    """Per season and driver: median lap-time gap to teammates on laps that both ran clear of pit stops.

    Each race and teammate gives one median first, so a long race or a missing
    lap weighs no more than others.  A team's cars per race are few, so pairing
    them does not multiply the laps, which are moved in ``partitions`` parts.
    """
    clean = flagged.filter("has_prev AND NOT pit_in AND NOT pit_out").select("raceId", "driverId", "year", "lap", "milliseconds")
    entries = results.select("raceId", "constructorId", "driverId").distinct()
    mates = (
        entries.join(entries.withColumnRenamed("driverId", "mate_id"), ["raceId", "constructorId"])
        .filter("driverId != mate_id").select("raceId", "driverId", "mate_id").distinct()
    )
    other = clean.select("raceId", F.col("driverId").alias("mate_id"), "lap", F.col("milliseconds").alias("_mate_ms"))
    paired = spread(clean.join(mates, ["raceId", "driverId"]), partitions, "raceId", "mate_id", "lap")
    return (
        spread(paired.join(other, ["raceId", "mate_id", "lap"]), partitions, "raceId", "driverId", "mate_id")
        .groupBy("year", "raceId", "driverId", "mate_id")
        .agg(F.median(F.col("milliseconds") - F.col("_mate_ms")).alias("_gap"), F.count(F.lit(1)).alias("_laps"))
        .groupBy("year", "driverId")
        .agg(F.median("_gap").alias("gap_ms"), F.count(F.lit(1)).alias("pairings"), F.sum("_laps").alias("laps"))
    )


RACE_PACE_GAP_SQL = f"""
WITH {_PIT_CTE},
k AS (SELECT raceId, driverId, year, lap, milliseconds FROM g WHERE has_prev AND NOT pit_in AND NOT pit_out),
mt AS (SELECT DISTINCT a.raceId, a.driverId, b.driverId AS mate_id FROM results a
       JOIN results b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId <> b.driverId),
met AS (SELECT k.year, k.raceId, k.driverId, mt.mate_id, median(k.milliseconds - o.milliseconds) AS gap, COUNT(*) AS laps
      FROM k JOIN mt ON k.raceId = mt.raceId AND k.driverId = mt.driverId
      JOIN k o ON o.raceId = k.raceId AND o.driverId = mt.mate_id AND o.lap = k.lap GROUP BY ALL)
SELECT year, driverId, median(gap) AS gap_ms, COUNT(*) AS pairings, CAST(SUM(laps) AS BIGINT) AS laps FROM met GROUP BY year, driverId
"""
