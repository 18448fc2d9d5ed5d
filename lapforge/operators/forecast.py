"""Forecasting the championship in progress by repeating rounds already raced.

Every round still to run is taken to go like one of the rounds raced so far,
each equally likely.  The draws, which rounds are repeated in which simulation,
are fixed by a seed and small, so every task makes them anew.  One pass over the
drivers finds the best and the third-best final score of every simulation, a
second compares each driver with them; no task needs all drivers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapforge.sources.storage import materialize, run_folder

# With so many simulations a chance is off by at most 0.0016 in two cases of three, and by 0.01 practically never.
SIMULATIONS = 100_000
SEED = 20
# Drivers whose final scores one task holds at a time.
DRIVERS = 32
TOP = 3


def latest_season(results: DataFrame, races: DataFrame) -> DataFrame:
    """(raceId, round) for all races of the latest season that has results, raced or not."""
    year = results.select("raceId").join(races, "raceId").agg(F.max("year").alias("year"))
    return races.join(F.broadcast(year), "year").select("raceId", "round")


def round_scores(results: DataFrame, sprint_results: DataFrame, season: DataFrame) -> DataFrame:
    """(driverId, round, points): race and sprint points in the rounds of ``season`` raced so far."""
    columns = ["raceId", "driverId", "points"]
    rows = results.select(*columns).unionByName(sprint_results.select(*columns)).join(season, "raceId")
    return rows.groupBy("driverId", "round").agg(F.sum("points").alias("points"))


def _final_scores(batch: pa.RecordBatch, repeats: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, final scores by driver and simulation) for a few drivers at a time."""
    points = np.array(batch["by_round"].to_pylist(), float).reshape(batch.num_rows, -1)
    for at in range(0, len(points), DRIVERS):
        some = points[at:at + DRIVERS]
        # Rounding makes equal sums equal whatever the order of addition.
        yield at, np.round(some.sum(axis=1, keepdims=True) + some @ repeats, 6)


def title_forecast(results: DataFrame, sprint_results: DataFrame, races: DataFrame, simulations: int = SIMULATIONS) -> DataFrame:
    """Per driver of the latest season: points now, expected final points, and chances of the title and of a top-three place.

    Drivers with equal scores share a place.  Without a round left the chances are 0 or 1.
    """
    season = latest_season(results, races)
    scores = materialize(round_scores(results, sprint_results, season), run_folder(results.sparkSession, "round-scores"))
    raced = sorted(r[0] for r in scores.select("round").distinct().collect())
    left = season.select("round").distinct().count() - len(raced)
    points = F.map_from_entries(F.collect_list(F.struct("round", "points")))
    drivers = scores.groupBy("driverId").agg(points.alias("points"))
    drivers = drivers.select("driverId", F.array(*[F.coalesce(F.col("points")[r], F.lit(0.0)) for r in raced]).cast("array<double>").alias("by_round"))

    def draws() -> np.ndarray:
        """How often each simulation repeats each round, by round and simulation."""
        share = np.full(max(1, len(raced)), 1 / max(1, len(raced)))
        return np.random.default_rng(SEED).multinomial(left, share, simulations if left else 1).T.astype(float)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats, top = draws(), None
        for batch in batches:
            for _, scores in _final_scores(batch, repeats):
                top = scores if top is None else np.vstack([top, scores])
                top = np.partition(top, -TOP, axis=0)[-TOP:] if len(top) > TOP else top
        if top is not None:
            of = np.tile(np.arange(top.shape[1], dtype=np.int32), len(top))
            yield pa.RecordBatch.from_arrays([pa.array(of), pa.array(top.ravel())], ["simulation", "score"])

    place = Window.partitionBy("simulation").orderBy(F.desc("score"))
    tops = drivers.mapInArrow(best, "simulation int, score double").withColumn("place", F.row_number().over(place)).filter(F.col("place") <= TOP)
    # A fixed number of rows whatever the number of drivers.
    tops = tops.groupBy("simulation").agg(F.max("score").alias("first"), F.min("score").alias("last"), F.count(F.lit(1)).alias("n")).toArrow()
    order = np.argsort(tops["simulation"].to_numpy())
    first = tops["first"].to_numpy()[order]
    third = np.where(tops["n"].to_numpy()[order] < TOP, -np.inf, tops["last"].to_numpy()[order])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats = draws()
        for batch in batches:
            chances = np.empty((2, batch.num_rows))
            for at, scores in _final_scores(batch, repeats):
                chances[:, at:at + len(scores)] = (scores >= first).mean(axis=1), (scores >= third).mean(axis=1)
            now = np.array([sum(p) for p in batch["by_round"].to_pylist()], float)
            yield pa.RecordBatch.from_arrays(
                [batch["driverId"], pa.array(now), pa.array(now * (1 + left / max(1, len(raced)))), pa.array(chances[0]), pa.array(chances[1])],
                ["driverId", "points_now", "expected_points", "title_chance", "top3_chance"],
            )

    return drivers.mapInArrow(compare, "driverId long, points_now double, expected_points double, title_chance double, top3_chance double")
