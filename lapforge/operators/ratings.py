"""Telling driver from car: qualifying pace as the sum of a driver's index and a car's.

Teammates share a car, and drivers change teams, so the chains of teammates fix
both.  The indexes are the least-squares solution with a pull of every driver
towards 100.  Given the cars, each driver's best index follows at once; so only
the cars are unknown, one per team and season, a number that does not grow with
the data.  They are found by conjugate gradients: each step sends the cars'
values to the drivers' rows and adds up what comes back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapforge.functions.expressions import lap_time_ms
from lapforge.sources.storage import materialize, run_folder

# How strongly a driver's index is held at 100, in qualifying entries.
PULL = 10.0
# The solver stops when no car's value would change by more than this, or after so many steps.
PRECISION, MOST_STEPS = 1e-6, 500


def qualifying_pace(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """(driverId, constructorId, year, pace): first-session times in percent of the race's median time."""
    timed = qualifying.select("raceId", "driverId", "constructorId", lap_time_ms("q1").alias("ms")).filter("ms > 0")
    timed = timed.join(races.select("raceId", "year"), "raceId")
    median = timed.groupBy("raceId").agg(F.median("ms").alias("median"))
    return timed.join(median, "raceId").select("driverId", "constructorId", "year", (100 * F.col("ms") / F.col("median")).alias("pace"))


def _over_drivers(step: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray], n_cars: int) -> Callable:
    """A function of batches that adds up, per car, what ``step`` returns for each entry.

    ``step`` gets the row number of each entry's driver, its car, its number of
    qualifying rows and the sum of their pace.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_cars)
        for batch in batches:
            driver, car, n, pace = _entries(batch)
            total += np.bincount(car, step(driver, car, n, pace), n_cars)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["car", "value"])

    return run


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    seasons = batch["seasons"]
    flat = seasons.flatten()
    driver = np.repeat(np.arange(len(seasons)), np.diff(seasons.offsets.to_numpy()))
    return driver, *(flat.field(c).to_numpy(zero_copy_only=False) for c in ("car", "entries", "pace"))


def _driver_means(driver: np.ndarray, n: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """For every entry, its driver's sum shared out over the driver's qualifying rows and the pull."""
    return (np.bincount(driver, sums) / (np.bincount(driver, n) + PULL))[driver]


def driver_car_split(pace: DataFrame) -> DataFrame:
    """Per driver, team and season of ``pace``: its rows, the driver's index over all seasons and the car's of that season.

    Lower is faster; over all drivers the driver's index averages 100.
    """
    spark = pace.sparkSession
    entries = pace.groupBy("driverId", "constructorId", "year").agg(F.count(F.lit(1)).alias("entries"), F.sum("pace").alias("pace"))
    entries = materialize(entries, run_folder(spark, "qualifying-entries"))
    # One car per team and season: teams are a table of fixed size.
    sums = entries.groupBy("constructorId", "year").agg(F.sum("entries").cast("double").alias("n"), F.sum("pace").alias("pace")).collect()
    cars = spark.createDataFrame([(i, r.constructorId, r.year) for i, r in enumerate(sums)], "car int, constructorId long, year int")
    season = F.struct("car", F.col("entries").cast("double").alias("entries"), "pace", "constructorId", "year")
    drivers = entries.join(F.broadcast(cars), ["constructorId", "year"]).groupBy("driverId").agg(F.collect_list(season).alias("seasons"))
    drivers = materialize(drivers, run_folder(spark, "qualifying-drivers"))
    size, pace_sum = np.array([r.n for r in sums]), np.array([r.pace for r in sums])

    def added(step: Callable) -> np.ndarray:
        total = np.zeros(len(sums))
        if len(sums):
            rows = drivers.mapInArrow(_over_drivers(step, len(sums)), "car long, value double")
            for car, value in rows.groupBy("car").agg(F.sum("value")).collect():
                total[car] = value
        return total

    def applied(values: np.ndarray) -> np.ndarray:
        """The normal equations of the cars, with every driver at its best, times ``values``."""
        return size * values - added(lambda driver, car, n, pace: n * _driver_means(driver, n, n * values[car]))

    values = pace_sum / size
    rest = pace_sum - added(lambda driver, car, n, pace: n * _driver_means(driver, n, pace)) - applied(values)
    step, fit = rest / size, rest @ (rest / size)
    for _ in range(MOST_STEPS):
        if not len(sums) or np.abs(rest / size).max() < PRECISION:
            break
        image = applied(step)
        length = fit / (step @ image)
        values, rest = values + length * step, rest - length * image
        fit, before = rest @ (rest / size), fit
        step = rest / size + fit / before * step

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            driver, car, n, pace = _entries(batch)
            flat = batch["seasons"].flatten()
            index = 100 + _driver_means(driver, n, pace - n * values[car])
            yield pa.RecordBatch.from_arrays(
                [batch["driverId"].take(pa.array(driver)), flat.field("constructorId"), flat.field("year"), pa.array(n.astype(np.int64)),
                 pa.array(index), pa.array(values[car])],
                ["driverId", "constructorId", "year", "entries", "driver_index", "car_index"],
            )

    return drivers.mapInArrow(indexed, "driverId long, constructorId long, year int, entries long, driver_index double, car_index double")
