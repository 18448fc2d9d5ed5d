"""Jobs that iterate or simulate: ``(spark, data_dir)`` in, one result DataFrame out.

Unlike those of ``jobs``, they run parts of their work before they return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapforge.operators import forecast, graph, podiums, ratings
from lapforge.sources import lap_store
from lapforge.sources.storage import job_folder
from lapforge.sources.tables import load_tables

# The driver to whom teammate links are counted.
SUBJECT = 501


def driver_car_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A qualifying pace index per driver over all seasons and one per team and season, estimated together."""
    t = load_tables(spark, data_dir)
    return ratings.driver_car_split(ratings.qualifying_pace(t.qualifying, t.races))


def title_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected final points and chances of the title and the top three in the latest season."""
    t = load_tables(spark, data_dir)
    return forecast.title_forecast(t.results, t.sprint_results, t.races)


def podium_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of a podium that each entry of the latest season had before the start."""
    t = load_tables(spark, data_dir)
    return podiums.podium_chances(t.results, t.races)


def teammate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many teammate links lie between every driver and the subject driver, and through whom."""
    return graph.teammate_distance(load_tables(spark, data_dir).results, SUBJECT)


def season_partitioned_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all laps by season and report what the store holds for each."""
    t = load_tables(spark, data_dir)
    folder = job_folder(spark, "laps-by-season", data_dir)
    lap_store.store_laps(t.lap_times, t.races, folder)
    return lap_store.season_report(lap_store.stored_laps(spark, folder))
