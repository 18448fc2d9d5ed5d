"""Streaming and incremental jobs: live laps led, on-track moves, title fight, season totals.

Each job reads its fact table as a Structured Streaming file source (new
Parquet files landing in a folder are new rows; rows stored late or
re-delivered are handled), keeps exact per-key state in the streaming
checkpoint, and writes results to a stored table with ``foreachBatch``
(see ``store``).  A stop and restart resumes from the checkpoint: offsets and
state are committed with each batch, and a re-run batch rewrites the same
rows, so nothing counts twice.

The ``*_job`` functions run a job over a folder of tables until all present
rows are read (``availableNow``) and return the stored table.  Given the
``StreamPaths`` of an earlier run, they go on from where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapforge.functions.expressions import digits_only, finishing_place, round_half_even_ratio
from lapforge.functions.sql import RES_CTE
from lapforge.operators import championship as ch
from lapforge.operators.laps import car_facts, flagged_laps
from lapforge.sources.storage import materialize, remove_run_folder, run_folder
from lapforge.sources.tables import fixed, load_tables, struct_of, table_schema
from lapforge.streaming.store import read_stored, replace_keys, update_name

SINCE = 2015
LAP_KEY = ["raceId", "driverId", "lap", "position", "milliseconds"]


def table_stream(spark: SparkSession, folder: str, file_glob: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files, or folders of parts, in ``folder`` that match ``file_glob``, typed as table ``name``."""
    reader = spark.readStream.schema(table_schema(name))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder}/{file_glob}")


def stored_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A streaming read of the whole table ``name`` under ``data_dir``, be it one file or a folder of parts."""
    # A stream takes a plain path for a folder; a pattern also finds a single file.
    return table_stream(spark, data_dir, f"{name}.parque[t]", name)


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its stored tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


def _start(stream: DataFrame, paths: StreamPaths, handler, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode("update").foreachBatch(handler).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# Laps led


LAPS_LED_SCHEMA = struct_of([("year", "int"), ("driverId", "bigint"), ("laps_led", "bigint")])


def start_live_laps_led(
    spark: SparkSession, laps: DataFrame, races: DataFrame, paths: StreamPaths, available_now: bool = False
) -> StreamingQuery:
    """Keep ``laps_led`` per season and driver current from a stream of lap rows.

    Exact copies are dropped by a streaming de-duplication on the whole lap
    row (its state holds the lead laps seen so far, spread over the shuffle
    partitions); the count per season and driver is a streaming aggregate whose
    updated rows replace their stored rows.
    """
    calendar = races.filter(F.col("year") >= SINCE).select("raceId", "year")
    counts = (
        laps.filter(F.col("position") == 1)
        .select(*LAP_KEY)
        .dropDuplicates(LAP_KEY)
        .join(calendar, "raceId")
        .groupBy("year", "driverId")
        .agg(F.count(F.lit(1)).alias("laps_led"))
    )
    table = paths.table("laps_led")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("year", "driverId", "laps_led")
        replace_keys(spark, table, ["year", "driverId"], rows, rows, update_name(batch, batch_id))

    return _start(counts, paths, handle, available_now)


def live_laps_led_job(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Laps led from 2015, with the lap table read as a stream to the end."""
    t = load_tables(spark, data_dir)
    paths = paths or StreamPaths(run_folder(spark, "live_laps_led"))
    stream = stored_table_stream(spark, data_dir, "lap_times")
    start_live_laps_led(spark, stream, t.races, paths, available_now=True).awaitTermination()
    return read_stored(spark, paths.table("laps_led"), LAPS_LED_SCHEMA)


# On-track moves

LAPS_SCHEMA = struct_of([("raceId", "bigint"), ("driverId", "bigint"), ("lap", "int"), ("position", "int"), ("milliseconds", "bigint"), ("year", "int")])
CAR_MOVES = struct_of([("raceId", "bigint"), ("driverId", "bigint"), ("year", "int"), ("gained", "bigint"), ("lost", "bigint"), ("counted", "bigint")])
MOVES_SCHEMA = struct_of([("year", "int"), ("driverId", "bigint"), ("gained", "bigint"), ("lost", "bigint"), ("gain_ratio", "double")])


def start_live_position_moves(
    spark: SparkSession, laps: DataFrame, races: DataFrame, pit_stops: DataFrame, paths: StreamPaths,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep places gained and lost per season and driver current from a stream of lap rows.

    Each batch adds its laps to a store, in a folder of its own that is written
    anew if the batch runs again.  The races that it has laps of are then worked
    out from all their stored laps, so a late row corrects the moves around it
    and a row delivered twice counts once.  Per-car rows are stored; the season
    totals of the touched drivers are re-aggregated from them.
    """
    calendar = races.filter(F.col("year") >= SINCE).select("raceId", "year")
    known = laps.select(*LAP_KEY).join(calendar, "raceId")
    lap_table, car_table, moves_table = paths.table("laps"), paths.table("car_moves"), paths.table("position_moves")

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = f"{lap_table}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(arrived)
        # Races are few beside their laps.
        touched_races = F.broadcast(spark.read.schema(LAPS_SCHEMA).parquet(arrived).select("raceId").distinct())
        stored_laps = spark.read.schema(LAPS_SCHEMA).parquet(lap_table).join(touched_races, "raceId", "left_semi")
        stops = pit_stops.join(touched_races, "raceId", "left_semi")
        facts = car_facts(flagged_laps(stored_laps, stops, races, SINCE))
        work = run_folder(spark, "car-moves")
        cars = materialize(
            facts.select("raceId", "driverId", "year", "gained", "lost", F.col("clean_laps").alias("counted")), work
        )
        replace_keys(spark, car_table, ["year", "raceId", "driverId"], cars, cars, update_name(batch, batch_id))
        touched = cars.select("year", "driverId").distinct()
        stored = read_stored(spark, car_table, CAR_MOVES).join(touched, ["year", "driverId"], "left_semi")
        totals = (
            stored.groupBy("year", "driverId")
            .agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost"), F.sum("counted").alias("_n"))
            .filter(F.col("_n") > 0)
            .select(
                "year", "driverId", F.col("gained").cast("long"), F.col("lost").cast("long"),
                round_half_even_ratio("gained", "lost", 2).alias("gain_ratio"),
            )
        )
        replace_keys(spark, moves_table, ["year", "driverId"], touched, totals, update_name(batch, batch_id))
        remove_run_folder(spark, work)

    return _start(known, paths, handle, available_now)


def live_position_moves_job(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """On-track moves from 2015, with the lap table read as a stream to the end."""
    t = load_tables(spark, data_dir)
    paths = paths or StreamPaths(run_folder(spark, "live_position_moves"))
    stream = stored_table_stream(spark, data_dir, "lap_times")
    start_live_position_moves(spark, stream, t.races, t.pit_stops, paths, available_now=True).awaitTermination()
    return read_stored(spark, paths.table("position_moves"), MOVES_SCHEMA)


# Title fight

ROUND_POINTS_SCHEMA = struct_of([("year", "int"), ("driverId", "bigint"), ("round", "int"), ("points", "double")])
TITLE_SCHEMA = struct_of([("year", "int"), ("driverId", "bigint"), ("round", "int"), ("cum_points", "double")])


def start_live_title_fight(
    spark: SparkSession, results: DataFrame, sprint_results: DataFrame, races: DataFrame, paths: StreamPaths,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep running points per season, driver and calendar round current from result streams.

    Race and sprint rows are summed per (year, driver, round) by a streaming
    aggregate; each batch stores the changed round totals and recomputes the
    running totals of the touched driver-seasons over the whole calendar, so
    a result arriving after later rounds still lands in its own round.
    """
    calendar = races.filter(F.col("year") >= SINCE).select("raceId", "year", "round")
    facts = results.select("raceId", "driverId", "points").unionByName(sprint_results.select("raceId", "driverId", "points"))
    per_round = facts.join(calendar, "raceId").groupBy("year", "driverId", "round").agg(F.sum("points").alias("points"))
    rounds = ch.calendar_rounds(races, SINCE)
    points_table, title_table = paths.table("round_points"), paths.table("title_fight")

    def handle(batch: DataFrame, batch_id: int) -> None:
        replace_keys(spark, points_table, ["year", "driverId", "round"], batch, batch.select(*ROUND_POINTS_SCHEMA.fieldNames()), update_name(batch, batch_id))
        touched = batch.select("year", "driverId").distinct()
        stored = read_stored(spark, points_table, ROUND_POINTS_SCHEMA).join(touched, ["year", "driverId"], "left_semi")
        fight = ch.title_fight(stored, rounds).select(*TITLE_SCHEMA.fieldNames())
        replace_keys(spark, title_table, ["year", "driverId"], touched, fight, update_name(batch, batch_id))

    return _start(per_round, paths, handle, available_now)


def live_title_fight_job(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Running title points from 2015, with results and sprint results read as streams to the end."""
    t = load_tables(spark, data_dir)
    paths = paths or StreamPaths(run_folder(spark, "live_title_fight"))
    res = stored_table_stream(spark, data_dir, "results")
    spr = stored_table_stream(spark, data_dir, "sprint_results")
    start_live_title_fight(spark, res, spr, t.races, paths, available_now=True).awaitTermination()
    return read_stored(spark, paths.table("title_fight"), TITLE_SCHEMA)


# Season totals

SEASON_TOTALS_SCHEMA = struct_of([("year", "int"), ("driverId", "bigint"), ("races", "bigint"), ("wins", "bigint"), ("podiums", "bigint"), ("dnf", "bigint"), ("race_points", "double"), ("last_round", "int")])


def start_incremental_season_results(
    spark: SparkSession, results: DataFrame, races: DataFrame, status_codes: DataFrame, constructors: DataFrame,
    paths: StreamPaths, available_now: bool = False,
) -> StreamingQuery:
    """Merge newly arrived results rows into stored season totals per driver.

    Only rows matching a race, a status code and a team count.  The totals are
    a streaming aggregate per (year, driver); each batch upserts the changed
    season rows into the stored table.
    """
    calendar = races.filter(F.col("year") >= SINCE).select("raceId", "year", "round")
    fin = finishing_place("positionText")
    totals = (
        results.join(calendar, "raceId")
        .join(fixed(status_codes.select("statusId")), "statusId")
        .join(fixed(constructors.select("constructorId")), "constructorId")
        .withColumns({"fin": fin, "classified": digits_only("positionText")})
        .groupBy("year", "driverId")
        .agg(
            F.count(F.lit(1)).alias("races"),
            F.count_if(F.col("fin") == 1).alias("wins"),
            F.count_if(F.col("fin") <= 3).alias("podiums"),
            F.count_if(~F.col("classified")).alias("dnf"),
            F.sum("points").alias("race_points"),
            F.max("round").alias("last_round"),
        )
    )
    table = paths.table("season_totals")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*SEASON_TOTALS_SCHEMA.fieldNames())
        replace_keys(spark, table, ["year", "driverId"], rows, rows, update_name(batch, batch_id))

    return _start(totals, paths, handle, available_now)


def incremental_season_results_job(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Season totals from 2015, merged batch by batch from the results stream."""
    t = load_tables(spark, data_dir)
    paths = paths or StreamPaths(run_folder(spark, "incremental_season_results"))
    res = stored_table_stream(spark, data_dir, "results")
    start_incremental_season_results(spark, res, t.races, t.status_codes, t.constructors, paths, True).awaitTermination()
    return read_stored(spark, paths.table("season_totals"), SEASON_TOTALS_SCHEMA)


INCREMENTAL_SEASON_RESULTS_SQL = f"""
WITH {RES_CTE}
SELECT year, driverId, COUNT(*) AS races, COUNT(*) FILTER (WHERE fin = 1) AS wins, COUNT(*) FILTER (WHERE fin <= 3) AS podiums,
       COUNT(*) FILTER (WHERE NOT classified) AS dnf, SUM(points) AS race_points, MAX(round) AS last_round
FROM res WHERE year >= {SINCE} GROUP BY year, driverId
"""
