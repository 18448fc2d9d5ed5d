"""Streaming jobs: rows arrive in several files, out of order, with re-delivered copies,
and the job is stopped and restarted from its checkpoint between arrivals.
The stored table must end equal to the batch result over the whole table."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from support import rows_of

from lapforge.plans import jobs
from lapforge.sources.tables import TABLE_NAMES, load_tables
from lapforge.streaming import live, store
from lapforge.streaming.store import read_stored


def _arrivals(source: str, n_files: int, copies_every: int = 0) -> list[pa.Table]:
    """The table cut into ``n_files`` pieces in a scrambled row order, some rows delivered twice."""
    t = pq.read_table(source)
    order = sorted(range(t.num_rows), key=lambda i: (i * 7919) % t.num_rows)
    t = t.take(pa.array(order))
    size = -(-t.num_rows // n_files)
    pieces = [t.slice(i * size, size) for i in range(n_files)]
    if copies_every:
        # Re-deliveries: an earlier piece's every k-th row arrives again in the last file.
        again = pieces[0].take(pa.array(range(0, pieces[0].num_rows, copies_every)))
        pieces[-1] = pa.concat_tables([pieces[-1], again])
    return pieces


def _land(folder: str, pieces: list[pa.Table], start: int) -> None:
    for i, p in enumerate(pieces):
        pq.write_table(p, os.path.join(folder, f"part-{start + i:03d}.parquet"))


def _run_in_two_sittings(spark, source, start_job, n_files=6, copies_every=0):
    pieces = _arrivals(source, n_files, copies_every)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = live.StreamPaths(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    half = len(pieces) // 2
    _land(landing, pieces[:half], 0)
    start_job(landing, paths).awaitTermination()
    _land(landing, pieces[half:], half)
    start_job(landing, paths).awaitTermination()
    start_job(landing, paths).awaitTermination()  # nothing new: the table must not change
    return paths


def test_live_laps_led_survives_restart_and_copies(spark, sf001):
    t = load_tables(spark, sf001)

    def start(landing, paths):
        stream = live.table_stream(spark, landing, "*.parquet", "lap_times", files_per_trigger=1)
        return live.start_live_laps_led(spark, stream, t.races, paths, available_now=True)

    paths = _run_in_two_sittings(spark, f"{sf001}/lap_times.parquet", start, copies_every=5)
    got = read_stored(spark, paths.table("laps_led"), live.LAPS_LED_SCHEMA)
    assert rows_of(got) == rows_of(jobs.laps_led(spark, sf001))


def test_live_position_moves_corrects_late_rows(spark, sf001):
    t = load_tables(spark, sf001)

    def start(landing, paths):
        stream = live.table_stream(spark, landing, "*.parquet", "lap_times", files_per_trigger=1)
        return live.start_live_position_moves(spark, stream, t.races, t.pit_stops, paths, available_now=True)

    paths = _run_in_two_sittings(spark, f"{sf001}/lap_times.parquet", start, copies_every=7)
    got = read_stored(spark, paths.table("position_moves"), live.MOVES_SCHEMA)
    assert rows_of(got) == rows_of(jobs.position_moves(spark, sf001))


def test_incremental_season_results_merges_batches(spark, sf001):
    t = load_tables(spark, sf001)

    def start(landing, paths):
        stream = live.table_stream(spark, landing, "*.parquet", "results", files_per_trigger=1)
        return live.start_incremental_season_results(
            spark, stream, t.races, t.status_codes, t.constructors, paths, available_now=True
        )

    paths = _run_in_two_sittings(spark, f"{sf001}/results.parquet", start)
    got = read_stored(spark, paths.table("season_totals"), live.SEASON_TOTALS_SCHEMA)
    want = jobs.season_results(spark, sf001)
    assert rows_of(got.select("year", "driverId", "races", "wins", "podiums", "dnf", "race_points")) == rows_of(
        want.select("year", "driverId", "races", "wins", "podiums", "dnf", "race_points")
    )


@pytest.mark.parametrize("n_files", [1, 5])
def test_live_title_fight_matches_batch(spark, sf001, n_files):
    t = load_tables(spark, sf001)
    sprint_landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(sprint_landing, _arrivals(f"{sf001}/sprint_results.parquet", 2), 0)

    def start(landing, paths):
        res = live.table_stream(spark, landing, "*.parquet", "results", files_per_trigger=1)
        spr = live.table_stream(spark, sprint_landing, "*.parquet", "sprint_results", files_per_trigger=1)
        return live.start_live_title_fight(spark, res, spr, t.races, paths, available_now=True)

    paths = _run_in_two_sittings(spark, f"{sf001}/results.parquet", start, n_files=max(n_files, 2))
    got = read_stored(spark, paths.table("title_fight"), live.TITLE_SCHEMA)
    want = jobs.title_fight(spark, sf001).select("year", "driverId", "round", "cum_points")
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("job", ["laps_led", "position_moves"])
def test_batch_replayed_after_a_crash_counts_once(spark, sf001, monkeypatch, job):
    """The second stored-table write of the run succeeds, then the job fails before the batch
    commits; after a restart the batch runs again, and the stored table must still equal the batch
    result.  (For on-track moves the failure falls between the per-car and the per-season write.)"""
    from pyspark.errors import StreamingQueryException

    t = load_tables(spark, sf001)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(landing, _arrivals(f"{sf001}/lap_times.parquet", 4, copies_every=3), 0)
    paths = live.StreamPaths(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    real = live.replace_keys
    calls = {"n": 0}

    def write_then_fail(*args, **kwargs):
        real(*args, **kwargs)
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("made-up failure after the write, before the commit")

    def start():
        stream = live.table_stream(spark, landing, "*.parquet", "lap_times", files_per_trigger=1)
        if job == "laps_led":
            return live.start_live_laps_led(spark, stream, t.races, paths, available_now=True)
        return live.start_live_position_moves(spark, stream, t.races, t.pit_stops, paths, available_now=True)

    monkeypatch.setattr(live, "replace_keys", write_then_fail)
    with pytest.raises(StreamingQueryException):
        start().awaitTermination()
    monkeypatch.setattr(live, "replace_keys", real)
    start().awaitTermination()
    assert calls["n"] == 2
    if job == "laps_led":
        got = read_stored(spark, paths.table("laps_led"), live.LAPS_LED_SCHEMA)
        assert rows_of(got) == rows_of(jobs.laps_led(spark, sf001))
    else:
        got = read_stored(spark, paths.table("position_moves"), live.MOVES_SCHEMA)
        assert rows_of(got) == rows_of(jobs.position_moves(spark, sf001))


@pytest.mark.parametrize("job", ["laps_led", "position_moves", "title_fight", "season_results"])
def test_tables_stored_as_folders_of_parts_are_read_whole(spark, job):
    """Live jobs over tables rewritten as folders give the batch result, and go on when started again."""
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLE_NAMES:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(2).write.parquet(f"{folder}/{name}.parquet")
    live_job = live.incremental_season_results_job if job == "season_results" else getattr(live, f"live_{job}_job")
    paths = live.StreamPaths(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = rows_of(live_job(spark, folder, paths))
    batch = getattr(jobs, job)(spark, source)
    columns = [c for c in live_job(spark, folder, paths).columns if c in batch.columns]
    again = live_job(spark, folder, paths)
    assert first and rows_of(again) == first
    assert rows_of(again.select(*columns)) == rows_of(batch.select(*columns))


def test_update_interrupted_between_deleting_and_writing_loses_nothing(spark, monkeypatch):
    """The first attempt stages its rows, then a year's folder disappears before the table is written."""
    schema = "year int, driverId bigint, laps_led bigint"
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    old = spark.createDataFrame([(2020, 1, 5), (2020, 17, 6), (2021, 1, 7)], schema)
    store.replace_keys(spark, path, ["year", "driverId"], old, old, "query-0")
    new = spark.createDataFrame([(2020, 1, 50)], schema)

    class Crash(Exception):
        pass

    real = store.write_partitions

    def crash(*args):
        os.rename(f"{path}/year=2020", f"{path}-gone")
        raise Crash

    monkeypatch.setattr(store, "write_partitions", crash)
    with pytest.raises(Crash):
        store.replace_keys(spark, path, ["year", "driverId"], new, new, "query-1")
    monkeypatch.setattr(store, "write_partitions", real)
    store.replace_keys(spark, path, ["year", "driverId"], new, new, "query-1")
    rows = read_stored(spark, path, live.LAPS_LED_SCHEMA).collect()
    assert sorted(map(tuple, rows)) == [(2020, 1, 50), (2020, 17, 6), (2021, 1, 7)]


def test_live_position_moves_keeps_no_state_per_car(spark):
    """Calling Python for every car of every race took most of the time, so no stateful operator may come back."""
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    t = load_tables(spark, source)
    paths = live.StreamPaths(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    stream = live.stored_table_stream(spark, source, "lap_times")
    query = live.start_live_position_moves(spark, stream, t.races, t.pit_stops, paths, available_now=True)
    query.awaitTermination()
    assert query.recentProgress and not any(p["stateOperators"] for p in query.recentProgress)
