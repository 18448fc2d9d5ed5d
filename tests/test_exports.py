"""The CSV export as shipped, stored tables, and what a new export changes."""

from __future__ import annotations

import os
import tempfile

from lapforge.plans import jobs
from lapforge.sources import exports, lap_store
from lapforge.sources.tables import SCHEMAS, load_tables, read_table


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_quoted_text_stays_as_it_was(spark):
    folder = _folder()
    # Made-up causes of retirement, deliberately odd.
    texts = ["Lost a wheel,\nthen another", "a\r\nb", ' "Bob"\\ ', "NA", "\\", "é, ", '"', "plain"]
    with open(os.path.join(folder, "status.csv"), "w", newline="") as f:
        f.write("status,statusId\n")
        for i, text in enumerate(texts):
            f.write('"' + text.replace('"', '""') + f'",{i}\n')
        f.write('"\\N",20\n"",21\n\\N,22\n,23\n"x",\\N\n')
    rows = {r.statusId: r.status for r in read_table(spark, folder, "status_codes", fmt="csv").collect()}
    assert rows == dict(enumerate(texts)) | dict.fromkeys(range(20, 24)) | {None: "x"}


def test_stored_tables_serve_other_jobs_and_are_replaced(spark):
    source, folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001", _folder()
    for _ in range(2):
        exports.store_tables(load_tables(spark, source), folder)
    report = {(r.table_name, r.column_name): r for r in exports.column_report(load_tables(spark, folder)).collect()}
    assert len(report) == sum(map(len, SCHEMAS.values()))
    assert report["results", "points"].rows == spark.read.parquet(f"{source}/results.parquet").count()
    assert report["races", "date"].characters is None and report["races", "date"].total is None
    assert jobs.top_winners(spark, folder).collect() == jobs.top_winners(spark, source).collect()


def test_changes_are_logged_once(spark):
    columns = "id long, place int, status string"
    old = spark.createDataFrame([(1, 1, "a"), (2, None, "b"), (3, 3, None), (4, 4, "d")], columns)
    new = spark.createDataFrame([(1, 1, "a"), (2, 2, "B"), (3, 3, None), (5, 5, None), (None, 0, "")], columns)
    path = f"{_folder()}/table"
    assert {r.change for r in exports.refresh_table(old, path, "id").collect()} == {"added"}
    log = {(r.id, r.change, *r.fields) for r in exports.refresh_table(new, path, "id").collect()}
    assert log == {(2, "changed", "place", "status"), (4, "removed"), (5, "added"), (None, "added")}
    assert sorted(spark.read.parquet(path).collect(), key=str) == sorted(new.collect(), key=str)
    assert exports.refresh_table(new, path, "id").count() == 0


def test_laps_of_late_seasons_open_no_earlier_files(spark):
    t, folder = load_tables(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001"), _folder()
    for _ in range(2):
        lap_store.store_laps(t.lap_times, t.races, folder)
    late = lap_store.stored_laps(spark, folder, since=2026)
    files = {r[0] for r in late.selectExpr("input_file_name()").distinct().collect()}
    assert files and all("year=2026" in f for f in files)
    assert "PartitionFilters: [isnotnull(year" in late._jdf.queryExecution().executedPlan().toString()
    assert late.count() == t.lap_times.distinct().join(t.races.filter("year >= 2026"), "raceId").count()
