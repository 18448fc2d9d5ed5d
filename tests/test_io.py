"""Reading by name with declared types, delimited text nulls, JSON writing, and the load report."""

from __future__ import annotations

import json
import os
import tempfile

from lapforge.plans import sources_report
from lapforge.sources.sinks import write_json
from lapforge.sources.tables import SCHEMAS, load_tables, read_table


def test_csv_tables_read_by_name_with_null_token(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up drivers in a shuffled column order with an extra column; \N is null, NA stays text.
    with open(os.path.join(folder, "drivers.csv"), "w") as f:
        f.write("surname,extra,driverId,forename,driverRef,number,code,dob,nationality,url\n")
        f.write("Vega,x,1,Ana,vega,44,VEG,1990-02-03,NA,http://a\n")
        f.write("Stone,y,2,Bo,stone,\\N,\\N,\\N,Spanish,http://b\n")
        f.write("Reed,z,oops,Cy,reed,7,REE,not-a-date,Irish,http://c\n")
    df = read_table(spark, folder, "drivers", fmt="csv")
    assert df.columns == [c for c, _ in SCHEMAS["drivers"]]
    rows = {r.driverRef: r for r in df.collect()}
    assert rows["vega"].driverId == 1 and rows["vega"].nationality == "NA" and rows["vega"].number == 44
    assert rows["stone"].number is None and rows["stone"].code is None and rows["stone"].dob is None
    assert rows["reed"].driverId is None and rows["reed"].dob is None
    assert dict(df.dtypes)["driverId"] == "bigint" and dict(df.dtypes)["dob"] == "date"


def test_json_keeps_nulls_and_rerun_replaces(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "rows")
    first = spark.createDataFrame([(1, None, [1, 2]), (2, 0.5, [])], "id int, v double, a array<int>")
    write_json(first, out)
    write_json(first.filter("id = 2"), out)
    lines = [json.loads(line) for p in sorted(os.listdir(out)) if p.endswith(".json") for line in open(os.path.join(out, p))]
    assert lines == [{"id": 2, "v": 0.5, "a": []}]
    write_json(first.filter("id = 1"), out)
    lines = [json.loads(line) for p in sorted(os.listdir(out)) if p.endswith(".json") for line in open(os.path.join(out, p))]
    assert lines == [{"id": 1, "v": None, "a": [1, 2]}]


def test_season_summary_round_trips_through_json(spark, sf001):
    from lapforge.plans import jobs

    df = jobs.season_summary(spark, sf001)
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "summary")
    write_json(df, out)
    back = spark.read.schema(df.schema).json(out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_load_report_counts_copies_and_orphans(spark, odd):
    rep = {r.table_name: r for r in sources_report.load_racing_tables(spark, odd).collect()}
    assert set(rep) == set(SCHEMAS)
    for dim in ("races", "drivers", "constructors", "status_codes"):
        assert rep[dim].orphan_rows == 0
    laps = load_tables(spark, odd).lap_times
    assert rep["lap_times"].rows == laps.count()
    assert rep["lap_times"].repeated_rows == laps.count() - laps.distinct().count()


def test_only_own_run_folders_can_be_removed(spark):
    import pytest

    from lapforge.sources.storage import checkpoint_root, remove_run_folder, run_folder

    root = checkpoint_root(spark)
    for foreign in ("/tmp", root, f"{root}/../elsewhere-0123456789abcdef0123456789abcdef", f"{root}/named-by-hand"):
        with pytest.raises(ValueError):
            remove_run_folder(spark, foreign)
    mine = run_folder(spark, "scratch")
    spark.range(3).write.parquet(mine)
    remove_run_folder(spark, mine)
    assert not os.path.exists(mine.replace("file:", ""))


def test_flagship_from_delimited_text_equals_parquet(spark):
    from lapforge.operators.seasons import season_summary_of
    from lapforge.sources.tables import TABLE_NAMES
    from support import rows_of

    src = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLE_NAMES:
        # One headed CSV file per table, nulls written as \N like the public export.
        df = spark.read.parquet(f"{src}/{name}.parquet")
        tmp = f"{folder}/{name}-parts"
        df.coalesce(1).write.option("header", True).option("nullValue", "\\N").option("emptyValue", "").csv(tmp)
        part = next(p for p in os.listdir(tmp) if p.startswith("part-"))
        os.link(os.path.join(tmp, part), os.path.join(folder, f"{name}.csv"))
    from_csv = season_summary_of(load_tables(spark, folder, fmt="csv"))
    from_parquet = season_summary_of(load_tables(spark, src))
    assert rows_of(from_csv) == rows_of(from_parquet)


def test_public_export_loads_as_shipped(spark):
    """Status codes lie in status.csv, and a quote inside quoted text is doubled."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "status.csv"), "w") as f:
        # Made-up causes of retirement.
        f.write('statusId,status\n1,"Finished"\n2,"Lost ""Bob"", the wheel"\n')
    rows = read_table(spark, folder, "status_codes", fmt="csv").collect()
    assert [tuple(r) for r in rows] == [(1, "Finished"), (2, 'Lost "Bob", the wheel')]


def test_jobs_see_files_added_in_the_same_session(spark):
    from lapforge.plans import jobs

    source = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/results.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source.write.parquet(f"{folder}/results.parquet")
    before = jobs.classify_results(spark, folder).count()
    source.write.mode("append").parquet(f"{folder}/results.parquet")
    assert jobs.classify_results(spark, folder).count() == 2 * before


def test_season_summary_is_written_and_replaced(spark):
    from lapforge.plans import jobs
    from support import rows_of

    source = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/summary"
    for _ in range(2):
        written = jobs.write_season_summary(spark, source, folder)
    assert rows_of(written) == rows_of(jobs.season_summary(spark, source))
