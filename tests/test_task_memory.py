"""Lap queries hold few rows of the lap table in one task: their plans sort it once and collect no copies of it."""

from __future__ import annotations

import os
import re

import pytest

from lapforge.operators import laps
from lapforge.plans import documents, jobs
from lapforge.sources import storage
from lapforge.sources.tables import load_tables


def _plan(spark, capsys, job: str) -> str:
    capsys.readouterr()
    getattr(jobs, job)(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001").explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("job", ["lap_deltas", "pit_flags"])
def test_flagged_laps_are_sorted_once_and_never_hashed(spark, capsys, job):
    plan = _plan(spark, capsys, job)
    assert plan.count("Sort [") == 1 and "HashAggregate" not in plan


@pytest.mark.parametrize(
    "job",
    ["race_pace_gap", "overtake_pool", "position_moves", "place_gain_sources", "lead_stints", "race_trace"],
)
def test_laps_are_spread_over_all_partitions(spark, capsys, job):
    assert "REPARTITION_BY_NUM" in _plan(spark, capsys, job)


@pytest.mark.parametrize("job", ["driver_slams", "excluded_slams", "grand_slam_flags", "led_every_lap"])
def test_laps_are_reduced_before_they_are_shuffled(spark, capsys, job):
    assert "REPARTITION" not in _plan(spark, capsys, job)


@pytest.mark.parametrize("job", ["driver_slams", "excluded_slams", "grand_slam_flags", "led_every_lap", "race_lengths", "slam_leaders", "slam_totals"])
def test_laps_are_reduced_before_they_meet_more_races_than_can_be_broadcast(spark, capsys, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(spark, capsys, job)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    above_laps = re.split(r"FileScan parquet \[[^\]]*\blap#", plan)[:-1]
    assert above_laps and all("HashAggregate" in part.rpartition("Exchange")[2] for part in above_laps)


@pytest.mark.parametrize("job", ["pit_flags", "race_pace_gap", "race_trace", "place_gain_sources", "season_summary", "overtakes_by_ratio", "overtake_pool", "position_moves"])
def test_partitions_grow_with_the_laps(spark, capsys, monkeypatch, job):
    laps = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/lap_times.parquet").count()
    monkeypatch.setattr(storage, "ROWS_PER_TASK", laps // 50)
    parts = re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", _plan(spark, capsys, job))
    assert parts and all(int(n) >= 50 for n in parts)


def test_partitions_of_placed_drivers_grow_with_the_laps(spark, capsys, monkeypatch):
    monkeypatch.setattr(laps, "materialize", lambda df, folder: df)
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 100)
    parts = re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", _plan(spark, capsys, "overtake_rank"))
    assert parts and all(int(n) >= 50 for n in parts)


def test_partitions_of_documents_grow_with_the_laps(spark, capsys, monkeypatch):
    tables = {}
    monkeypatch.setattr(documents, "materialize", lambda df, folder: tables.setdefault(folder, df))
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(laps, "materialize", lambda df, folder: df)
    documents.driver_documents(load_tables(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001"), "work")
    capsys.readouterr()
    tables["work/lap_facts"].explain()
    parts = re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert parts and all(int(n) >= 50 for n in parts)
