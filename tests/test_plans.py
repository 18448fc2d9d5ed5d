"""Physical-plan properties: JVM-only expressions, no pairwise products, one shuffle of the lap table."""

from __future__ import annotations

import re

import pytest

from lapforge.plans import jobs

BATCH_JOBS = [n for n, job in vars(jobs).items() if not n.startswith("_") and n != "teammate_components"
              and getattr(job, "__module__", "") == jobs.__name__]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_and_no_pairwise_products(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


def _lap_exchanges(plan: str, whole_table_only: bool = False) -> int:
    """Shuffles whose subtree scans the lap table; optionally only scans without the position-1 filter."""
    lines = plan.splitlines()
    count = 0
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-|"))
        for nxt in lines[i + 1:]:
            d = len(nxt) - len(nxt.lstrip(" :+-|"))
            if d <= depth:
                break
            if "Exchange" in nxt:
                break
            if re.search(r"FileScan parquet \[raceId#\d+L,driverId#\d+L,lap#\d+,position#\d+,milliseconds", nxt):
                if not (whole_table_only and "EqualTo(position,1)" in nxt):
                    count += 1
                break
    return count


@pytest.mark.parametrize("name", ["pit_flags", "lap_deltas", "position_moves", "overtake_pool"])
def test_lap_table_is_shuffled_once(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    df.count()
    assert _lap_exchanges(plan_text(df)) == 1


def test_flagship_shuffles_the_lap_table_once(spark, sf001):
    """One shuffle of all lap rows; season lead-lap totals read only position-1 rows, filtered in the scan."""
    df = jobs.season_summary(spark, sf001)
    df.count()
    plan = plan_text(df)
    assert _lap_exchanges(plan, whole_table_only=True) == 1
    assert _lap_exchanges(plan) == 2


def test_top_k_per_driver_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(jobs.comebacks(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_lap_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(jobs.laps_led(spark, sf001))
    assert "PushedFilters: [IsNotNull(position), EqualTo(position,1)" in plan
