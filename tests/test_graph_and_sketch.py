"""The teammate graph against a brute-force union-find, and the quantile sketch's rank error."""

from __future__ import annotations

import math
import os

import pytest

from lapforge.operators.graph import teammate_components
from lapforge.plans import jobs
from lapforge.sources.tables import load_tables


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for race, team, driver in rows:
        parent.setdefault(driver, driver)
        if race is not None and team is not None:
            groups.setdefault((race, team), []).append(driver)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for d in parent:
        comps.setdefault(find(d), []).append(d)
    return {d: (min(ms), len(ms)) for ms in comps.values() for d in ms}


def test_components_on_made_up_chains(spark):
    # Made-up entries: 1-2 share a car, 2-3 share another, 4 alone, 5-6 linked, a null team links nothing.
    rows = [(1, 10, 1), (1, 10, 2), (2, 11, 2), (2, 11, 3), (3, 12, 4), (4, 13, 5), (4, 13, 6), (5, None, 4), (5, None, 7)]
    df = spark.createDataFrame(rows, "raceId long, constructorId long, driverId long")
    got = {r.driverId: (r.component, r.component_size) for r in teammate_components(df).collect()}
    assert got == _union_find(rows)
    assert got[7] == (7, 1) and got[3] == (1, 3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, folder):
    path = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    res = load_tables(spark, path).results
    rows = [(r.raceId, r.constructorId, r.driverId) for r in res.select("raceId", "constructorId", "driverId").collect()]
    got = {r.driverId: (r.component, r.component_size) for r in jobs.teammate_components(spark, path).collect()}
    assert got == _union_find(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_medians_within_rank_error(spark, folder):
    path = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    approx = {(r.year, r.driverId): r for r in jobs.approx_season_quali_gap(spark, path).collect()}
    gaps = {}
    for r in jobs.weekend_gaps(spark, path).collect():
        if r.gap_ms is not None:
            gaps.setdefault((r.year, r.driverId), []).append((r.gap_ms, r.gap_best_ms))
    assert set(approx) == set(gaps)
    for key, vals in gaps.items():
        n = len(vals)
        assert approx[key].quali_gap_n == n
        middle, tolerance = math.ceil(n / 2), max(1, n / 100)
        for i, col in ((0, "quali_gap_s"), (1, "quali_gap_best_s")):
            ordered = sorted(v[i] for v in vals)
            value = round(getattr(approx[key], col) * 1000)
            places = [j + 1 for j, x in enumerate(ordered) if x == value]
            assert places and min(abs(p - middle) for p in places) <= tolerance
