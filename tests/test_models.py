"""Models against exact solutions of small made-up seasons: pace indexes, title and podium chances, teammate links."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np

from lapforge.operators import forecast, graph, podiums, ratings


def test_indexes_equal_the_dense_solution(spark):
    rng = random.Random(6)
    rows = [(d, t, y, 100 + rng.gauss(d % 5, 1)) for y in range(8) for t in range(6) for d in rng.sample(range(20), 2) for _ in range(rng.randint(1, 12))]
    # A driver in every car, one on its own, and a car shared by nobody.
    rows += [(50, t, y, 99.0) for y in range(8) for t in range(6) for _ in range(20)] + [(60, 9, 1, 103.0)]
    drivers, cars = sorted({r[0] for r in rows}), sorted({r[1:3] for r in rows})
    a = np.zeros((len(rows) + len(drivers), len(drivers) + len(cars)))
    b = np.zeros(len(a))
    for i, (d, t, y, pace) in enumerate(rows):
        a[i, drivers.index(d)] = a[i, len(drivers) + cars.index((t, y))] = 1
        b[i] = pace
    for i in range(len(drivers)):
        a[len(rows) + i, i] = 10 ** 0.5
    x = np.linalg.lstsq(a, b, rcond=None)[0]
    got = ratings.driver_car_split(spark.createDataFrame(rows, "driverId long, constructorId long, year int, pace double")).collect()
    assert {(r.driverId, r.constructorId, r.year) for r in got} == {r[:3] for r in rows} and sum(r.entries for r in got) == len(rows)
    for r in got:
        assert abs(r.driver_index - 100 - x[drivers.index(r.driverId)]) < 1e-3
        assert abs(r.car_index - x[len(drivers) + cars.index((r.constructorId, r.year))]) < 1e-3


def test_pace_is_relative_to_the_median(spark):
    rows = [(1, 1, 7, "1:20.000"), (1, 2, 7, " 1:22.0 "), (1, 3, 8, "DNF"), (1, 4, 8, "1:30.000"), (1, 5, 8, None), (1, 6, 8, "90.500"), (9, 1, 7, "1:20.000")]
    races = spark.createDataFrame([(1, 2020)], "raceId long, year int")
    pace = ratings.qualifying_pace(spark.createDataFrame(rows, "raceId long, driverId long, constructorId long, q1 string"), races)
    # Times 80.0, 82.0, 90.0 and 90.5 s: the median is 86.0 s.
    assert {r.driverId: round(r.pace, 6) for r in pace.collect()} == {d: round(s / 0.86, 6) for d, s in {1: 80, 2: 82, 4: 90, 6: 90.5}.items()}


def _season(spark, n_rounds: int):
    """Made-up points of three rounds raced out of ``n_rounds``, with an earlier season."""
    points = {1: [25, 0, 18], 2: [18, 25, 0], 3: [15, 18, 12.5], 4: [0, 15, 25], 5: [1, 0, 0]}
    races = spark.createDataFrame([(0, 2019, 1), *[(i, 2020, i) for i in range(1, n_rounds + 1)]], "raceId long, year int, round int")
    rows = [(i + 1, d, float(p)) for d, ps in points.items() for i, p in enumerate(ps)] + [(0, 9, 25.0), (77, 9, 25.0)]
    results = spark.createDataFrame(rows, "raceId long, driverId long, points double")
    sprint = spark.createDataFrame([(2, 1, 8.0)], results.schema)
    points[1][1] += 8
    return points, forecast.title_forecast(results, sprint, races, simulations=50_000).collect()


def test_chances_equal_full_enumeration(spark):
    points, got = _season(spark, 6)
    chances = defaultdict(lambda: [0.0, 0.0])
    for draw in product(range(3), repeat=3):
        final = {d: sum(p) + sum(p[i] for i in draw) for d, p in points.items()}
        for d, score in final.items():
            above = sum(s > score for s in final.values())
            chances[d][0] += (above == 0) / 27
            chances[d][1] += (above <= 2) / 27
    assert {r.driverId for r in got} == set(points)
    for r in got:
        assert (r.points_now, r.expected_points) == (sum(points[r.driverId]), 2 * sum(points[r.driverId]))
        assert abs(r.title_chance - chances[r.driverId][0]) < 0.01 and abs(r.top3_chance - chances[r.driverId][1]) < 0.01


def test_a_finished_season_is_certain(spark):
    points, got = _season(spark, 3)
    # Totals 51, 43, 45.5, 40 and 1.
    assert {r.driverId: (r.title_chance, r.top3_chance) for r in got} == {1: (1, 1), 2: (0, 1), 3: (0, 1), 4: (0, 0), 5: (0, 0)}


def test_teammate_links_equal_a_search(spark):
    rng = random.Random(7)
    rows = [(race, race // 12 * 7 + rng.randint(0, 9), team) for race in range(90) for team in range(3) for _ in range(rng.randint(1, 3))]
    rows += [(200, 900, 1), (200, 901, 1), (201, 902, 1), (None, 903, 1), (None, 3, 1)]
    crews = defaultdict(set)
    for race, driver, team in rows:
        crews[race, team].add(driver)
    links = defaultdict(set)
    for (race, _), crew in crews.items():
        for d in crew if race is not None else ():
            links[d] |= crew - {d}
    steps, latest = {3: 0}, [3]
    while latest:
        latest = sorted({m for d in latest for m in links[d]} - set(steps))
        steps |= dict.fromkeys(latest, max(steps.values()) + 1)
    results = spark.createDataFrame(rows, "raceId long, driverId long, constructorId long")
    got = graph.teammate_distance(results, 3).collect()
    expected = {(d, steps.get(d), min((m for m in links[d] if steps[d] and steps[m] == steps[d] - 1), default=None) if d in steps else None) for _, d, _ in rows}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert all(r.steps is None for r in graph.teammate_distance(results, 12345).collect())


def _podiums(spark, rows):
    """Chances for made-up rows (race, driver, grid, position): ten races a year from 2000, two drivers a team."""
    races = [(r, 2000 + r // 10, date(2000 + r // 10, 3, 1) + timedelta(7 * (r % 10))) for r in range(60)]
    results = [(i, race, d, d // 2, grid, str(place)) for i, (race, d, grid, place) in enumerate(rows)]
    schema = "resultId long, raceId long, driverId long, constructorId long, grid int, positionText string"
    return podiums.podium_chances(spark.createDataFrame(results, schema), spark.createDataFrame(races, "raceId long, year int, date date")).collect()


def test_podium_chances_follow_form_and_know_no_outcome(spark):
    rng, rows = random.Random(8), []
    for race in range(60):
        # Driver 0 wins from any slot; the others finish as they start, more or less.
        grid = rng.sample(range(1, 11), 10)
        order = sorted(range(10), key=lambda d: -9 if d == 0 else grid[d] + rng.gauss(0, 3))
        rows += [(race, d, grid[d], order.index(d) + 1) for d in range(10)]
    got = _podiums(spark, rows)
    past = [(grid, place <= 3) for race, _, grid, place in rows if race < 50]
    share = {g: sum(p for s, p in past if s == g) / sum(s == g for s, _ in past) for g in range(1, 11)}
    assert sorted(r.resultId for r in got) == list(range(500, 600)) and all(r.podium == (rows[r.resultId][3] <= 3) for r in got)
    assert sum((r.chance - r.podium) ** 2 for r in got) < 0.9 * sum((share[rows[r.resultId][2]] - r.podium) ** 2 for r in got)
    turned = [(race, d, grid, 11 - place if race == 59 else place) for race, d, grid, place in rows]
    last = {r.resultId: r.chance for r in got if r.raceId == 59}
    assert all(abs(r.chance - last[r.resultId]) < 1e-9 for r in _podiums(spark, turned) if r.raceId == 59)


def test_podium_chances_without_a_record(spark):
    assert {r.chance for r in _podiums(spark, [(0, 1, 1, 1), (0, 2, 2, "R")])} == {0.5}
    # One of two earlier entries reached the podium; nobody started from slot 9.
    got = _podiums(spark, [(0, 1, 1, 1), (0, 2, 2, 12), (10, 7, 1, 5), (10, 8, 2, "R"), (10, 9, 9, 3)])
    assert [(r.driverId, r.podium, r.chance) for r in sorted(got)] == [(7, False, 1.0), (8, False, 0.0), (9, True, 0.5)]
    assert _podiums(spark, []) == []
