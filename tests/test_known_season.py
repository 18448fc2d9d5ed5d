"""Jobs over one small made-up season whose results were worked out by hand.

Two races are run and a third is to come.  Ana Vega (1) and Bo Stone (2) drive
for Red, Cy Reed (3) for Blue.  Vega wins the first race from pole, leads all of
it and sets its fastest lap; Reed drops out after a lap.  Reed leads the second
race until Stone passes him by stopping a lap earlier.
"""

from __future__ import annotations

import datetime
import tempfile

import pytest

from lapforge.plans import jobs, models, sources_report
from lapforge.sources.tables import SCHEMAS, table_schema

MARCH = [datetime.date(2020, 3, day) for day in (1, 15, 29)]


def _result(result_id, race, driver, team, grid, place, points, laps, rank):
    return {"resultId": result_id, "raceId": race, "driverId": driver, "constructorId": team, "grid": grid, "positionText": place, "rank": rank,
            "position": int(place) if place.isdigit() else None, "points": float(points), "laps": laps, "positionOrder": 1, "statusId": 1 if place.isdigit() else 2}


def _laps(race, driver, positions, times):
    return [{"raceId": race, "driverId": driver, "lap": i, "position": p, "milliseconds": ms, "time": ""} for i, (p, ms) in enumerate(zip(positions, times), 1)]


TABLES = {
    "races": [{"raceId": i, "year": 2020, "round": i, "name": f"{n} Grand Prix", "date": MARCH[i - 1], "url": ""} for i, n in enumerate(["Alpha", "Beta", "Gamma"], 1)],
    "drivers": [{"driverId": i, "forename": f, "surname": s, "driverRef": s} for i, (f, s) in enumerate([("Ana", "Vega"), ("Bo", "Stone"), ("Cy", "Reed")], 1)],
    "constructors": [{"constructorId": 1, "name": "Red"}, {"constructorId": 2, "name": "Blue"}],
    "status_codes": [{"statusId": 1, "status": "Finished"}, {"statusId": 2, "status": "Engine"}],
    "results": [
        _result(1, 1, 1, 1, 1, "1", 25, 3, 1), _result(2, 1, 2, 1, 3, "2", 18, 3, 2), _result(3, 1, 3, 2, 2, "R", 0, 1, None),
        _result(4, 2, 2, 1, 2, "1", 25, 4, 2), _result(5, 2, 3, 2, 1, "2", 18, 4, 1), _result(6, 2, 1, 1, 0, "3", 15, 4, 3),
    ],
    "sprint_results": [{"resultId": 1, "raceId": 2, "driverId": 1, "constructorId": 1, "points": 8.0}, {"resultId": 2, "raceId": 2, "driverId": 3, "constructorId": 2, "points": 7.0}],
    "qualifying": [
        {"qualifyId": 10 * race + place, "raceId": race, "driverId": driver, "constructorId": 1 + (driver == 3), "position": place, "q1": time}
        for race, order in ((1, [(1, "1:20.000"), (3, "1:20.200"), (2, "1:20.500")]), (2, [(3, "1:18.000"), (2, "1:18.400"), (1, "1:19.000")]))
        for place, (driver, time) in enumerate(order, 1)
    ],
    "lap_times": [
        *_laps(1, 1, [1, 1, 1], [80_000, 79_000, 80_000]), *_laps(1, 2, [3, 2, 2], [81_000] * 3), *_laps(1, 3, [2], [80_500]),
        *_laps(2, 3, [1, 1, 2, 2], [78_000, 80_000, 80_000, 80_000]), *_laps(2, 2, [2, 2, 1, 1], [80_000] * 4), *_laps(2, 1, [3] * 4, [81_000] * 4),
    ],
    "pit_stops": [{"raceId": 2, "driverId": 2, "stop": 1, "lap": 2, "milliseconds": 22_000}, {"raceId": 2, "driverId": 3, "stop": 1, "lap": 3, "milliseconds": 22_000}],
    "driver_standings": [{"driverStandingsId": i, "raceId": 2, "driverId": i, "points": p, "position": i, "positionText": str(i), "wins": w} for i, p, w in ((1, 48.0, 1), (2, 43.0, 1), (3, 25.0, 0))],
}

# Per job: the columns compared, and all its rows.
EXPECTED = {
    jobs.sprint_points: ("driverId sprint_points", {(1, 8), (3, 7)}),
    jobs.season_results: (
        "driverId team races wins podiums dnf finish_rate avg_grid avg_finish net_gain fastest_laps race_points",
        {(1, "Red", 2, 1, 2, 0, 100, 1, 2, 0, 1, 40), (2, "Red", 2, 1, 2, 0, 100, 2.5, 1.5, 2, 0, 43), (3, "Blue", 2, 0, 1, 1, 50, 1.5, 2, -1, 1, 18)},
    ),
    jobs.season_summary: (
        "driverId poles fastest_quali points laps_led season_lead_laps pct_laps_led gained lost h2h_n h2h_won h2h_pct",
        {(1, 1, 1, 48, 3, 7, 42.9, 0, 0, 2, 1, 50), (2, 0, 0, 43, 2, 7, 28.6, 1, 0, 2, 1, 50), (3, 1, 1, 25, 2, 7, 28.6, 0, 0, 0, 0, None)},
    ),
    jobs.scored_seasons: ("year", {(2020,)}),
    jobs.data_through: ("data_through", {(MARCH[1],)}),
    jobs.top_winners: ("rank driverId wins", {(1, 1, 1), (2, 2, 1)}),
    jobs.wins_by_grid: ("driverId grid wins", {(1, 1, 1), (2, 2, 1)}),
    jobs.comebacks: ("driverId rank race gain", {(1, 1, "Alpha Grand Prix", 0), (2, 1, "Alpha Grand Prix", 1), (2, 2, "Beta Grand Prix", 1), (3, 1, "Beta Grand Prix", -1)}),
    jobs.title_counts: ("driverId titles", {(1, 1), (2, 0), (3, 0)}),
    jobs.lead_share: ("driverId laps_led pct_laps_led", {(1, 3, 42.9), (2, 2, 28.6), (3, 2, 28.6)}),
    jobs.race_lengths: ("raceId n_laps", {(1, 3), (2, 4)}),
    jobs.led_every_lap: ("raceId driverId", {(1, 1)}),
    jobs.race_fastest_lap: ("raceId driverId lap milliseconds", {(1, 1, 2, 79_000), (2, 3, 1, 78_000)}),
    jobs.excluded_slams: ("driverId race laps", {(1, "Alpha Grand Prix", 3)}),
    jobs.slam_totals: ("total seasons_covered", {(0, 1)}),
    jobs.lead_stints: ("raceId driverId first_lap last_lap laps", {(1, 1, 1, 3, 3), (2, 3, 1, 2, 2), (2, 2, 3, 4, 2)}),
    jobs.pit_undercuts: ("raceId early_driver late_driver early_lap late_lap gained_by", {(2, 2, 3, 2, 3, 2)}),
    jobs.form_guide: (
        "resultId starts wins season_points team_points season_finish event_best",
        {(1, 0, 0, 0, 0, None, None), (2, 0, 0, 0, 0, None, None), (3, 0, 0, 0, 0, None, None),
         (4, 1, 0, 18, 43, 2, None), (5, 1, 0, 0, 0, None, None), (6, 1, 1, 25, 43, 1, None)},
    ),
    # One round is left, which repeats either race: Vega stays ahead both times.
    models.title_forecast: ("driverId points_now expected_points title_chance top3_chance", {(1, 48, 72, 1, 1), (2, 43, 64.5, 0, 1), (3, 25, 37.5, 0, 1)}),
    # The standings after the first race are missing.
    sources_report.source_agreement: (
        "check compared differing", {("laps", 6, 0), ("lap_gaps", 6, 0), ("winner", 2, 0), ("fastest_lap", 2, 0), ("pole", 2, 0), ("standings", 2, 1)},
    ),
}


@pytest.fixture(scope="module")
def season(spark) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in TABLES.items():
        columns = [c for c, _ in SCHEMAS[name]]
        spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], table_schema(name)).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_results_are_those_worked_out_by_hand(spark, season, job):
    columns, rows = EXPECTED[job]
    found = [tuple(r) for r in job(spark, season).select(*columns.split()).collect()]
    assert set(found) == rows and len(found) == len(rows)
