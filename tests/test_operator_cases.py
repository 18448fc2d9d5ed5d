"""Hand-worked cases for the operators, on small made-up tables built here."""

from __future__ import annotations

import datetime

from lapforge.operators import championship as ch
from lapforge.operators import laps, profiles, results, slams
from lapforge.sources.tables import table_schema
from support import rows_of


def table(spark, name, rows):
    """A racing table with its declared schema; missing columns are null."""
    schema = table_schema(name)
    cols = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def races_of(spark, year, rounds, first_id=1):
    return table(
        spark, "races",
        [{"raceId": first_id + i, "year": year, "round": i + 1, "name": f"Circuit {i + 1} Grand Prix",
          "date": datetime.date(year, 1, 1) + datetime.timedelta(days=i + 1), "url": "u"} for i in range(rounds)],
    )


def test_pit_masking_counts_clean_laps_only(spark):
    races = races_of(spark, 2020, 1)
    positions = [5, 4, 9, 8, 6, 7, 7]
    lap_rows = [{"raceId": 1, "driverId": 7, "lap": i + 1, "position": p, "time": "1:30.000", "milliseconds": 90000}
                for i, p in enumerate(positions)]
    lap_rows.append(dict(lap_rows[3]))  # an exact copy
    lap_times = table(spark, "lap_times", lap_rows)
    stop = {"raceId": 1, "driverId": 7, "stop": 1, "lap": 3, "time": "14:00:00", "duration": "22.1", "milliseconds": 22100}
    pit_stops = table(spark, "pit_stops", [stop, dict(stop)])  # the stop is listed twice
    flagged = laps.flagged_laps(lap_times, pit_stops, races)
    deltas = laps.lap_deltas(flagged)
    assert sorted(r.lap for r in deltas.collect()) == [2, 5, 6, 7]
    flags = {r.lap: (r.pit_in, r.pit_out) for r in laps.pit_flags(flagged).collect()}
    assert len(flags) == 7 and flags[3] == (True, False) and flags[4] == (False, True) and flags[1] == (False, False)
    m = laps.position_moves(deltas).collect()
    assert [(r.gained, r.lost, r.gain_ratio) for r in m] == [(3, 1, 3.0)]


def _slam_tables(spark, n_laps, skip_lap=None, year=2000):
    races = races_of(spark, year, 1)
    lap_rows = []
    for lap in range(1, n_laps + 1):
        if lap != skip_lap:
            lap_rows.append({"raceId": 1, "driverId": 1, "lap": lap, "position": 1, "time": "t", "milliseconds": 80000 - lap})
        lap_rows.append({"raceId": 1, "driverId": 2, "lap": lap, "position": 2, "time": "t", "milliseconds": 90000})
    base = {"raceId": 1, "constructorId": 1, "statusId": 1, "points": 0.0, "laps": n_laps, "positionOrder": 1}
    res_rows = [
        dict(base, resultId=10, driverId=1, grid=1, positionText="1", position=1),
        dict(base, resultId=11, driverId=2, grid=2, positionText="2", position=2),
    ]
    res = results.enriched(
        table(spark, "results", res_rows), races,
        table(spark, "status_codes", [{"statusId": 1, "status": "Finished"}]),
        table(spark, "constructors", [{"constructorId": 1, "constructorRef": "a", "name": "Team A", "nationality": "x", "url": "u"}]),
    )
    return res, table(spark, "lap_times", lap_rows), races


def test_slam_length_rule(spark):
    res, laps_table, races = _slam_tables(spark, 20)
    flags = {r.resultId: r for r in slams.grand_slam_flags(res, laps_table, races).collect()}
    assert flags[10].slam and not flags[10].short_race and flags[10].n_laps == 20
    res, laps_table, races = _slam_tables(spark, 19)
    flags = slams.grand_slam_flags(res, laps_table, races)
    assert not any(r.slam for r in flags.collect())
    assert [r.resultId for r in slams.excluded_slams(flags).collect()] == [10]


def test_slam_needs_every_lap_row(spark):
    res, laps_table, races = _slam_tables(spark, 30, skip_lap=12)
    flags = {r.resultId: r for r in slams.grand_slam_flags(res, laps_table, races).collect()}
    assert not flags[10].led_all and not flags[10].slam and flags[10].fastest


def _quali(spark, weekends):
    """Qualifying rows from (raceId, driverId, constructorId, position, q1, q2, q3) in milliseconds."""
    def fmt(ms):
        return None if ms is None else f"{ms // 60000}:{(ms % 60000) // 1000:02d}.{ms % 1000:03d}"
    rows = [{"qualifyId": i, "raceId": r, "driverId": d, "constructorId": c, "position": p,
             "q1": fmt(a), "q2": fmt(b), "q3": fmt(x)} for i, (r, d, c, p, a, b, x) in enumerate(weekends)]
    return table(spark, "qualifying", rows)


def test_title_fight_carries_points(spark):
    races = races_of(spark, 2025, 4)
    base = {"constructorId": 1, "statusId": 1, "laps": 1, "positionOrder": 1, "grid": 1, "positionText": "1"}
    res = table(spark, "results", [dict(base, resultId=1, raceId=1, driverId=9, points=25.0),
                                   dict(base, resultId=2, raceId=3, driverId=9, points=18.0)])
    spr = table(spark, "sprint_results", [dict(base, resultId=5, raceId=1, driverId=9, points=8.0, number=1)])
    fight = ch.title_fight(ch.counted_points(res, spr, races), ch.calendar_rounds(races))
    got = [(r.round, r.cum_points, r.race_label) for r in fight.orderBy("round").collect()]
    assert got == [(1, 33.0, "Circuit 1"), (2, 33.0, "Circuit 2"), (3, 51.0, "Circuit 3"), (4, 51.0, "Circuit 4")]


def test_round_points_for_chosen_drivers(spark):
    races = races_of(spark, 2025, 2)
    base = {"constructorId": 1, "statusId": 1, "laps": 1, "positionOrder": 1, "grid": 1, "positionText": "1", "number": 1}
    res = table(spark, "results", [dict(base, resultId=1, raceId=1, driverId=9, points=25.0),
                                   dict(base, resultId=2, raceId=1, driverId=8, points=18.0)])
    spr = table(spark, "sprint_results", [dict(base, resultId=5, raceId=1, driverId=9, points=8.0)])
    chosen = spark.createDataFrame([(9,)], "driverId long")
    got = [(r.driverId, r.round, r.points) for r in results.round_points(res, spr, races, chosen).collect()]
    assert got == [(9, 1, 33.0)]
    assert results.round_points(res, spr, races).count() == 2


def test_unfinished_season_leader_is_champion(spark):
    races = races_of(spark, 2024, 4)
    rows = []
    for rnd in (1, 2, 3):
        rows.append({"driverStandingsId": rnd * 10 + 1, "raceId": rnd, "driverId": 1, "points": 10.0 * rnd,
                     "position": 1 if rnd == 3 else 2, "positionText": "1", "wins": 1})
        rows.append({"driverStandingsId": rnd * 10 + 2, "raceId": rnd, "driverId": 2, "points": 9.0 * rnd,
                     "position": 2 if rnd == 3 else 1, "positionText": "2", "wins": 0})
    finals = ch.final_standings(table(spark, "driver_standings", rows), races)
    got = {r.driverId: (r.round, r.position, r.season_complete) for r in finals.collect()}
    assert got == {1: (3, 1, False), 2: (3, 2, False)}
    assert [(r.driverId, r.years) for r in ch.champion_years(finals).collect()] == [(1, [2024])]


def test_pit_lane_win_counts_off_pole(spark):
    races = races_of(spark, 2020, 3)
    base = {"constructorId": 1, "statusId": 1, "laps": 1, "positionOrder": 1, "positionText": "1", "points": 25.0, "driverId": 5}
    rows = [dict(base, resultId=1, raceId=1, grid=1), dict(base, resultId=2, raceId=2, grid=4),
            dict(base, resultId=3, raceId=3, grid=0)]
    res = results.enriched(
        table(spark, "results", rows), races,
        table(spark, "status_codes", [{"statusId": 1, "status": "Finished"}]),
        table(spark, "constructors", [{"constructorId": 1, "constructorRef": "a", "name": "A", "nationality": "x", "url": "u"}]),
    )
    empty_laps = spark.createDataFrame([], "year int, driverId bigint, laps_led bigint")
    sprint = table(spark, "sprint_results", [])
    c = results.career_totals(res, sprint, races, empty_laps).collect()[0]
    assert (c.wins, c.wins_from_pole, c.wins_off_pole, c.points, c.laps_led) == (3, 1, 2, 75.0, 0)
    assert sorted((r.grid, r.wins) for r in results.wins_by_grid(res).collect()) == [(1, 1), (4, 1)]


def test_pinned_driver_is_appended_outside_the_top(spark):
    drivers = spark.createDataFrame([(i, "F", f"S{i}") for i in range(1, 16)], "driverId long, forename string, surname string")

    def pool(gains):
        return spark.createDataFrame(
            [(2023, d, 10, g, 1, float(g), float(g), 3.0) for d, g in gains],
            "year int, driverId long, starts long, gained long, lost long, _ratio double, ratio double, avg_grid double",
        )

    twelfth = pool([(d, 100 - d) for d in range(1, 13)])
    assert laps.overtakes_by_volume(twelfth, drivers, pin=12).count() == 11
    assert laps.overtakes_by_volume(twelfth, drivers, pin=3).count() == 10
    assert laps.overtakes_by_volume(twelfth, drivers, pin=14).count() == 10
    rows = laps.overtakes_by_volume(twelfth, drivers, pin=12).filter("is_subject").collect()
    assert [(r.driverId, r.place) for r in rows] == [(12, 12)]


def test_profile_rates_keep_retirements(spark):
    races = races_of(spark, 1990, 4)
    base = {"constructorId": 1, "statusId": 1, "laps": 1, "positionOrder": 1, "driverId": 3, "grid": 2}
    rows = [dict(base, resultId=1, raceId=1, positionText="1", points=9.0), dict(base, resultId=2, raceId=2, positionText="R", points=0.0),
            dict(base, resultId=3, raceId=3, positionText="2", points=6.0), dict(base, resultId=4, raceId=4, positionText="R", points=0.0)]
    res = results.enriched(
        table(spark, "results", rows), races,
        table(spark, "status_codes", [{"statusId": 1, "status": "Finished"}]),
        table(spark, "constructors", [{"constructorId": 1, "constructorRef": "a", "name": "A", "nationality": "x", "url": "u"}]),
    )
    finals = spark.createDataFrame([], "driverId long, position int, year int")
    drivers = spark.createDataFrame([(3, "Ana", "de la Vega")], "driverId long, forename string, surname string")
    p = profiles.driver_profiles(res, finals, drivers).collect()[0]
    assert (p.win, p.podium, p.points, p.starts, p.span, p.titles, p.last) == (25.0, 50.0, 50.0, 4, "1990–1990", 0, "Vega")
    shares = {r.axis: r.share for r in profiles.profile_axis_shares(profiles.driver_profiles(res, finals, drivers)).collect()}
    assert shares["win"] == 1.0 and shares["titles"] is None


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from lapforge.plans import jobs

    a = rows_of(jobs.position_moves(spark, sf001))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = rows_of(jobs.position_moves(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
