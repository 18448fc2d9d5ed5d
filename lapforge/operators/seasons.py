"""Composed season operators: the round-range split and the flagship season summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapforge.functions.expressions import round_half_even_ratio
from lapforge.functions.sql import RES_CTE, sql_round_ratio

SINCE = 2015

# Inclusive round ranges of the season split and their labels (en dash).
SPLIT_RANGES = ((1, 12, "Rounds 1–12"), (13, 24, "Rounds 13–24"))


def _range_labels(round_col: Column, ranges) -> Column:
    """Labels of every range containing the round: a range join written as an expression."""
    arr = F.array(*[F.struct(F.lit(lo).alias("lo"), F.lit(hi).alias("hi"), F.lit(lb).alias("label")) for lo, hi, lb in ranges])
    return F.transform(F.filter(arr, lambda r: round_col.between(r["lo"], r["hi"])), lambda r: r["label"])


def season_split(
    res: DataFrame, sprint_results: DataFrame, races: DataFrame, lead: DataFrame, ranges=SPLIT_RANGES, since: int = SINCE
) -> DataFrame:
    """Per driver-season from ``since`` and round range: results, points with sprints, means and laps led.

    ``lead`` is ``lead_laps`` output (distinct position-1 lap rows).  Every
    driver-season gets a row for every range, empty ones included; the ranges
    are a literal array, so matching rounds to ranges needs no join.
    """
    cal = races.filter(F.col("year") >= since).select("raceId", "year", "round")
    all_labels = F.array(*[F.lit(lb) for _, _, lb in ranges])
    entries = res.filter(F.col("year") >= since)
    spine = entries.select("year", "driverId").distinct().select("year", "driverId", F.explode(all_labels).alias("label"))
    fin, grid = F.col("fin"), F.col("grid")
    in_range = entries.select("*", F.explode(_range_labels(F.col("round"), ranges)).alias("label"))
    race_part = in_range.groupBy("year", "driverId", "label").agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(fin == 1).alias("wins"),
        F.count_if(fin <= 3).alias("podiums"),
        F.count_if(~F.col("classified")).alias("dnf"),
        F.sum("points").alias("_rp"),
        F.sum(fin).alias("_fs"), F.count(fin).alias("_fn"),
        F.sum(grid).alias("_gs"), F.count(grid).alias("_gn"),
    )
    sprint_part = (
        sprint_results.select("raceId", "driverId", "points")
        .join(cal, "raceId")
        .select("year", "driverId", "points", F.explode(_range_labels(F.col("round"), ranges)).alias("label"))
        .groupBy("year", "driverId", "label")
        .agg(F.sum("points").alias("_sp"))
    )
    lead_part = (
        lead.select("raceId", "driverId")
        .join(cal, "raceId")
        .select("year", "driverId", F.explode(_range_labels(F.col("round"), ranges)).alias("label"))
        .groupBy("year", "driverId", "label")
        .agg(F.count(F.lit(1)).alias("laps_led"))
    )
    keys = ["year", "driverId", "label"]
    out = spine.join(race_part, keys, "left").join(sprint_part, keys, "left").join(lead_part, keys, "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "year", "driverId", "label",
        F.coalesce("races", zero).alias("races"),
        F.coalesce("wins", zero).alias("wins"),
        F.coalesce("podiums", zero).alias("podiums"),
        F.coalesce("dnf", zero).alias("dnf"),
        F.bround(F.coalesce("_rp", F.lit(0.0)) + F.coalesce("_sp", F.lit(0.0)), 1).alias("points"),
        round_half_even_ratio("_fs", "_fn", 2).alias("avg_finish"),
        round_half_even_ratio("_gs", "_gn", 2).alias("avg_grid"),
        F.coalesce("laps_led", zero).alias("laps_led"),
    )


SEASON_SPLIT_SQL = f"""
WITH {RES_CTE},
rg(lo, hi, label) AS (VALUES (1, 12, 'Rounds 1–12'), (13, 24, 'Rounds 13–24')),
drv AS (SELECT DISTINCT year, driverId FROM res WHERE year >= {SINCE}),
sp AS (SELECT drv.year, drv.driverId, rg.label, rg.lo, rg.hi FROM drv CROSS JOIN rg),
rr AS (
  SELECT sp.year, sp.driverId, sp.label, COUNT(r.resultId) AS races, COUNT(*) FILTER (WHERE r.fin = 1) AS wins,
         COUNT(*) FILTER (WHERE r.fin <= 3) AS podiums, COUNT(*) FILTER (WHERE r.resultId IS NOT NULL AND NOT r.classified) AS dnf,
         coalesce(SUM(r.points), 0.0) AS rp, SUM(r.fin) AS fs, COUNT(r.fin) AS fn, SUM(r.grid) AS gs, COUNT(r.grid) AS gn
  FROM sp LEFT JOIN res r ON r.year = sp.year AND r.driverId = sp.driverId AND r.round BETWEEN sp.lo AND sp.hi
  GROUP BY sp.year, sp.driverId, sp.label
),
ss AS (
  SELECT sp.year, sp.driverId, sp.label, coalesce(SUM(s.points), 0.0) AS spp
  FROM sp LEFT JOIN (SELECT s.driverId, s.points, ra.year, ra.round FROM sprint_results s JOIN races ra ON s.raceId = ra.raceId) s
    ON s.year = sp.year AND s.driverId = sp.driverId AND s.round BETWEEN sp.lo AND sp.hi
  GROUP BY sp.year, sp.driverId, sp.label
),
ll AS (
  SELECT sp.year, sp.driverId, sp.label, COUNT(l.lap) AS laps_led
  FROM sp LEFT JOIN (
    SELECT DISTINCT l.raceId, l.driverId, l.lap, l.position, l.milliseconds, ra.year, ra.round
    FROM lap_times l JOIN races ra ON l.raceId = ra.raceId WHERE l.position = 1 AND ra.year >= {SINCE}
  ) l ON l.year = sp.year AND l.driverId = sp.driverId AND l.round BETWEEN sp.lo AND sp.hi
  GROUP BY sp.year, sp.driverId, sp.label
)
SELECT rr.year, rr.driverId, rr.label, rr.races, rr.wins, rr.podiums, rr.dnf, round_even(rr.rp + ss.spp, 1) AS points,
       {sql_round_ratio('rr.fs', 'rr.fn', 2)} AS avg_finish, {sql_round_ratio('rr.gs', 'rr.gn', 2)} AS avg_grid,
       ll.laps_led
FROM rr JOIN ss ON rr.year = ss.year AND rr.driverId = ss.driverId AND rr.label = ss.label
JOIN ll ON rr.year = ll.year AND rr.driverId = ll.driverId AND rr.label = ll.label
"""


def season_summary(
    seasons: DataFrame,
    quali: DataFrame,
    sprints: DataFrame,
    lap_facts: DataFrame,
    lead_totals: DataFrame,
    gaps: DataFrame,
) -> DataFrame:
    """The flagship: one row per row of ``seasons``, ``season_results`` with poles, with every measure and its default.

    All inputs but ``lead_totals`` are keyed by (year, driverId) and already
    aggregated, so the left joins are between small tables sharing one hash
    partitioning.  ``quali`` is ``teammate_h2h(..., with_summary=True)``: the
    qualifying summary and the head-to-head from one pass.  ``lap_facts`` (``season_lap_facts``) carries laps led and
    on-track moves together, so the lap table feeds a single join;
    ``lead_totals`` (one row per year, from ``season_lead_totals``) is joined
    on year alone, so drivers who never led still get the season total.
    """
    keys = ["year", "driverId"]
    lap_cols = lap_facts.select(*keys, "laps_led", "gained", "lost", F.col("clean_laps").alias("_clean"))
    df = (
        seasons.join(quali.select(*keys, "fastest_quali", "avg_quali", "h2h_n", "h2h_won", "h2h_pct", "teammates"), keys, "left")
        .join(sprints, keys, "left")
        .join(lap_cols, keys, "left")
        .join(F.broadcast(lead_totals.withColumnRenamed("season_lead_laps", "_season_lead")), "year", "left")
        .join(gaps, keys, "left")
    )
    zero = F.lit(0).cast("long")
    sprint = F.coalesce(F.col("sprint_points"), F.lit(0.0))
    season_lead = F.coalesce("_season_lead", zero)
    laps_led = F.coalesce("laps_led", zero)
    moved = F.coalesce(F.col("_clean"), zero) > 0
    return df.select(
        "year", "driverId", "team", "races", "wins", "podiums",
        F.coalesce("poles", zero).alias("poles"),
        F.coalesce("fastest_quali", zero).alias("fastest_quali"),
        (F.col("race_points") + sprint).alias("points"),
        "race_points",
        sprint.alias("sprint_points"),
        "dnf", "finish_rate", "avg_grid", "avg_finish", "avg_quali", "net_gain", "fastest_laps",
        laps_led.alias("laps_led"),
        season_lead.alias("season_lead_laps"),
        F.coalesce(
            round_half_even_ratio("coalesce(laps_led, 0) * 100", "coalesce(_season_lead, 0)", 1), F.lit(0.0)
        ).alias("pct_laps_led"),
        F.when(moved, F.col("gained")).otherwise(zero).alias("gained"),
        F.when(moved, F.col("lost")).otherwise(zero).alias("lost"),
        F.when(moved, round_half_even_ratio("gained", "lost", 2)).alias("gain_ratio"),
        F.coalesce("h2h_n", zero).alias("h2h_n"),
        F.coalesce("h2h_won", zero).alias("h2h_won"),
        "h2h_pct",
        F.coalesce("teammates", F.array().cast("array<string>")).alias("teammates"),
        "quali_gap_s",
        F.coalesce("quali_gap_n", zero).alias("quali_gap_n"),
        "quali_gap_best_s",
    )


def season_summary_of(t) -> DataFrame:
    """The flagship season table from the racing tables ``t`` (a ``RacingTables``).

    The lap table is processed once (flagged, reduced per driver-season);
    season lead-lap totals come from the position-1 rows alone, a filter the
    Parquet scan applies.  The matched results feed the season aggregate with
    poles included, and the parsed qualifying rows feed one aggregate for the
    summary and head-to-head, and the gaps.
    """
    from lapforge.operators import laps, qualifying, results

    res = results.enriched(t.results, t.races, t.status_codes, t.constructors)
    times = qualifying.qualifying_times(t.qualifying, t.races)
    facts = laps.season_lap_facts(laps.flagged_laps(t.lap_times, t.pit_stops, t.races))
    lead_totals = laps.season_lead_totals(laps.laps_led(laps.lead_laps(t.lap_times, t.races)))
    season = results.season_results(res, with_poles=True)
    gaps = qualifying.weekend_gaps(qualifying.fastest_teammate(times))
    return season_summary(
        season,
        qualifying.teammate_h2h(times, t.drivers, with_summary=True),
        results.sprint_points(t.sprint_results, t.races),
        facts,
        lead_totals,
        qualifying.season_quali_gap(gaps),
    )


def _summary_sql() -> str:
    from lapforge.operators.laps import LEAD_SHARE_SQL, POSITION_MOVES_SQL
    from lapforge.operators.qualifying import QUALIFYING_SUMMARY_SQL, SEASON_QUALI_GAP_SQL, TEAMMATE_H2H_SQL
    from lapforge.operators.results import POLE_COUNTS_SQL, SEASON_RESULTS_SQL, SPRINT_POINTS_SQL

    return f"""
SELECT sr.year, sr.driverId, sr.team, sr.races, sr.wins, sr.podiums, coalesce(pc.poles, 0) AS poles,
       coalesce(qs.fastest_quali, 0) AS fastest_quali, sr.race_points + coalesce(sp.sprint_points, 0.0) AS points,
       sr.race_points, coalesce(sp.sprint_points, 0.0) AS sprint_points, sr.dnf, sr.finish_rate, sr.avg_grid,
       sr.avg_finish, qs.avg_quali, sr.net_gain, sr.fastest_laps, coalesce(ls.laps_led, 0) AS laps_led,
       coalesce(lt.season_lead_laps, 0) AS season_lead_laps, coalesce(ls.pct_laps_led, 0.0) AS pct_laps_led,
       coalesce(pm.gained, 0) AS gained, coalesce(pm.lost, 0) AS lost, pm.gain_ratio,
       coalesce(hh.h2h_n, 0) AS h2h_n, coalesce(hh.h2h_won, 0) AS h2h_won, hh.h2h_pct,
       coalesce(hh.teammates, []) AS teammates, qg.quali_gap_s, coalesce(qg.quali_gap_n, 0) AS quali_gap_n,
       qg.quali_gap_best_s
FROM ({SEASON_RESULTS_SQL}) sr
LEFT JOIN ({POLE_COUNTS_SQL}) pc ON sr.year = pc.year AND sr.driverId = pc.driverId
LEFT JOIN ({QUALIFYING_SUMMARY_SQL}) qs ON sr.year = qs.year AND sr.driverId = qs.driverId
LEFT JOIN ({SPRINT_POINTS_SQL}) sp ON sr.year = sp.year AND sr.driverId = sp.driverId
LEFT JOIN ({LEAD_SHARE_SQL}) ls ON sr.year = ls.year AND sr.driverId = ls.driverId
LEFT JOIN (SELECT year, MAX(season_lead_laps) AS season_lead_laps FROM ({LEAD_SHARE_SQL}) x GROUP BY year) lt
  ON sr.year = lt.year
LEFT JOIN ({POSITION_MOVES_SQL}) pm ON sr.year = pm.year AND sr.driverId = pm.driverId
LEFT JOIN ({TEAMMATE_H2H_SQL}) hh ON sr.year = hh.year AND sr.driverId = hh.driverId
LEFT JOIN ({SEASON_QUALI_GAP_SQL}) qg ON sr.year = qg.year AND sr.driverId = qg.driverId
"""


SEASON_SUMMARY_SQL = _summary_sql()
