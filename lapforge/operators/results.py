"""Race-result operators: classification, enrichment and per-season/career tallies.

A result is *classified* when its ``positionText`` is all digits; the numeric
``position`` column is never trusted for that, since some seasons fill it for
retirements too.  A starting slot of 0 (pit lane, or no start) reads as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapforge.functions.expressions import (
    digits_only,
    display_name,
    finishing_place,
    grid_slot,
    last_token,
    round_half_even_ratio,
)
from lapforge.functions.sql import RES_CTE, sql_round_ratio
from lapforge.sources.tables import fixed

SINCE = 2015


def driver_names(drivers: DataFrame) -> DataFrame:
    """driverId, display name ``forename surname`` and its last white-space token."""
    name = display_name("forename", "surname")
    return drivers.select("driverId", name.alias("driver"), last_token(name).alias("last"))


DRIVER_NAMES_SQL = """
SELECT driverId, forename || ' ' || surname AS driver,
       list_last(string_split_regex(regexp_replace(forename || ' ' || surname, '^\\s+|\\s+$', '', 'g'), '\\s+')) AS last
FROM drivers
"""


def _classification(df: DataFrame) -> DataFrame:
    fin = finishing_place("positionText")
    grid = grid_slot("grid")
    return df.withColumns(
        {
            "classified": digits_only("positionText"),
            "fin": fin,
            "grid": grid,
            "gain": grid - fin,
            "fastest_lap": F.coalesce(F.col("rank") == 1, F.lit(False)),
        }
    )


def classify_results(results: DataFrame) -> DataFrame:
    """Per results row: classified, finishing place, starting slot, gain and fastest-lap flag."""
    return _classification(results).select("resultId", "classified", "fin", "grid", "gain", "fastest_lap")


CLASSIFY_RESULTS_SQL = """
SELECT resultId,
       coalesce(regexp_full_match(positionText, '[0-9]+'), false) AS classified,
       CASE WHEN regexp_full_match(positionText, '[0-9]+') THEN TRY_CAST(positionText AS INTEGER) END AS fin,
       NULLIF(grid, 0) AS grid,
       NULLIF(grid, 0) - CASE WHEN regexp_full_match(positionText, '[0-9]+') THEN TRY_CAST(positionText AS INTEGER) END AS gain,
       coalesce(rank = 1, false) AS fastest_lap
FROM results
"""


def enriched(results: DataFrame, races: DataFrame, status_codes: DataFrame, constructors: DataFrame) -> DataFrame:
    """Results matched to their race, status code and team, with classification columns.

    Rows without a match in any of the three tables drop out (inner joins; null
    keys never match).  Teams and status codes are fixed-size and broadcast;
    the calendar grows with the data, so its join strategy is left to the
    optimizer and adaptive execution.
    """
    race_cols = races.select("raceId", "year", "round", "date", F.col("name").alias("race"))
    teams = fixed(constructors.select("constructorId", F.col("name").alias("team")))
    status = fixed(status_codes.select("statusId", "status"))
    df = (
        results.select(
            "resultId", "raceId", "driverId", "constructorId", "statusId", "grid", "position",
            "positionText", "points", "rank",
        )
        .join(race_cols, "raceId")
        .join(status, "statusId")
        .join(teams, "constructorId")
    )
    return _classification(df)


ENRICH_COLUMNS = [
    "resultId", "raceId", "driverId", "constructorId", "year", "round", "date", "race", "status", "team",
    "points", "positionText", "classified", "fin", "grid", "gain", "fastest_lap",
]


def enrich_results(results: DataFrame, races: DataFrame, status_codes: DataFrame, constructors: DataFrame) -> DataFrame:
    """The matched, classified results with race, status and team columns."""
    return enriched(results, races, status_codes, constructors).select(*ENRICH_COLUMNS)


ENRICH_RESULTS_SQL = f"""
WITH {RES_CTE}
SELECT resultId, raceId, driverId, constructorId, year, round, date, race, status, team, points, positionText,
       classified, fin, grid, grid - fin AS gain, fastest_lap
FROM res
"""


def scored_seasons(res: DataFrame, since: int = SINCE) -> DataFrame:
    """Seasons from ``since`` that have at least one matched result."""
    return res.filter(F.col("year") >= since).select("year").distinct()


SCORED_SEASONS_SQL = f"""
WITH {RES_CTE}
SELECT DISTINCT year FROM res WHERE year >= {SINCE}
"""


def sprint_points(sprint_results: DataFrame, races: DataFrame) -> DataFrame:
    """Sprint points per season and driver, every sprint row counted."""
    return (
        sprint_results.select("raceId", "driverId", "points")
        .join(races.select("raceId", "year"), "raceId")
        .groupBy("year", "driverId")
        .agg(F.sum("points").alias("sprint_points"))
    )


SPRINT_POINTS_SQL = """
SELECT ra.year, s.driverId, SUM(s.points) AS sprint_points
FROM sprint_results s JOIN races ra ON s.raceId = ra.raceId
GROUP BY ra.year, s.driverId
"""


def season_results(res: DataFrame, since: int = SINCE, with_poles: bool = False) -> DataFrame:
    """Per season from ``since`` and driver: teams, entries, wins, podiums, retirements, rates and means.

    One partial-plus-final aggregate; the team list is a distinct set bounded
    by the number of teams.  ``with_poles`` adds the grid-slot-one count of
    ``pole_counts`` from the same pass.
    """
    fin, grid = F.col("fin"), F.col("grid")
    agg = (
        res.filter(F.col("year") >= since)
        .groupBy("year", "driverId")
        .agg(
            F.array_join(F.array_sort(F.collect_set("team")), " / ").alias("team"),
            F.count(F.lit(1)).alias("races"),
            F.count_if(fin == 1).alias("wins"),
            F.count_if(fin <= 3).alias("podiums"),
            F.count_if(~F.col("classified")).alias("dnf"),
            F.count_if(F.col("classified")).alias("_classified"),
            F.sum(grid).alias("_grid_sum"),
            F.count(grid).alias("_grid_n"),
            F.sum(fin).alias("_fin_sum"),
            F.count(fin).alias("_fin_n"),
            F.coalesce(F.sum(F.col("gain")), F.lit(0)).cast("long").alias("net_gain"),
            F.count_if(F.col("fastest_lap")).alias("fastest_laps"),
            F.sum("points").alias("race_points"),
            F.count_if(grid == 1).alias("poles"),
        )
    )
    return agg.select(
        "year", "driverId", "team", "races", "wins", "podiums", "dnf",
        round_half_even_ratio("_classified * 100", "races", 1).alias("finish_rate"),
        round_half_even_ratio("_grid_sum", "_grid_n", 2).alias("avg_grid"),
        round_half_even_ratio("_fin_sum", "_fin_n", 2).alias("avg_finish"),
        "net_gain", "fastest_laps", "race_points", *(["poles"] if with_poles else []),
    )


SEASON_RESULTS_SQL = f"""
WITH {RES_CTE},
agg AS (
  SELECT year, driverId, array_to_string(list_sort(list_distinct(list(team))), ' / ') AS team,
         COUNT(*) AS races, COUNT(*) FILTER (WHERE fin = 1) AS wins, COUNT(*) FILTER (WHERE fin <= 3) AS podiums,
         COUNT(*) FILTER (WHERE NOT classified) AS dnf, COUNT(*) FILTER (WHERE classified) AS ncl,
         SUM(grid) AS gs, COUNT(grid) AS gn, SUM(fin) AS fs, COUNT(fin) AS fn,
         coalesce(SUM(grid - fin), 0) AS net_gain, COUNT(*) FILTER (WHERE fastest_lap) AS fastest_laps,
         SUM(points) AS race_points
  FROM res WHERE year >= {SINCE} GROUP BY year, driverId
)
SELECT year, driverId, team, races, wins, podiums, dnf, {sql_round_ratio('ncl * 100', 'races', 1)} AS finish_rate,
       {sql_round_ratio('gs', 'gn', 2)} AS avg_grid, {sql_round_ratio('fs', 'fn', 2)} AS avg_finish,
       CAST(net_gain AS BIGINT) AS net_gain, fastest_laps, race_points
FROM agg
"""


def race_timeline(res: DataFrame) -> DataFrame:
    """Every matched race entry with season, round, race, grid, finish, points and status."""
    return res.select(
        "resultId", "driverId", "raceId", "year", "round", "race", "grid", F.col("fin").alias("finish"),
        "points", "status", "classified",
    )


RACE_TIMELINE_SQL = f"""
WITH {RES_CTE}
SELECT resultId, driverId, raceId, year, round, race, grid, fin AS finish, points, status, classified FROM res
"""


def comebacks(res: DataFrame, n: int = 8) -> DataFrame:
    """Per driver, the ``n`` classified races with the largest gain from grid to finish.

    ``row_number`` with a ``<= n`` filter is planned as a window group limit,
    so each map task keeps only its top ``n`` per driver before the shuffle:
    a driver with a huge share of the entries never lands whole in one task.
    """
    eligible = res.filter(F.col("classified") & F.col("grid").isNotNull() & F.col("fin").isNotNull())
    w = Window.partitionBy("driverId").orderBy(
        F.col("gain").desc(), F.col("year").asc(), F.col("round").asc(), F.col("resultId").asc()
    )
    return (
        eligible.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(
            "driverId", F.col("rank").cast("int").alias("rank"), "year", "race", "grid",
            F.col("fin").alias("finish"), "gain",
        )
    )


COMEBACKS_SQL = f"""
WITH {RES_CTE},
ranked AS (
  SELECT driverId, year, race, grid, fin AS finish, grid - fin AS gain,
         row_number() OVER (PARTITION BY driverId ORDER BY grid - fin DESC, year, round, resultId) AS rank
  FROM res WHERE classified AND grid IS NOT NULL AND fin IS NOT NULL
)
SELECT driverId, CAST(rank AS INTEGER) AS rank, year, race, grid, finish, gain FROM ranked WHERE rank <= 8
"""


def wins_by_grid(res: DataFrame) -> DataFrame:
    """Per driver and non-null starting slot, the number of wins from it."""
    return (
        res.filter((F.col("fin") == 1) & F.col("grid").isNotNull())
        .groupBy("driverId", "grid")
        .agg(F.count(F.lit(1)).alias("wins"))
    )


WINS_BY_GRID_SQL = f"""
WITH {RES_CTE}
SELECT driverId, grid, COUNT(*) AS wins FROM res WHERE fin = 1 AND grid IS NOT NULL GROUP BY driverId, grid
"""


def data_through(res: DataFrame) -> DataFrame:
    """One row: the latest race date with a matched result (null when none)."""
    return res.agg(F.max("date").alias("data_through"))


DATA_THROUGH_SQL = f"""
WITH {RES_CTE}
SELECT MAX(date) AS data_through FROM res
"""


def pole_counts(res: DataFrame) -> DataFrame:
    """Per season and driver, starts from grid slot one, classified or not."""
    return res.groupBy("year", "driverId").agg(F.count_if(F.col("grid") == 1).alias("poles"))


POLE_COUNTS_SQL = f"""
WITH {RES_CTE}
SELECT year, driverId, COUNT(*) FILTER (WHERE grid = 1) AS poles FROM res GROUP BY year, driverId
"""


def career_totals(res: DataFrame, sprint_results: DataFrame, races: DataFrame, lead_laps: DataFrame) -> DataFrame:
    """Per driver, career totals over all years; laps led counts only seasons from 2015.

    ``lead_laps`` is the per season and driver output of ``laps_led``.  Each
    fact is aggregated to one row per driver before the joins, so nothing fans out.
    """
    fin = F.col("fin")
    base = res.groupBy("driverId").agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(fin == 1).alias("wins"),
        F.count_if(fin <= 3).alias("podiums"),
        F.count_if(F.col("grid") == 1).alias("poles"),
        F.count_if(F.col("fastest_lap")).alias("fastest_laps"),
        F.sum("points").alias("_race_points"),
        F.count_if((fin == 1) & (F.col("grid") == 1)).alias("wins_from_pole"),
    )
    sprint = (
        sprint_results.select("raceId", "driverId", "points")
        .join(races.select("raceId"), "raceId")
        .groupBy("driverId")
        .agg(F.sum("points").alias("_sprint_points"))
    )
    led = lead_laps.groupBy("driverId").agg(F.sum("laps_led").alias("_laps_led"))
    return (
        base.join(sprint, "driverId", "left")
        .join(led, "driverId", "left")
        .select(
            "driverId", "races", "wins", "podiums", "poles", "fastest_laps",
            (F.col("_race_points") + F.coalesce(F.col("_sprint_points"), F.lit(0.0))).alias("points"),
            F.coalesce(F.col("_laps_led"), F.lit(0)).cast("long").alias("laps_led"),
            "wins_from_pole",
            (F.col("wins") - F.col("wins_from_pole")).alias("wins_off_pole"),
        )
    )


CAREER_TOTALS_SQL = f"""
WITH {RES_CTE},
base AS (
  SELECT driverId, COUNT(*) AS races, COUNT(*) FILTER (WHERE fin = 1) AS wins,
         COUNT(*) FILTER (WHERE fin <= 3) AS podiums, COUNT(*) FILTER (WHERE grid = 1) AS poles,
         COUNT(*) FILTER (WHERE fastest_lap) AS fastest_laps, SUM(points) AS rp,
         COUNT(*) FILTER (WHERE fin = 1 AND grid = 1) AS wins_from_pole
  FROM res GROUP BY driverId
),
sp AS (
  SELECT s.driverId, SUM(s.points) AS spts FROM sprint_results s JOIN races ra ON s.raceId = ra.raceId
  GROUP BY s.driverId
),
led AS (
  SELECT driverId, COUNT(*) AS ll FROM (
    SELECT DISTINCT l.* FROM lap_times l JOIN races ra ON l.raceId = ra.raceId
    WHERE ra.year >= {SINCE} AND l.position = 1
  ) GROUP BY driverId
)
SELECT b.driverId, races, wins, podiums, poles, fastest_laps, rp + coalesce(spts, 0.0) AS points,
       CAST(coalesce(ll, 0) AS BIGINT) AS laps_led, wins_from_pole, wins - wins_from_pole AS wins_off_pole
FROM base b LEFT JOIN sp ON b.driverId = sp.driverId LEFT JOIN led ON b.driverId = led.driverId
"""


def top_winners(res: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` drivers with most classified wins over all years, ties to the lower driverId."""
    wins = res.filter(F.col("fin") == 1).groupBy("driverId").agg(F.count(F.lit(1)).alias("wins"))
    order = [F.col("wins").desc(), F.col("driverId").asc()]
    # A global top-n (TakeOrderedAndProject) first; the ranking window then sees n rows only.
    top = wins.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "driverId", "wins")


TOP_WINNERS_SQL = f"""
WITH {RES_CTE},
w AS (SELECT driverId, COUNT(*) AS wins FROM res WHERE fin = 1 GROUP BY driverId),
r AS (SELECT driverId, wins, row_number() OVER (ORDER BY wins DESC, driverId) AS rank FROM w)
SELECT CAST(rank AS INTEGER) AS rank, driverId, wins FROM r WHERE rank <= 30
"""


def classification_audit(res: DataFrame) -> DataFrame:
    """Per season and driver: unclassified rows carrying a position, and net gain under both columns."""
    grid, fin, pos = F.col("grid"), F.col("fin"), F.col("position")
    return res.groupBy("year", "driverId").agg(
        F.count_if(~F.col("classified") & pos.isNotNull()).alias("unclassified_with_position"),
        F.coalesce(F.sum(grid - fin), F.lit(0)).cast("long").alias("net_gain_text"),
        F.coalesce(F.sum(grid - pos), F.lit(0)).cast("long").alias("net_gain_position"),
    )


CLASSIFICATION_AUDIT_SQL = f"""
WITH {RES_CTE}
SELECT year, driverId, COUNT(*) FILTER (WHERE NOT classified AND position IS NOT NULL) AS unclassified_with_position,
       CAST(coalesce(SUM(grid - fin), 0) AS BIGINT) AS net_gain_text,
       CAST(coalesce(SUM(grid - position), 0) AS BIGINT) AS net_gain_position
FROM res GROUP BY year, driverId
"""


def round_points(
    results: DataFrame, sprint_results: DataFrame, races: DataFrame, drivers: DataFrame | None = None
) -> DataFrame:
    """Race plus sprint points per season, round and driver, all years.

    The two fact tables are unioned before a single join and aggregate, so the
    calendar is joined once.  ``drivers`` (any frame with a ``driverId``
    column) restricts the result to those drivers with a semi join.
    """
    facts = results.select("raceId", "driverId", "points").unionByName(
        sprint_results.select("raceId", "driverId", "points")
    )
    if drivers is not None:
        facts = facts.join(drivers.select("driverId").distinct(), "driverId", "left_semi")
    return (
        facts.join(races.select("raceId", "year", "round"), "raceId")
        .groupBy("year", "round", "driverId")
        .agg(F.sum("points").alias("points"))
    )


ROUND_POINTS_SQL = """
SELECT ra.year, ra.round, f.driverId, SUM(f.points) AS points
FROM (SELECT raceId, driverId, points FROM results UNION ALL SELECT raceId, driverId, points FROM sprint_results) f
JOIN races ra ON f.raceId = ra.raceId
GROUP BY ra.year, ra.round, f.driverId
"""


def career_cube(res: DataFrame) -> DataFrame:
    """Starts and wins by driver, team, race name and decade, with every subtotal; null means all.

    Groups without a win are left out.  Entries are counted once per full
    combination before the subtotals multiply them.
    """
    attributes = ["driverId", "constructorId", "race", "decade"]
    decade = (F.col("year") - F.pmod("year", F.lit(10))).cast("int")
    counts = res.select("driverId", "constructorId", "race", decade.alias("decade"), (F.col("fin") == 1).cast("int").alias("won"))
    counts = counts.groupBy(*attributes).agg(F.count(F.lit(1)).alias("starts"), F.sum(F.coalesce("won", F.lit(0))).alias("wins"))
    return counts.cube(*attributes).agg(F.sum("starts").alias("starts"), F.sum("wins").alias("wins")).filter("wins > 0")


CAREER_CUBE_SQL = f"""
WITH {RES_CTE}
SELECT driverId, constructorId, race, decade, COUNT(*) AS starts, COUNT(*) FILTER (fin = 1) AS wins
FROM (SELECT *, CAST(year // 10 * 10 AS INTEGER) AS decade FROM res)
GROUP BY CUBE (driverId, constructorId, race, decade) HAVING wins > 0
"""
