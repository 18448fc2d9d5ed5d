"""Championship operators: final tables, titles and the round-by-round points race.

Per-season tables (one row per calendar year, or per year and round) are
tiny next to the facts; only the per-year ones, whose size is bounded by the
number of calendar years, are broadcast explicitly.  Everything else is left
to the optimizer and adaptive execution, whose runtime size check falls back
to a shuffle join (with skew splitting) when a side is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapforge.functions.expressions import strip_grand_prix

SINCE = 2015


def per_year(df: DataFrame) -> DataFrame:
    """Broadcast hint for a table with at most one row per calendar year."""
    return F.broadcast(df)


def final_standings(driver_standings: DataFrame, races: DataFrame) -> DataFrame:
    """Each season's final table: the standings rows at the greatest round present that year.

    ``season_complete`` tells whether that round is also the calendar's last
    round for the year, raced or not.
    """
    rows = driver_standings.join(races.select("raceId", "year", "round"), "raceId")
    last_present = rows.groupBy("year").agg(F.max("round").alias("_last"))
    last_scheduled = races.groupBy("year").agg(F.max("round").alias("_scheduled"))
    return (
        rows.join(per_year(last_present), "year")
        .filter(F.col("round") == F.col("_last"))
        .join(per_year(last_scheduled), "year", "left")
        .select(
            "driverStandingsId", "year", "round", "raceId", "driverId", "position", "positionText", "points", "wins",
            F.coalesce(F.col("round") == F.col("_scheduled"), F.lit(False)).alias("season_complete"),
        )
    )


_FINALS_CTE = """s AS (
  SELECT ds.*, ra.year, ra.round FROM driver_standings ds JOIN races ra ON ds.raceId = ra.raceId
),
fin AS (
  SELECT s.* FROM s JOIN (SELECT year, MAX(round) AS mr FROM s GROUP BY year) m ON s.year = m.year AND s.round = m.mr
)"""

FINAL_STANDINGS_SQL = f"""
WITH {_FINALS_CTE},
cal AS (SELECT year, MAX(round) AS last_round FROM races GROUP BY year)
SELECT driverStandingsId, fin.year, round, raceId, driverId, position, positionText, points, wins,
       coalesce(round = cal.last_round, false) AS season_complete
FROM fin LEFT JOIN cal ON fin.year = cal.year
"""


def champion_years(finals: DataFrame) -> DataFrame:
    """Per driver, the ascending list of years with a first place in a final table."""
    return (
        finals.filter(F.col("position") == 1)
        .groupBy("driverId")
        .agg(F.sort_array(F.collect_list("year")).alias("years"))
    )


CHAMPION_YEARS_SQL = f"""
WITH {_FINALS_CTE}
SELECT driverId, list_sort(list(year)) AS years FROM fin WHERE position = 1 GROUP BY driverId
"""


def title_counts(finals: DataFrame, drivers: DataFrame) -> DataFrame:
    """Titles per listed driver; zero for those who never topped a final table."""
    titles = finals.filter(F.col("position") == 1).groupBy("driverId").agg(F.count(F.lit(1)).alias("_t"))
    return drivers.select("driverId").join(titles, "driverId", "left").select(
        "driverId", F.coalesce(F.col("_t"), F.lit(0)).cast("long").alias("titles")
    )


TITLE_COUNTS_SQL = f"""
WITH {_FINALS_CTE},
t AS (SELECT driverId, COUNT(*) AS n FROM fin WHERE position = 1 GROUP BY driverId)
SELECT d.driverId, CAST(coalesce(t.n, 0) AS BIGINT) AS titles FROM drivers d LEFT JOIN t ON d.driverId = t.driverId
"""


def calendar_rounds(races: DataFrame, since: int = SINCE) -> DataFrame:
    """Distinct (year, round) of the calendar from ``since``, with the label of the round's first race.

    A season has at most one round per day, so this table is bounded by
    calendar years times 366 whatever the data volume.
    """
    return (
        races.filter(F.col("year") >= since)
        .groupBy("year", "round")
        .agg(F.min_by("name", "raceId").alias("_name"))
        .select("year", "round", strip_grand_prix("_name").alias("race_label"))
    )


def counted_points(results: DataFrame, sprint_results: DataFrame, races: DataFrame, since: int = SINCE) -> DataFrame:
    """Race and sprint point rows of known races from ``since``, tagged with year and round."""
    facts = results.select("raceId", "driverId", "points").unionByName(
        sprint_results.select("raceId", "driverId", "points")
    )
    return facts.join(races.filter(F.col("year") >= since).select("raceId", "year", "round"), "raceId")


def title_fight(points: DataFrame, rounds: DataFrame) -> DataFrame:
    """Running points of every driver at every calendar round of the seasons it entered.

    ``points`` are rows (year, round, driverId, points) from ``counted_points``;
    ``rounds`` from ``calendar_rounds``.  The calendar spine rows (0 points) are
    unioned with the point rows instead of joined, so a single window per
    driver-season, a range frame up to the current round, gives both the carry
    through missed or unraced rounds and the totals.
    """
    # Summed per round first, so that the window holds a row per round however many races a driver enters.
    per_round = points.groupBy("year", "driverId", "round").agg(F.sum(F.col("points").cast("double")).alias("_p"))
    pts = per_round.withColumn("_spine", F.lit(False))
    drivers = pts.select("year", "driverId").distinct()
    # Broadcast: the calendar's rounds are bounded (see calendar_rounds), and a
    # shuffle join on year alone would put a whole season in one task.
    spine = drivers.join(F.broadcast(rounds.select("year", "round")), "year").select(
        "year", "driverId", "round", F.lit(0.0).alias("_p"), F.lit(True).alias("_spine")
    )
    w = Window.partitionBy("year", "driverId").orderBy("round").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = pts.unionByName(spine).withColumn("cum_points", F.sum("_p").over(w)).filter(F.col("_spine"))
    return running.join(F.broadcast(rounds), ["year", "round"]).select("year", "driverId", "round", "race_label", "cum_points")


_TITLE_CTE = f"""pts AS (
  SELECT ra.year, ra.round, f.driverId, f.points
  FROM (SELECT raceId, driverId, points FROM results UNION ALL SELECT raceId, driverId, points FROM sprint_results) f
  JOIN races ra ON f.raceId = ra.raceId WHERE ra.year >= {SINCE}
),
drv AS (SELECT DISTINCT year, driverId FROM pts),
rnd AS (
  SELECT year, round, replace(arg_min(name, raceId), ' Grand Prix', '') AS race_label
  FROM races WHERE year >= {SINCE} GROUP BY year, round
),
tf AS (
  SELECT drv.year, drv.driverId, rnd.round, rnd.race_label,
         coalesce((SELECT SUM(p.points) FROM pts p WHERE p.year = drv.year AND p.driverId = drv.driverId
                   AND p.round <= rnd.round), 0.0) AS cum_points
  FROM drv JOIN rnd ON drv.year = rnd.year
)"""

TITLE_FIGHT_SQL = f"""
WITH {_TITLE_CTE}
SELECT year, driverId, round, race_label, CAST(cum_points AS DOUBLE) AS cum_points FROM tf
"""

LIVE_TITLE_FIGHT_SQL = f"""
WITH {_TITLE_CTE}
SELECT year, driverId, round, CAST(cum_points AS DOUBLE) AS cum_points FROM tf
"""
