"""What was known before the start of each race: experience, form of driver and team, record at the event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapforge.functions.expressions import finishing_place


def _before(value: Column, *of: str) -> Column:
    """``value`` aggregated over the days before a row's own, among rows alike in ``of``."""
    return value.over(Window.partitionBy(*of).orderBy("day").rangeBetween(Window.unboundedPreceding, -1))


def form_guide(results: DataFrame, sprint_results: DataFrame, races: DataFrame) -> DataFrame:
    """Per results row of a known race: starts, wins, points, mean finish and best result at the event, all from earlier dates.

    Entries are first added up per day, and a calendar has a bounded number of
    days.  So no window grows with the number of races that a driver enters.
    """
    known = races.select("raceId", "year", "name", F.unix_date("date").alias("day"))
    entries = results.select(
        "resultId", "raceId", "driverId", "constructorId", "points", F.lit(1).alias("start"), finishing_place("positionText").alias("fin")
    ).join(known, "raceId")
    sprints = sprint_results.select(
        F.lit(None).cast("long").alias("resultId"), "raceId", "driverId", "constructorId", "points", F.lit(0).alias("start"), F.lit(None).cast("int").alias("fin")
    ).join(known, "raceId")
    scored = entries.unionByName(sprints)

    driver = scored.groupBy("driverId", "year", "day").agg(
        F.sum("start").alias("starts"), F.count_if(F.col("fin") == 1).alias("wins"), F.sum("points").alias("points"),
        F.sum("fin").alias("places"), F.count("fin").alias("finishes"),
    ).select(
        "driverId", "day", _before(F.sum("starts"), "driverId").alias("starts"), _before(F.sum("wins"), "driverId").alias("wins"),
        _before(F.sum("points"), "driverId", "year").alias("season_points"),
        (_before(F.sum("places"), "driverId", "year") / F.nullif(_before(F.sum("finishes"), "driverId", "year"), F.lit(0))).alias("season_finish"),
    )
    team = scored.groupBy("constructorId", "year", "day").agg(F.sum("points").alias("points"))
    team = team.select("constructorId", "day", _before(F.sum("points"), "constructorId", "year").alias("team_points"))
    event = entries.groupBy("driverId", "name", "day").agg(F.min("fin").alias("best"))
    event = event.select("driverId", "name", "day", _before(F.min("best"), "driverId", "name").alias("event_best"))
    known_before = entries.join(driver, ["driverId", "day"]).join(team, ["constructorId", "day"]).join(event, ["driverId", "name", "day"])
    return known_before.select(
        "resultId", "raceId", "driverId", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("starts", "wins")],
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("season_points", "team_points")], "season_finish", "event_best",
    )


FORM_GUIDE_SQL = """
WITH r AS (
  SELECT resultId, raceId, driverId, constructorId, points, year, name, date,
         CASE WHEN regexp_full_match(positionText, '[0-9]+') THEN CAST(positionText AS INTEGER) END AS fin
  FROM results JOIN races USING (raceId)
),
p AS (SELECT driverId, constructorId, points, year, date FROM r
      UNION ALL SELECT driverId, constructorId, points, year, date FROM sprint_results JOIN races USING (raceId)),
d AS (SELECT DISTINCT driverId, date, year FROM r),
career AS (
  SELECT d.driverId, d.date, COUNT(o.raceId) AS starts, COUNT(*) FILTER (o.fin = 1) AS wins,
         AVG(o.fin) FILTER (o.year = d.year) AS season_finish
  FROM d LEFT JOIN r o ON o.driverId = d.driverId AND o.date < d.date GROUP BY d.driverId, d.date
),
season AS (
  SELECT d.driverId, d.date, SUM(p.points) AS season_points
  FROM d JOIN p ON p.driverId = d.driverId AND p.year = d.year AND p.date < d.date GROUP BY d.driverId, d.date
),
team AS (
  SELECT t.constructorId, t.date, SUM(p.points) AS team_points
  FROM (SELECT DISTINCT constructorId, date, year FROM r) t
  JOIN p ON p.constructorId = t.constructorId AND p.year = t.year AND p.date < t.date GROUP BY t.constructorId, t.date
),
event AS (
  SELECT e.driverId, e.name, e.date, MIN(o.fin) AS event_best
  FROM (SELECT DISTINCT driverId, name, date FROM r) e
  JOIN r o ON o.driverId = e.driverId AND o.name = e.name AND o.date < e.date GROUP BY e.driverId, e.name, e.date
)
SELECT resultId, raceId, driverId, starts, wins, coalesce(season_points, 0) AS season_points, coalesce(team_points, 0) AS team_points,
       season_finish, event_best
FROM r JOIN career USING (driverId, date) LEFT JOIN season USING (driverId, date) LEFT JOIN team USING (constructorId, date)
LEFT JOIN event USING (driverId, name, date)
"""
