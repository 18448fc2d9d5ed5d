"""Grand-slam operators: pole, win, fastest lap and every lap led in one race.

Only distinct lap rows of races from 1982 count; the minimum race length
keeps abandoned races from counting as slams.  Laps are reduced to one row per
car, and one per lead lap, where they are read, so only those rows are shuffled,
however many races there are to join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapforge.functions.expressions import display_name, strip_grand_prix
from lapforge.functions.sql import RES_CTE, laps_cte

SLAM_SINCE = 1982
MIN_LAPS = 20


def _races_from(races: DataFrame, since: int) -> DataFrame:
    """Races from ``since`` on with their year, to join with rows reduced from laps.

    Joined with the laps themselves, more races than can be broadcast would have
    every lap shuffled and sorted.
    """
    return races.filter(F.col("year") >= since).select("raceId", "year").distinct()


def car_lap_facts(lap_times: DataFrame, races: DataFrame, since: int = SLAM_SINCE) -> DataFrame:
    """Per race from ``since`` and car: lead-lap count, first and last lead lap, last lap and least lap time.

    Of all measures only the count depends on copies, so that only lead laps are
    compared with each other and the laps are never held or sorted as a whole.
    """
    lead_lap = F.when(F.col("position") == 1, F.col("lap"))
    lead_ms = F.when(F.col("position") == 1, F.col("milliseconds"))
    cars = lap_times.groupBy("raceId", "driverId").agg(
        F.count_distinct(lead_lap, lead_ms).alias("lead_n"),
        F.min(lead_lap).alias("lead_lo"),
        F.max(lead_lap).alias("lead_hi"),
        F.max("lap").alias("last_lap"),
        F.min("milliseconds").alias("best_ms"),
    )
    return cars.join(_races_from(races, since), "raceId")


def _race_level(cars: DataFrame) -> DataFrame:
    """Adds the race length and the race's fastest lap to per-car rows (a window over one race's cars)."""
    race = Window.partitionBy("raceId")
    return cars.withColumns({"n_laps": F.max("last_lap").over(race), "race_best": F.min(F.when(F.col("best_ms").isNotNull(), F.struct("best_ms", "driverId"))).over(race)})


def race_lengths(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Per race with lap rows: its year and the greatest lap number of any car."""
    return car_lap_facts(lap_times, races).groupBy("raceId", "year").agg(F.max("last_lap").alias("n_laps"))


RACE_LENGTHS_SQL = f"""
WITH {laps_cte(SLAM_SINCE)}
SELECT raceId, year, MAX(lap) AS n_laps FROM laps GROUP BY raceId, year
"""


def _leads_all(n_laps) -> Column:
    return (F.col("lead_n") == n_laps) & (F.col("lead_lo") == 1) & (F.col("lead_hi") == n_laps)


def led_every_lap(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Drivers whose lead laps in a race number ``n_laps`` and run from lap 1 to ``n_laps``."""
    return _race_level(car_lap_facts(lap_times, races)).filter(_leads_all(F.col("n_laps"))).select("raceId", "driverId", "n_laps")


_SLAM_LAP_CTE = f"""{laps_cte(SLAM_SINCE)},
len AS (SELECT raceId, year, MAX(lap) AS n_laps FROM laps GROUP BY raceId, year),
lead AS (SELECT raceId, driverId, COUNT(*) AS n, MIN(lap) AS lo, MAX(lap) AS hi FROM laps WHERE position = 1
         GROUP BY raceId, driverId),
lel AS (SELECT lead.raceId, lead.driverId, len.n_laps FROM lead JOIN len ON lead.raceId = len.raceId
        WHERE lead.n = len.n_laps AND lead.lo = 1 AND lead.hi = len.n_laps),
fl AS (SELECT raceId, arg_min(driverId, (milliseconds, driverId, lap)) AS driverId,
              arg_min(lap, (milliseconds, driverId, lap)) AS lap, MIN(milliseconds) AS milliseconds
       FROM laps GROUP BY raceId)"""

LED_EVERY_LAP_SQL = f"""
WITH {_SLAM_LAP_CTE}
SELECT raceId, driverId, n_laps FROM lel
"""


def race_fastest_lap(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Per race, the lap row with the least time; ties to the lower driverId, then lap."""
    # The least time of each lap of a car comes first, which needs no order among whole rows.
    best = lap_times.groupBy("raceId", "driverId", "lap").agg(F.min("milliseconds").alias("milliseconds"))
    best = best.groupBy("raceId").agg(F.min(F.struct("milliseconds", "driverId", "lap")).alias("_b"))
    return best.join(_races_from(races, SLAM_SINCE), "raceId", "left_semi").select(
        "raceId", F.col("_b.driverId").alias("driverId"), F.col("_b.lap").alias("lap"),
        F.col("_b.milliseconds").alias("milliseconds"),
    )


RACE_FASTEST_LAP_SQL = f"""
WITH {_SLAM_LAP_CTE}
SELECT raceId, driverId, lap, milliseconds FROM fl
"""


def grand_slam_flags(
    res: DataFrame, lap_times: DataFrame, races: DataFrame, since: int = SLAM_SINCE, min_laps: int = MIN_LAPS
) -> DataFrame:
    """Per matched result from ``since``: won, led_all, fastest, n_laps, short_race and slam.

    The lap table is shuffled once and reduced to one row per car and race
    (``car_lap_facts``).  The result rows join those car rows as marker rows
    of one union, and windows over a race's rows (its cars and results, a
    bounded set) give each result the race length, the race's fastest lap and
    its own car's lead laps.  So every lap-derived input is consumed once and
    no join fans out; races without lap rows keep their results with false
    flags and null ``n_laps``, and a shared drive's rows get the same flags.
    """
    null = {c: F.lit(None).cast(t) for c, t in (("resultId", "long"), ("positionText", "string"), ("grid", "int"), ("race", "string"), ("date", "date"))}
    cars = car_lap_facts(lap_times, races, since).select(
        "raceId", "driverId", "year", "lead_n", "lead_lo", "lead_hi", "last_lap", "best_ms",
        *[v.alias(k) for k, v in null.items()],
    )
    facts = {"lead_n": "long", "lead_lo": "int", "lead_hi": "int", "last_lap": "int", "best_ms": "long"}
    entries = res.filter(F.col("year") >= since).select(
        "raceId", "driverId", "year", *[F.lit(None).cast(t).alias(c) for c, t in facts.items()],
        "resultId", "positionText", "grid", "race", "date",
    )
    car = Window.partitionBy("raceId", "driverId")
    rows = _race_level(cars.unionByName(entries)).withColumns(
        {
            "lead_n": F.max("lead_n").over(car),
            "lead_lo": F.min("lead_lo").over(car),
            "lead_hi": F.max("lead_hi").over(car),
        }
    ).filter(F.col("resultId").isNotNull())
    n = F.col("n_laps")
    won = F.coalesce(F.col("positionText") == "1", F.lit(False))
    led_all = F.coalesce(_leads_all(n), F.lit(False))
    fast = F.coalesce(F.col("race_best.driverId") == F.col("driverId"), F.lit(False))
    short = F.coalesce(n < min_laps, F.lit(False))
    pole = F.coalesce(F.col("grid") == 1, F.lit(False))
    return rows.select(
        "resultId", "raceId", "driverId", "year",
        won.alias("won"), led_all.alias("led_all"), fast.alias("fastest"), n.alias("n_laps"), short.alias("short_race"),
        (won & pole & led_all & fast & ~short).alias("slam"),
        pole.alias("_pole"), "race", "date",
    )


FLAG_COLUMNS = ["resultId", "raceId", "driverId", "year", "won", "led_all", "fastest", "n_laps", "short_race", "slam"]

_FLAGS_CTE = f"""{RES_CTE}, {_SLAM_LAP_CTE},
gf AS (
  SELECT r.resultId, r.raceId, r.driverId, r.year, r.race, r.date,
         coalesce(r.positionText = '1', false) AS won, (lel.driverId IS NOT NULL) AS led_all,
         (fl.driverId IS NOT NULL) AS fastest, len.n_laps, coalesce(len.n_laps < {MIN_LAPS}, false) AS short_race,
         coalesce(r.grid = 1, false) AS pole
  FROM res r
  LEFT JOIN len ON r.raceId = len.raceId
  LEFT JOIN lel ON r.raceId = lel.raceId AND r.driverId = lel.driverId
  LEFT JOIN fl ON r.raceId = fl.raceId AND r.driverId = fl.driverId
  WHERE r.year >= {SLAM_SINCE}
),
g AS (SELECT gf.*, won AND pole AND led_all AND fastest AND NOT short_race AS slam FROM gf)"""

GRAND_SLAM_FLAGS_SQL = f"""
WITH {_FLAGS_CTE}
SELECT resultId, raceId, driverId, year, won, led_all, fastest, n_laps, short_race, slam FROM g
"""


def driver_slams(flags: DataFrame) -> DataFrame:
    """Every grand slam: result, driver, season, date, full race name and race length."""
    return flags.filter("slam").select(
        "resultId", "driverId", "year", "date", "race", F.col("n_laps").alias("laps")
    )


DRIVER_SLAMS_SQL = f"""
WITH {_FLAGS_CTE}
SELECT resultId, driverId, year, date, race, n_laps AS laps FROM g WHERE slam
"""


def excluded_slams(flags: DataFrame) -> DataFrame:
    """Entries meeting every slam condition except the minimum race length."""
    cond = F.col("won") & F.col("_pole") & F.col("led_all") & F.col("fastest") & F.col("short_race")
    return flags.filter(cond).select(
        "resultId", "driverId", "year", "race", F.col("n_laps").alias("laps")
    )


EXCLUDED_SLAMS_SQL = f"""
WITH {_FLAGS_CTE}
SELECT resultId, driverId, year, race, n_laps AS laps FROM g WHERE won AND pole AND led_all AND fastest AND short_race
"""


def slam_leaders(flags: DataFrame, res: DataFrame, results: DataFrame, drivers: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` drivers with most slams: span of slam years, career starts and seasons, slam races.

    One aggregate over the slam rows gives each driver's count, years and race
    list (bounded by its slams); the global top ``n`` is then joined to
    per-driver career counts, so the lap-derived flags are consumed once.
    """
    per_driver = flags.filter("slam").groupBy("driverId").agg(
        F.count(F.lit(1)).alias("slams"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sort_array(F.collect_list(F.struct("date", "raceId", "year", strip_grand_prix("race").alias("race")))).alias("_r"),
    )
    order = [F.col("slams").desc(), F.col("driverId").asc()]
    top = per_driver.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    starts = results.groupBy("driverId").agg(F.count(F.lit(1)).alias("starts"))
    seasons = res.groupBy("driverId").agg(F.count_distinct("year").alias("seasons"))
    names = drivers.select("driverId", display_name().alias("driver"))
    return (
        top.join(names, "driverId", "left")
        .join(starts, "driverId", "left")
        .join(seasons, "driverId", "left")
        .select(
            "rank", "driverId", "driver", "slams", "first_year", "last_year",
            F.coalesce(F.col("starts"), F.lit(0)).cast("long").alias("starts"),
            F.coalesce(F.col("seasons"), F.lit(0)).cast("long").alias("seasons"),
            F.transform("_r", lambda x: F.struct(x["year"].alias("year"), x["race"].alias("race"))).alias("races"),
        )
    )


SLAM_LEADERS_SQL = f"""
WITH {_FLAGS_CTE},
c AS (SELECT driverId, COUNT(*) AS slams, MIN(year) AS first_year, MAX(year) AS last_year FROM g WHERE slam
      GROUP BY driverId),
rk AS (SELECT c.*, row_number() OVER (ORDER BY slams DESC, driverId) AS rank FROM c),
st AS (SELECT driverId, COUNT(*) AS starts FROM results GROUP BY driverId),
se AS (SELECT driverId, COUNT(DISTINCT year) AS seasons FROM res GROUP BY driverId),
rl AS (SELECT driverId, list({{'year': year, 'race': replace(race, ' Grand Prix', '')}} ORDER BY date, raceId) AS races
       FROM g WHERE slam GROUP BY driverId)
SELECT CAST(rk.rank AS INTEGER) AS rank, rk.driverId, d.forename || ' ' || d.surname AS driver, rk.slams,
       rk.first_year, rk.last_year, st.starts, se.seasons, rl.races
FROM rk LEFT JOIN drivers d ON rk.driverId = d.driverId LEFT JOIN st ON rk.driverId = st.driverId
LEFT JOIN se ON rk.driverId = se.driverId LEFT JOIN rl ON rk.driverId = rl.driverId
WHERE rk.rank <= 8
"""


def slam_totals(flags: DataFrame, since: int = SLAM_SINCE, min_laps: int = MIN_LAPS) -> DataFrame:
    """One row: total slams, distinct seasons with matched results from ``since``, and the two thresholds.

    ``flags`` holds one row per matched result from ``since``, so its years are
    exactly the seasons covered.
    """
    return flags.agg(
        F.count_if(F.col("slam")).alias("total"),
        F.count_distinct("year").alias("seasons_covered"),
        F.lit(min_laps).cast("int").alias("min_laps"),
        F.lit(since).cast("int").alias("since"),
    )


SLAM_TOTALS_SQL = f"""
WITH {_FLAGS_CTE}
SELECT (SELECT COUNT(*) FROM g WHERE slam) AS total,
       (SELECT COUNT(DISTINCT year) FROM res WHERE year >= {SLAM_SINCE}) AS seasons_covered,
       {MIN_LAPS} AS min_laps, {SLAM_SINCE} AS since
"""
