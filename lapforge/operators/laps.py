"""Lap-table operators: laps led, lead share, pit masking and on-track moves.

``lap_times`` is by far the largest table.  The removal of exact copies, the pit
flags and the previous-lap window are all keyed by race and driver, so they share
one shuffle.  A car's race holds a bounded number of laps, so no partition grows
with the share of any one driver.
Aggregation to one row per car and race happens before anything is joined to
per-season tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapforge.functions.expressions import display_name, repeats_previous, round_half_even_ratio
from lapforge.functions.sql import RES_CTE, laps_cte, sql_round_ratio
from lapforge.sources.storage import materialize, partitions_for, run_folder, spread

SINCE = 2015
LAP_COLUMNS = ["raceId", "driverId", "lap", "position", "milliseconds"]


def _calendar(races: DataFrame, since: int) -> DataFrame:
    return races.filter(F.col("year") >= since).select("raceId", "year")


def season_laps(lap_times: DataFrame, races: DataFrame, since: int = SINCE) -> DataFrame:
    """Distinct lap rows of races from ``since`` on, tagged with their year."""
    return (
        lap_times.select(*LAP_COLUMNS)
        .join(_calendar(races, since), "raceId")
        .dropDuplicates(LAP_COLUMNS + ["year"])
        .select(*LAP_COLUMNS, "year")
    )


SEASON_LAPS_SQL = f"""
WITH {laps_cte(SINCE)}
SELECT raceId, driverId, lap, position, milliseconds, year FROM laps
"""


def lead_laps(lap_times: DataFrame, races: DataFrame, since: int = SINCE) -> DataFrame:
    """Distinct position-1 lap rows from ``since``; the filter reaches the Parquet scan."""
    return season_laps(lap_times.filter(F.col("position") == 1), races, since)


def laps_led(lead: DataFrame) -> DataFrame:
    """Per season and driver, laps completed in first place (``lead`` from ``lead_laps``)."""
    return lead.groupBy("year", "driverId").agg(F.count(F.lit(1)).alias("laps_led"))


LAPS_LED_SQL = f"""
WITH {laps_cte(SINCE)}
SELECT year, driverId, COUNT(*) AS laps_led FROM laps WHERE position = 1 GROUP BY year, driverId
"""


def season_lead_totals(led: DataFrame) -> DataFrame:
    """Per season, the total of lead laps, from the per-driver ``laps_led`` rows.

    One row per calendar year, so it is broadcast where it is joined back.
    """
    return led.groupBy("year").agg(F.sum("laps_led").cast("long").alias("season_lead_laps"))


def lead_share(laps: DataFrame) -> DataFrame:
    """Per season and driver with any lap row: laps led, the season total and the share.

    The season total comes from a second, tiny aggregate joined back on year,
    not from a window over the lap table.
    """
    per_driver = laps.groupBy("year", "driverId").agg(F.count_if(F.col("position") == 1).alias("laps_led"))
    totals = F.broadcast(season_lead_totals(per_driver))
    return per_driver.join(totals, "year").select(
        "year", "driverId", "laps_led", "season_lead_laps",
        F.coalesce(
            round_half_even_ratio("laps_led * 100", "season_lead_laps", 1), F.lit(0.0)
        ).alias("pct_laps_led"),
    )


LEAD_SHARE_SQL = f"""
WITH {laps_cte(SINCE)},
d AS (SELECT year, driverId, COUNT(*) FILTER (WHERE position = 1) AS laps_led FROM laps GROUP BY year, driverId),
t AS (SELECT year, SUM(laps_led) AS season_lead_laps FROM d GROUP BY year)
SELECT d.year, d.driverId, d.laps_led, CAST(t.season_lead_laps AS BIGINT) AS season_lead_laps,
       coalesce({sql_round_ratio('d.laps_led * 100', 't.season_lead_laps', 1)}, 0.0) AS pct_laps_led
FROM d JOIN t ON d.year = t.year
"""


def lap_leaders_by_season(led: DataFrame, seasons: DataFrame, drivers: DataFrame, n: int = 5) -> DataFrame:
    """Per scored season, the ``n`` drivers with most laps led, with name and share of lead laps."""
    totals = season_lead_totals(led)
    w = Window.partitionBy("year").orderBy(F.col("laps_led").desc(), F.col("driverId").asc())
    names = drivers.select("driverId", display_name().alias("driver"))
    top = (
        led.join(seasons, "year", "left_semi")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
    )
    return (
        top.join(totals, "year")
        .join(names, "driverId", "left")
        .select(
            "year", "rank", "driverId", "driver", "laps_led",
            round_half_even_ratio("laps_led * 100", "season_lead_laps", 1).alias("pct"),
        )
    )


LAP_LEADERS_BY_SEASON_SQL = f"""
WITH {RES_CTE}, {laps_cte(SINCE)},
d AS (SELECT year, driverId, COUNT(*) AS laps_led FROM laps WHERE position = 1 GROUP BY year, driverId),
t AS (SELECT year, SUM(laps_led) AS tot FROM d GROUP BY year),
s AS (SELECT DISTINCT year FROM res WHERE year >= {SINCE}),
r AS (SELECT d.*, row_number() OVER (PARTITION BY d.year ORDER BY laps_led DESC, driverId) AS rank
      FROM d WHERE d.year IN (SELECT year FROM s))
SELECT r.year, CAST(r.rank AS INTEGER) AS rank, r.driverId, dr.forename || ' ' || dr.surname AS driver, r.laps_led,
       {sql_round_ratio('r.laps_led * 100', 't.tot', 1)} AS pct
FROM r JOIN t ON r.year = t.year LEFT JOIN drivers dr ON r.driverId = dr.driverId
WHERE r.rank <= 5
"""


def flagged_laps(lap_times: DataFrame, pit_stops: DataFrame, races: DataFrame, since: int = SINCE) -> DataFrame:
    """Distinct lap rows from ``since`` with ``pit_in``, ``pit_out``, the previous position and its presence.

    Pit stops enter as marker rows in the same union as the laps, and all
    windows run over a car's race in one order, so the lap table is shuffled and
    sorted once.  In that order copies follow one another and a lap's stops come
    before it.  Laps of earlier seasons are dropped before that where the
    calendar is broadcast.  A stop without a lap row marks nothing.
    """
    laps = lap_times.select(*LAP_COLUMNS, F.lit(True).alias("_driven"))
    stops = pit_stops.select(
        "raceId", "driverId", "lap",
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("long").alias("milliseconds"),
        F.lit(False).alias("_driven"),
    )
    rows = spread(laps.unionByName(stops).join(_calendar(races, since), "raceId"), partitions_for(lap_times), "raceId", "driverId")
    by_car = Window.partitionBy("raceId", "driverId")
    order = ["lap", "_driven", "position", "milliseconds"]
    in_order, by_lap = by_car.orderBy(*order), by_car.orderBy("lap")
    last_stop = F.max(F.when(~F.col("_driven"), F.col("lap"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    marked = rows.select("*", repeats_previous(in_order, *order).alias("_copy"), last_stop.alias("_last_stop"))
    distinct_laps = marked.filter("_driven AND NOT _copy").withColumn("pit_in", F.col("_last_stop").eqNullSafe(F.col("lap")))
    return distinct_laps.select(
        *LAP_COLUMNS, "year", "pit_in",
        F.coalesce(F.lag("pit_in").over(by_lap), F.lit(False)).alias("pit_out"),
        F.lag("position").over(by_lap).alias("prev_position"),
        (F.row_number().over(by_lap) > 1).alias("has_prev"),
    )


def pit_flags(flagged: DataFrame) -> DataFrame:
    """Each lap row from 2015 with its pit in-lap and out-lap flags."""
    return flagged.select("raceId", "driverId", "lap", "year", "position", "pit_in", "pit_out")


_PIT_CTE = f"""{laps_cte(SINCE)},
p AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
f AS (
  SELECT l.*, (p.lap IS NOT NULL) AS pit_in FROM laps l
  LEFT JOIN p ON l.raceId = p.raceId AND l.driverId = p.driverId AND l.lap = p.lap
),
g AS (
  SELECT f.*, coalesce(lag(pit_in) OVER w, false) AS pit_out, lag(position) OVER w AS prev_position,
         row_number() OVER w > 1 AS has_prev
  FROM f WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap)
),
c AS (
  SELECT raceId, driverId, lap, year, prev_position - position AS delta FROM g
  WHERE has_prev AND NOT pit_in AND NOT pit_out
)"""

PIT_FLAGS_SQL = f"""
WITH {_PIT_CTE}
SELECT raceId, driverId, lap, year, position, pit_in, pit_out FROM g
"""


def lap_deltas(flagged: DataFrame) -> DataFrame:
    """Clean lap-to-lap place changes: not an in-lap or out-lap, and not the car's first row."""
    delta = F.col("prev_position") - F.col("position")
    return flagged.filter(F.col("has_prev") & ~F.col("pit_in") & ~F.col("pit_out")).select(
        "raceId", "driverId", "lap", "year",
        delta.alias("delta"),
        F.greatest(delta, F.lit(0)).alias("gained"),
        F.greatest(-delta, F.lit(0)).alias("lost"),
    )


LAP_DELTAS_SQL = f"""
WITH {_PIT_CTE}
SELECT raceId, driverId, lap, year, delta, greatest(delta, 0) AS gained, greatest(-delta, 0) AS lost FROM c
"""


def car_facts(flagged: DataFrame) -> DataFrame:
    """Per car and race: ``laps_led`` (position-1 rows), ``gained``/``lost`` and ``clean_laps`` (the counted lap-to-lap moves)."""
    delta = F.col("prev_position") - F.col("position")
    clean = F.col("has_prev") & ~F.col("pit_in") & ~F.col("pit_out")
    return flagged.groupBy("raceId", "driverId", "year").agg(
        F.count_if(F.col("position") == 1).alias("laps_led"),
        F.coalesce(F.sum(F.when(clean, F.greatest(delta, F.lit(0)))), F.lit(0)).alias("gained"),
        F.coalesce(F.sum(F.when(clean, F.greatest(-delta, F.lit(0)))), F.lit(0)).alias("lost"),
        F.count_if(clean).alias("clean_laps"),
    )


def season_lap_facts(flagged: DataFrame) -> DataFrame:
    """Per season and driver, every lap measure from one pass over the flagged lap rows.

    The ``car_facts`` of each race and ``starts`` (races with lap rows) are
    summed per season and driver, so lead share, on-track moves and the
    overtaking pool all read one aggregate and the lap table is shuffled once.
    """
    return car_facts(flagged).groupBy("year", "driverId").agg(
        F.sum("laps_led").cast("long").alias("laps_led"),
        F.sum("gained").cast("long").alias("gained"),
        F.sum("lost").cast("long").alias("lost"),
        F.sum("clean_laps").cast("long").alias("clean_laps"),
        F.count(F.lit(1)).alias("starts"),
    )


def car_moves(deltas: DataFrame) -> DataFrame:
    """Places gained and lost per car and race; the per-race reduction before any season join."""
    return deltas.groupBy("raceId", "driverId", "year").agg(
        F.sum("gained").cast("long").alias("gained"), F.sum("lost").cast("long").alias("lost")
    )


def position_moves(deltas: DataFrame) -> DataFrame:
    """Per season and driver, on-track places gained and lost and their ratio (2 dp)."""
    return (
        car_moves(deltas)
        .groupBy("year", "driverId")
        .agg(F.sum("gained").cast("long").alias("gained"), F.sum("lost").cast("long").alias("lost"))
        .withColumn("gain_ratio", round_half_even_ratio("gained", "lost", 2))
    )


POSITION_MOVES_SQL = f"""
WITH {_PIT_CTE},
m AS (SELECT year, driverId, SUM(greatest(delta, 0)) AS gained, SUM(greatest(-delta, 0)) AS lost
      FROM c GROUP BY year, driverId)
SELECT year, driverId, CAST(gained AS BIGINT) AS gained, CAST(lost AS BIGINT) AS lost,
       {sql_round_ratio('gained', 'lost', 2)} AS gain_ratio
FROM m
"""


def overtake_pool(flagged: DataFrame, results: DataFrame, races: DataFrame, min_starts: int = 10) -> DataFrame:
    """Per season, drivers with a counted move and at least ``min_starts`` races with laps.

    Unrounded ``_ratio`` is kept for ranking; ``ratio`` and ``avg_grid`` are rounded
    half to even (2 and 1 dp).  Starts and moves come from one lap aggregate.
    """
    return overtake_pool_of(season_lap_facts(flagged), results, races, min_starts)


def overtake_pool_of(facts: DataFrame, results: DataFrame, races: DataFrame, min_starts: int = 10) -> DataFrame:
    """``overtake_pool`` from ``season_lap_facts`` output."""
    pool = facts.filter((F.col("clean_laps") > 0) & (F.col("starts") >= min_starts))
    grid = F.nullif(F.col("grid"), F.lit(0))
    grids = (
        results.select("raceId", "driverId", grid.alias("grid"))
        .join(races.select("raceId", "year"), "raceId")
        .groupBy("year", "driverId")
        .agg(F.sum("grid").alias("_gs"), F.count("grid").alias("_gn"))
    )
    return pool.join(grids, ["year", "driverId"], "left").select(
        "year", "driverId", "starts", "gained", "lost",
        F.try_divide(F.col("gained").cast("double"), F.nullif(F.col("lost"), F.lit(0))).alias("_ratio"),
        round_half_even_ratio("gained", "lost", 2).alias("ratio"),
        round_half_even_ratio("_gs", "_gn", 1).alias("avg_grid"),
    )


POOL_COLUMNS = ["year", "driverId", "starts", "gained", "lost", "ratio", "avg_grid"]

_POOL_CTE = f"""{_PIT_CTE},
m AS (SELECT year, driverId, SUM(greatest(delta, 0)) AS gained, SUM(greatest(-delta, 0)) AS lost
      FROM c GROUP BY year, driverId),
st AS (SELECT year, driverId, COUNT(DISTINCT raceId) AS starts FROM laps GROUP BY year, driverId),
gr AS (SELECT ra.year, r.driverId, SUM(NULLIF(r.grid, 0)) AS gs, COUNT(NULLIF(r.grid, 0)) AS gn
       FROM results r JOIN races ra ON r.raceId = ra.raceId GROUP BY ra.year, r.driverId),
pool AS (
  SELECT m.year, m.driverId, st.starts, CAST(m.gained AS BIGINT) AS gained, CAST(m.lost AS BIGINT) AS lost,
         m.gained / NULLIF(m.lost, 0) AS uratio,
         {sql_round_ratio('m.gained', 'm.lost', 2)} AS ratio, {sql_round_ratio('gr.gs', 'gr.gn', 1)} AS avg_grid
  FROM m JOIN st ON m.year = st.year AND m.driverId = st.driverId
  LEFT JOIN gr ON m.year = gr.year AND m.driverId = gr.driverId
  WHERE st.starts >= 10
)"""

OVERTAKE_POOL_SQL = f"""
WITH {_POOL_CTE}
SELECT year, driverId, starts, gained, lost, ratio, avg_grid FROM pool
"""


def _gained_place(pool: DataFrame) -> DataFrame:
    """``pool`` with each driver's ``place`` in its season by places gained, and the season's ``pool_size``.

    A driver's place is the number of drivers with more places gained plus its
    turn among those with as many.  So a season's drivers are only counted per
    value, and never sorted in one task.
    """
    pool = materialize(pool, run_folder(pool.sparkSession, "overtake-pool"))
    counts = pool.groupBy("year", "gained").agg(F.count(F.lit(1)).alias("_n"))
    season = Window.partitionBy("year")
    more = season.orderBy(F.col("gained").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ahead = counts.select(
        "year", "gained", F.coalesce(F.sum("_n").over(more), F.lit(0)).alias("_ahead"), F.sum("_n").over(season).alias("pool_size")
    )
    turn = F.row_number().over(Window.partitionBy("year", "gained").orderBy("driverId"))
    return pool.withColumn("_turn", turn).join(ahead, ["year", "gained"]).withColumn("place", (F.col("_ahead") + F.col("_turn")).cast("int"))


def overtake_rank(pool: DataFrame) -> DataFrame:
    """Per season, each pool driver's place by places gained and the pool size."""
    return _gained_place(pool).select("year", "driverId", "place", "pool_size")


OVERTAKE_RANK_SQL = f"""
WITH {_POOL_CTE}
SELECT year, driverId, CAST(row_number() OVER (PARTITION BY year ORDER BY gained DESC, driverId) AS INTEGER) AS place,
       COUNT(*) OVER (PARTITION BY year) AS pool_size
FROM pool
"""


def overtakes_by_volume(pool: DataFrame, drivers: DataFrame, n: int = 10, pin: int | None = 501) -> DataFrame:
    """Per season, the ``n`` pool drivers with most places gained, plus ``pin`` wherever it places."""
    placed = _gained_place(pool)
    keep = F.col("place") <= n
    is_subject = F.lit(False) if pin is None else (F.col("driverId") == F.lit(pin))
    if pin is not None:
        keep = keep | is_subject
    names = drivers.select("driverId", display_name().alias("driver"))
    return (
        placed.filter(keep)
        .join(names, "driverId", "left")
        .select(
            "year", "place", "driverId", "driver", "gained", "lost", "ratio", "avg_grid",
            is_subject.alias("is_subject"),
        )
    )


OVERTAKES_BY_VOLUME_SQL = f"""
WITH {_POOL_CTE},
pl AS (SELECT pool.*, row_number() OVER (PARTITION BY year ORDER BY gained DESC, driverId) AS place FROM pool)
SELECT pl.year, CAST(place AS INTEGER) AS place, pl.driverId, d.forename || ' ' || d.surname AS driver,
       gained, lost, ratio, avg_grid, pl.driverId = 501 AS is_subject
FROM pl LEFT JOIN drivers d ON pl.driverId = d.driverId
WHERE place <= 10 OR pl.driverId = 501
"""


def overtakes_by_ratio(pool: DataFrame, drivers: DataFrame, n: int = 8) -> DataFrame:
    """Per season, the ``n`` pool drivers with the best unrounded gained/lost ratio, nulls last."""
    w = Window.partitionBy("year").orderBy(F.col("_ratio").desc_nulls_last(), F.col("driverId").asc())
    names = drivers.select("driverId", display_name().alias("driver"))
    return (
        pool.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .join(names, "driverId", "left")
        .select("year", "rank", "driverId", "driver", "gained", "lost", "ratio", "avg_grid")
    )


OVERTAKES_BY_RATIO_SQL = f"""
WITH {_POOL_CTE},
rk AS (SELECT pool.*, row_number() OVER (PARTITION BY year ORDER BY uratio DESC NULLS LAST, driverId) AS rank
       FROM pool)
SELECT rk.year, CAST(rank AS INTEGER) AS rank, rk.driverId, d.forename || ' ' || d.surname AS driver,
       gained, lost, ratio, avg_grid
FROM rk LEFT JOIN drivers d ON rk.driverId = d.driverId
WHERE rank <= 8
"""
