"""Cross-era profiles of the leading race winners, and their chart-axis shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapforge.functions.expressions import display_name, last_token, round_half_even_ratio
from lapforge.functions.sql import RES_CTE, sql_round_ratio
from lapforge.operators.results import top_winners

# The six profile measures, in chart order.
AXES = ["starts", "points", "podium", "pole", "win", "titles"]


def driver_profiles(res: DataFrame, finals: DataFrame, drivers: DataFrame, n: int = 30) -> DataFrame:
    """Profiles of the ``n`` leading winners: starts, span, era, rates (1 dp) and titles.

    Rates are percentages of all matched entries, retirements included.  The
    pool is picked first, and only its drivers' rows are aggregated.
    """
    pool = top_winners(res, n).select("driverId", F.col("rank").alias("_pool_rank"))
    fin = F.col("fin")
    stats = (
        res.join(pool.select("driverId"), "driverId", "left_semi")
        .groupBy("driverId")
        .agg(
            F.count(F.lit(1)).alias("starts"),
            F.count_if(fin == 1).alias("_w"),
            F.count_if(F.col("grid") == 1).alias("_p"),
            F.count_if(fin <= 3).alias("_pod"),
            F.count_if(F.col("points") > 0).alias("_pts"),
            F.min("year").alias("_first"),
            F.max("year").alias("_last"),
        )
    )
    titles = (
        finals.filter(F.col("position") == 1)
        .join(pool.select("driverId"), "driverId", "left_semi")
        .groupBy("driverId")
        .agg(F.count(F.lit(1)).alias("_t"))
    )
    name = display_name()
    names = drivers.select("driverId", name.alias("driver"), last_token(name).alias("last"))

    def rate(c: str):
        return round_half_even_ratio(f"{c} * 100", "starts", 1)

    prof = (
        pool.join(stats, "driverId")
        .join(names, "driverId", "left")
        .join(titles, "driverId", "left")
        .select(
            "_pool_rank", "driverId", "driver", "last", "starts",
            F.concat(F.col("_first").cast("string"), F.lit("–"), F.col("_last").cast("string")).alias("span"),
            F.col("_first").alias("era"),
            rate("_w").alias("win"), rate("_p").alias("pole"), rate("_pod").alias("podium"), rate("_pts").alias("points"),
            F.coalesce(F.col("_t"), F.lit(0)).cast("long").alias("titles"),
        )
    )
    order = Window.orderBy(F.col("win").desc(), F.col("_pool_rank").asc())
    return prof.select(F.row_number().over(order).cast("int").alias("order"), "*").drop("_pool_rank")


_PROFILES_CTE = f"""{RES_CTE},
w AS (SELECT driverId, COUNT(*) AS wins FROM res WHERE fin = 1 GROUP BY driverId),
pool AS (SELECT driverId, row_number() OVER (ORDER BY wins DESC, driverId) AS pr FROM w QUALIFY pr <= 30),
st AS (
  SELECT driverId, COUNT(*) AS starts, COUNT(*) FILTER (WHERE fin = 1) AS nw, COUNT(*) FILTER (WHERE grid = 1) AS np,
         COUNT(*) FILTER (WHERE fin <= 3) AS npod, COUNT(*) FILTER (WHERE points > 0) AS npts,
         MIN(year) AS fy, MAX(year) AS ly
  FROM res WHERE driverId IN (SELECT driverId FROM pool) GROUP BY driverId
),
s AS (SELECT ds.*, ra.year, ra.round FROM driver_standings ds JOIN races ra ON ds.raceId = ra.raceId),
fin AS (SELECT s.* FROM s JOIN (SELECT year, MAX(round) AS mr FROM s GROUP BY year) m ON s.year = m.year AND s.round = m.mr),
tt AS (SELECT driverId, COUNT(*) AS t FROM fin WHERE position = 1 GROUP BY driverId),
prof AS (
  SELECT pool.pr, st.driverId, d.forename || ' ' || d.surname AS driver,
         list_last(string_split_regex(regexp_replace(d.forename || ' ' || d.surname, '^\\s+|\\s+$', '', 'g'), '\\s+')) AS last,
         st.starts, CAST(st.fy AS VARCHAR) || '–' || CAST(st.ly AS VARCHAR) AS span, st.fy AS era,
         {sql_round_ratio('st.nw * 100', 'st.starts', 1)} AS win, {sql_round_ratio('st.np * 100', 'st.starts', 1)} AS pole,
         {sql_round_ratio('st.npod * 100', 'st.starts', 1)} AS podium,
         {sql_round_ratio('st.npts * 100', 'st.starts', 1)} AS points,
         CAST(coalesce(tt.t, 0) AS BIGINT) AS titles
  FROM pool JOIN st ON pool.driverId = st.driverId LEFT JOIN drivers d ON st.driverId = d.driverId
  LEFT JOIN tt ON st.driverId = tt.driverId
)"""

DRIVER_PROFILES_SQL = f"""
WITH {_PROFILES_CTE}
SELECT CAST(row_number() OVER (ORDER BY win DESC, pr) AS INTEGER) AS "order", driverId, driver, last, starts, span, era,
       win, pole, podium, points, titles
FROM prof
"""


def profile_axis_shares(profiles: DataFrame) -> DataFrame:
    """Each profile measure as a share of the pool's best on that axis; null when the best is 0."""
    long = profiles.select(
        "driverId",
        F.explode(F.array(*[F.struct(F.lit(a).alias("axis"), F.col(a).cast("double").alias("value")) for a in AXES])).alias("_a"),
    ).select("driverId", "_a.axis", "_a.value")
    best = long.groupBy("axis").agg(F.max("value").alias("_best"))
    return long.join(F.broadcast(best), "axis").select(
        "driverId", "axis", "value", F.try_divide(F.col("value"), F.nullif(F.col("_best"), F.lit(0.0))).alias("share")
    )


PROFILE_AXIS_SHARES_SQL = f"""
WITH {_PROFILES_CTE},
lg AS (
  SELECT driverId, 'starts' AS axis, CAST(starts AS DOUBLE) AS value FROM prof
  UNION ALL SELECT driverId, 'points', points FROM prof
  UNION ALL SELECT driverId, 'podium', podium FROM prof
  UNION ALL SELECT driverId, 'pole', pole FROM prof
  UNION ALL SELECT driverId, 'win', win FROM prof
  UNION ALL SELECT driverId, 'titles', CAST(titles AS DOUBLE) FROM prof
)
SELECT driverId, axis, value, value / NULLIF(MAX(value) OVER (PARTITION BY axis), 0) AS share FROM lg
"""


def era_neutral_profiles(res: DataFrame, drivers: DataFrame, n: int = 30, top: int = 6) -> DataFrame:
    """The leading winners' share of starts finished in the first ``top`` places, beside the points-finish rate.

    The points-finish rate depends on how many places each era's scoring
    system paid; a fixed finishing threshold compares eras on equal terms.
    Same pool and starts as ``driver_profiles``; rates are percentages of all
    matched entries, rounded half to even to 1 decimal.
    """
    pool = top_winners(res, n).select("driverId")
    fin = F.col("fin")
    stats = (
        res.join(pool, "driverId", "left_semi")
        .groupBy("driverId")
        .agg(
            F.count(F.lit(1)).alias("starts"),
            F.min("year").alias("era"),
            F.count_if(F.col("points") > 0).alias("_pts"),
            F.count_if(fin <= top).alias("_top"),
        )
    )
    names = drivers.select("driverId", display_name().alias("driver"))
    return stats.join(names, "driverId", "left").select(
        "driverId", "driver", "starts", "era",
        round_half_even_ratio("_pts * 100", "starts", 1).alias("points"),
        round_half_even_ratio("_top * 100", "starts", 1).alias(f"top{top}"),
    )


ERA_NEUTRAL_PROFILES_SQL = f"""
WITH {_PROFILES_CTE}
SELECT st.driverId, d.forename || ' ' || d.surname AS driver, st.starts, st.fy AS era,
       {sql_round_ratio('st.npts * 100', 'st.starts', 1)} AS points,
       {sql_round_ratio('(SELECT COUNT(*) FROM res r WHERE r.driverId = st.driverId AND r.fin <= 6) * 100', 'st.starts', 1)} AS top6
FROM st LEFT JOIN drivers d ON st.driverId = d.driverId
"""
