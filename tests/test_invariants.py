"""Relations that must hold between query results, on sf0.01."""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import functions as F

from lapforge.functions.expressions import round_half_even_ratio
from lapforge.plans import jobs


def test_rounding_equals_exact_fraction_rounding(spark):
    rng = random.Random(7)
    cases = [(rng.randint(-10**6, 10**6), rng.randint(1, 5000), rng.randint(0, 3)) for _ in range(3000)]
    cases += [(n * 5, 10 ** (k + 1) // 10 * 2, k) for n in range(-50, 50) for k in range(3)]
    df = spark.createDataFrame(cases, "a long, b long, k int")
    got = {}
    for k in range(4):
        for r in df.filter(F.col("k") == k).select("a", "b", round_half_even_ratio("a", "b", k).alias("v")).collect():
            got[(r.a, r.b, k)] = r.v
    for a, b, k in cases:
        want = round(Fraction(a, b), k)  # Fraction rounds half to even exactly
        assert got[(a, b, k)] == float(want), (a, b, k)


def test_season_counts_are_ordered(spark, sf001):
    bad = jobs.season_results(spark, sf001).filter(
        (F.col("wins") > F.col("podiums")) | (F.col("podiums") > F.col("races") - F.col("dnf"))
    )
    assert bad.count() == 0


def test_lead_laps_sum_to_season_total(spark, sf001):
    share = jobs.lead_share(spark, sf001)
    per_year = share.groupBy("year").agg(F.sum("laps_led").alias("s"), F.max("season_lead_laps").alias("t"),
                                          F.min("season_lead_laps").alias("u"))
    assert per_year.filter((F.col("s") != F.col("t")) | (F.col("t") != F.col("u"))).count() == 0


def test_last_title_fight_round_equals_season_points(spark, sf001):
    fight = jobs.title_fight(spark, sf001)
    last = fight.groupBy("year", "driverId").agg(F.max_by("cum_points", "round").alias("last"))
    points = jobs.round_points(spark, sf001).filter("year >= 2015").groupBy("year", "driverId").agg(F.sum("points").alias("p"))
    joined = last.join(points, ["year", "driverId"], "full")
    assert joined.filter(F.abs(F.col("last") - F.col("p")) > 1e-9).count() == 0
    assert joined.filter(F.col("last").isNull() | F.col("p").isNull()).count() == 0


def test_split_ranges_cover_the_season(spark, sf001):
    split = jobs.season_split(spark, sf001).groupBy("year", "driverId").agg(
        F.sum("races").alias("races"), F.sum("wins").alias("wins"), F.sum("dnf").alias("dnf"))
    season = jobs.season_results(spark, sf001).select("year", "driverId", "races", "wins", "dnf")
    rounds_in_range = jobs.race_timeline(spark, sf001).filter("year >= 2015").agg(F.max("round")).first()[0] <= 24
    if rounds_in_range:
        assert sorted(map(tuple, split.collect())) == sorted(map(tuple, season.collect()))


def test_summary_agrees_with_its_parts(spark, sf001):
    summary = jobs.season_summary(spark, sf001)
    moves = jobs.position_moves(spark, sf001)
    joined = summary.join(moves.withColumnRenamed("gained", "g").withColumnRenamed("lost", "l")
                          .withColumnRenamed("gain_ratio", "r"), ["year", "driverId"])
    assert joined.filter((F.col("gained") != F.col("g")) | (F.col("lost") != F.col("l"))).count() == 0
    assert summary.filter(F.col("points") != F.col("race_points") + F.col("sprint_points")).count() == 0


def test_ratios_are_null_never_nan(spark, odd):
    """Empty means and zero-loss ratios come out as null, so JSON output stays valid."""
    for name in ("season_summary", "position_moves", "overtake_pool", "driver_profiles", "profile_axis_shares",
                 "season_quali_gap", "season_split", "qualifying_summary", "lead_share"):
        df = getattr(jobs, name)(spark, odd)
        doubles = [c for c, t in df.dtypes if t == "double"]
        if doubles:
            row = df.select(*[F.count_if(F.isnan(c)).alias(c) for c in doubles]).first()
            assert all(v == 0 for v in row), (name, row)
