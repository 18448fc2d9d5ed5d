"""Chances of a podium, from the starting slot and from how driver and team did against such chances before.

The first estimate is the podium share of the entry's starting slot in earlier
seasons.  A driver's form is by how much the driver's earlier results beat
their estimates, a team's form likewise.  Each is added with the weight that
fits the earlier seasons best, and only if those show beyond doubt that it helps.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapforge.functions.expressions import finishing_place
from lapforge.sources.storage import materialize, run_folder

# Starts without surprise added to everyone's record, so that a few results do not make a form.
STEADY_STARTS = 10
# Standard errors by which a form's weight must exceed zero.
DOUBT = 3


def _with_form(entries: DataFrame, of: str, past: Column) -> DataFrame:
    """``entries`` with ``chance`` corrected by the form of the driver or team named in column ``of``.

    Results are first added up per day, and a calendar has a bounded number of
    days, so no window grows with the number of entries.
    """
    spark = entries.sparkSession
    surprise = F.col("podium").cast("double") - F.col("chance")
    before = Window.partitionBy(of).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    days = entries.groupBy(of, "day").agg(F.sum(surprise).alias("surprise"), F.count(F.lit(1)).alias("starts"))
    days = days.select(of, "day", (F.sum("surprise").over(before) / (F.sum("starts").over(before) + STEADY_STARTS)).alias("form"))
    rated = entries.join(days, [of, "day"], "left").withColumn("form", F.coalesce("form", F.lit(0.0)))
    rated = materialize(rated, run_folder(spark, "podium-form"))
    fit = rated.filter(past).agg(
        F.sum(F.col("form") * surprise).alias("both"), F.sum(F.col("form") ** 2).alias("form"), F.sum(surprise**2).alias("surprise"), F.count(F.lit(1)).alias("n")
    ).first()
    helps = fit.form and fit.both > DOUBT * sqrt(fit.form * fit.surprise / fit.n)
    chance = F.col("chance") + F.lit(fit.both / fit.form if helps else 0.0) * F.col("form")
    return rated.withColumn("chance", F.greatest(F.lit(0.0), F.least(F.lit(1.0), chance))).drop("form")


def podium_chances(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per entry of the latest season with results: whether it reached the podium, and its chance before the start.

    A slot that nobody started from in earlier seasons gets the share of all
    entries; without earlier seasons every first estimate is one half.
    """
    calendar = races.select("raceId", "year", F.unix_date("date").alias("day"))
    podium = F.coalesce(finishing_place("positionText") <= 3, F.lit(False)).alias("podium")
    entries = results.select("resultId", "raceId", "driverId", "constructorId", "grid", podium).join(calendar, "raceId")
    entries = materialize(entries, run_folder(results.sparkSession, "podium-entries"))
    latest = F.lit(entries.agg(F.max("year")).first()[0])
    past = F.col("year") < latest
    share = F.avg(F.col("podium").cast("double"))
    overall = entries.filter(past).agg(share).first()[0]
    slots = entries.filter(past).groupBy("grid").agg(share.alias("chance"))
    rated = entries.join(slots, "grid", "left").withColumn("chance", F.coalesce("chance", F.lit(0.5 if overall is None else overall)))
    for of in ("driverId", "constructorId"):
        rated = _with_form(rated, of, past)
    return rated.filter(F.col("year") == latest).select("resultId", "raceId", "driverId", "podium", "chance")
