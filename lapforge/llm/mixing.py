"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the corpus by its weight, up to a number of copies
of everything it has.  Whole copies are allocated with certainty.  What is left
of a target is filled by a sample of fixed size in which longer documents are
likelier: every document draws random odds, divides them by its odds of
inclusion, and the lowest quotients are taken.  A document longer than what is
still missing is passed over and the draw goes on behind it, until none fits.
One last document, the one whose length comes closest, closes what stays open.

A source may hold most of the corpus, so its documents are never ranked in one
task: they are summed by bands of the quotient first, and only the band in which
the words run over is ordered row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lapforge.llm.rows import KEY, row_key
from lapforge.sources.storage import materialize, run_folder

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
# Where a document stands in its source's draw.
PLACE = ("rank", "row_hash", "doc_id")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = 3) -> DataFrame:
    """Per ``source``: ``source_size``, documents ``n`` and ``target`` words.

    Sources ordered by code point, null last, take the weights in turn.  The
    targets sum to all words.  A target is at most ``most_copies`` times its
    source's size; what that cuts off is shared among the rest by weight, until
    none is above.  That point is where all uncapped sources get the same number
    of words per weight, so it is found by ordering the sources by the level at
    which each meets its cap.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    order = W.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.array(*map(F.lit, weights))[turn])
    cap = most_copies * F.col("source_size")
    by_level = W.orderBy("cap_level", F.col("source").asc_nulls_last())
    below, above = by_level.rowsBetween(W.unboundedPreceding, -1), by_level.rowsBetween(0, W.unboundedFollowing)
    everyone = W.partitionBy()
    levels = weighted.withColumn("cap_level", cap / F.col("weight")).select(
        "*",
        F.row_number().over(by_level).alias("place"),
        ((F.sum("source_size").over(everyone) - F.coalesce(F.sum(cap).over(below), F.lit(0)))
         / F.sum("weight").over(above)).alias("level"),
    )
    # The first source whose cap lies at or above the level that its rank implies sets the level for all.
    level = F.min(F.when(F.col("cap_level") >= F.col("level"), F.struct("place", "level"))).over(everyone)["level"]
    target = F.least(cap.cast("double"), F.col("weight") * level)
    return levels.select("source", "source_size", "n", target.alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = 3, seed: int = 7) -> DataFrame:
    """Per document: ``doc_id``, ``row_hash``, ``size``, ``source_size``, ``target`` and ``copies`` the mix takes of it.

    ``size`` counts words (a null text has none), ``row_hash`` tells rows with
    equal ids apart.  A source's taken words miss its target by less than half
    of any document left out of the draw.  The draw depends on ids, texts and ``seed`` alone, so
    reruns agree.  Rows repeated with their id and text are taken or left together.
    """
    spark = docs.sparkSession
    row_hash = F.xxhash64("doc_id", "text")
    sizes = docs.select("doc_id", row_hash.alias("row_hash"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = materialize(sizes, run_folder(spark, "document-sizes"))
    targets = materialize(source_targets(sizes, weights, most_copies), run_folder(spark, "source-targets"))

    # Whole copies of everything, then the words still missing and the share of a copy that they are.
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    gap = F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))
    targets = targets.withColumn("whole", whole).withColumn("gap", gap).withColumnRenamed("source", "of")
    # Rows repeated with their id and text are one unit, so they fit or do not fit together.
    units = sizes.groupBy("source", "doc_id", "row_hash", "size").agg(F.count(F.lit(1)).alias("rows"))
    units = units.withColumn("words", F.col("size") * F.col("rows")).join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    units = units.withColumn("rank", _pareto_rank(seed)).withColumn("band", F.floor(F.col("rank") * F.ceil(F.sqrt("n"))))
    units = materialize(units, run_folder(spark, "ranked-documents"))

    gaps = _gaps(units, targets.select("of", F.floor("gap").alias("open")))
    fits_all = F.forall("gaps", lambda g: (F.struct(*PLACE) < g["place"]) | _fits(g["open"]))
    drawn = units.join(gaps, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("drawn", fits_all).drop("gaps")
    drawn = materialize(drawn, run_folder(spark, "drawn-documents"))
    copies = (F.col("whole") + (F.col("drawn") | F.col("closes")).cast("long")).alias("copies")
    mixed = _with_closing_document(drawn).select("doc_id", "row_hash", "size", "source_size", "target", copies, "rows")
    return mixed.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).drop("rows", "row")


def _fits(gap: Column) -> Column:
    return (gap > 0) & (F.col("words") <= gap)


def _gaps(units: DataFrame, opened: DataFrame) -> DataFrame:
    """Per source ``of``: ``gaps``, the words still missing (``open``) from each ``place`` in the draw on.

    The units that fit a gap are taken in order until one runs over; from its
    place on, what is left is the next gap.  A unit is drawn if it fits all gaps
    up to its place.
    """
    spark = units.sparkSession
    start = F.struct(F.lit(-1.0).alias("rank"), F.lit(0).cast("long").alias("row_hash"), F.lit(None).cast("long").alias("doc_id"))
    gap = materialize(opened.withColumn("place", start), run_folder(spark, "open-words"))
    gaps = gap
    while not gap.isEmpty():
        left = units.select("source", "band", "words", F.struct(*PLACE).alias("at")).join(gap, F.col("source").eqNullSafe(F.col("of")))
        left = left.filter((F.col("at") >= F.col("place")) & _fits(F.col("open"))).select("of", "band", "words", "at", "open")
        earlier = W.partitionBy("of").orderBy("band").rowsBetween(W.unboundedPreceding, -1)
        bands = left.groupBy("of", "band").agg(F.sum("words").alias("in_band"), F.first("open").alias("open"))
        bands = bands.withColumn("before", F.coalesce(F.sum("in_band").over(earlier), F.lit(0)))
        over = bands.filter((F.col("before") <= F.col("open")) & (F.col("before") + F.col("in_band") > F.col("open")))
        over = over.select(F.col("of").alias("over_of"), F.col("band").alias("over_band"), "before")
        ordered = left.join(over, F.col("of").eqNullSafe(F.col("over_of")) & (F.col("band") == F.col("over_band")))
        reached = F.col("before") + F.sum("words").over(W.partitionBy("of", "band").orderBy("at").rowsBetween(W.unboundedPreceding, W.currentRow))
        first = (
            ordered.withColumn("reached", reached).filter("reached > open")
            .groupBy("of").agg(F.min(F.struct("at", (F.col("open") - F.col("reached") + F.col("words")).alias("open"))).alias("next"))
        )
        gap = materialize(first.select("of", F.col("next.open").alias("open"), F.col("next.at").alias("place")), run_folder(spark, "open-words"))
        gaps = gaps.unionByName(gap)
    return materialize(gaps.groupBy("of").agg(F.collect_list(F.struct("place", "open")).alias("gaps")), run_folder(spark, "draw-gaps"))


def _with_closing_document(drawn: DataFrame) -> DataFrame:
    """``drawn`` plus ``closes``: true for the document per source whose length fits best what the draw left open."""
    left = drawn.groupBy(F.col("source").alias("of")).agg(
        (F.first("gap") - F.sum(F.when(F.col("drawn"), F.col("words")).otherwise(0))).alias("open")
    )
    miss = F.abs(F.col("words") - F.col("open"))
    best = (
        drawn.filter("NOT drawn").join(left, F.col("source").eqNullSafe(F.col("of")))
        .filter(miss < F.col("open"))
        .groupBy("of").agg(F.min(F.struct(miss.alias("miss"), "row_hash", "doc_id")).alias("best"))
        .select("of", F.col("best.row_hash").alias("best_hash"), F.col("best.doc_id").alias("best_id"))
    )
    same = (
        F.col("source").eqNullSafe(F.col("of")) & (F.col("row_hash") == F.col("best_hash")) & F.col("doc_id").eqNullSafe(F.col("best_id"))
    )
    return drawn.join(best, same, "left").withColumn("closes", F.col("best_hash").isNotNull())


def _pareto_rank(seed: int) -> Column:
    """Random odds over inclusion odds, q, as q / (1 + q): between 0 and 1, in the same order.

    The odds of inclusion are those of the missing share of a copy, times the
    document's length over its source's mean length.
    """
    draw = (F.pmod(F.xxhash64(F.lit(seed), "row_hash"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    share = F.col("gap") / F.greatest("source_size", F.lit(1))
    tilt = F.col("size") * F.col("n") / F.greatest("source_size", F.lit(1))
    wanted, passed = share * tilt * (1 - draw), (1 - share) * draw
    return F.when(wanted > 0, passed / (wanted + passed)).otherwise(draw)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: a row per copy, with all columns and ``copy``, counted from 1."""
    taken = mix(docs, **options).filter("copies > 0").select(
        F.coalesce("doc_id", F.lit(-1)).alias("id"), F.col("row_hash").alias("hash"), "copies"
    )
    taken = materialize(taken.distinct(), run_folder(docs.sparkSession, "mixed-copies"))
    rows = docs.select(F.struct("*").alias("doc"), *row_key()).join(taken, KEY)
    return rows.select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("nth")).select(
        F.col("doc").withField("copy", F.col("nth")).alias("doc")
    ).select("doc.*")
