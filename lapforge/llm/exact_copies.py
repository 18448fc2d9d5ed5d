"""Exact duplicates, found by two passes over a Bloom filter.

The first pass hashes every text to two slots of a bitmap and marks the slots
that more than one row fell on.  In the second pass a row can have a copy only
if both of its slots are marked; only those rows are shuffled and compared by
SHA-256, and all others pass straight through.

The bitmap has 16 slots per row.  It is broadcast, and its size is capped at
``MAX_SLOTS`` (256 MB); beyond that cap more rows are compared than need be, and
the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapforge.sources.storage import materialize, run_folder

SLOTS_PER_ROW = 16
MAX_SLOTS = 1 << 31
# Bits in one bitmap of Spark's bitmap functions.
BLOCK_BITS = 32_768
# Seeds of the two hashes that choose a row's slots.
SEEDS = (1, 2)


def _with_copy_flag(rows: DataFrame) -> DataFrame:
    """``rows`` (with a column ``text`` free of nulls) plus ``maybe_copied``: false only where no other row has the text."""
    size = min(MAX_SLOTS, max(BLOCK_BITS, 1 << (rows.count() * SLOTS_PER_ROW).bit_length()))

    def slot(seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(size))

    hits = rows.select(F.explode(F.array(*map(slot, SEEDS))).alias("slot")).groupBy("slot").agg(F.count("slot").alias("hits"))
    marked = hits.filter("hits > 1").groupBy(F.bitmap_bucket_number("slot").alias("block"))
    marked = marked.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    marked = materialize(marked, run_folder(rows.sparkSession, "copied-slots"))
    flag = F.lit(True)
    for seed in SEEDS:
        block, bits, at = f"block_{seed}", f"bits_{seed}", F.bitmap_bit_position(slot(seed))
        rows = rows.join(
            F.broadcast(marked.toDF(block, bits)), F.bitmap_bucket_number(slot(seed)) == F.col(block), "left"
        )
        byte = F.conv(F.hex(F.substring(bits, (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        flag = flag & F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return rows.withColumn("maybe_copied", flag).drop(*(f"{c}_{s}" for s in SEEDS for c in ("block", "bits")))


def copy_groups(docs: DataFrame) -> DataFrame:
    """Per document, in any order: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the largest doc_id is kept; a null text equals
    an empty one.  Exactly one row of a group is kept, also where a row is
    repeated; null ids rank below all others.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    flagged = _with_copy_flag(texts).select("doc_id", F.sha2("text", 256).alias("text_sha256"), "maybe_copied")
    flagged = materialize(flagged, run_folder(docs.sparkSession, "text-hashes"))
    alone = flagged.filter("NOT maybe_copied").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    rows = flagged.filter("maybe_copied").groupBy("text_sha256", "doc_id").agg(F.count(F.lit(1)).alias("times"))
    groups = rows.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.sum("times").alias("group_size"))
    # Read from a table, the groups are a plain side of the join, and adaptive execution can split a text with very many rows.
    groups = materialize(groups, run_folder(docs.sparkSession, "text-groups"))
    compared = rows.join(groups, "text_sha256").withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("times"))))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)
    return alone.unionByName(compared.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, the one with the largest doc_id, and all its columns."""
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    flagged = _with_copy_flag(rows)
    alone = flagged.filter("NOT maybe_copied").select("doc")
    compared = flagged.filter("maybe_copied").groupBy(F.sha2("text", 256)).agg(F.max_by("doc", F.struct("doc.doc_id")).alias("doc"))
    return alone.union(compared.select("doc")).select("doc.*")
