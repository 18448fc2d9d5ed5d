"""SimHash near-duplicate groups, with candidates pruned by the pigeonring principle.

A text's fingerprint has one bit per bit of its shingles' hashes: 1 where more
than half of them have a 1.  Two fingerprints are linked when at most
``distance`` bits differ.  Cut into ``distance + 1`` segments laid in a ring,
any linked pair has a segment from which every chain of consecutive segments
keeps within its proportional share of the allowed difference.  So the first
segment of the chain must be equal and the second may differ in one bit: both
together are the join key, and the fingerprints that meet must then pass the
longer chains before their full difference is counted.

Texts with equal fingerprints are one node, so copies never make pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_, or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapforge.llm.rows import KEY, one_of_each, row_key, without
from lapforge.operators.graph import connected_components
from lapforge.sources.storage import materialize, run_folder

HASH_SEED = 42
BITS = 64
# Words of a very long text handled at a time.
BLOCK = 100_000


def _fingerprint(text: bytes, width: int) -> int:
    """The fingerprint of a text's shingles of ``width`` words, as a signed 64-bit integer."""
    ones, n, words, rest = np.zeros(BITS, np.int64), 0, [], text.lower()
    while rest:
        block = rest.split(None, BLOCK)
        rest = block.pop() if len(block) > BLOCK else b""
        words = words[-(width - 1):] + block if width > 1 else block
        shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(width)))]
        if not shingles and not n and not rest and words:
            shingles = [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
        n += len(shingles)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, width: int) -> Column:
    """Fingerprint of a text: A-Z lower-cased, words split at ASCII white space, shingles of ``width`` words.

    A text of fewer words is one shingle; a null text or one without words gets 0.
    """

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_fingerprint(text.as_py(), width) for text in batch], pa.int64())

    return of(F.coalesce(text, F.lit("")).cast("binary"))


def _segments(distance: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of ``distance + 1`` segments that cover a fingerprint."""
    ends = [BITS * i // (distance + 1) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(ends, ends[1:])]


def near_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """All pairs (``a`` < ``b``) of the distinct fingerprints in column ``print`` that differ in 1 to ``distance`` bits."""
    segments = _segments(distance)
    ring = len(segments)

    def part(value: Column, i: int) -> Column:
        low, width = segments[i % ring]
        return F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << width) - 1))

    def chain_bits(value: Column, i: int) -> Column:
        """Segment ``i`` and the next one, side by side."""
        second = segments[(i + 1) % ring][1]
        return F.shiftleft(part(value, i), second).bitwiseOR(part(value, i + 1))

    value = F.col("print")
    chains = F.array(*[chain_bits(value, i) for i in range(ring)])
    stored = prints.select(value.alias("b"), F.posexplode(chains).alias("start", "bits"))
    flips = F.array(*[
        F.struct(F.lit(i).alias("start"), F.lit(flip).cast("long").alias("flip"))
        for i in range(ring)
        for flip in [0, *(1 << k for k in range(segments[(i + 1) % ring][1]))]
    ])
    sought = prints.select(value.alias("a"), chains.alias("chains"), F.explode(flips).alias("f")).select(
        "a", "f.start", F.col("chains")[F.col("f.start")].bitwiseXOR(F.col("f.flip")).alias("bits")
    )
    differ = F.col("a").bitwiseXOR(F.col("b"))

    def within_budget(i: int) -> Column:
        """Chains from segment ``i`` of three and more segments each keep to their share."""
        spent = [F.bit_count(part(differ, i + k)) for k in range(ring)]
        return reduce(and_, [sum(spent[1:k], spent[0]) <= k * distance // ring for k in range(3, ring)], F.lit(True))

    kept = reduce(or_, [(F.col("start") == i) & within_budget(i) for i in range(ring)])
    met = sought.join(stored, ["start", "bits"]).filter("a < b")
    return met.filter(kept).filter(F.bit_count(differ) <= distance).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """Per document: ``doc_id``, its key, ``print``, ``root`` (the group's smallest fingerprint) and ``component_id``, the smallest doc_id reachable by links.

    One row per input row.  Rows with a null id belong to
    groups like others, but never name one; a group of such rows only has a
    null ``component_id``.  Texts without words are all alike.
    """
    spark = docs.sparkSession
    prints = docs.select("doc_id", *row_key(), fingerprint(F.col("text"), width).alias("print"))
    prints = materialize(prints, run_folder(spark, "fingerprints"))
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_pairs(nodes.select("print"), distance)).withColumnRenamed("node", "print")
    rooted = nodes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = materialize(rooted.join(groups, "root").select("print", "root", "component_id"), run_folder(spark, "groups"))
    return prints.join(named, "print").select("doc_id", *KEY, "print", "root", "component_id")


def drop_near_copies(docs: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row per near-duplicate group, the one with the smallest doc_id, and all its columns.

    Rows without an id stay only where the whole group has none.
    """
    spark = docs.sparkSession
    groups = near_duplicate_groups(docs, width, distance)
    rank = F.struct((F.col("id") == -1).alias("last"), *KEY)
    shared = groups.groupBy("root").agg(F.min(rank).alias("stays"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = materialize(shared.select("root", "stays"), run_folder(spark, "shared-groups"))
    members = groups.join(shared, "root").groupBy(*KEY).agg(F.max(rank == F.col("stays")).alias("stays"), F.count(F.lit(1)).alias("n"))
    members = materialize(members, run_folder(spark, "group-members"))
    # A row that stays but is itself repeated is taken out with the others, and put back once.
    repeated = members.filter("stays AND n > 1").select(*KEY)
    return without(docs, members.filter("NOT stays OR n > 1").select(*KEY)).unionByName(one_of_each(docs, repeated))
