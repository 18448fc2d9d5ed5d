"""Removing benchmark passages from training documents.

A benchmark item is cut into windows of 13 consecutive words (a shorter item is
one window).  Any place where a document repeats a window whole also repeats
7 words that start at every seventh word of the document, so only those are
looked up, in a broadcast set of the benchmark's 7-word runs.  Around each match
the full windows are then compared word by word.

Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
A benchmark with more runs than one broadcast may hold is searched in blocks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapforge.llm.rows import KEY, row_key, without
from lapforge.sources.storage import materialize, run_folder

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WINDOW = 13
# The most runs of benchmark words that one broadcast holds: about 100 MB.
BLOCK_RUNS = 2_000_000
# A document is contaminated if at least one word in so many is part of a benchmark window.
CLEAN_SHARE = 20


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def _run(words: str, start: Column, length: int) -> Column:
    """``length`` words from position ``start`` (from 0), joined by spaces."""
    return F.array_join(F.slice(words, start + 1, F.lit(length)), " ")


def _run_hash(words: str, start: Column, length: int) -> Column:
    return F.xxhash64(F.lower(_run(words, start, length)))


def _starts(words: str, length: int, step: int = 1) -> Column:
    """Every ``step``-th position from which ``length`` words follow."""
    last = F.size(words) - length
    return F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step))).otherwise(F.array().cast("array<int>"))


def overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document that repeats a benchmark window: its key, ``hit_words`` (positions from 0) and ``item_ids`` (sorted strings).

    The key is that of ``rows.row_key``.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words("text").alias("words")).filter("size(words) > 0")
    lengths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(window))).distinct().collect()]
    keyed = docs.select(*row_key(), _words("text").alias("words"))
    found = [_windows_in(keyed, items, length, window) for length in sorted(lengths)]
    if not found:
        found = [keyed.select("id", "hash", F.lit(0).alias("at"), F.lit(0).alias("length"), F.lit("").alias("item_id")).limit(0)]
    hits = reduce(DataFrame.unionAll, found).groupBy(*KEY).agg(
        F.collect_set(F.struct("at", "length")).alias("runs"), F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    covered = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["at"], r["at"] + r["length"] - 1))))
    return materialize(hits.select("id", "hash", covered.alias("hit_words"), "item_ids"), run_folder(spark, "benchmark-hits"))


def _windows_in(keyed: DataFrame, items: DataFrame, length: int, window: int) -> DataFrame:
    """(id, hash, at, length, item_id) for every occurrence of the benchmark's windows of ``length`` words."""
    spark = keyed.sparkSession
    if length < window:
        items = items.filter(F.size("words") == length)
    else:
        items = items.filter(F.size("words") >= length)
    # Runs of this length at every such step: one lies inside any window.
    run = (length + 1) // 2
    step = length - run + 1
    sought = items.select(F.explode(F.transform(_starts("words", run), lambda i: _run_hash("words", i, run))).alias("sought")).distinct()
    sought = materialize(sought, run_folder(spark, "benchmark-runs"))
    blocks = -(-sought.count() // BLOCK_RUNS)

    probes = F.transform(_starts("words", run, step), lambda i: _run_hash("words", i, run))
    probed = keyed.select("id", "hash", "words", probes.alias("probes"))
    probed = probed.select("id", "hash", "words", F.posexplode_outer("probes").alias("nth", "probe"))
    met = [
        probed.join(F.broadcast(sought.filter(F.pmod("sought", F.lit(blocks)) == b)), F.col("probe") == F.col("sought"))
        for b in range(blocks)
    ]
    # The words from which a window that contains the run can start, and all that such windows reach.
    first = F.greatest(F.col("nth") * step - (step - 1), F.lit(0))
    reach = F.col("nth") * step - first + length
    near = reduce(DataFrame.unionAll, met).select("id", "hash", first.alias("first"), F.slice("words", first + 1, reach).alias("near"))
    windows = F.transform(_starts("near", length), lambda i: F.struct((F.col("first") + i).alias("at"), _plain("near", i, length).alias("window")))
    candidates = near.select("id", "hash", F.explode_outer(windows).alias("w")).select("id", "hash", "w.*")
    known = items.select("item_id", F.explode(F.transform(_starts("words", length), lambda i: _plain("words", i, length))).alias("window"))
    return candidates.join(known.distinct(), "window").select("id", "hash", "at", F.lit(length).alias("length"), "item_id")


def _plain(words: str, start: Column, length: int) -> Column:
    return F.translate(_run(words, start, length), UPPER, LOWER)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``doc_id``, its key, ``n_words``, ``n_hit`` words in benchmark windows, ``item_ids`` and ``contaminated``.

    One row per input row.  A null text has no words; null item ids count as no
    item, but their windows are hits like others.
    """
    hits = overlaps(docs, benchmark, window)
    counted = docs.select("doc_id", *row_key(), F.size(_words("text")).cast("long").alias("n_words"))
    n_hit = F.coalesce(F.size("hit_words"), F.lit(0)).cast("long")
    return counted.join(hits, KEY, "left").select(
        "doc_id", "id", "hash", "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (CLEAN_SHARE * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents; all columns stay."""
    gone = contamination(docs, benchmark).filter("contaminated").select(*KEY).distinct()
    gone = materialize(gone, run_folder(docs.sparkSession, "contaminated"))
    return without(docs, gone)


def cut_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every word of a benchmark window cut from the texts, each with what follows up to the next word."""
    hits = overlaps(docs, benchmark).select("id", "hash", "hit_words")
    word = BETWEEN_WORDS.replace("[", "[^", 1)
    pieces = F.regexp_extract_all("text", F.lit(f"{word}(?:{BETWEEN_WORDS})?"), F.lit(0))
    kept = F.filter(pieces, lambda piece, i: ~F.array_contains("hit_words", i))
    lead = F.regexp_extract("text", f"^(?:{BETWEEN_WORDS})?", 0)
    cut = F.when(F.col("hit_words").isNull(), F.col("text")).otherwise(F.concat(lead, F.array_join(kept, "")))
    joined = docs.select(F.struct("*").alias("doc"), "text", *row_key()).join(hits, KEY, "left")
    return joined.select(F.col("doc").withField("text", cut).alias("doc")).select("doc.*")
