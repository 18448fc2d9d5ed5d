"""Removing lines that repeat across a corpus, exactly or up to a few changed words.

Two lines are near copies if few words must be replaced, added or left out to turn
one into the other: one for every ten words of the shorter line, up to ``edits``.
A line within that many edits of another shares with it one of ``edits + 1``
segments into which the shorter one is cut.  So every line is searched for the
runs of words that can still be such a segment: for each length and segment only a
few starting positions are possible.

Lines that share a segment are first compared with one of them only, which links
the many variants of one passage without making pairs of them.  Only lines that are
still in different groups then meet each other, and only if their sets of words
differ little enough.

For all this a word is two bytes, its hash, so that a run of words is a range of
bytes and a line is a string with one character per word, whose edit distance is
looked for in a band around the diagonal.  One changed word in 32,768 has the hash
of the word that it replaces and goes unnoticed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapforge.llm.rows import KEY, row_key
from lapforge.operators.graph import connected_components
from lapforge.sources.storage import materialize, run_folder

# The most words in which near copies differ, and the words that a line must have for each.
EDITS = 3
WORDS_PER_EDIT = 10
SPACES = r"[\x09-\x0D\x20]+"
# The most numbers (line hashes or line positions) that one broadcast holds: about 100 MB.
BROADCAST_NUMBERS = 4_000_000


def _allowed(size: Column, edits: int) -> Column:
    """Edits allowed between a line of ``size`` words and one at least as long."""
    return F.least(F.floor(size / WORDS_PER_EDIT).cast("int"), F.lit(edits))


def _runs(edits: int) -> Column:
    """Where the segments of a shorter line can lie in another: an array of ``allowed``, ``shorter``, ``segment`` and ``shift``.

    A line that is ``shorter`` words shorter and may differ in ``allowed`` words has
    ``allowed + 1`` segments, which lie at most so many words further on or back.
    """
    runs = []
    for allowed in range(1, edits + 1):
        for shorter in range(allowed + 1):
            for i in range(allowed + 1):
                first, last = max(-i, shorter - (allowed - i)), min(i, shorter + (allowed - i))
                runs += [(allowed, shorter, i, shift) for shift in range(first, last + 1)]
    names = ("allowed", "shorter", "segment", "shift")
    return F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, run)]) for run in runs])


def _keyed(lines: DataFrame, edits: int) -> DataFrame:
    """(key, of, own) for every run of words that can be a segment of a line as long or shorter; ``own`` for a line's own segments.

    Segments are equally wide; what the last one leaves over at the end of a line is not looked at.
    """
    runs = lines.select("of", "size", "words", F.explode(_runs(edits)).alias("run")).select("of", "size", "words", "run.*")
    length = F.col("size") - F.col("shorter")
    width = F.floor(length / (F.col("allowed") + 1)).cast("int")
    run = F.substring("words", (width * F.col("segment") + F.col("shift")) * 2 + 1, width * 2)
    own = (F.col("shorter") == 0) & (F.col("shift") == 0)
    return runs.filter(_allowed(length, edits) == F.col("allowed")).select(F.xxhash64("segment", length, run).alias("key"), "of", own.alias("own"))


def _shared(keyed: DataFrame) -> DataFrame:
    """Segments that one line has as its own and others may share: ``key``, and ``n``, the times it was found.

    There are some twenty runs of words per line, so that only their keys are
    shuffled and not their lines.  For that, a segment which one line alone holds
    twice also counts as shared; it links nothing.
    """
    found = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("own").alias("own"))
    return found.filter("own AND n > 1").select("key", "n")


def _word_bytes(line: str) -> Column:
    """Two bytes per word of ``line``, which read as UTF-16 are one character."""
    words = F.array_remove(F.split(line, SPACES), "")
    return F.unhex(F.array_join(F.transform(words, lambda word: F.hex(F.xxhash64(word).bitwiseAND(0x7FFF) + 0x1000)), ""))


def _odd_words(symbols: str) -> Column:
    """64 bits that each tell whether the words falling on it are odd in number: an edit changes two at most."""
    return F.aggregate(F.split(symbols, ""), F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(c) % 64)))


def _lines(docs: DataFrame) -> DataFrame:
    """(id, hash, nth, line) for every line that holds more than white space."""
    lines = docs.select(*row_key(), F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("nth", "line"))
    return lines.filter(F.length(F.trim("line")) > 0)


def _few(rows: DataFrame, numbers: int) -> DataFrame:
    """``rows`` of so many ``numbers`` each, to be broadcast if they are few enough."""
    return F.broadcast(rows) if numbers * rows.count() <= BROADCAST_NUMBERS else rows


def near_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """Links (two columns of line hashes) that join all near copies among the different lines of ``docs`` into groups."""
    spark = docs.sparkSession
    known = _lines(docs).select(F.xxhash64("line").alias("of"), _word_bytes("line").alias("words"))
    known = known.filter(F.octet_length("words") >= 2 * WORDS_PER_EDIT).distinct()
    known = materialize(known, run_folder(spark, "line-words")).withColumn("size", (F.octet_length("words") / 2).cast("int"))
    keyed = _keyed(known, edits)

    shared = materialize(_shared(keyed), run_folder(spark, "shared-segments"))
    met = materialize(keyed.join(_few(shared, 2), "key"), run_folder(spark, "lines-met"))
    # The line whose segments most others share is the likeliest to be near to all of them.
    known_by = materialize(met.groupBy("of").agg(F.sum("n").alias("weight")), run_folder(spark, "line-candidates"))
    lines = known.join(_few(known_by, 2), "of").select("weight", "of", "size", F.decode("words", "UTF-16BE").alias("symbols"))
    lines = lines.select("of", F.struct("weight", "of", "size", _odd_words("symbols").alias("odd"), "symbols").alias("line"))
    met = materialize(met.join(lines, "of").select("key", "of", "own", "line"), run_folder(spark, "candidate-lines"))

    size_a, size_b = F.col("a.size"), F.col("b.size")
    allowed = _allowed(F.least(size_a, size_b), edits)
    # A replaced word changes two bits, an added one only one, and there are as many of those as the sizes differ.
    alike = F.bit_count(F.col("a.odd").bitwiseXOR(F.col("b.odd"))) <= 2 * allowed - F.abs(size_a - size_b)
    distance = F.levenshtein("a.symbols", "b.symbols", edits)
    near = alike & (distance >= 0) & (distance <= allowed)
    link = [F.col("a.of").alias("a"), F.col("b.of").alias("b")]

    leads = met.filter("own").groupBy("key").agg(F.max("line").alias("a"))
    led = met.select("key", F.col("line").alias("b")).join(leads, "key").filter((F.col("a.of") != F.col("b.of")) & near)
    groups = connected_components(led.select(*link)).toDF("of", "root")
    grouped = met.join(groups, "of", "left").select("key", "own", "line", F.coalesce("root", "of").alias("root"))
    grouped = materialize(grouped, run_folder(spark, "lines-grouped"))
    apart = grouped.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").select("key")
    rest = materialize(grouped.join(apart, "key", "left_semi"), run_folder(spark, "lines-apart"))
    a = rest.filter("own").select("key", F.col("line").alias("a"), F.col("root").alias("root_a"))
    b = rest.select("key", F.col("line").alias("b"), F.col("root").alias("root_b"))
    return groups.union(a.join(b, "key").filter((F.col("root_a") != F.col("root_b")) & near).select(*link))


def repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """Per document with lines to remove: its key and ``repeats``, their numbers from 0.

    Of all lines linked by near copies, the first by document id and line number
    stays; documents without an id come last, and blank lines are never removed.
    """
    spark = docs.sparkSession
    groups = connected_components(near_lines(docs, edits)).toDF("of", "root")
    lines = materialize(_lines(docs).select(*KEY, "nth", F.xxhash64("line").alias("of")), run_folder(spark, "lines"))
    grouped = lines.join(groups, "of", "left").withColumn("group", F.coalesce("root", "of"))
    place = F.struct((F.col("id") == -1).alias("last"), "id", "hash", "nth")
    firsts = grouped.groupBy("group").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    firsts = materialize(firsts.select("group", "first"), run_folder(spark, "first-lines"))
    repeats = grouped.join(firsts, "group").filter(place != F.col("first"))
    return repeats.groupBy(*KEY).agg(F.collect_set("nth").alias("repeats"))


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """``docs`` with repeated lines cut from the texts, and ``n_lines`` and ``n_dropped`` added.

    One row per input row.  A null text stays null and has one line, like an empty one.
    """
    repeats = materialize(repeated_lines(docs, edits), run_folder(docs.sparkSession, "repeated-lines"))
    numbers = repeats.agg(F.sum(F.size("repeats") + 2)).first()[0] or 0
    repeats = F.broadcast(repeats) if numbers <= BROADCAST_NUMBERS else repeats
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("repeats", i)), "\n")
    rows = docs.select(F.struct("*").alias("doc"), "text", *row_key()).join(repeats, KEY, "left")
    cut = F.when(F.col("repeats").isNull(), F.col("text")).otherwise(kept)
    return rows.select(
        F.col("doc").withField("text", cut).withField("n_lines", F.coalesce(F.size(lines), F.lit(1)).cast("long"))
        .withField("n_dropped", F.coalesce(F.size("repeats"), F.lit(0)).cast("long")).alias("doc")
    ).select("doc.*")
