"""Ranked search of documents by words, pruned by bit-sliced Bloom signatures.

Documents of similar length are laid side by side in blocks.  A block has a
bitmap over its documents for every slot of a Bloom filter; a word's documents
are those set in all of its slots, and perhaps a few more.  A word is stored
again for each step that its number of occurrences reaches, so the slices of
one word, weighted by what each step can add to a score, sum to an upper bound
for every document of the block at once.

A search first scores the documents with the highest bounds exactly.  The k-th
best of those scores excludes every document whose bound lies below it; all
others are scored exactly too, so the result is that of scoring every document.

The index depends on the documents only.  Besides the signatures it holds how
many documents have each word, counted per task and added up by Spark.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapforge.llm.rows import KEY, row_key
from lapforge.sources.storage import materialize, run_folder

# Bytes between words become spaces and A-Z become a-z; what lies between spaces is a word.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)
# The numbers of occurrences from which a word is stored once more; doubled twice an octave beyond.
STEPS = [1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512, 768, 1024]
# Slots of one entry; with half of the bits set, one entry in 2**SLICES is found without being there.
SLICES, LEAST_SLOTS = 8, 256
# Documents side by side at most, and bits of one block at most.
ACROSS, BLOCK_BITS = 2048, 1 << 25
# Words and their hashes remembered per task before they are written or dropped.
REMEMBERED_WORDS = 500_000
# Queries searched at a time, and the most numbers that one broadcast of candidates holds.
QUERIES, BROADCAST_NUMBERS = 5_000, 4_000_000

INDEX = (
    "ids array<long>, hashes array<long>, lengths array<long>, slots long, bits binary, "
    "words array<string>, documents array<long>"
)
SPREAD = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of digits, letters and non-ASCII characters, A-Z as a-z."""
    return (text or "").encode().translate(WORD_BYTES).split()


def _entries(hashes: np.ndarray, times: np.ndarray) -> np.ndarray:
    """A document's entries: each word's hash, changed for every further step that its occurrences reach."""
    found = [hashes]
    for step, least in enumerate(STEPS[1:], 1):
        hashes, times = hashes[times >= least], times[times >= least]
        if not len(hashes):
            break
        found.append(hashes + SPREAD * np.uint64(step))
    return np.concatenate(found)


def _slots(entries: np.ndarray, slots: int) -> Iterator[np.ndarray]:
    """The slots of every entry, one array for each of its slices."""
    mixed = (entries ^ (entries >> np.uint64(31))) * SPREAD
    first, step = mixed >> np.uint64(32), (mixed & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    for i in range(SLICES):
        yield ((first + np.uint64(i) * step) % np.uint64(slots)).astype(np.int64)


class _Block:
    """Documents of similar size that will stand side by side."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.hashes: list[int] = []
        self.lengths: list[int] = []
        self.entries: list[np.ndarray] = []

    def row(self) -> dict:
        # Half of a document's bits are set if it has as many entries as the largest.
        slots = max(LEAST_SLOTS, math.ceil(SLICES / math.log(2) * max(map(len, self.entries)))) | 1
        grid = np.zeros((slots, len(self.ids)), bool)
        at = np.repeat(np.arange(len(self.ids)), list(map(len, self.entries)))
        for rows in _slots(np.concatenate(self.entries), slots):
            grid[rows, at] = True
        return {"ids": self.ids, "hashes": self.hashes, "lengths": self.lengths, "slots": slots,
                "bits": np.packbits(grid, axis=1).tobytes(), "words": None, "documents": None}


def build_index(docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (doc_id, text), written as a table: rows of signatures and rows of word counts.

    Documents without a word, null texts among them, are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, _Block] = {}
        known, having = _WordHashes(), Counter()

        def counts() -> pa.RecordBatch:
            row = dict.fromkeys(schema.names) | {"words": [w.decode() for w in having], "documents": [*having.values()]}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for doc_id, key, text in zip(batch["id"], batch["hash"], batch["text"]):
                words = Counter(words_of(text.as_py()))
                if not words:
                    continue
                having.update(words.keys())
                hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
                entries = _entries(hashes, np.fromiter(words.values(), np.int64, len(words)))
                kind = len(entries).bit_length()
                block = blocks.setdefault(kind, _Block())
                block.ids.append(doc_id.as_py())
                block.hashes.append(key.as_py())
                block.lengths.append(words.total())
                block.entries.append(entries)
                if len(block.ids) == ACROSS or len(block.ids) * (SLICES * 3 // 2 << kind) > BLOCK_BITS:
                    yield pa.RecordBatch.from_pylist([blocks.pop(kind).row()], schema)
                if len(known) > REMEMBERED_WORDS:
                    yield counts()
                    known, having = _WordHashes(), Counter()
        for block in blocks.values():
            yield pa.RecordBatch.from_pylist([block.row()], schema)
        if having:
            yield counts()

    longs = pa.list_(pa.int64())
    schema = pa.schema([
        ("ids", longs), ("hashes", longs), ("lengths", longs), ("slots", pa.int64()), ("bits", pa.binary()),
        ("words", pa.list_(pa.string())), ("documents", longs),
    ])
    return materialize(docs.select(*row_key(), "text").mapInArrow(run, INDEX), run_folder(docs.sparkSession, "search-index"))


class _Queries:
    """A bounded number of queries with their word weights, as sent to every task."""

    def __init__(self, queries: list[Counter], having: dict[bytes, int], n_docs: int, n_words: int):
        self.n_docs, self.n_words = n_docs, n_words
        found = sorted(w for w in {w for q in queries for w in q} if w in having)
        self.at = {w: i for i, w in enumerate(found)}
        self.weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[w] + 1))) for w in found]
        self.hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in found], np.uint64)
        # Per query: the words it has in the corpus, and their weights times their occurrences in the query.
        self.words = [np.array([self.at[w] for w in q if w in self.at], np.int64) for q in queries]
        self.factors = [np.array([n * self.weights[self.at[w]] for w, n in q.items() if w in self.at], np.float32) for q in queries]
        self.counts = [{w: n for w, n in q.items() if w in self.at} for q in queries]

    def length_share(self, n: int) -> int:
        """A document's length against the mean length, in percent, with a quarter of the deviation counted."""
        return 75 + 25 * n * self.n_docs // self.n_words

    def score(self, words: Counter, n: int, query: int) -> int:
        """The exact score of a document with ``words``, ``n`` in all."""
        share, total = 12 * self.length_share(n), 0
        for word, repeats in self.counts[query].items():
            if times := words.get(word):
                total += repeats * self.weights[self.at[word]] * (1_000_000_000 * times // (1000 * times + share))
        return total

    def bounds(self, block: dict) -> np.ndarray:
        """At least the score of every document of a block for every query."""
        slots, n = block["slots"], len(block["ids"])
        grid = np.frombuffer(block["bits"], np.uint8).reshape(slots, -1)
        share = np.array([12.0 * self.length_share(x) for x in block["lengths"]])
        most = max(block["lengths"])
        parts, active, before = np.zeros((len(self.hashes), n), np.float32), np.arange(len(self.hashes)), np.zeros(n)
        for step, least in enumerate(STEPS):
            if least > most or not len(active):
                break
            # The most that a document gains whose occurrences reach this step but not the next.
            times = float(min([most, *(after - 1 for after in STEPS[step + 1:step + 2])]))
            value = 1e9 * times / (1000 * times + share)
            there = np.full((len(active), grid.shape[1]), 255, np.uint8)
            for rows in _slots(self.hashes[active] + SPREAD * np.uint64(step), slots):
                there &= grid[rows]
            reached = there.any(axis=1)
            active = active[reached]
            parts[active] += np.unpackbits(there[reached], axis=1, count=n) * (value - before).astype(np.float32)
            before = value
        # A little more than the sum, for the rounding of single precision.
        return np.array([1.0001 * (f @ parts[w]) for w, f in zip(self.words, self.factors)]).reshape(-1, n)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch, one in memory at a time."""
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


def _bounded(index: DataFrame, queries: _Queries, k: int) -> DataFrame:
    """(query, bound, id, hash): per task and query, the ``k`` documents with the highest bounds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            for block in _rows(batch):
                bounds = queries.bounds(block)
                keys = np.broadcast_to(np.array([block["ids"], block["hashes"]]).T, (*bounds.shape, 2))
                if best:
                    bounds, keys = np.hstack([best[0], bounds]), np.concatenate([best[1], keys], axis=1)
                top = np.argsort(-bounds, axis=1, kind="stable")[:, :k]
                best = np.take_along_axis(bounds, top, 1), np.take_along_axis(keys, top[:, :, None], 1)
        if best:
            of = np.repeat(np.arange(len(best[0])), best[0].shape[1])
            yield _found(of, best[0].ravel(), best[1][:, :, 0].ravel(), best[1][:, :, 1].ravel())

    signatures = index.filter("slots IS NOT NULL").select("ids", "hashes", "lengths", "slots", "bits")
    return signatures.mapInArrow(run, "query int, bound double, id long, hash long")


def _found(query: np.ndarray, bound: np.ndarray, ids: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(query.astype(np.int32)), pa.array(bound.astype(np.float64)), pa.array(ids), pa.array(hashes)], ["query", "bound", "id", "hash"]
    )


def _not_excluded(index: DataFrame, queries: _Queries, least: np.ndarray) -> DataFrame:
    """(query, bound, id, hash) for every document whose bound reaches the query's ``least`` score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _rows(batch):
                bounds = queries.bounds(block)
                of, at = np.nonzero(bounds >= least[:, None])
                yield _found(of, bounds[of, at], np.array(block["ids"])[at], np.array(block["hashes"])[at])

    signatures = index.filter("slots IS NOT NULL").select("ids", "hashes", "lengths", "slots", "bits")
    return signatures.mapInArrow(run, "query int, bound double, id long, hash long")


def _scored(docs: DataFrame, candidates: DataFrame, queries: _Queries, k: int) -> DataFrame:
    """(query, rank, doc_id, score): the ``k`` best of the candidates by exact score, equal scores by doc_id, null last."""

    @F.arrow_udf("array<struct<query: int, score: long>>")
    def scores(texts: pa.Array, of: pa.Array) -> pa.Array:
        rows = []
        for text, wanted in zip(texts, of):
            words = Counter(words_of(text.as_py()))
            n = words.total()
            rows.append([{"query": q, "score": queries.score(words, n, q)} for q in wanted.as_py()])
        return pa.array(rows, pa.list_(pa.struct([("query", pa.int32()), ("score", pa.int64())])))

    wanted = candidates.groupBy(*KEY).agg(F.collect_set("query").alias("queries"))
    wanted = materialize(wanted, run_folder(docs.sparkSession, "search-candidates"))
    # Few candidates find their texts without a shuffle of all documents.
    numbers = wanted.agg(F.sum(F.size("queries") + 2)).first()[0] or 0
    wanted = F.broadcast(wanted) if numbers <= BROADCAST_NUMBERS else wanted
    rows = docs.select("doc_id", "text", *row_key()).join(wanted, KEY)
    rows = rows.select("doc_id", F.explode(scores("text", "queries")).alias("s")).select("s.query", "doc_id", "s.score")
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = rows.filter("score > 0").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query", "rank", "doc_id", "score")


def _word_counts(index: DataFrame, queries: list[Counter]) -> dict[bytes, int]:
    """For each word of the queries that some document has, the number of documents with it."""
    words = index.sparkSession.createDataFrame([(w.decode(),) for w in {w for q in queries for w in q}], "word string")
    pairs = index.filter("words IS NOT NULL").select(F.inline(F.arrays_zip(F.col("words").alias("word"), "documents")))
    found = pairs.join(F.broadcast(words), "word").groupBy("word").agg(F.sum("documents").alias("n")).collect()
    return {r.word.encode(): r.n for r in found}


def _best(docs: DataFrame, index: DataFrame, texts: list[str], k: int) -> DataFrame:
    """(query, rank, doc_id, score): the ``k`` best documents for each of ``texts``, by position from 0."""
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    n_docs, n_words = index.agg(F.sum(F.size("ids")), F.sum(length)).first()
    counted = [Counter(words_of(text)) for text in texts]
    queries = _Queries(counted, _word_counts(index, counted), n_docs or 0, n_words or 0)

    highest = Window.partitionBy("query").orderBy(F.desc("bound"), *KEY)
    first = _bounded(index, queries, k).withColumn("nth", F.row_number().over(highest)).filter(F.col("nth") <= k)
    least = np.ones(len(texts))
    for row in _scored(docs, first, queries, k).filter(F.col("rank") == k).collect():
        least[row.query] = row.score
    return _scored(docs, _not_excluded(index, queries, least), queries, k)


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): for each of ``items`` (item_id, text), the ``k`` documents that score highest.

    A word weighs more the fewer documents have it; its repeats count less and
    less, and less so in long documents.  Documents that score 0 are never
    returned, so an item without words has no rows.  Equal scores are ranked by
    doc_id, null last, and repeated documents one by one.  Items that share an
    id are one item with all their texts.
    """
    index = build_index(docs)
    text = F.array_join(F.sort_array(F.collect_set("text")), " ")
    items = materialize(items.groupBy("item_id").agg(text.alias("text")), run_folder(docs.sparkSession, "search-items"))
    blocks, found = max(1, -(-items.count() // QUERIES)), []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        ids = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = _best(docs, index, [r.text for r in rows], k)
        found.append(best.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionAll, found)
