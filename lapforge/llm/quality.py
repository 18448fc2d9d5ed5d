"""Quality classifier: hashed word n-grams, logistic regression, FTRL-proximal training.

A text is split into runs of letters or digits and runs of other signs.  Its
features are hashed single words, hashed pairs of neighbours and hashed pairs
with one word between; the score is the logistic function of a sparse dot
product.  A pair's hash depends on the difference of two word hashes, so a
doubled word falls into the same slot whatever the word is, and stuttering
text shows as such, with or without punctuation in between.

The learner is "follow the regularised leader": one pass over a sample of
labelled texts whose size is a parameter, streamed through one task that holds
only the weights.  Scoring reads every text whole.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"\w+|[^\w\s]+")
# Where a text can be cut without cutting a token.
BORDER = re.compile(r"\s|\b")
SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
# Odd multipliers that spread pair differences over 64 bits; any odd constants do.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
# Words hashed and remembered per task, and characters handled at a time in a very long text.
REMEMBERED_WORDS = 500_000
BLOCK = 1_000_000


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        h = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        if len(self) < REMEMBERED_WORDS:
            self[word] = h
        return h


def _slots(text: str, hashes: _WordHashes) -> Iterator[np.ndarray]:
    """The slots of a text's words and pairs, repeats included, block by block; blocks end between words and share pairs."""
    start, before = 0, np.empty(0, np.uint64)
    while start < len(text):
        border = BORDER.search(text, start + BLOCK)
        end = border.start() if border else len(text)
        words = TOKEN.findall(text, start, end)
        h = np.concatenate([before, np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)) * SPREAD])
        one, two = max(len(before), 1), max(len(before), 2)
        pairs, gapped = (h[one:] - h[one - 1:-1]) * SPREAD + SPREAD, (h[two:] - h[two - 2:-2]) * SPREAD - SPREAD
        yield (np.concatenate([h[len(before):], pairs, gapped]) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        start, before = end, h[-2:]


class FtrlModel:
    """Logistic regression over hashed features, trained one text at a time.

    A feature's value is its share of the text's features times ``SCALE``, so
    long and short texts weigh the same.
    """

    SCALE = 16.0

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.05, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The weights that minimise the regularised loss so far; the last slot is the bias."""
        z, n = self.z[at], self.n[at]
        rate = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / rate)

    def learn(self, text: str, label: float, hashes: _WordHashes) -> None:
        at, times = np.unique(np.concatenate([*_slots(text, hashes), np.empty(0, np.int64)]), return_counts=True)
        x = np.append(times * (self.SCALE / max(1, times.sum())), 1.0)
        at = np.append(at, SLOTS)
        w = self.weights(at)
        g = (_logistic(float(w @ x)) - label) * x
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


def _logistic(v: float) -> float:
    return float(1.0 / (1.0 + np.exp(-np.clip(v, -35.0, 35.0))))


def train(docs: DataFrame, labels: DataFrame, sample: int = 8192) -> np.ndarray:
    """Weights learnt from at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with a null in
    either are ignored, and a document with several labels takes the lowest.
    Because the chosen labels are bounded by ``sample``, they are broadcast,
    and of the documents only the chosen ones leave their tasks.  The weights
    have a fixed size.  Without any labelled text every weight is 0.
    """
    chosen = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    texts = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .select(F.xxhash64("doc_id").alias("turn"), "doc_id", "text", F.col("quality").cast("double"))
        .repartition(1)
        .sortWithinPartitions("turn", "doc_id", "text")
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, hashes = FtrlModel(), _WordHashes()
        for batch in batches:
            for text, label in zip(batch["text"], batch["quality"]):
                model.learn(text.as_py(), label.as_py(), hashes)
        w = model.weights()
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(w[at])], ["slot", "weight"])

    learnt = texts.mapInArrow(fit, "slot long, weight double").toArrow()
    weights = np.zeros(SLOTS + 1)
    weights[learnt["slot"].to_numpy()] = learnt["weight"].to_numpy()
    return weights


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """The probability that a text is good, between 0 and 1; null counts as empty, which gets the bias alone."""
    weights = weights.astype(np.float32)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = _WordHashes()

        def of(text: str) -> float:
            total, n = 0.0, 0
            for slots in _slots(text, hashes):
                total, n = total + float(weights[slots].sum(dtype=np.float64)), n + len(slots)
            return _logistic(total * FtrlModel.SCALE / max(1, n) + float(weights[SLOTS]))

        for batch in batches:
            yield pa.array([of(text.as_py()) for text in batch], pa.float64())

    return score(F.coalesce(text, F.lit("")))


def keep_good(docs: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``; all columns stay."""
    scored = docs.select(F.struct("*").alias("doc"), quality_score(F.col("text"), weights).alias("score"))
    return scored.filter(F.col("score") >= least).select("doc.*")
