"""Token counts of whole texts, with a shortcut for words that are a token of their own.

Most words of a text are in the tokenizer's vocabulary as they stand.  Before
the job starts, every vocabulary string is encoded alone once; the strings
that come back as one token are proven whole tokens.  Tasks then split a text
into the tokenizer's pre-tokens, count a proven one as 1 by a lookup, and run
the tokenizer's merges only for the others.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

# The split that a byte-level pre-tokenizer applies when its file names no pattern.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}
# Texts longer than this are walked word by word instead of split into one list.
LONG_TEXT = 1_000_000
# Counts remembered per task beside the whole tokens, and the longest word remembered.
REMEMBERED_WORDS = 500_000
REMEMBERED_LENGTH = 64


def _pretoken_pattern(spec: dict) -> str:
    """The regular expression by which the tokenizer file splits a text into pre-tokens."""
    pre = spec.get("pre_tokenizer") or {}
    for step in pre.get("pretokenizers", [pre]):
        if step.get("type") == "Split" and step["behavior"] == "Removed" and step["invert"]:
            return step["pattern"]["Regex"]
        if step.get("type") == "ByteLevel" and step["use_regex"] and not step["add_prefix_space"]:
            return BYTE_LEVEL_PATTERN
    raise ValueError("the tokenizer does not split texts by a known pattern")


def _lowers_latin(spec: dict) -> bool:
    """Whether normalising a text of Latin-1 characters only lower-cases it and joins white space."""
    top = spec.get("normalizer") or {}
    steps = top.get("normalizers", [top])
    kinds = {s.get("type") for s in steps if s != COLLAPSE_SPACE}
    return "Lowercase" in kinds and kinds <= {"NFC", "Lowercase"}


def _is_latin(text: str) -> bool:
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


class _WordCounts(dict):
    """Tokens per pre-token; words not proven whole are merged when first met."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.tokenizer, self.room = tokenizer, REMEMBERED_WORDS

    def __missing__(self, word: str) -> int:
        n = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if self.room and len(word) <= REMEMBERED_LENGTH:
            self.room -= 1
            self[word] = n
        return n


class TokenCounter:
    """Counts tokens exactly as the tokenizer of a ``tokenizers`` JSON file does.

    Begin, end and other added special tokens are not counted; a special
    string written inside a text counts as the one token it stands for.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.tokenizer_json = tokenizer_json
        self.pattern = _pretoken_pattern(spec)
        self.lowers_latin = _lowers_latin(spec)
        added = spec.get("added_tokens", [])
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that strip or normalise their surroundings are not supported")
        self.special = "|".join(regex.escape(t["content"]) for t in sorted(added, key=lambda t: -len(t["content"])))
        self.whole = self._proven_whole(spec["model"])

    def _proven_whole(self, model: dict) -> frozenset[str]:
        """The vocabulary strings that, encoded alone, are a single pre-token and a single token."""
        suffix, plain = model.get("end_of_word_suffix") or "", decoders.ByteLevel()
        strings = sorted({plain.decode([s.removesuffix(suffix)]) for s in model["vocab"]} - {""})
        encoded = Tokenizer.from_str(self.tokenizer_json).encode_batch(strings, add_special_tokens=False)
        one = regex.compile(self.pattern)
        return frozenset(s for s, e in zip(strings, encoded) if len(e.ids) == 1 and one.fullmatch(s))

    def counts(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Token counts for batches of texts."""
        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        words = _WordCounts(tokenizer, self.whole)
        split, special = regex.compile(self.pattern), self.special and regex.compile(self.special)

        def count(text: str) -> int:
            if special and (found := len(special.findall(text))):
                return found + sum(count(part) for part in special.split(text))
            if self.lowers_latin and _is_latin(text):
                text = text.lower()
            elif tokenizer.normalizer:
                text = tokenizer.normalizer.normalize_str(text)
            if len(text) > LONG_TEXT:
                return sum(words[m[0]] for m in split.finditer(text))
            return sum(map(words.__getitem__, split.findall(text)))

        for batch in batches:
            yield pa.array([count(text.as_py()) for text in batch], pa.int64())


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    ``tokenizer_json`` is the content of the tokenizer's file.  One row per
    input row, repeated rows and null ids included; a null text counts as
    empty (0 bytes, 0 tokens).  The job has no shuffle.
    """
    counter = TokenCounter(tokenizer_json)

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return counter.counts(batches)

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
