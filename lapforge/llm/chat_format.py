"""Chat formatting: turns with typed content parts become marked-up text with a loss mask.

A turn's content is a list of parts: text, images, audio and documents.  A
visitor flattens them in order; what is not text becomes a placeholder, and its
reference and the number of tokens it will expand to are recorded beside.  A
turn is written as ``<s>role``, a line break, the content and ``</s>``.

Strings that a template gives a meaning may occur in the texts themselves.  They
get a backslash before their last character, and one more if they already have
some there, so the original text can always be read back.

Turns are formatted one by one, without a shuffle.  Reading a conversation back
streams its turns in order and holds one at a time, however long it is.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACEHOLDERS = {"image": "[IMG]", "audio": "[AUDIO]", "document": "[DOC]"}
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", *PLACEHOLDERS.values())
_HEADS = "|".join(re.escape(c[:-1]) for c in CONTROL)
TO_ESCAPE = re.compile(rf"({_HEADS})(\\*)([>\]])")
ESCAPED = re.compile(rf"({_HEADS})\\(\\*)([>\]])")
TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.DOTALL)

PARTS = "array<struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"
FORMATTED = (
    "conv_id long, turn long, formatted string, loss array<struct<start: int, length: int>>, "
    "attachments array<struct<kind: string, ref: string, tokens: int>>, media_tokens long"
)


def escape(text: str) -> str:
    """``text`` with its control strings defused."""
    return TO_ESCAPE.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return ESCAPED.sub(r"\1\2\3", text)


@dataclass
class PartVisitor:
    """Flattens the parts of one turn; each kind of part has its method.

    Images take a token per square patch, audio a token rate, documents tokens per page.
    """

    patch: int = 28
    audio_rate: float = 25.0
    page_tokens: int = 1024
    pieces: list[tuple[bool, str]] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}")(part)

    def visit_text(self, part: dict) -> None:
        # Neighbouring texts are joined first: together they may spell a control string.
        before = self.pieces.pop()[1] if self.pieces and self.pieces[-1][0] else ""
        self.pieces.append((True, before + (part["text"] or "")))

    def visit_image(self, part: dict) -> None:
        self._attach(part, math.ceil((part["width"] or 0) / self.patch) * math.ceil((part["height"] or 0) / self.patch))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * self.audio_rate))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.page_tokens)

    def _attach(self, part: dict, tokens: int) -> None:
        self.pieces.append((False, PLACEHOLDERS[part["kind"]]))
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "tokens": tokens})


def format_turn(role: str | None, parts: list[dict], learnt_role: str = "assistant") -> tuple[str, list[dict], list[dict]]:
    """The formatted turn, the spans of text that count for the loss, and the attachments."""
    visitor = PartVisitor()
    for part in parts:
        visitor.visit(part)
    out, loss = f"<s>{quote(role or '', safe=' ')}\n", []
    for is_text, piece in visitor.pieces:
        piece = escape(piece) if is_text else piece
        if is_text and role == learnt_role:
            loss.append({"start": len(out), "length": len(piece)})
        out += piece
    return f"{out}</s>\n", loss, visitor.attachments


def format_turns(turns: DataFrame) -> DataFrame:
    """Per turn of ``turns`` (conv_id, turn, role, parts as ``PARTS``): ``formatted`` text, ``loss`` spans, ``attachments`` and ``media_tokens``.

    Null parts are no content, and a null role is an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text, loss, attachments = format_turn(row["role"], row["parts"] or [])
                rows.append({
                    "conv_id": row["conv_id"], "turn": row["turn"], "formatted": text, "loss": loss,
                    "attachments": attachments, "media_tokens": sum(a["tokens"] for a in attachments),
                })
            yield pa.RecordBatch.from_pylist(rows, schema)

    attachment = pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int32())])
    schema = pa.schema([
        ("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()),
        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
        ("attachments", pa.list_(attachment)), ("media_tokens", pa.int64()),
    ])
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "parts").mapInArrow(run, FORMATTED)


def text_parts(turns: DataFrame) -> DataFrame:
    """Plain turns (conv_id, turn, role, text) as turns of one text part."""
    part = F.struct(F.lit("text"), F.coalesce("text", F.lit("")), *[F.lit(None)] * 5)
    return turns.select("conv_id", "turn", "role", F.array(part).cast(PARTS).alias("parts"))


class _Conversation:
    """What has been read back of one conversation so far."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.n_turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def read(self, formatted: str, loss: list[dict]) -> None:
        role, content = TURN.match(formatted).groups()
        self.turns.update(f"{unquote(role)}\n{unescape(content)}\n".encode())
        for span in loss:
            text = unescape(formatted[span["start"]:span["start"] + span["length"]])
            self.loss.update(text.encode())
            self.loss_chars += len(text)
        self.n_turns += 1
        self.chars += len(formatted)

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
            "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars,
        }


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted turns: ``n_turns``, digests of all turns and of the text under the loss mask, and lengths.

    Turns are ordered by number, those without one last, and equal numbers by
    their text.  Turns without a conversation id form one conversation.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, text, loss in zip(batch["conv_id"], batch["formatted"], batch["loss"]):
                if current is None or current.conv_id != conv_id.as_py():
                    done += [current.row()] if current else []
                    current = _Conversation(conv_id.as_py())
                current.read(text.as_py(), loss.as_py())
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema)

    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "formatted")
    return ordered.select("conv_id", "formatted", "loss").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
