"""Chat formatting: conversations of typed parts as one text with a loss mask.

A turn consists of parts: text, images, audio and documents.  A visitor has one method for
each type and flattens the parts in order.  Text is escaped; everything else becomes a
placeholder, its reference and the number of tokens that it will take in the model's input
are recorded.  The mask covers the text parts of assistant turns.

The template writes a turn as ``<|turn|>role<|text|>content<|end|>``.  All its control strings
begin with ``<|``.  A text in which ``<`` and ``|`` meet, or are kept apart by backslashes only,
gets one backslash more between them, and reading takes one away.  So a text cannot be mistaken
for the template, and every text comes back as it was.

A conversation is written as one or more pieces of about a million characters, cut between
turns.  A task holds a piece at a time, so a conversation may have any length.  Turns stand
in the order of ``turn``, nulls first, then role and content.  A null role, text or part type
counts as empty text, a null ``conv_id`` as a conversation of its own.  Unknown part types are
written as files.  An empty table gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 1 << 20

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

_APART = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TEMPLATE = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
_PLACEHOLDER = re.compile(r"<\|(\w+)\|>")


def escape(text: str) -> str:
    """``text`` without any control string."""
    return _APART.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"<\1|", text)


@dataclass(frozen=True)
class Expansion:
    """Tokens that an attachment takes in the model's input; one if its size is unknown."""

    image_patch: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 1024

    def image(self, part: dict) -> int:
        return max(1, math.ceil((part["width"] or 0) / self.image_patch) * math.ceil((part["height"] or 0) / self.image_patch))

    def audio(self, part: dict) -> int:
        seconds = part["seconds"] or 0.0
        return max(1, math.ceil(seconds * self.audio_tokens_per_second)) if math.isfinite(seconds) else 1

    def document(self, part: dict) -> int:
        return max(1, (part["pages"] or 0) * self.tokens_per_page)


class PartVisitor:
    """Flattens the parts of one turn; ``texts`` and ``attachments`` hold places in ``content``."""

    def __init__(self, expansion: Expansion):
        self.expansion = expansion
        self.written: list[str] = []
        self.length = 0
        self.open_text = ""
        self.texts: list[tuple[int, int]] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict | None) -> None:
        kind = (part or {}).get("type") or "text"
        getattr(self, f"visit_{kind}", self.visit_file)(part or {"text": ""})

    def visit_text(self, part: dict) -> None:
        # Neighbouring texts are escaped as one, since a control string could span them.
        self.open_text += part["text"] or ""

    def visit_image(self, part: dict) -> None:
        self._attach("image", part, self.expansion.image(part))

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, self.expansion.audio(part))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, self.expansion.document(part))

    def visit_file(self, part: dict) -> None:
        self._attach("file", part, 1)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self._close_text()
        self.attachments.append({"kind": kind, "uri": part["uri"], "start": self.length, "tokens": tokens})
        self._write(f"<|{kind}|>")

    def _close_text(self) -> None:
        if self.open_text:
            start = self.length
            self._write(escape(self.open_text))
            self.texts.append((start, self.length))
            self.open_text = ""

    def _write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def content(self) -> str:
        self._close_text()
        return "".join(self.written)


class _Piece:
    """Turns of one conversation, written one after another."""

    def __init__(self, expansion: Expansion):
        self.expansion = expansion
        self.written: list[str] = []
        self.length = self.turns = 0
        self.loss: list[dict] = []
        self.attachments: list[dict] = []

    def add(self, role: str, parts: list[dict | None]) -> None:
        visitor = PartVisitor(self.expansion)
        for part in parts:
            visitor.visit(part)
        content, head = visitor.content(), f"{TURN}{escape(role)}{TEXT}"
        start = self.length + len(head)
        if role == "assistant":
            self.loss += [{"start": start + i, "end": start + j} for i, j in visitor.texts]
        self.attachments += [{**a, "start": start + a["start"]} for a in visitor.attachments]
        self.written += [head, content, END]
        self.length = start + len(content) + len(END)
        self.turns += 1


_PIECES = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("piece", pa.int32()),
        ("text", pa.string()),
        ("n_turns", pa.int64()),
        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("uri", pa.string()), ("start", pa.int32()), ("tokens", pa.int32())]))),
    ]
)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches that end with a row of many characters."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(value) for value in row if isinstance(value, str))
        if chars > PIECE_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)


def text_part(text: Column) -> Column:
    """The parts of a turn that is plain text."""
    null = lambda kind: F.lit(None).cast(kind)
    part = F.struct(
        F.lit("text").alias("type"), text.alias("text"), null("string").alias("uri"), null("int").alias("width"),
        null("int").alias("height"), null("double").alias("seconds"), null("int").alias("pages"),
    )
    return F.array(part)


def format_conversations(turns: DataFrame, expansion: Expansion = Expansion(), piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Conversations in the chat template.

    ``turns`` has conv_id, turn, role and ``parts``, an array of :data:`PART_TYPE` (see
    :func:`text_part` for plain text).  Returns conv_id, ``piece`` (from 0; the pieces of a
    conversation follow each other without a gap), ``text``, ``n_turns``, ``loss`` (spans of
    ``text`` to learn from) and ``attachments`` (kind, uri, place of the placeholder and the
    tokens that replace it), in text order.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces():
            for conv_id, conversation in groupby(_rows(batches), itemgetter(0)):
                number, piece = 0, _Piece(expansion)
                for _, role, parts in conversation:
                    if piece.length >= piece_chars:
                        yield conv_id, number, "".join(piece.written), piece.turns, piece.loss, piece.attachments
                        number, piece = number + 1, _Piece(expansion)
                    piece.add(role or "", parts or [])
                yield conv_id, number, "".join(piece.written), piece.turns, piece.loss, piece.attachments

        yield from _in_batches(pieces(), _PIECES)

    sorted_turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "parts").select("conv_id", "role", "parts")
    return sorted_turns.mapInArrow(
        write,
        "conv_id long, piece int, text string, n_turns long, loss array<struct<start: int, end: int>>, "
        "attachments array<struct<kind: string, uri: string, start: int, tokens: int>>",
    )


def read_turns(text: str) -> Iterator[tuple[str, list[tuple[str, str]]]]:
    """Role and parts of every turn of a formatted piece; a part is ("text", its text) or (kind, "")."""
    for role, content in _TEMPLATE.findall(text):
        pieces = _PLACEHOLDER.split(content)  # texts at even places, kinds of attachments between them
        yield unescape(role), [
            ("text", unescape(x)) if i % 2 == 0 else (x, "") for i, x in enumerate(pieces) if i % 2 or x
        ]


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say, to compare them with their source.

    Reads only the result of :func:`format_conversations`.  Returns conv_id, ``n_turns``,
    ``turns_sha256`` (of role, newline, text, newline for every turn), ``loss_chars`` and
    ``loss_sha256`` (of the unescaped text under the loss mask) and ``formatted_chars``.
    """
    schema = pa.schema(
        [
            ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests():
            for conv_id, pieces in groupby(_rows(batches), itemgetter(0)):
                said, learned = hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = formatted_chars = 0
                for _, text, loss in pieces:
                    formatted_chars += len(text)
                    for role, parts in read_turns(text):
                        n_turns += 1
                        said.update(f"{role}\n{''.join(x for _, x in parts)}\n".encode())
                    for span in loss:
                        under = unescape(text[span["start"] : span["end"]])
                        loss_chars += len(under)
                        learned.update(under.encode())
                yield conv_id, n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), formatted_chars

        yield from _in_batches(digests(), schema)

    in_order = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "piece").select("conv_id", "text", "loss")
    return in_order.mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
