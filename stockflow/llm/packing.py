"""Packing of tokenized documents into training sequences of fixed length.

The pieces of all documents are dealt to tasks by a hash, so that each task has long and
short ones, and packed by best fit, largest first.  Full and nearly full sequences are final.  The underfull ones are dealt to fewer tasks and
packed again as single items, round after round, until they fit one task or a round no
longer saves anything.  A task holds a bounded number of items at any input size.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockflow.llm.staging import Staging

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# A sequence with this many free places or fewer is final.
SPARE_TOKENS = 4
ITEMS_PER_TASK = 50_000
# Words that a worker process remembers, at about 150 bytes each.
CACHED_WORDS = 1_000_000

# Text for which lower case, composition and white space need no Unicode tables.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PLAIN_TOKENS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
# Byte-level vocabularies write bytes that do not print as the letters from U+0100 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_LETTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTED)))}


def default_vocabulary() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit numbers.

    The vocabulary splits at white space and drops it, so the ids of a text are those of
    its parts between blanks, which are remembered.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}
        self.tokens: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        parts = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.words.__getitem__, parts))
        except KeyError:
            if len(self.words) > CACHED_WORDS:
                self.words, self.tokens = {}, {}
            for part in set(parts).difference(self.words):
                self.words[part] = self._encode_part(part)
            return b"".join(map(self.words.__getitem__, parts))

    def _encode_part(self, part: str) -> bytes:
        if _PLAIN.fullmatch(part):
            tokens = _PLAIN_TOKENS.findall(part.lower())
            # A part of one token is remembered as a word only.
            return b"".join(map(self._encode_token, tokens)) if len(tokens) > 1 else self.words.get(tokens[0]) or self._ids(tokens[0])
        return _packed(self.tokenizer.encode(part, add_special_tokens=False).ids)

    def _encode_token(self, token: str) -> bytes:
        ids = self.words.get(token) or self.tokens.get(token)
        if ids is None:
            ids = self.tokens[token] = self._ids(token)
        return ids

    def _ids(self, token: str) -> bytes:
        letters = token.encode().decode("latin-1").translate(_LETTERS)
        return _packed(t.id for t in self.model.tokenize(letters))


def _packed(ids) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in ids)


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process and file."""
    return WordTokenizer(path)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Pack items, largest first, each into the fullest bin that still takes it.

    Returns the items' places in ``sizes``, one list for each bin.
    """
    with_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    rooms, bins = 0, []  # bit r of rooms: some bin has r places free
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, []
            bins.append(chosen)
        chosen.append(item)
        with_room[room - size].append(chosen)
        rooms |= 1 << room - size
    return bins


_BINS = "used int, pieces array<struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long,offset:long>>"
_ARROW_BINS = pa.schema(
    [
        ("used", pa.int32()),
        (
            "pieces",
            pa.list_(
                pa.struct(
                    [
                        ("doc_id", pa.int64()),
                        ("piece", pa.int32()),
                        ("start", pa.int64()),
                        ("length", pa.int64()),
                        ("ids_crc32", pa.int64()),
                        ("offset", pa.int64()),
                    ]
                )
            ),
        ),
    ]
)


def _batch(used: list[int], pieces: list[list[dict]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(pieces, _ARROW_BINS.field(1).type)], schema=_ARROW_BINS)


def _pack(items: list[tuple[int, list[dict]]], capacity: int) -> pa.RecordBatch:
    used, pieces = [], []
    for chosen in best_fit([size for size, _ in items], capacity):
        filled, inside = 0, [piece for i in chosen for piece in items[i][1]]
        for piece in inside:
            piece["offset"] = filled
            filled += piece["length"]
        used.append(filled)
        pieces.append(inside)
    return _batch(used, pieces)


def _in_groups(items: Iterator, capacity: int) -> Iterator[pa.RecordBatch]:
    group = []
    for item in items:
        group.append(item)
        if len(group) >= ITEMS_PER_TASK:
            yield _pack(group, capacity)
            group = []
    yield _pack(group, capacity)


def _pieces(doc_id: int, ids: bytes, capacity: int) -> Iterator[tuple[int, list[dict]]]:
    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
        part = ids[start : start + 4 * capacity]
        length = len(part) // 4
        yield length, [
            {"doc_id": doc_id, "piece": piece, "start": start // 4, "length": length, "ids_crc32": zlib.crc32(part), "offset": 0}
        ]


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    vocabulary: str | None = None,
) -> DataFrame:
    """Pack all rows of ``docs`` into sequences of at most ``capacity`` tokens.

    A document is its token ids and an end mark.  Longer ones are cut into pieces of
    ``capacity`` tokens and a shorter last one; others stay whole.  Returns one row per
    piece: ``doc_id``, ``piece``, ``start`` (its document's tokens before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` (its place in the sequence).  Null and
    empty texts are an end mark alone.  Rows without an id are packed like others.
    """
    path = vocabulary or default_vocabulary()
    end_mark = END_OF_DOCUMENT.to_bytes(4, "little")
    staging = Staging(docs.sparkSession, "packing")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every piece in a sequence of its own."""
        encode = tokenizer(path).encode
        for batch in batches:
            used, pieces = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for length, piece in _pieces(doc_id, encode(text.as_py() or "") + end_mark, capacity):
                    used.append(length)
                    pieces.append(piece)
            yield _batch(used, pieces)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        yield from _in_groups(rows, capacity)

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    bins = staging.write(narrow.mapInArrow(tokenize, _BINS))
    final = bins.where(F.col("used") >= capacity - SPARE_TOKENS)
    underfull = bins.where(F.col("used") < capacity - SPARE_TOKENS)
    left = underfull.count()
    while left > 1:
        tasks = -(-left // ITEMS_PER_TASK)
        # Dealing by the first piece repeats the same way if a task is run again.
        dealt = underfull.repartition(tasks, F.xxhash64(F.col("pieces")[0], F.lit(tasks)))
        bins = staging.write(dealt.mapInArrow(pack, _BINS))
        final = final.unionByName(bins.where(F.col("used") >= capacity - SPARE_TOKENS))
        underfull = bins.where(F.col("used") < capacity - SPARE_TOKENS)
        before, left = left, bins.count()
        if tasks == 1 or left > 0.99 * before:
            break
        left = underfull.count()
    sequences = final.unionByName(underfull).withColumn("sequence_id", F.monotonically_increasing_id())
    return sequences.select("sequence_id", F.inline("pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
