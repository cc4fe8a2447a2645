"""Alignment of two tokenizations of the same texts.

Two vocabularies cut the same bytes at different places.  The alignment links every token
of the first to every token of the second that shares a byte with it, and cuts a text into
groups where both end a token.  It serves to carry labels, losses or embeddings from one
vocabulary to another.

All documents of a batch are merged in lockstep: one state vector holds a pair of token
pointers for each of them, every step emits the links under the pointers, and moves on the
pointer whose token ends first, or both at a cut.  Documents that are done leave the vector.
A long document takes part as several stretches of tokens, so that the number of steps does
not follow the longest text.

The links are summed up over the corpus in blocks: a block of documents keeps one table of
its own pairs of linked ids, and only these tables, not the links of every document, are
shuffled to be counted.

Texts that are null or empty, or that one of the vocabularies does not reproduce byte for
byte, have no tokens.  Memory follows the longest text, not the table.  Every row counts as a
document, repeated rows and rows without an id too.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.byte_bpe import SPLIT_PATTERN
from stockflow.llm.staging import Staging

# Tokens of the first vocabulary that one entry of the state vector merges.
STRETCH_TOKENS = 256
# Characters that are tokenized and merged together, unless one text has more.
BATCH_CHARS = 1 << 20
# Pairs of documents and linked ids in a block.
BLOCK_PAIRS = 2_000_000

# Byte-level vocabularies write bytes that do not print as the letters from U+0100 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _PRINTED} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_PRINTED)))}


class Alignment(NamedTuple):
    """Links as pairs of token places; cuts as the places after the last token of a group."""

    links_a: np.ndarray
    links_b: np.ndarray
    cuts_a: np.ndarray
    cuts_b: np.ndarray


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, first_tokens: np.ndarray, stretch: int = STRETCH_TOKENS) -> Alignment:
    """Align the tokens of documents that stand one after another.

    ``ends_a`` and ``ends_b`` hold the byte offset after every token, counted over all
    documents, and ``first_tokens`` the place of every document's first token in ``ends_a``.
    Tokens have at least one byte.  Links come in the order of the steps, cuts in text order.
    """
    if not len(ends_a):
        nothing = np.zeros(0, np.int64)
        return Alignment(nothing, nothing, nothing, nothing)
    starts = np.unique(np.concatenate([first_tokens, np.arange(0, len(ends_a), stretch)]))
    starts = starts[starts < len(ends_a)]
    stop = np.append(starts[1:], len(ends_a))
    a = starts
    b = np.searchsorted(ends_b, np.where(a > 0, ends_a[a - 1], 0), side="right")
    links_a, links_b, cuts_a, cuts_b = [], [], [], []
    while len(a):
        links_a.append(a)
        links_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        both = end_a == end_b
        cuts_a.append(a[both] + 1)
        cuts_b.append(b[both] + 1)
        a = a + (end_a <= end_b)
        b = b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return Alignment(
        np.concatenate(links_a), np.concatenate(links_b), np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b))
    )


class TokenizerPair:
    """A byte-level BPE vocabulary (A) and a SentencePiece model (B) that writes a space before a text."""

    def __init__(self, path_a: str, path_b: str):
        with open(path_a, encoding="utf-8") as file:
            described = json.load(file)
        special = {token["content"] for token in described["added_tokens"]}
        tokens = {bytes(map(_BYTE_OF.__getitem__, t)): i for t, i in described["model"]["vocab"].items() if t not in special}
        # The ids are the ranks of the merges, so this encoder gives the ids of the file.
        self.encode_a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={}).encode_ordinary
        self.bytes_a = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.bytes_a[i] = token
        self.model_b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.bytes_b = [self._piece_bytes(i) for i in range(self.model_b.get_piece_size())]
        self.sizes_a = np.array([len(t) for t in self.bytes_a])
        self.sizes_b = np.array([len(t) for t in self.bytes_b])
        # Every id as text with what follows it: within a side, at the end of a side.
        ends = [(b",", self.bytes_a), (b"|", self.bytes_a), (b",", self.bytes_b), (b";", self.bytes_b)]
        self.written = [b"%d%s" % (i, end) for end, tokens in ends for i in range(len(tokens))]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.model_b.id_to_piece(i)
        if self.model_b.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        if self.model_b.is_control(i) or self.model_b.is_unknown(i):
            return b""
        return piece.replace("▁", " ").encode()

    def encode(self, texts: list[str | None]) -> tuple[list, list]:
        """Ids of every text in both vocabularies; none where a vocabulary changes the text."""
        encoded_b = self.model_b.encode([t or "" for t in texts], num_threads=1)
        ids_a, ids_b = [], []
        for text, b in zip(texts, encoded_b):
            a = self.encode_a(" " + text) if text else []
            whole = (" " + text).encode() if text else b""
            same = b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b))
            ids_a.append(a if same else [])
            ids_b.append(b if same else [])
        return ids_a, ids_b


@lru_cache(maxsize=2)
def tokenizer_pair(path_a: str, path_b: str) -> TokenizerPair:
    """One pair per worker process and pair of files."""
    return TokenizerPair(path_a, path_b)


def default_vocabularies() -> tuple[str, str]:
    """The byte-level and the SentencePiece file in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All values in one array, and where each list begins (with the total at the end)."""
    begins = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)]).astype(np.int64)
    flat = np.fromiter((i for x in lists for i in x), np.int64, begins[-1])
    return flat, begins


class AlignedBatch:
    """Both tokenizations of some texts and their alignment; places count over all of them."""

    def __init__(self, pair: TokenizerPair, texts: list[str | None]):
        self.pair = pair
        ids_a, ids_b = pair.encode(texts)
        self.a, self.begins_a = _flat(ids_a)
        self.b, self.begins_b = _flat(ids_b)
        ends_a, ends_b = np.cumsum(pair.sizes_a[self.a]), np.cumsum(pair.sizes_b[self.b])
        self.alignment = merge_in_lockstep(ends_a, ends_b, self.begins_a[:-1])
        self.cut_begins = np.searchsorted(self.alignment.cuts_a, self.begins_a, side="right")

    def document_of(self, places_a: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.begins_a, places_a, side="right") - 1

    def group_digests(self) -> list[str]:
        """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        cuts_a, cuts_b = self.alignment.cuts_a, self.alignment.cuts_b
        n_a, n_b = len(self.pair.bytes_a), len(self.pair.bytes_b)
        last_a, last_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        last_a[cuts_a - 1], last_b[cuts_b - 1] = 1, 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        marks = np.empty(len(self.a) + len(self.b), np.int64)
        marks[np.arange(len(self.a)) + np.append(0, cuts_b)[group_a]] = self.a + n_a * last_a
        marks[np.arange(len(self.b)) + cuts_a[group_b]] = 2 * n_a + self.b + n_b * last_b
        written = list(map(self.pair.written.__getitem__, marks.tolist()))
        begins = (self.begins_a + self.begins_b).tolist()
        return [hashlib.sha256(b"".join(written[i:j])[:-1]).hexdigest() if i < j else "" for i, j in zip(begins, begins[1:])]

    def linked_ids(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of linked ids per text as (where each text begins, pair, times), pairs ascending."""
        links_a, links_b = self.alignment.links_a, self.alignment.links_b
        n_b = len(self.pair.bytes_b)
        span = len(self.pair.bytes_a) * n_b
        keys, times = np.unique(self.document_of(links_a) * span + self.a[links_a] * n_b + self.b[links_b], return_counts=True)
        return np.searchsorted(keys, np.arange(len(self.begins_a)) * span), keys % span, times


def _text_batches(batches: Iterator[pa.RecordBatch], size: int = BATCH_CHARS) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with about ``size`` characters of ``text`` each, or one row."""
    for batch in batches:
        reach = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = reach[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(reach, done + size, side="right")))
            yield batch.slice(start, end - start)
            start = end


def _lists(begins: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(values, kind))


def align_documents(docs: DataFrame, vocabularies: tuple[str, str] | None = None) -> DataFrame:
    """Both tokenizations of every document with their links and cuts.

    Returns doc_id, ``a_ids`` and ``b_ids``, ``links`` (places of two tokens that share a
    byte, from 0, in text order) and ``cuts`` (tokens of both up to the end of each group).
    """
    paths = vocabularies or default_vocabularies()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*paths)
        for part in _text_batches(batches):
            x = AlignedBatch(pair, part.column("text").to_pylist())
            links_a, links_b, cuts_a, cuts_b = x.alignment
            order = np.lexsort([links_b, links_a])
            links_a, links_b = links_a[order], links_b[order]
            doc, cut_doc = x.document_of(links_a), x.document_of(cuts_a - 1)
            place = lambda a, b, d: pa.StructArray.from_arrays(
                [pa.array(a - x.begins_a[d], pa.int32()), pa.array(b - x.begins_b[d], pa.int32())], ["a", "b"]
            )
            columns = [
                part.column("doc_id"),
                _lists(x.begins_a, x.a, pa.int32()),
                _lists(x.begins_b, x.b, pa.int32()),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(links_a, x.begins_a), pa.int32()), place(links_a, links_b, doc)),
                pa.ListArray.from_arrays(pa.array(x.cut_begins, pa.int32()), place(cuts_a, cuts_b, cut_doc)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "a_ids", "b_ids", "links", "cuts"])

    places = "array<struct<a: int, b: int>>"
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id long, a_ids array<int>, b_ids array<int>, links {places}, cuts {places}")


_BLOCK_ROWS = pa.schema(
    [
        ("block", pa.int64()),
        ("is_table", pa.bool_()),
        ("doc_id", pa.int64()),
        ("n_a", pa.int64()),
        ("n_b", pa.int64()),
        ("n_groups", pa.int64()),
        ("n_links", pa.int64()),
        ("groups_sha256", pa.string()),
        ("pairs", pa.list_(pa.int64())),
        ("times", pa.list_(pa.int32())),
    ]
)
_BLOCK_COLUMNS = (
    "block long, is_table boolean, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
    "groups_sha256 string, pairs array<long>, times array<int>"
)


def _summaries(paths: tuple[str, str], block_pairs: int):
    """One row per document with its pairs of linked ids, and one per block of documents with
    the number of its documents that hold each pair."""

    def table(block: int, held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, times = np.unique(np.concatenate(held), return_counts=True)
        row = {"block": [block], "is_table": [True], "pairs": [pairs], "times": [times.astype(np.int32)]}
        return pa.RecordBatch.from_arrays(
            [pa.array(row.get(f.name, [None]), f.type) for f in _BLOCK_ROWS], schema=_BLOCK_ROWS
        )

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*paths)
        block, held = TaskContext.get().partitionId() << 32, []
        for part in _text_batches(batches):
            x = AlignedBatch(pair, part.column("text").to_pylist())
            begins, pairs, times = x.linked_ids()
            links = np.add.reduceat(np.append(times, 0), begins[:-1]) * (np.diff(begins) > 0)
            columns = [
                pa.array(np.full(part.num_rows, block)),
                pa.array(np.zeros(part.num_rows, bool)),
                part.column("doc_id"),
                *(pa.array(n.astype(np.int64)) for n in (np.diff(x.begins_a), np.diff(x.begins_b), np.diff(x.cut_begins), links)),
                pa.array(x.group_digests(), pa.string()),
                _lists(begins, pairs, pa.int64()),
                _lists(begins, times, pa.int32()),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=_BLOCK_ROWS)
            held.append(pairs)
            if sum(map(len, held)) >= block_pairs:
                yield table(block, held)
                block, held = block + 1, []
        if held:
            yield table(block, held)

    return summarise


def _add_counts(key: tuple, documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum the corpus-wide counts of each document's links, from the table of its block."""
    order = np.argsort(counts["pair"].to_numpy())
    pair, documents_with, best = (counts[c].to_numpy()[order] for c in ("pair", "documents", "is_best"))
    lists = documents["pairs"].combine_chunks()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    times = documents["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
    at = np.searchsorted(pair, lists.flatten().to_numpy())
    sums = np.zeros((2, len(lengths)), np.int64)
    if len(row):
        np.add.at(sums[0], row, times * best[at])
        np.add.at(sums[1], row, times * documents_with[at])
    kept = documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return kept.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1])).append_column(
        "groups_sha256", documents["groups_sha256"]
    )


def alignment_statistics(docs: DataFrame, vocabularies: tuple[str, str] | None = None, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """How the two tokenizations of every document align, seen against the whole corpus.

    Returns doc_id, the numbers of tokens (``n_a``, ``n_b``), groups and links, ``n_best``
    (links to the id that the corpus links most often to the first token's id, ties
    included), ``count_sum`` (over the links, how many documents hold that pair of ids
    linked) and a digest of the groups.
    """
    paths = vocabularies or default_vocabularies()
    ids_b = sentencepiece.SentencePieceProcessor(model_file=paths[1]).get_piece_size()
    staging = Staging(docs.sparkSession, "token-alignment")
    rows = staging.write(docs.select("doc_id", "text").mapInArrow(_summaries(paths, block_pairs), _BLOCK_COLUMNS))
    tables = rows.where("is_table").select("block", F.explode(F.arrays_zip("pairs", "times")).alias("p"))
    tables = tables.select("block", F.col("p.pairs").alias("pair"), F.col("p.times").alias("documents"))
    counts = staging.write(
        tables.groupBy("pair").agg(F.sum("documents").alias("documents")).withColumn("a", F.floor(F.col("pair") / ids_b).cast("int"))
    )
    # One row for each id of the first vocabulary at most, which bounds the broadcast.
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    counts = counts.join(F.broadcast(highest), "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("is_best"))
    needed = tables.select(F.col("block").alias("for_block"), "pair").join(counts, "pair")
    documents = rows.where(~F.col("is_table")).drop("is_table")
    return (
        documents.groupBy("block")
        .cogroup(needed.groupBy("for_block"))
        .applyInArrow(
            _add_counts,
            "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
        )
    )
