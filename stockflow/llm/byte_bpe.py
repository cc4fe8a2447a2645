"""Byte-level BPE encoding and decoding as a tree reduction.

A text is cut in halves until the pieces are short, the pieces are encoded, and
neighbours are joined going back up.  Only the tokens around a joint can differ from
those of the whole text.  The joint is therefore encoded again in a window that grows
to both sides until it ends where a word ends and white space begins.  No match of the
split pattern crosses such a place or looks past it, so the tokens outside the window
are those of the whole text.  Decoding concatenates up the same kind of tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern of the public rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 1 << 10
LEAF_IDS = 1 << 9
FIRST_WINDOW = 64

_WORD_END = re.compile(r"\S(?=[ \n])")


def default_ranks() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class TreeCodec:
    """Encodes and decodes texts by a file of byte-pair ranks."""

    def __init__(self, ranks_path: str, leaf_chars: int = LEAF_CHARS, leaf_ids: int = LEAF_IDS):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.encode_leaf = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self.leaf_chars, self.leaf_ids = leaf_chars, leaf_ids

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text, without special tokens."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf_chars:
            return self.encode_leaf(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """Ids of text[start:end] from those of its two parts."""
        reach, low, high = FIRST_WINDOW, None, None
        while low is None or high is None:
            if low is None:
                found = _WORD_END.search(text, max(start, middle - reach), middle)
                low = found.end() if found else start if middle - reach <= start else None
            if high is None:
                found = _WORD_END.search(text, middle, min(end, middle + reach))
                high = found.end() if found else end if middle + reach >= end else None
            reach *= 2
        stays = self._ids_of(len(text[low:middle].encode()), reversed(left))
        goes = self._ids_of(len(text[middle:high].encode()), right)
        return left[: len(left) - stays] + self.encode_leaf(text[low:high]) + right[goes:]

    def _ids_of(self, size: int, ids) -> int:
        """How many of the first ``ids`` make up ``size`` bytes."""
        count = 0
        for token in ids:
            if size <= 0:
                break
            size -= len(self.tokens[token])
            count += 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        if len(ids) <= self.leaf_ids:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def codec(ranks_path: str) -> TreeCodec:
    """One codec per worker process and rank file."""
    return TreeCodec(ranks_path)


def encode_column(text: Column, ranks_path: str | None = None) -> Column:
    """Token ids of a text column; a null text counts as empty and has none."""
    path = ranks_path or default_ranks()

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([codec(path).encode(t or "") for t in texts], dtype=object)

    return encode(text)


def decode_column(ids: Column, ranks_path: str | None = None) -> Column:
    """Bytes of a column of token ids; null counts as no ids."""
    path = ranks_path or default_ranks()

    @F.pandas_udf("binary")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([codec(path).decode([] if r is None else list(r)) for r in rows], dtype=object)

    return decode(ids)


def round_trip_column(text: Column, ranks_path: str | None = None) -> Column:
    """Encode and decode a text column and report digests instead of ids and bytes.

    A struct of ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256``, to compare encodings of a corpus without storing them.  A null
    text counts as empty.
    """
    path = ranks_path or default_ranks()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        tree, rows = codec(path), []
        for text in texts:
            ids = tree.encode(text or "")
            joined = ",".join(map(str, ids)).encode()
            rows.append((len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(tree.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
