"""Quality rules on repetition inside a document.

The suffixes of a document's words are sorted by prefix doubling, and the longest common
prefixes of neighbours give its maximal repeated passages.  A document is rejected when
these passages cover too large a share of its words, or when one passage that repeats is
too long.

Every row is judged by itself, so repeated rows get equal reports and an empty table none.  A
very long text takes about 4 bytes a word for each doubling of its longest repeated passage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED_WORDS_PERCENT = 50
# Shorter repeated passages are ordinary phrases.
PASSAGE_WORDS = 5
MAX_COVERED_SHARE = 0.5
MAX_PASSAGE_SHARE = 0.3

_SYMBOLS = "#*$%&|<>"
_WHITE = " \t\n\x0b\x0c\r"


def suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until all differ."""
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    size, width = len(words), 1
    while width < size and ranks[-1].max() + 1 < size:
        following = np.zeros(size, np.int64)
        following[:-width] = ranks[-1][width:] + 1
        pairs = ranks[-1] * np.int64(size + 1) + following
        ranks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
        width *= 2
    return ranks


def repeated_lengths(ranks: list[np.ndarray]) -> np.ndarray:
    """For each suffix, the length of its longest prefix that stands elsewhere too."""
    size = len(ranks[0])
    order = np.argsort(ranks[-1], kind="stable")
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(size - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        rank = np.append(ranks[level], -1)  # stands for all places past the end
        step = 2**level
        inside = np.maximum(a, b) + step <= size
        same = inside & (rank[np.minimum(a, size)] == rank[np.minimum(b, size)])
        common += step * same
        a += step * same
        b += step * same
    longest = np.zeros(size, np.int64)
    longest[order[1:]] = common
    longest[order[:-1]] = np.maximum(longest[order[:-1]], common)
    return longest


def _covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> int:
    """Number of places that at least one span covers."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return int((np.cumsum(change) > 0).sum())


def measure(text: str | None) -> dict:
    """Counts, the share of words in repeated passages, the longest one, and the verdict."""
    text = text or ""
    words = text.encode().split()
    size = len(words)
    lines = [line for line in text.split("\n") if line.strip(_WHITE)]
    found = {
        "n_words": size,
        "word_chars": len(text) - sum(map(text.count, _WHITE)),
        "n_symbols": sum(map(text.count, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": 0,
        "covered_share": 0.0,
        "longest_passage": 0,
    }
    if size > 1:
        numbers: dict[bytes, int] = {}
        lengths = repeated_lengths(suffix_ranks(np.array([numbers.setdefault(w, len(numbers)) for w in words])))
        triples = np.flatnonzero(lengths >= 3)
        found["n_repeat_words"] = _covered(triples, np.full(len(triples), 3), size)
        passages = np.flatnonzero(lengths >= PASSAGE_WORDS)
        found["covered_share"] = _covered(passages, lengths[passages], size) / size
        found["longest_passage"] = int(lengths.max())
    found["base_failed"] = size < MIN_WORDS or 100 * found["n_repeat_words"] > MAX_REPEATED_WORDS_PERCENT * size
    found["kept"] = not (
        found["base_failed"]
        or found["covered_share"] > MAX_COVERED_SHARE
        or found["longest_passage"] > MAX_PASSAGE_SHARE * size
    )
    return found


_REPORT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, covered_share double, longest_passage long"
)


def repetition_report(text: Column) -> Column:
    """A struct of the counts and the verdict ``kept`` for a text column.

    A null text has no words.  Texts under ``MIN_WORDS`` words are rejected, as are those
    with over half of their words in repeated windows of three.
    """

    @F.pandas_udf(_REPORT)
    def report(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=[c.split()[0] for c in _REPORT.split(", ")])

    return report(text)
