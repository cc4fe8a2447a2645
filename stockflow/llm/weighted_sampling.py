"""Document fingerprints by consistent weighted sampling.

A text is a bag of word pairs weighted by how often each stands in it.  For every
position of the fingerprint each pair draws r and c from a gamma distribution with shape
2 and b uniformly, always the same ones for the same pair.  With weight w it reaches the
level t = floor(ln w / r + b) and the value c * exp(r * (b - t - 1)).  The pair of least
value is the position's sample.  Two texts have the same sample with a probability equal
to their generalised Jaccard similarity, the sum of the smaller weights over that of the
larger ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIONS = 64
# Draws are looked up in a table: each position spreads the pairs over its rows anew.
_ROWS_LOG2 = 16
_BLOCK = 512

_random = np.random.Generator(np.random.PCG64(20))
_r, _c = (-np.log(1 - _random.random((2, 1 << _ROWS_LOG2))).sum(axis=0) for _ in range(2))
_b = _random.random(1 << _ROWS_LOG2)
_SPREAD = _random.integers(0, 1 << 63, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_DIGEST = _random.integers(0, 1 << 63, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TO_ROW = np.uint64(64 - _ROWS_LOG2)
_TO_16_BITS = np.uint64(48)


def _draw(rows: np.ndarray, weights: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of the values that pairs of these weights get from these rows, and levels."""
    level = np.floor(np.log(weights) / _r[rows] + _b[rows])
    return np.log(_c[rows]) + _r[rows] * (_b[rows] - level - 1), level


# Most pairs stand once in a text, at level 0.
_VALUES_OF_ONE = _draw(np.arange(1 << _ROWS_LOG2), 1)[0].astype(np.float32)


def _weighted_pairs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word pairs, ascending, and their counts."""
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, text.encode().split()), np.uint64)
    pairs = (words[:-1] ^ words[:-1] >> np.uint64(32)) * _SPREAD[0] + words[1:] if len(words) > 1 else words
    return np.unique(pairs, return_counts=True)


def samples(text: str | None) -> np.ndarray:
    """One 16-bit sample per position; none for a text without words."""
    hashes, counts = _weighted_pairs(text or "")
    if not len(hashes):
        return np.empty(0, np.uint16)
    least, chosen = np.full(POSITIONS, np.inf, np.float32), np.zeros(POSITIONS, np.uint64)
    position = np.arange(POSITIONS)
    for once in (True, False):
        alike, weights = hashes[(counts == 1) == once], counts[(counts == 1) == once]
        for start in range(0, len(alike), _BLOCK):
            block = alike[start : start + _BLOCK]
            rows = (np.multiply.outer(_SPREAD, block) >> _TO_ROW).view(np.int64)
            if once:
                values = _VALUES_OF_ONE.take(rows, mode="wrap")
            else:
                values, levels = _draw(rows, weights[start : start + _BLOCK])
                values = values.astype(np.float32)
            best = values.argmin(axis=1)
            value = values[position, best]
            sample = block[best] if once else block[best] + levels[position, best].astype(np.int64).astype(np.uint64)
            better = value < least
            least[better], chosen[better] = value[better], sample[better]
    return ((chosen ^ (chosen >> np.uint64(32))) * _DIGEST >> _TO_16_BITS).astype(np.uint16)


def as_text(sampled: np.ndarray) -> str:
    """A fingerprint as hex digits, four for each position; empty without words."""
    return sampled.astype(">u2").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal samples, an estimate of the generalised Jaccard similarity.  Two
    texts without words are alike; one without words is unlike any other."""
    if len(a) != len(b):
        return 0.0
    return float((a == b).mean()) if len(a) else 1.0


def fingerprint_column(text: Column) -> Column:
    """Fingerprints of a text column; a null text counts as empty."""

    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([as_text(samples(t)) for t in texts], dtype=object)

    return fingerprints(text)
