"""Allow and block lists of web addresses, matched by a bit-parallel automaton.

Rules and glob patterns are packed side by side into the bits of a few 64-bit words, one
bit for each character matched so far.  A step of the automaton shifts all bits and masks
them with those that accept the next character (Shift-And), so every pattern advances
over an address at once, and a batch of addresses advances together.

In a glob ``*`` stands for any characters within a host name or path segment, ``**`` for
any characters at all.  Addresses are matched as host and path, ``example.org/a/b``.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# (verdict, host, start of the path); a rule holds for the host and all its subdomains.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Host labels of sites whose pages are of no use for training.
BLOCKED_LABELS = ("*casino*", "*pills*", "*spam*", "*-bets", "bets-*", "ads", "ads-*", "adult", "adult-*", "xxx*", "porn*")


class GlobSet:
    """Finds which of many globs match each of many byte strings."""

    def __init__(self, globs: list[str]):
        bits = sum(len(g.encode()) + 1 for g in globs)
        words = bits // 64 + 1
        self.accepts = np.zeros((256, words), np.uint64)
        self.stays = np.zeros((256, words), np.uint64)
        self.start = np.zeros(words, np.uint64)
        self.ends: list[tuple[int, np.uint64]] = []
        any_byte, in_segment = np.arange(256), np.array([b for b in range(256) if b != ord("/")])
        place = 0
        for glob in globs:
            word, mask = divmod(place, 64)
            self.start[word] |= np.uint64(1 << mask)
            text, i = glob.encode(), 0
            while i < len(text):
                word, bit = place // 64, np.uint64(1 << place % 64)
                if text[i : i + 2] == b"**":
                    self.stays[any_byte, word] |= bit
                    i += 2
                elif text[i] == ord("*"):
                    self.stays[in_segment, word] |= bit
                    i += 1
                else:
                    place += 1
                    self.accepts[text[i], place // 64] |= np.uint64(1 << place % 64)
                    i += 1
            self.ends.append((place // 64, np.uint64(1 << place % 64)))
            place += 1

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """A row for each text and a column for each glob, true where it matches."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        begins = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(texts), np.uint8)
        order = np.argsort(-lengths, kind="stable")
        state = np.tile(self.start, (len(texts), 1))
        longest_first = lengths[order]
        for step in range(int(lengths.max(initial=0))):
            running = np.searchsorted(-longest_first, -step)
            now = data[begins[order[:running]] + step]
            before = state[:running]
            shifted = before << np.uint64(1)
            shifted[:, 1:] |= before[:, :-1] >> np.uint64(63)
            state[:running] = (shifted & self.accepts[now]) | (before & self.stays[now])
        found = np.empty((len(texts), len(self.ends)), bool)
        for column, (word, bit) in enumerate(self.ends):
            found[order, column] = state[:, word] & bit != 0
        return found


_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_HOST_END, _PATH_END = re.compile("[/?#]"), re.compile("[?#]")


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    _, _, rest = (url or "").partition("://")
    host = _HOST_END.split(rest, maxsplit=1)[0]
    return host.translate(_LOWER), _PATH_END.split(rest[len(host) :], maxsplit=1)[0]


def judge_url(url: Column, rules: tuple = RULES, blocked_labels: tuple = BLOCKED_LABELS) -> Column:
    """A struct of ``host``, ``path``, ``rule`` and ``verdict`` for an address.

    The longest rule that fits gives the verdict.  If none does, ``rule`` is null and the
    address is blocked if one of its host labels matches ``blocked_labels``, else allowed.
    A null address, or one without ``://``, has an empty host and path and is allowed.
    """
    ranked = sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True)
    names = np.array([host + path for _, host, path in ranked] + [None], dtype=object)
    verdicts = np.array([verdict for verdict, _, _ in ranked] + ["allow"], dtype=object)
    globs = [f"{under}{host}{path}**" for _, host, path in ranked for under in ("", "*.")]
    labels = [f"{before}{label}{after}" for label in blocked_labels for before in ("", "*.") for after in ("", "/**", ".*", ".*/**")]
    automaton = GlobSet(globs + labels)

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(urls: pd.Series) -> pd.DataFrame:
        hosts, paths = zip(*map(host_and_path, urls)) if len(urls) else ((), ())
        found = automaton.matches([(h + p).encode() for h, p in zip(hosts, paths)])
        fits = found[:, : len(globs)].reshape(len(urls), len(ranked), 2).any(axis=2)
        fits = np.concatenate([fits, np.ones((len(urls), 1), bool)], axis=1)
        first = fits.argmax(axis=1)
        verdict = verdicts[first]
        verdict[(first == len(ranked)) & found[:, len(globs) :].any(axis=1)] = "block"
        return pd.DataFrame({"host": hosts, "path": paths, "rule": names[first], "verdict": verdict})

    return judge(url)
