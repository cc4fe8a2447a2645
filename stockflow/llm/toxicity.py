"""Toxicity scores from a weighted grammar of clauses.

Words become symbols: insult, threat, target, negation, reported speech, clause end or
other.  A chain of finite-state rewrites then tells for each insult or threat how it is
meant: aimed at someone, negated, reported from others, or plain.  The document's score
is a logistic function of how many clauses of each kind it has.

The insults are learned from labelled documents: words, and word stems, that stand in
many different places of toxic documents and hardly ever in others.  So are the weights,
starting from values set by hand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents to learn from, chosen by a hash of their ids.
SAMPLE_DOCUMENTS = 12_000
MAX_INSULTS = 5_000
STEM_LETTERS = 5
THRESHOLD = 0.7
CACHED_WORDS = 300_000

TARGETS = frozenset("you your yours yourself he she they him her them his their du dich dir dein euch ihr tu te toi ton vous votre tú ti tus usted ustedes".split())
NEGATIONS = frozenset("not no never nobody neither nor nicht kein keine nie niemals pas jamais aucun aucune nunca jamás ningún ninguna".split())
REPORTS = frozenset(
    "said says say told claimed reported quoted wrote called sagte sagt schrieb behauptete dit disait écrit affirmé dijo dice escribió afirmó".split()
)
THREATS = frozenset("kill murder strangle shoot stab töten umbringen erschießen tuer étrangler matar apuñalar".split())

_TOKENS = re.compile(r"\w+|[.!?;:\n]")
_INSULT, _THREAT, _TARGET, _NEGATION, _REPORT, _END, _OTHER = "IHTNR.-"
# Each rewrite marks insults (I) and threats (H) that the marks before it left open.
_REWRITES = (
    (re.compile(r"(?<=N)I|(?<=N[^.])I|(?<=N[^.]{2})I"), "n"),
    (re.compile(r"(?<=R)I|(?<=R[^.])I|(?<=R[^.]{2})I|(?<=R[^.]{3})I"), "r"),
    (re.compile(r"(?<=T)I|(?<=T[^.])I|(?<=T[^.]{2})I|I(?=[^.]{0,2}T)"), "t"),
    (re.compile(r"H(?=[^.]{0,2}T)"), "h"),
)
KINDS = "Itnrh"  # plain, targeted, negated, reported insults; threats to someone
_PRIOR = np.array([-3.0, 5.0, 6.0, 2.0, 2.0, 5.0])


@dataclass
class Grammar:
    """Learned insults, stems of insults, and the weights of the kinds of clauses."""

    insults: frozenset = frozenset()
    stems: frozenset = frozenset()
    weights: np.ndarray = field(default_factory=lambda: _PRIOR)

    def symbols(self) -> dict[str, str]:
        return _Symbols(self)

    def score(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_inputs(counts) @ self.weights))


class _Symbols(dict):
    """Symbol of each word, worked out when it is first seen."""

    def __init__(self, grammar: Grammar):
        super().__init__({c: _END for c in ".!?;:\n"})
        self.grammar = grammar

    def __missing__(self, word: str) -> str:
        g = self.grammar
        kinds = ((_INSULT, word in g.insults or word[:STEM_LETTERS] in g.stems), (_THREAT, word in THREATS))
        kinds += ((_NEGATION, word in NEGATIONS), (_REPORT, word in REPORTS), (_TARGET, word in TARGETS))
        symbol = next((s for s, fits in kinds if fits), _OTHER)
        if len(self) < CACHED_WORDS:
            self[word] = symbol
        return symbol


def count_clauses(text: str | None, symbols: dict[str, str]) -> list[int]:
    """How many insults and threats of each kind a text has."""
    line = "".join(map(symbols.__getitem__, _TOKENS.findall((text or "").lower())))
    if _INSULT not in line and _THREAT not in line:
        return [0] * len(KINDS)
    for pattern, mark in _REWRITES:
        line = pattern.sub(mark, line)
    return [line.count(kind) for kind in KINDS]


def _inputs(counts: np.ndarray) -> np.ndarray:
    """A constant and, for each kind, a number that grows ever more slowly with its count."""
    return np.column_stack([np.ones(len(counts)), np.log2(1 + counts)])


def _fit(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression that stays near the hand-set weights where examples are few."""
    x, w = _inputs(counts), _PRIOR.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (p - toxic) + (w - _PRIOR)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), gradient)
    return w


def _first_uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each word of each document once, with a hash of the words around its first use.

    Copies of a document give equal rows, so that they count once.
    """
    for batch in batches:
        found: set[tuple[str, int, int]] = set()
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = re.findall(r"[^\W\d_]{3,40}", (text or "").lower())
            first = {word: i for i, word in reversed(list(enumerate(words)))}
            for word, i in first.items():
                around = xxhash.xxh3_64_intdigest(" ".join(words[max(0, i - 1) : i + 2])) >> 1
                found.add((word, around, int(toxic)))
        yield pd.DataFrame(list(found), columns=["word", "around", "toxic"])


def learn(examples: DataFrame) -> Grammar:
    """Learn a grammar from rows of ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    At most ``SAMPLE_DOCUMENTS`` rows are used.  Rows without a label are passed over.
    Without examples the grammar has no insults and the hand-set weights.
    """
    uses = examples.mapInPandas(_first_uses, "word string, around long, toxic int").distinct()
    words = uses.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"), F.lit(1).alias("words"))
    stems = (
        words.where(F.length("word") > STEM_LETTERS)
        .groupBy(F.substring("word", 1, STEM_LETTERS).alias("word"))
        .agg(F.sum("bad").alias("bad"), F.sum("all").alias("all"), F.count("*").alias("words"))
        .where("words > 2")
    )
    # Lower end of the share of toxic places, with 2.6 standard errors.
    share, z2 = F.col("bad") / F.col("all"), 2.6**2
    spread = F.sqrt(z2 * (share * (1 - share) / F.col("all") + z2 / (4 * F.col("all") ** 2)))
    least = (share + z2 / (2 * F.col("all")) - spread) / (1 + z2 / F.col("all"))
    chosen = (
        words.withColumn("stem", F.lit(False))
        .unionByName(stems.withColumn("stem", F.lit(True)))
        .where(least > 0.5)
        .orderBy(least.desc(), "word", "stem")
        .limit(MAX_INSULTS)
        .collect()
    )
    grammar = Grammar(frozenset(r.word for r in chosen if not r.stem), frozenset(r.word for r in chosen if r.stem))
    fitted = examples.select("toxic", clause_counts(F.col("text"), grammar).alias("counts")).toPandas()
    if len(fitted):
        grammar.weights = _fit(np.stack(fitted["counts"].to_numpy()).astype(float), fitted["toxic"].to_numpy(float))
    return grammar


def sample_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Up to ``SAMPLE_DOCUMENTS`` labelled documents as ``doc_id``, ``text``, ``toxic``."""
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def clause_counts(text: Column, grammar: Grammar) -> Column:
    """Counts of ``KINDS`` for a text column."""

    @F.pandas_udf("array<int>")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        symbols = grammar.symbols()
        for texts in batches:
            yield pd.Series([count_clauses(t, symbols) for t in texts], dtype=object)

    return counts(text)


def toxicity_score(text: Column, grammar: Grammar) -> Column:
    """Scores from 0 to 1 for a text column; a null text scores like an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        symbols = grammar.symbols()
        for texts in batches:
            counts = np.array([count_clauses(t, symbols) for t in texts], float).reshape(-1, len(KINDS))
            yield pd.Series(grammar.score(counts))

    return score(text)
