"""Language of texts by Bayesian fusion of several kinds of evidence.

The text itself is judged by its byte trigrams.  The language that the markup declares,
the suffix of the address and the host each add what they say about the language, as
counted over the whole corpus from a first guess by text alone.  A host with few texts
borrows from its domain, and a domain from the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.staging import Staging

# About so many texts of each language are enough to learn its trigrams; a hash chooses them.
TEXTS_PER_LANGUAGE = 1_000
# Neighbouring trigrams say much the same, so a text counts as this many at most.
INDEPENDENT_TRIGRAMS = 60
# Texts that a domain lends to a host, and the corpus to a domain.
BORROWED_TEXTS = 5.0
_BUCKETS_LOG2 = 14
_EVIDENCE = ("declared", "suffix")


def _buckets(text: str | None) -> np.ndarray:
    octets = np.frombuffer((text or "").lower().encode(), np.uint8).astype(np.uint32)
    trigrams = octets[:-2] << 16 | octets[1:-1] << 8 | octets[2:]
    return trigrams * np.uint32(2654435761) >> np.uint32(32 - _BUCKETS_LOG2)


def _trigram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for place, texts in batch.groupby("place")["text"]:
            counts = sum(np.bincount(_buckets(t), minlength=1 << _BUCKETS_LOG2) for t in texts)
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"place": place, "bucket": used, "n": counts[used]})


def learn_languages(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each trigram bucket in each of them.

    ``examples`` has ``doc_id``, ``text`` and ``lang``.  Every language that any row names
    is learned, however rare, from all its texts or about ``TEXTS_PER_LANGUAGE`` of them.
    """
    known = examples.where("lang is not null and octet_length(text) > 2").select("doc_id", "text", "lang")
    found = sorted(tuple(row) for row in known.groupBy("lang").count().collect())
    names = [name for name, _ in found]
    places = examples.sparkSession.createDataFrame([(name, i, n) for i, (name, n) in enumerate(found)], "lang string, place int, n long")
    chosen = known.join(F.broadcast(places), "lang").where(F.pmod(F.xxhash64("doc_id", "text"), "n") < TEXTS_PER_LANGUAGE)
    counts = chosen.select("place", "text").mapInPandas(_trigram_counts, "place int, bucket int, n long")
    counts = counts.groupBy("place", "bucket").agg(F.sum("n").alias("n")).toPandas()
    table = np.full((len(names), 1 << _BUCKETS_LOG2), 0.5)
    table[counts["place"], counts["bucket"]] += counts["n"]
    return names, np.log(table / table.sum(axis=1, keepdims=True))


def text_evidence(text: Column, table: np.ndarray) -> Column:
    """Log-likelihood of a text in each language; zeros for texts under three bytes."""

    @F.pandas_udf("array<double>")
    def likelihoods(texts: pd.Series) -> pd.Series:
        def judge(text):
            buckets = _buckets(text)
            if not len(buckets):
                return np.zeros(len(table))
            used = np.bincount(buckets, minlength=1 << _BUCKETS_LOG2)
            return table @ used / len(buckets) * min(len(buckets), INDEPENDENT_TRIGRAMS)

        return pd.Series([judge(t) for t in texts], dtype=object)

    return likelihoods(text)


def identify_languages(texts: DataFrame, keys: list[str], languages: list[str], table: np.ndarray) -> DataFrame:
    """The language of every row: the ``keys`` columns, ``lang`` and ``certainty``.

    ``texts`` has ``text``, ``declared`` (language in the markup), ``suffix`` (of the
    address) and ``host``; each may be null and then says nothing.  ``certainty`` is the
    probability of the language given all evidence.  With no text and no other evidence
    the corpus as a whole decides.  Without known languages ``lang`` is null.
    """
    if not languages:
        return texts.select(*keys, F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("certainty"))
    size = len(languages)
    domain = F.regexp_extract("host", r"[^.]+(\.[^.]+)?$", 0)
    judged = texts.select(*keys, "host", *_EVIDENCE, domain.alias("domain"), text_evidence(F.col("text"), table).alias("by_text"))
    staged = Staging(texts.sparkSession, "language").write(judged)

    top = F.array_position("by_text", F.array_max("by_text"))
    guessed = staged.where(F.array_max("by_text") != 0).withColumn("guess", top)

    def tally(rows: DataFrame, *by: str) -> DataFrame:
        """How many rows of each group were guessed to be in each language, as an array ``n``."""
        counted = rows.groupBy(*by, "guess").agg(F.count("*").cast("double").alias("n"))
        counted = counted.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("guess", "n"))).alias("n"))
        every = F.sequence(F.lit(1), F.lit(size))
        return counted.select(*by, F.transform(every, lambda i: F.coalesce(F.element_at("n", i.cast("long")), F.lit(0.0))).alias("n"))

    corpus = tally(guessed).first()[0]
    corpus = [(x + 1) / (sum(corpus) + size) for x in corpus]
    whole = F.array(*map(F.lit, corpus))

    def smoothed(counts: Column, parent: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x) + BORROWED_TEXTS
        return F.zip_with(counts, parent, lambda n, p: (n + BORROWED_TEXTS * p) / total)

    domains = tally(guessed.where("domain is not null"), "domain").select("domain", smoothed(F.col("n"), whole).alias("of_domain"))
    hosts = tally(guessed.where("host is not null"), "host", "domain").join(domains, "domain")
    hosts = hosts.select("host", smoothed(F.col("n"), F.col("of_domain")).alias("of_host"))
    fused = staged.join(hosts, "host", "left")
    evidence = F.zip_with("by_text", F.coalesce("of_host", whole), lambda t, p: t + F.log(p))
    for kind in _EVIDENCE:
        # How much more often the value comes with a language than the language does overall.
        given = tally(guessed.where(F.col(kind).isNotNull()), kind)
        given = given.select(kind, F.zip_with(smoothed(F.col("n"), whole), whole, lambda p, q: F.log(p / q)).alias(f"by_{kind}"))
        fused = fused.join(given, kind, "left")
        evidence = F.zip_with(evidence, F.coalesce(f"by_{kind}", F.array_repeat(F.lit(0.0), size)), lambda a, b: a + b)
    best = F.array_max("evidence")
    total = F.aggregate("evidence", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("evidence")))
    named = F.element_at(F.array(*map(F.lit, languages)), F.array_position("evidence", best).cast("int"))
    return fused.withColumn("evidence", evidence).select(*keys, named.alias("lang"), (1 / total).alias("certainty"))
