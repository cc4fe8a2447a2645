"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked when their 64-bit fingerprints differ in at most two bits;
linked documents form groups.  With two differing bits, at least one 32-bit half of
the fingerprint differs in at most one bit.  Each distinct fingerprint is therefore
indexed under 64 keys: either half with one of its 32 bits left out.  Linked
fingerprints share a key, so an equality join finds them, and the whole fingerprints
are compared in the join.

A key shared by many fingerprints would cost every pair of them.  Such keys are split
by leaving out a second bit: fingerprints that agree on the other 62 bits are within
two bits of each other without comparison, so each is linked to the smallest of them.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from stockflow.llm.staging import Staging
from stockflow.operators.graph import components_of_links

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DISTANCE = 2
# Fingerprints under one key up to which comparing all pairs costs less than the 32
# finer keys of each.
PAIRWISE_KEY_SIZE = 64

_BLOCK = 1 << 17
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as an unsigned 64-bit number; 0 for a text without words.

    Words are separated by ASCII white space and compared with A-Z in lower case.  A
    bit is set when more than half of the shingle hashes have it, repeats included.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    counts, total = np.zeros(64, np.int64), 0
    while len(block := np.fromiter(islice(hashes, _BLOCK), np.uint64)):
        total += len(block)
        octets = block.astype("<u8").view(np.uint8).reshape(-1, 8)
        for i in range(8):
            counts[8 * i : 8 * i + 8] += np.bincount(octets[:, i], minlength=256) @ _BITS
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of a text column as signed 64-bit numbers; null counts as empty."""

    @F.pandas_udf(LongType())
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="uint64").astype("int64")

    return simhash(text)


def fingerprint_links(fingerprints: DataFrame, staging: Staging) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fp`` within two bits of each other.

    Fingerprints within two bits are always connected, directly or through others that
    are themselves within two bits of their neighbours.
    """
    keyed = fingerprints.select("fp", F.explode(F.expr("sequence(0L, 63L)")).alias("variant")).select(
        "fp",
        F.expr("variant & 31").cast("int").alias("bit"),
        F.expr("if(variant < 32, fp & 4294967295L, shiftrightunsigned(fp, 32))").alias("half"),
        F.expr("if(variant < 32, shiftrightunsigned(fp, 32), fp & 4294967295L)").alias("rest"),
        "variant",
    )
    keyed = keyed.withColumn("key", F.expr("shiftleft(variant, 32) | (half & ~shiftleft(1L, bit))"))
    shared = staging.write(
        keyed.withColumn("size", F.count("*").over(Window.partitionBy("key"))).where("size > 1")
    )

    few = shared.where(F.col("size") <= PAIRWISE_KEY_SIZE)
    # Equal halves meet under all 32 keys of that half; only the first counts.
    pairs = (
        few.alias("x")
        .join(few.alias("y"), "key")
        .where("x.fp < y.fp and bit_count(x.fp ^ y.fp) <= 2")
        .where("x.half ^ y.half = shiftleft(1L, x.bit) or (x.half = y.half and x.bit = 0)")
        .select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b"))
    )

    many = shared.where(F.col("size") > PAIRWISE_KEY_SIZE)
    one_more = many.select("fp", "key", F.explode(F.expr("transform(sequence(0, 31), i -> shiftleft(1L, i))")).alias("mask"), "rest")
    # Two bits of the other half, while this half is equal: its first key covers them.
    two_more = many.where("bit = 0").select(
        "fp",
        F.expr("shiftleft(1L, 40) | shiftleft(variant, 32) | half").alias("key"),
        F.explode(
            F.expr("flatten(transform(sequence(1, 31), i -> transform(sequence(0, i - 1), j -> shiftleft(1L, i) | shiftleft(1L, j))))")
        ).alias("mask"),
        "rest",
    )
    finer = one_more.unionByName(two_more).select("fp", "key", "mask", F.expr("rest & ~mask").alias("kept_bits"))
    least = F.min("fp").over(Window.partitionBy("key", "mask", "kept_bits"))
    stars = finer.select(least.alias("a"), F.col("fp").alias("b")).where("a < b")
    return pairs.unionByName(stars).distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` and ``component_id``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the smallest id
    that can be reached over links.  A null text counts as empty; texts without words
    have fingerprint zero and are linked like any others.  Rows without an id stay,
    with the component of their fingerprint (null if no row of it has an id).  Other
    columns of ``docs`` are not read.  An empty table gives an empty result.
    """
    staging = Staging(docs.sparkSession, "simhash")
    prints = staging.write(
        docs.select(F.col(id_col).alias("doc_id"), fingerprint_column(F.col(text_col), shingle_words).alias("fp"))
    )
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    labels = components_of_links(fingerprint_links(nodes.select("fp"), staging))
    members = staging.write(
        nodes.join(labels.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
            "component", F.coalesce("component", "fp")
        )
    )
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "component").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: each group keeps its smallest id.

    Rows that share an id are one document and stay or go together; rows without an id
    stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    repeats = groups.where("doc_id > component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(repeats, id_col, "left_anti").select(*docs.columns)
