"""How fingerprints react to edits: each document against a half-edited copy of itself
and against the document that follows it.

The copy keeps the first half of the text; the rest is replaced by the start of the next
document in descending order of ids, and the first one follows the last.  The documents
are cut into ranges of ids that stream through one task each.  The first document of a
range is also sent to the range before it, so one shuffle of the texts is enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.weighted_sampling import as_text, likeness, samples

_SMALLEST = -(1 << 63)


def _with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """Rows dealt to ranges of ids, with a copy of the next range's first row in each."""
    ids = F.coalesce(F.col("doc_id"), F.lit(_SMALLEST))
    numbered = docs.withColumn("place", ids)
    cuts = numbered.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.5 / ranges) if ranges > 1 else []
    cuts = np.unique(np.array(cuts, dtype=np.float64))

    @F.pandas_udf("long")
    def range_of(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, places.to_numpy().astype(np.float64)))

    # One row for each range: at most ``ranges`` rows reach the driver.
    firsts = sorted(numbered.groupBy(range_of("place").alias("r")).agg(F.max("place").alias("first")).collect(), reverse=True)
    follows = {first: firsts[i - 1].r for i, (_, first) in enumerate(firsts)}

    @F.pandas_udf("array<struct<range:long,copy:boolean>>")
    def targets(places: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, places.to_numpy().astype(np.float64))
        copies = ([{"range": follows[p], "copy": True}] if p in follows else [] for p in places)
        return pd.Series([[{"range": r, "copy": False}, *more] for r, more in zip(own, copies)])

    dealt = numbered.withColumn("to", F.explode(targets("place"))).select("doc_id", "text", "place", "to.range", "to.copy")
    return dealt.repartition(ranges, "range").sortWithinPartitions("range", "copy", F.desc("place"), "text")


def compare_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    A null text counts as empty.  Rows that share an id follow each other in the order of
    their texts; rows without an id come last.  A single document follows itself.
    """
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Several ranges a task, so that the tasks come out about even.
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = pa.schema(zip(names, [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for doc_id, text, r, copy in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "range", "copy"))):
                own = samples(text)
                if before and before[2] == r:
                    rows.append(_compared(*before[:2], before[3], text, own))
                before = None if copy else (doc_id, text, r, own)
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=schema)

    def _compared(doc_id, text, own, following, next_own):
        changed = len(text) // 2
        edited = text[: len(text) - changed] + following[:changed]
        new = samples(edited)
        digest = hashlib.sha256(edited.encode()).hexdigest()
        return doc_id, len(text), digest, as_text(own), as_text(new), likeness(own, new), likeness(own, next_own)

    kinds = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _with_next(narrow, ranges).mapInArrow(compare, kinds)
