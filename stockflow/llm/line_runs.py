"""Removal of repeated runs of lines across a corpus.

A run of lines that also stands at an earlier place, and holds at least ``min_words``
words, is deleted; the first copy stays.  Places are ordered by document id, then line.

The corpus is a sequence of line ids, and its suffixes are sorted by prefix doubling:
ranks by the first line, then by the first 2, 4, 8, ... lines.  Equal ranks after k
doublings form the interval of suffixes whose common prefix has 2^k lines or more; two
overlapping ranks give the interval of any length in between.  In each interval all
suffixes but the first are later copies.  Lines that stand once in the corpus cut the
sequences beforehand, so only repeated lines are ever ranked, and since every line
has a word, ``min_words`` bounds the number of doublings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stockflow.llm.staging import Staging

MIN_WORDS = 50
# Pieces into which running totals are cut, so that no task holds a whole ordering.
_PIECES = 4096
_DOCUMENT = ["doc_id", "version"]


def _rows_before(counts: DataFrame, group: list[str], piece: Column, order: list[str]) -> DataFrame:
    """Add ``before``: the sum of ``n`` over the rows of the same group that sort earlier.

    ``piece`` must rise with the order.  Totals run over pieces first, then inside each.
    """
    counts = counts.withColumn("piece", piece)
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = counts.groupBy(*group, "piece").agg(F.sum("n").alias("n"))
    pieces = pieces.select(*group, "piece", earlier(Window.partitionBy(*group).orderBy("piece")).alias("pieces_before"))
    inside = counts.withColumn("inside", earlier(Window.partitionBy(*group, "piece").orderBy(*order)))
    return (
        inside.join(pieces, [*group, "piece"])
        .withColumn("before", F.col("pieces_before") + F.col("inside"))
        .drop("piece", "inside", "pieces_before")
    )


def _ranked_lines(docs: DataFrame) -> DataFrame:
    """Lines that stand more than once: the document, ``line`` (number among its lines
    with a word), ``words`` and ``r0``, the rank of the suffix by its first line."""
    lines = docs.select(
        *_DOCUMENT, F.posexplode(F.expr(r"filter(split(text, '\n'), x -> x rlike '\\S')")).alias("line", "content")
    ).select(
        *_DOCUMENT,
        "line",
        F.unhex(F.md5("content")).alias("content_id"),
        F.regexp_count("content", F.lit(r"\S+")).alias("words"),
    )
    repeated = lines.groupBy("content_id").agg(F.count("*").alias("n")).where("n > 1")
    piece = F.conv(F.substring(F.hex("content_id"), 1, 3), 16, 10).cast("int")
    ranks = _rows_before(repeated.withColumn("all", F.lit(0)), ["all"], piece, ["content_id"])
    ranked = lines.join(ranks.select("content_id", F.col("before").alias("r0")), "content_id").drop("content_id")
    return ranked.dropDuplicates([*_DOCUMENT, "line"])


def _double(suffixes: DataFrame, k: int, total: int) -> DataFrame:
    """Add the rank by the first 2^(k+1) lines to suffixes ranked by their first 2^k."""
    ahead = F.lead(F.struct("line", f"r{k}"), 2**k).over(Window.partitionBy(*_DOCUMENT).orderBy("line"))
    # Past the end of a sequence of repeated lines stands a mark that sorts first.
    pairs = suffixes.withColumn("ahead", ahead).withColumn(
        "next", F.when(F.col("ahead.line") == F.col("line") + 2**k, F.col(f"ahead.r{k}")).otherwise(-1)
    )
    counts = pairs.groupBy(f"r{k}", "next").agg(F.count("*").alias("n"))
    piece = F.floor((F.col("next") + 1) * F.lit(_PIECES / (total + 1))).cast("int")
    ranks = _rows_before(counts, [f"r{k}"], piece, ["next"])
    ranks = ranks.select(f"r{k}", "next", (F.col(f"r{k}") + F.col("before")).alias(f"r{k + 1}"))
    return pairs.drop("ahead").join(ranks, [f"r{k}", "next"]).drop("next")


def _shortest_blocks(words: np.ndarray, follows: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of the shortest blocks of at least ``min_words`` words that
    begin or end at each place; ``follows`` tells which lines continue the one before.

    A run of that many words repeats as a whole exactly if all such blocks in it do, and
    together they cover it.
    """
    end = np.cumsum(words)
    begin = end - words
    here = np.arange(len(words))
    last = np.searchsorted(end, begin + min_words)
    first = np.searchsorted(begin, end - min_words, side="right") - 1
    starts, ends = np.concatenate([here, first]), np.concatenate([last, here])
    inside = (starts >= 0) & (ends < len(words))
    starts, ends = starts[inside], ends[inside]
    sequence = np.cumsum(~follows)
    whole = sequence[starts] == sequence[ends]
    blocks = np.unique(np.stack([starts[whole], ends[whole]], axis=1), axis=0)
    return blocks[:, 0], blocks[:, 1]


def _blocks(suffixes: DataFrame, doublings: int, min_words: int) -> DataFrame:
    """All shortest blocks, each with the two ranks that name its interval of suffixes."""
    columns = ["line", "words", *(f"r{i}" for i in range(doublings + 1))]
    rows = suffixes.groupBy(*_DOCUMENT).agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("rows"))

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            owner = np.repeat(np.arange(len(batch)), batch["line"].map(len))
            lines, words, *ranks = (np.concatenate(batch[c].to_numpy()) for c in columns)
            follows = (np.diff(lines, prepend=-2) == 1) & (np.diff(owner, prepend=-1) == 0)
            starts, ends = _shortest_blocks(words.astype(np.int64), follows, min_words)
            lengths = ends - starts + 1
            level = np.log2(lengths).astype(int)
            ranks = np.stack(ranks)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].array[owner[starts]],
                    "version": batch["version"].array[owner[starts]],
                    "line": lines[starts],
                    "length": lengths,
                    "head": ranks[level, starts],
                    "tail": ranks[level, ends + 1 - 2**level],
                }
            )

    arrays = rows.select(*_DOCUMENT, *[F.col(f"rows.{c}").alias(c) for c in columns])
    kind = suffixes.schema["doc_id"].dataType.simpleString()
    return arrays.mapInPandas(name, f"doc_id {kind}, version long, line int, length int, head long, tail long")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Blocks of lines that also stand earlier: ``doc_id``, ``version``, ``line``, ``length``.

    ``line`` counts the lines with a word from 0.  The blocks of a longer repeated run
    overlap and cover it.  Null texts and texts without words have none.  ``version`` is a
    hash of the text: equal rows are one document, rows that share an id but not the text
    are two.  Rows without an id sort first.
    """
    staging = Staging(docs.sparkSession, "line-runs")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    suffixes = staging.write(_ranked_lines(texts))
    total, k = suffixes.count(), 0
    while 2 ** (k + 1) <= min_words:
        doubled = staging.write(_double(suffixes, k, total))
        staging.drop(suffixes)
        suffixes, k = doubled, k + 1
    blocks = staging.write(_blocks(suffixes, k, min_words))
    interval = ["length", "head", "tail"]
    place = F.struct(*_DOCUMENT, "line")
    first = blocks.groupBy(*interval).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    # Only a written table lets Spark split the join of a very common passage over tasks.
    first = staging.write(first.drop("n"))
    return blocks.join(first, interval).where(place > F.col("first")).select(*_DOCUMENT, "line", "length")


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.Series:
    def cut(text, starts, lengths):
        if text is None or starts is None:
            return text
        gone = {line for start, length in zip(starts, lengths) for line in range(start, start + length)}
        kept, number, dropped = [], -1, False
        for line in text.split("\n"):
            if line.strip(" \t\n\r\x0b\x0c"):
                number += 1
                dropped = number in gone
            if not dropped:
                kept.append(line)
        return "\n".join(kept)

    return pd.Series([cut(*row) for row in zip(texts, starts, lengths)], dtype=object)


# Spark repeats a deterministic function for every filter and column that reads its result, each
# time in further worker processes.
_cut_once = _without_lines.asNondeterministic()


def drop_repeated_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``docs`` with later copies of repeated runs of lines cut out of the texts.

    Every row stays, with all its columns; a text that only repeats earlier lines becomes
    empty.  Lines without words go with the line before them.  Null texts stay null.
    """
    runs = repeated_runs(docs, id_col, text_col, min_words)
    spans = runs.groupBy(*_DOCUMENT).agg(F.collect_list("line").alias("starts"), F.collect_list("length").alias("lengths"))
    same = F.col(f"d.`{id_col}`").eqNullSafe(F.col("s.doc_id")) & (F.xxhash64(f"d.`{text_col}`") == F.col("s.version"))
    text = F.col(f"d.`{text_col}`")
    cut = F.when(F.col("s.starts").isNotNull(), _cut_once(text, F.col("s.starts"), F.col("s.lengths"))).otherwise(text)
    return (
        docs.alias("d")
        .join(spans.alias("s"), same, "left")
        .select(*[cut.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns])
    )
