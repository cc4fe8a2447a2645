"""Operators over change logs and validity intervals.

These are the time-series building blocks of the stock reports: keep the latest
change of a group, find the next change of a series, and expand intervals to days.
All of them are plain aggregations, windows and generators, so they run inside
whole-stage code generation and need no Python on the executors.
"""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def latest_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order``, then in the remaining columns.

    NULL sorts lowest in every position.  Ranking on all remaining columns makes the
    choice deterministic among ties.  This is an aggregate, not a window: each map
    task keeps only its latest row per key before the shuffle, so repeated updates
    and hot keys cost no shuffle volume.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = F.struct(*[F.col(c) for c in [*order, *rest]])
    return (
        df.groupBy(*keys)
        .agg(F.max(ranked).alias("_latest"))
        .select(*[F.col(k) for k in keys], *[F.col(f"_latest.{c}").alias(c) for c in [*order, *rest]])
        .select(*df.columns)
    )


def _neighbour_in_series(df, keys, order, value, out, segment, forward: bool) -> DataFrame:
    sort = [F.col(c).asc_nulls_first() for c in order]
    shift = F.lead if forward else F.lag
    back = F.lag if forward else F.lead
    if segment is None:
        return df.withColumn(out, shift(value).over(Window.partitionBy(*keys).orderBy(*sort)))

    key = F.struct(*[F.col(k) for k in keys])  # struct equality treats NULL fields as equal
    staged = df.withColumn("_series", key).withColumn("_segment", segment)
    w_seg = Window.partitionBy("_series", "_segment").orderBy(*sort)
    within = (
        staged.withColumn("_near", shift(value).over(w_seg))
        # _has_near tells a neighbour whose value is NULL from no neighbour in the segment
        .withColumn("_has_near", shift(F.lit(True)).over(w_seg))
        # the segment's edge row faces the neighbouring segment: first row when looking
        # forward, last row when looking back
        .withColumn("_is_edge", back(F.lit(True)).over(w_seg).isNull())
    )
    # Edge rows come from the same windowed rows, so both branches share one shuffle.
    edges = within.where(F.col("_is_edge")).select("_series", "_segment", F.col(value).alias("_edge"))
    w_key = Window.partitionBy("_series").orderBy("_segment")
    bridges = edges.select("_series", "_segment", shift("_edge").over(w_key).alias("_bridge"))
    return (
        within.join(bridges, ["_series", "_segment"], "left")
        .withColumn(out, F.when(F.col("_has_near").isNotNull(), F.col("_near")).otherwise(F.col("_bridge")))
        .drop("_series", "_segment", "_near", "_has_near", "_is_edge", "_bridge")
    )


def next_in_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    segment: Column | None = None,
) -> DataFrame:
    """Add ``out``: the ``value`` of the following row of the same ``keys`` in ``order``.

    ``order`` columns sort ascending with NULL first.  NULL keys are group values like
    any other.  With ``segment`` (a column that never decreases along ``order``, such
    as the day of a timestamp) the series is cut into segments: the window runs per
    (key, segment), and the last row of a segment takes the first row of the next
    non-empty segment from a one-row-per-segment summary.  A key with a huge history
    is then spread over many tasks instead of one.
    """
    return _neighbour_in_series(df, keys, order, value, out, segment, forward=True)


def previous_in_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    segment: Column | None = None,
) -> DataFrame:
    """Add ``out``: the ``value`` of the preceding row of the same ``keys`` in ``order``;
    segmented like :func:`next_in_series`."""
    return _neighbour_in_series(df, keys, order, value, out, segment, forward=False)


def calendar_bounds(calendar: DataFrame, date_col: str = "date") -> tuple[_dt.date | None, _dt.date | None]:
    """Smallest and greatest date of a calendar (two scalars from a tiny aggregate)."""
    row = calendar.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
    return row["lo"], row["hi"]


def expand_to_days(
    intervals: DataFrame,
    calendar: DataFrame,
    start_col: str = "start_date",
    end_col: str = "end_date",
    date_col: str = "date",
) -> DataFrame:
    """One row per interval and calendar day with start <= day <= end (both inclusive).

    Intervals are clipped to the calendar's range before ``explode(sequence(...))``,
    so open intervals never generate days the calendar does not have; empty or NULL
    intervals give nothing.  The calendar, a fixed table of a few years of days, is then broadcast
    and joined by equality: no range join and no nested loop.
    """
    lo, hi = calendar_bounds(calendar, date_col)
    if lo is None:  # an empty calendar covers no day
        lo, hi = _dt.date(1970, 1, 2), _dt.date(1970, 1, 1)
    first = F.greatest(F.col(start_col), F.lit(lo))
    last = F.least(F.col(end_col), F.lit(hi))
    days = (
        intervals.where(F.col(start_col).isNotNull() & F.col(end_col).isNotNull() & (F.col(start_col) <= F.col(end_col)))
        .where((first <= last))
        .withColumn(date_col, F.explode(F.sequence(first, last)))
    )
    return days.join(F.broadcast(calendar), date_col, "inner")


def deal_by_week(intervals: DataFrame, calendar: DataFrame, start_col: str = "start_date", end_col: str = "end_date") -> DataFrame:
    """Cut intervals at the ends of weeks and deal the pieces to tasks by week.

    The pieces cover the same calendar days as the intervals.  Expanded to days, each task
    then holds few of them, as writing a table by day needs.  Large weeks are split over
    several tasks.
    """
    lo, hi = calendar_bounds(calendar)
    if lo is None:  # no day to cover
        return intervals
    first, last = F.greatest(F.col(start_col), F.lit(lo)), F.least(F.col(end_col), F.lit(hi))
    week = lambda day: F.floor(F.unix_date(day) / 7).cast("int")
    held = intervals.where(F.col(start_col).isNotNull() & F.col(end_col).isNotNull() & (F.col(start_col) <= F.col(end_col)) & (first <= last))
    pieces = held.withColumn("_week", F.explode(F.sequence(week(first), week(last))))
    week_start = F.date_from_unix_date(F.col("_week") * 7)
    pieces = pieces.withColumns({start_col: F.greatest(first, week_start), end_col: F.least(last, F.date_add(week_start, 6))})
    return pieces.hint("rebalance", "_week").drop("_week")
