"""Trailing-window sums over daily series."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def day_window(keys: Sequence, date_col: str, first: int, last: int):
    """Window over the days ``date + first`` .. ``date + last`` of the same keys.

    The frame is a range over the day number, so missing days are simply absent and
    repeated rows of one day all count.
    """
    return Window.partitionBy(*keys).orderBy(F.unix_date(F.col(date_col))).rangeBetween(first, last)


def trailing_sum(value: str, keys: Sequence, date_col: str, days: int, include_today: bool = False) -> Column:
    """Sum of ``value`` over the ``days`` previous days (or ending today); NULL for an empty frame."""
    last = 0 if include_today else -1
    return F.sum(value).over(day_window(keys, date_col, -days, last))


def same_day_count(keys: Sequence, date_col: str) -> Column:
    """Rows sharing this row's keys and day; uses the same partitioning as trailing_sum."""
    return F.count(F.lit(1)).over(day_window(keys, date_col, 0, 0))
