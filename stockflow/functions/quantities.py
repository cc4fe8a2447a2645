"""Column arithmetic of stock, shelf plans and sales."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def restock_quantity(bins, per_bin, on_hand) -> Column:
    """Units that fill the shelf plan: bins times units per bin minus stock.
    Negative when overstocked; NULL when any operand is NULL."""
    return _col(bins).cast("long") * _col(per_bin).cast("long") - _col(on_hand)


def truncated_div(a: Column, b: Column) -> Column:
    """Integer quotient truncated toward zero.  ``%`` keeps the sign of the dividend,
    so ``a - a % b`` is an exact multiple of ``b``."""
    return ((a - a % b) / b).cast("long")


def whole_bin_restock(bins, per_bin, on_hand) -> tuple[Column, Column, Column]:
    """Restock in whole bins.

    Returns (current bins truncated toward zero to one decimal, whole bins to refill,
    units those bins hold).  Integer arithmetic in tenths keeps the fractions exact.
    NULL for a zero divisor or any NULL input.
    """
    per_bin = _col(per_bin).cast("long")
    bins = _col(bins).cast("long")
    on_hand = _col(on_hand).cast("long")
    tenths = F.when(per_bin != 0, truncated_div(on_hand * 10, per_bin))
    current = tenths / F.lit(10.0)
    refill = F.floor((bins * 10 - tenths) / F.lit(10.0)).cast("long")
    return current, refill, refill * per_bin


def zero_if_null(c) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def sentinel_to_null(c, sentinel) -> Column:
    return F.nullif(_col(c), F.lit(sentinel))


def full_name(first, last) -> Column:
    """First name, a space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def days_of_supply(stock, trailing_sales, days: int) -> Column:
    """Days the stock lasts at the trailing daily sales rate; NULL unless sales are positive."""
    stock = _col(stock)
    sales = _col(trailing_sales)
    return F.when(
        (sales > 0) & stock.isNotNull(),
        stock.cast("double") / (sales.cast("double") / F.lit(float(days))),
    )
