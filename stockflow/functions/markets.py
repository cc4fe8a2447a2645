"""Column expressions that map location names, catalog text and shops to market codes."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_literal(mapping: Mapping) -> Column:
    """A literal map column; lookups in it stay JVM-side and inside generated code."""
    return F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])


def recode(c, mapping: Mapping) -> Column:
    """Mapped value when the text is a key, else the text itself (exact match)."""
    c = _col(c)
    return F.coalesce(F.try_element_at(map_literal(mapping), c), c)


def lookup_code(c, mapping: Mapping) -> Column:
    """Mapped value when the text is a key, else NULL (exact match)."""
    return F.try_element_at(map_literal(mapping), _col(c))


def market_from_location(c, overrides: Mapping) -> Column:
    """Market of a location: an override for listed names, else the first three characters."""
    c = _col(c)
    return F.coalesce(F.try_element_at(map_literal(overrides), c), F.substring(c, 1, 3))


def split_markets(c, splits: Mapping) -> Column:
    """Array of the market codes a catalog market stands for: the split list for a
    combined market, else the market alone.  Explode it to get one row per code."""
    c = _col(c)
    expr = F.array(c)
    for combined, parts in splits.items():
        expr = F.when(c == F.lit(combined), F.array(*[F.lit(p) for p in parts])).otherwise(expr)
    return expr
