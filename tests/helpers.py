"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

import duckdb

from stockflow.sources.schemas import SOURCE_TABLES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):  # numpy scalars
        return _norm(v.item())
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_bag(df) -> Counter:
    return bag(tuple(r) for r in df.collect())


def duckdb_rows(root: str, sql: str, tables=SOURCE_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    result = con.sql(sql)
    return result.columns, result.fetchall()


def assert_same_bag(df, root: str, sql: str):
    cols, rows = duckdb_rows(root, sql)
    assert [c for c in df.columns] == list(cols), (df.columns, cols)
    expected = bag(rows)
    got = spark_bag(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


def write_sources(spark, root: str, tables: dict) -> str:
    """Write small source tables (lists of dicts) under ``root``; tables not given are
    written empty, so every job can read all eleven sources."""
    from stockflow.sources.schemas import SCHEMAS

    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def calendar_rows(first: str, last: str):
    start = _dt.date.fromisoformat(first)
    end = _dt.date.fromisoformat(last)
    out = []
    d = start
    while d <= end:
        out.append({"date": d, "fiscal_week": d.isocalendar()[1], "is_holiday": False})
        d += _dt.timedelta(days=1)
    return out
