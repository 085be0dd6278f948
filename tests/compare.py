"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

from martlake.sources.schemas import RAW_FEEDS, REPORT_FEEDS


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_FEEDS | REPORT_FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return Decimal(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (f"{float(x):.6g}" if isinstance(x, (float, Decimal)) else str(x))) for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel)
    return a == b


def assert_same_rows(spark_rows, spark_cols, duck_rows, duck_cols, rel: float = 1e-9) -> None:
    assert [c.lower() for c in spark_cols] == [c.lower() for c in duck_cols], (spark_cols, duck_cols)
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for a, b in zip(left, right):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"rows differ:\n spark  {a}\n duckdb {b}"


def same_rows(left: DataFrame, right: DataFrame) -> None:
    """Both have the same rows, whatever their order and column names."""
    exact_first = lambda row: (*(str(v) for v in row if not isinstance(v, float)), *_key(row))
    rows = [sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=exact_first) for df in (left, right)]
    assert len(rows[0]) == len(rows[1]) > 0 or rows == [[], []], tuple(map(len, rows))
    for a, b in zip(*rows, strict=True):
        assert all(_close(x, y, 1e-9) for x, y in zip(a, b, strict=True)), (a, b)
