"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every Parquet table of ``data_dir`` as a view of its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(repr(v)) if v != 0 else 0.0
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, con, sql: str, limit_report: int = 5) -> None:
    """The Spark rows and the SQL rows are the same multiset, column for column."""
    got = as_multiset(spark_rows(spark_df))
    rel = con.sql(sql)
    want = as_multiset(rel.fetchall())
    assert [c.upper() for c in rel.columns] == [c.upper() for c in spark_df.columns], (rel.columns, spark_df.columns)
    if got != want:
        missing = list((want - got).items())[:limit_report]
        extra = list((got - want).items())[:limit_report]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())}, sql {sum(want.values())}; "
            f"missing {missing}; extra {extra}"
        )
