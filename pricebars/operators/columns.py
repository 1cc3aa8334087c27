"""Renaming and projection of bar frames."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import CLOSE, COMPANY, RUN_TS, SYMBOL, TIME


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Upper-case every column name; values and column order stay.

    Two names that become equal would be ambiguous later, so that raises.
    """
    names = [c.upper() for c in df.columns]
    clashes = sorted(n for n, k in Counter(names).items() if k > 1)
    if clashes:
        raise ValueError(f"columns collide after upper-casing: {clashes}")
    if names == df.columns:
        return df
    return df.toDF(*names)


def tag_company(df: DataFrame, company, name: str = COMPANY) -> DataFrame:
    """Append the company as the last column.

    ``company`` is a literal name for a single-company frame, or a Column
    (typically the landed folder's symbol) for a frame of many companies.
    """
    value = company if not isinstance(company, str) else F.lit(company)
    return df.withColumn(name, value.cast("string"))


def as_run_series(bars: DataFrame) -> DataFrame:
    """Rename a bar frame's SYMBOL to COMPANY, so (COMPANY, RUN_TS) names a series."""
    if COMPANY in bars.columns:
        return bars
    return bars.withColumnRenamed(SYMBOL, COMPANY)


def project_prices(clean: DataFrame, series=(COMPANY, RUN_TS)) -> DataFrame:
    """Narrow clean bars to the series key, time and close (repeats kept)."""
    return clean.select(*series, TIME, CLOSE)


def union_all(frames) -> DataFrame:
    """Stack frames by position (UNION ALL): repeats survive, nothing is sorted.

    Files are better read in one multi-path scan; this is for frames that
    already exist separately.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("union_all needs at least one frame")
    out = frames[0]
    for frame in frames[1:]:
        out = out.union(frame)
    return out
