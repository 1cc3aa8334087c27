"""Cleaning of bar rows: exact repeats and incomplete rows.

Cleaning removes rows equal in every column and rows with a NULL or NaN in any
column. The two steps commute; the null/NaN filter runs first because it is a
narrow, pushable filter that shrinks the data before the distinct shuffles it.
Nothing else is removed: zero prices, odd times and revised bars stay.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, DoubleType, FloatType, IntegralType, StringType

from ..session import input_bytes

# A task that gathers distinct bars holds some 25 times the bytes that they take in a Parquet file.
TASK_BYTES = 8 << 20
# It may take this many times as much where more partitions would make the tasks that read the bars sort them in memory.
UNSORTED_SHARE = 4
# More shuffle partitions than this are for the session to ask for.
MOST_PARTITIONS = 10_000


def complete_row(df: DataFrame) -> Column:
    """True when no column is NULL and no floating-point column is NaN."""
    cond = F.lit(True)
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        cond = cond & c.isNotNull()
        if isinstance(field.dataType, (FloatType, DoubleType)):
            cond = cond & ~F.isnan(c)
    return cond


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL or NaN in any column; repeats stay repeated."""
    return df.where(complete_row(df))


def shuffled_bars(df: DataFrame, *keys: str | Column, share: int = 1) -> DataFrame:
    """The same rows, with those of equal ``keys`` in one task, which holds no more of them however large the table is.

    A table of more than ``TASK_BYTES`` gets a shuffle partition for every so many bytes, and enough to keep
    all cores busy. Their number is given, as adaptive execution would otherwise merge them into ones that
    grow with the table, and hold more rows the fewer columns are shuffled.

    Above ``spark.shuffle.sort.bypassMergeThreshold`` partitions, a task that reads bars holds all those of its
    split to sort them. Up to ``UNSORTED_SHARE`` times ``TASK_BYTES`` a partition, their number stays at that.

    Where several steps in a row gather the rows of a partition, ``share`` is their number, and partitions are so much smaller.
    """
    size = input_bytes(df) * share
    partitions = min(-(-size // TASK_BYTES), MOST_PARTITIONS)
    if partitions <= 1:
        return df.repartition(*keys)
    spark = df.sparkSession
    unsorted = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    if size <= unsorted * UNSORTED_SHARE * TASK_BYTES:
        partitions = min(partitions, unsorted)
    busy = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(max(partitions, busy), *keys)


def distinct_rows(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per distinct row; NULLs equal NULLs and NaNs equal NaNs.

    Bars hardly ever repeat, so gathering distinct rows before the shuffle would fill a task's memory with
    nearly all the rows that it scans. They are shuffled first, by the columns that aren't floating-point
    (equal floats may differ in their bits); a task then holds the rows of one shuffle partition.
    With ``keys``, they are shuffled by those instead, and later steps per key find their rows in place.
    """
    exact = [F.col(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, (StringType, IntegralType, DatetimeType))]
    if keys:
        return shuffled_bars(df, *keys, share=2).distinct()
    return (shuffled_bars(df, *exact) if exact else df).distinct()


def clean_bars(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct rows with no NULL and no NaN, shuffled by ``keys`` if given. Idempotent."""
    return distinct_rows(drop_incomplete_rows(df), keys)
