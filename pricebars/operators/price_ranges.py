"""Usual price ranges per company and month, kept up to date from mergeable summaries.

A batch of bars becomes one quantile sketch for each company-month that it has bars for, appended to a lasting
table. Sketches merge without the bars behind them, so a new batch costs only its own bars.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import with_calendar
from ..schema import CLOSE, COMPANY, MONTH, YEAR
from ..session import path_exists

#: Size of a sketch: ranks are off by about 0.4% at most, and months with fewer bars are exact.
SKETCH_SIZE = 1024
QUANTILES = {"P05": 0.05, "MEDIAN": 0.5, "P95": 0.95}
_KEY = (COMPANY, YEAR, MONTH)
_TABLE = f"{COMPANY} string, {YEAR} int, {MONTH} int, BARS long, SKETCH binary, BATCH string, WRITTEN_AT long"


def add_price_ranges(bars: DataFrame, path: str, batch: str) -> None:
    """Append the sketches of a batch of clean bars (COMPANY, TIME, CLOSE) to the table at ``path``.

    Every row holds all that the batch knows of a company-month. Adding a batch again, say
    after a failure, replaces its rows for readers, whether or not the first attempt finished.
    """
    sketches = with_calendar(bars).groupBy(*_KEY).agg(
        F.count(F.lit(1)).alias("BARS"), F.kll_sketch_agg_float(CLOSE, F.lit(SKETCH_SIZE)).alias("SKETCH")
    )
    named = sketches.withColumns({"BATCH": F.lit(batch), "WRITTEN_AT": F.lit(time.time_ns())})
    named.write.mode("append").parquet(path)


def price_ranges(spark: SparkSession, path: str) -> DataFrame:
    """COMPANY, YEAR, MONTH, BARS and the closes at QUANTILES over all batches in the table."""
    table = spark.read.schema(_TABLE).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _TABLE)
    newest = F.max_by(F.struct("BARS", "SKETCH"), "WRITTEN_AT").alias("_row")
    batches = table.groupBy(*_KEY, "BATCH").agg(newest)
    merged = batches.groupBy(*_KEY).agg(
        F.sum(F.col("_row")["BARS"]).alias("BARS"), F.kll_merge_agg_float(F.col("_row")["SKETCH"], F.lit(SKETCH_SIZE)).alias("_all")
    )
    return merged.select(
        *_KEY, "BARS", *[F.kll_sketch_get_quantile_float("_all", F.lit(share)).cast("float").alias(name) for name, share in QUANTILES.items()]
    )
