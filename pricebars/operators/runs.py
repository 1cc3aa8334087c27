"""Newest-run selection over run snapshots.

A company's snapshots are identified by their numeric ``run_ts``; only the
newest is analysed. The newest run is found with a grouped max over the small
key columns (a partial aggregation, so a company with many runs is one row per
task before the shuffle) and applied with an equi-join on (company, run),
which adaptive execution broadcasts when the measured run list is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import calendar_month, calendar_year, with_calendar
from ..schema import COMPANY, MONTH, RUN_TS, TIME, YEAR
from ..session import fresh_path, input_bytes
from .clean import TASK_BYTES, shuffled_bars


def newest_runs(df: DataFrame, company: str, run: str) -> DataFrame:
    """One row per company: its highest ``run`` value."""
    return df.groupBy(company).agg(F.max(run).alias(run))


def keep_newest_run(df: DataFrame, company: str, run: str) -> DataFrame:
    """Rows of ``df`` that belong to their company's newest run.

    Spark takes the list of newest runs for nearly as large as the table that it comes from, and would shuffle
    the rows of all runs to join them. For a large table the list is written to the shared folder first, so
    the join is planned by its true size.
    """
    newest = newest_runs(df.select(company, run), company, run)
    if input_bytes(df) > TASK_BYTES:
        path = fresh_path(df.sparkSession, "newest-runs")
        newest.write.parquet(path)
        newest = df.sparkSession.read.schema(newest.schema).parquet(path)
    return df.join(newest, [company, run], "left_semi")


def keep_newest_run_of_day(bars: DataFrame) -> DataFrame:
    """Bars of the newest run that has any on their day, per COMPANY; adds YEAR, MONTH and DAY.

    The bars are shuffled once, by company and month; later steps per month or day find them in place.
    YEAR, MONTH and DAY are worked out behind the shuffle, which needn't carry them.
    """
    time = F.col(TIME)
    monthly = shuffled_bars(bars, COMPANY, calendar_year(time), calendar_month(time), share=2)
    dated = with_calendar(monthly).withColumn("DAY", F.to_date(time))
    day = Window.partitionBy(COMPANY, YEAR, MONTH, "DAY")
    return dated.withColumn("_newest", F.max(RUN_TS).over(day)).where(F.col(RUN_TS) == F.col("_newest")).drop("_newest")
