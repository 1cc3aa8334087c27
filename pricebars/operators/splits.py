"""Profit across stock splits: prices as traded, made comparable with a list of splits.

A split multiplies the number of shares and divides their price, so a month with one seems to lose
money. Each price is divided by the ratios of all later splits, which puts it on today's footing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.profit import profit_percent
from ..schema import CLOSE, COMPANY, MONTH, PROFIT, TIME, YEAR
from .clean import drop_incomplete_rows
from .runs import keep_newest_run_of_day


def later_ratio(splits: Column, time: Column) -> Column:
    """The product of the ratios of all splits (structs of DAY and RATIO) after the day of ``time``; 1 without any."""
    later = F.filter(splits, lambda split: split["DAY"] > F.to_date(time))
    return F.coalesce(F.aggregate(later, F.lit(1.0), lambda product, split: product * split["RATIO"]), F.lit(1.0))


def split_adjusted_profit(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """One profit per company and month of its whole history: YEAR, MONTH, PROFIT, TRADED_PROFIT, COMPANY.

    ``bars`` hold COMPANY, RUN_TS, TIME and CLOSE as traded, ``splits`` COMPANY, DAY and RATIO (new shares for
    an old one); each day comes from the newest run that covers it. PROFIT is adjusted for splits and
    TRADED_PROFIT isn't. The bars shrink to a first and last close per month before they
    meet the splits: bars at one time share their ratio, so it can't change which of them counts.
    """
    history = keep_newest_run_of_day(drop_incomplete_rows(bars))
    months = history.groupBy(COMPANY, YEAR, MONTH).agg(
        F.min(F.struct(TIME, CLOSE)).alias("_first"), F.max(F.struct(TIME, CLOSE)).alias("_last")
    )
    known = splits.where(F.col("DAY").isNotNull() & F.col("RATIO").isNotNull())
    known = known.groupBy(COMPANY).agg(F.collect_list(F.struct("DAY", F.col("RATIO").cast("double").alias("RATIO"))).alias("_splits"))
    first, last = F.col("_first"), F.col("_last")
    adjusted = lambda bar: bar[CLOSE].cast("double") / later_ratio(F.col("_splits"), bar[TIME])
    return months.join(known, COMPANY, "left").select(
        YEAR,
        MONTH,
        profit_percent(adjusted(first), adjusted(last)).alias(PROFIT),
        profit_percent(first[CLOSE], last[CLOSE]).alias("TRADED_PROFIT"),
        COMPANY,
    )
