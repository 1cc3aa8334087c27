"""Month boundaries of a price series: earliest and latest bar time per month.

Every operator here keys on the series columns (company and run) plus the
calendar year and month, so each group is one run-month of one company: a
group's size is bounded by the bars a slice can hold, however large one
company grows, and parallelism grows with the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import with_calendar
from ..functions.profit import profit_percent
from ..schema import CLOSE, COMPANY, MONTH, RUN_TS, TIME, YEAR

MAX_TIME = "MAX_DATE_IN_MONTH_YEAR"
MIN_TIME = "MIN_DATE_IN_MONTH_YEAR"
START_PRICE = "START_PRICE"
END_PRICE = "END_PRICE"


def _month_window(series):
    return Window.partitionBy(*series, YEAR, MONTH)


def month_max_time(projected: DataFrame, series=(COMPANY, RUN_TS)) -> DataFrame:
    """Attach the latest bar time of each row's series-month (YEAR and MONTH added unless present)."""
    return with_calendar(projected).withColumn(MAX_TIME, F.max(TIME).over(_month_window(series)))


def month_min_time(projected: DataFrame, series=(COMPANY, RUN_TS)) -> DataFrame:
    """Attach the earliest bar time of each row's series-month."""
    return with_calendar(projected).withColumn(MIN_TIME, F.min(TIME).over(_month_window(series)))


def month_end_price(projected: DataFrame, series=(COMPANY, RUN_TS)) -> DataFrame:
    """Rows at their month's latest time; the close is the end price. Ties all stay."""
    return (
        month_max_time(projected, series)
        .where(F.col(TIME) == F.col(MAX_TIME))
        .select(*series, YEAR, MONTH, TIME, F.col(CLOSE).alias(END_PRICE))
    )


def month_start_price(projected: DataFrame, series=(COMPANY, RUN_TS)) -> DataFrame:
    """Rows at their month's earliest time; the close (not the open) is the start price."""
    return (
        month_min_time(projected, series)
        .where(F.col(TIME) == F.col(MIN_TIME))
        .select(*series, YEAR, MONTH, TIME, F.col(CLOSE).alias(START_PRICE))
    )


def month_boundary_join(starts: DataFrame, ends: DataFrame, series=(COMPANY, RUN_TS)) -> DataFrame:
    """Pair every start row with every end row of the same series-month (m x n rows)."""
    key = [*series, YEAR, MONTH]
    return starts.drop(TIME).join(ends.drop(TIME), key, "inner").select(*key, START_PRICE, END_PRICE)


def with_profit(pairs: DataFrame) -> DataFrame:
    """Append PROFIT to rows holding START_PRICE and END_PRICE."""
    return pairs.withColumn("PROFIT", profit_percent(F.col(START_PRICE), F.col(END_PRICE)))
