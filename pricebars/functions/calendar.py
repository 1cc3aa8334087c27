"""Calendar keys of a bar time.

Bar times are exchange-local wall-clock values (``timestamp_ntz``), so year and
month never shift with the session time zone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import MONTH, TIME, YEAR


def calendar_year(time: Column) -> Column:
    return F.year(time)


def calendar_month(time: Column) -> Column:
    return F.month(time)


def with_calendar(df: DataFrame, time_col: str = TIME) -> DataFrame:
    """Append YEAR and MONTH of ``time_col``.

    A frame that already carries both (derived from the same time, as every
    frame of this library does) is returned as it is, which keeps a
    partitioning by those columns usable by later steps.
    """
    if YEAR in df.columns and MONTH in df.columns:
        return df
    t = F.col(time_col)
    return df.withColumns({YEAR: calendar_year(t), MONTH: calendar_month(t)})
