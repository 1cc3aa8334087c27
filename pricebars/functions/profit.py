"""Signed percentage profit from a month's start price to its end price."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def profit_percent(start: Column, end: Column) -> Column:
    """Profit from ``start`` to ``end``, in percent.

    A gain is measured against the start price and a loss against the end
    price: 100 -> 125 is 25.0, 200 -> 100 is -100.0 and 400 -> 100 is -300.0.
    Prices are widened to double before dividing, so 32-bit closes keep their
    rounding. A zero divisor gives NULL and the row stays; a flat month is 0.0,
    never -0.0 (adding 0.0 turns -0.0 into 0.0 and changes nothing else).
    """
    s = start.cast("double")
    e = end.cast("double")
    raw = F.when(s >= e, (F.try_divide(s, e) - F.lit(1.0)) * F.lit(-100.0)).when(
        s < e, (F.try_divide(e, s) - F.lit(1.0)) * F.lit(100.0)
    )
    return raw + F.lit(0.0)
