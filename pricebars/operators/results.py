"""Upkeep of the append-only result table (company, year, month, profit).

Reruns append the same company-months again, so the table holds repeats.
These operators pick the current value per company-month, merge newly
computed values in and list values that changed. All are grouped
aggregations or equi-joins on (company, year, month) -- a key that spreads
even a very large company over its months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("COMPANY", "YEAR", "MONTH")


def current_loaded(loaded: DataFrame) -> DataFrame:
    """One row per company-month: the latest load; among tied loads the greatest non-NULL profit.

    ``loaded`` has columns year, month, profit, company, loaded_at (any case).
    """
    latest = F.max(F.struct(F.col("loaded_at"), F.col("profit")))
    return (
        loaded.groupBy(F.col("company").alias("COMPANY"), F.col("year").alias("YEAR"), F.col("month").alias("MONTH"))
        .agg(latest.alias("_v"))
        .select("YEAR", "MONTH", F.col("_v.profit").alias("PROFIT"), "COMPANY", F.col("_v.loaded_at").alias("LOADED_AT"))
    )


def merge_results(current: DataFrame, new: DataFrame, now) -> DataFrame:
    """The table after merging ``new`` (YEAR, MONTH, PROFIT, COMPANY) into ``current``.

    A company-month with a new value takes it (NULL included) stamped with
    ``now``; others keep their current row. Merging twice with the same
    ``now`` gives the same table.
    """
    columns = ["YEAR", "MONTH", "PROFIT", "COMPANY", "LOADED_AT"]
    fresh = new.select("YEAR", "MONTH", "PROFIT", "COMPANY", F.lit(now).cast("timestamp").alias("LOADED_AT"), F.lit(True).alias("_new"))
    both = current.select(*columns, F.lit(False).alias("_new")).unionByName(fresh)
    merged = both.groupBy(*KEY).agg(F.max(F.struct("_new", "LOADED_AT", "PROFIT")).alias("_v"))
    return merged.select("*", "_v.*").select(*columns)


def restatements(current: DataFrame, new: DataFrame) -> DataFrame:
    """Company-months present on both sides whose profit differs (NULL-aware)."""
    old = current.select(*KEY, F.col("PROFIT").alias("OLD_PROFIT"))
    fresh = new.select(*KEY, F.col("PROFIT").alias("NEW_PROFIT"))
    both = old.join(fresh, list(KEY), "inner")
    return both.where(~F.col("OLD_PROFIT").eqNullSafe(F.col("NEW_PROFIT"))).select(*KEY, "OLD_PROFIT", "NEW_PROFIT")
