"""Intraday price-bar ETL on Spark.

Fetch monthly slices of price bars, move them through per-company topics, land
them as run snapshots, clean the newest snapshot, compute each company's profit
per calendar month and load the result -- for many companies at once, with every
step expressed as DataFrame operations.

The most used operators are importable from here; jobs over a folder of tables
live in ``pricebars.plans``.
"""

from .functions.profit import profit_percent
from .operators.clean import clean_bars, distinct_rows, drop_incomplete_rows
from .operators.columns import tag_company, union_all, uppercase_columns
from .operators.profit import monthly_profit, transform_bars

__all__ = [
    "clean_bars",
    "distinct_rows",
    "drop_incomplete_rows",
    "monthly_profit",
    "profit_percent",
    "tag_company",
    "transform_bars",
    "union_all",
    "uppercase_columns",
]
