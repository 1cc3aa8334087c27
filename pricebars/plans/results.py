"""Jobs on the result table: current values, merging, restatements, best and worst months, and sinks."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.columns import as_run_series
from ..operators.profit import monthly_profit
from ..operators.results import current_loaded, merge_results, restatements
from ..schema import COMPANY, RUN_TS
from ..session import finished_writes, fresh_path, write_whole
from ..sources.sinks import write_new_parquet
from ..sources.tables import read_table
from .bars import latest_run_profit_of_bars, newest_run_bars, raw_bars

# Load time used when a merge is not given one.
DEFAULT_NOW = dt.datetime(2023, 4, 3, tzinfo=dt.timezone.utc)


def current_loaded_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result table without rerun repeats: latest loaded value per company-month."""
    return current_loaded(read_table(spark, data_dir, "loaded_profits"))


def newest_profits_one_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """New values: one profit per company-month from each company's newest run."""
    bars = newest_run_bars(as_run_series(raw_bars(spark, data_dir)))
    return monthly_profit(bars, (COMPANY, RUN_TS), ties="one").drop(RUN_TS)


def merged_result_table(spark: SparkSession, data_dir: str, now=DEFAULT_NOW, table_path: str | None = None) -> DataFrame:
    """Merge newly computed profits into the lasting result table; one current row per company-month.

    The table at ``table_path`` starts from the loaded profits. Each merge builds on the one before and
    writes a version of its own, which ``read_result_table`` picks up once it is complete. So readers see
    the table before or after a merge, never in between.
    """
    path = table_path or fresh_path(spark, "results-merged")
    current = read_result_table(spark, path) if finished_writes(spark, path) else current_loaded_profits(spark, data_dir)
    merged = merge_results(current, newest_profits_one_per_month(spark, data_dir), now)
    write_whole(merged, path, str(time.time_ns()))
    return read_result_table(spark, path)


def read_result_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The last complete version of a merged result table."""
    return spark.read.parquet(finished_writes(spark, table_path)[-1])


def sector_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each sector did each month, from the current values of the result table.

    Companies without a sector share the NULL sector. MEDIAN_PROFIT is exact.
    """
    current = current_loaded_profits(spark, data_dir).where(F.col("PROFIT").isNotNull() & ~F.isnan("PROFIT"))
    sectors = read_table(spark, data_dir, "tickers").select(F.col("symbol").alias("COMPANY"), F.col("sector").alias("SECTOR"))
    return current.join(sectors, "COMPANY", "left").groupBy("SECTOR", "YEAR", "MONTH").agg(
        F.count(F.lit(1)).alias("COMPANIES"),
        F.count_if(F.col("PROFIT") > 0).alias("GAINERS"),
        F.count_if(F.col("PROFIT") < 0).alias("LOSERS"),
        F.median("PROFIT").alias("MEDIAN_PROFIT"),
    )


def restated_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-months whose newly computed profit differs from the loaded one."""
    return restatements(current_loaded_profits(spark, data_dir), newest_profits_one_per_month(spark, data_dir))


def profit_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, its best and worst month among the current values of the result table.

    Months with a NULL profit are left out; among equal profits the latest
    month wins. MONTHS counts the company's months with a profit. One grouped
    aggregation per company over at most one row per month.
    """
    current = current_loaded_profits(spark, data_dir).where(F.col("PROFIT").isNotNull())
    best = F.max(F.struct("PROFIT", "YEAR", "MONTH"))
    worst = F.min(F.struct(F.col("PROFIT"), (-F.col("YEAR")).alias("NY"), (-F.col("MONTH")).alias("NM")))
    per_company = current.groupBy("COMPANY").agg(best.alias("_b"), worst.alias("_w"), F.count(F.lit(1)).alias("MONTHS"))
    return per_company.select(
        "COMPANY",
        F.col("_b.YEAR").alias("BEST_YEAR"), F.col("_b.MONTH").alias("BEST_MONTH"), F.col("_b.PROFIT").alias("BEST_PROFIT"),
        (-F.col("_w.NY")).alias("WORST_YEAR"), (-F.col("_w.NM")).alias("WORST_MONTH"), F.col("_w.PROFIT").alias("WORST_PROFIT"),
        "MONTHS",
    )


def newest_profit_to_parquet(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the newest-run monthly profit to a new Parquet folder; returns it as read back."""
    path = path or fresh_path(spark, "profit-parquet")
    write_new_parquet(latest_run_profit_of_bars(spark, data_dir), path)
    return spark.read.parquet(path)


def newest_profit_row_count(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the newest-run monthly profit and report its row count, counted during the write."""
    path = path or fresh_path(spark, "profit-parquet")
    rows = write_new_parquet(latest_run_profit_of_bars(spark, data_dir), path)
    return spark.createDataFrame([(rows,)], "ROWS bigint")


# Reference SQL (DuckDB dialect) over the tables as views of their own names.

CURRENT_LOADED_PROFITS_SQL = """
SELECT year AS YEAR, month AS MONTH, max(profit) AS PROFIT, company AS COMPANY, loaded_at AS LOADED_AT
FROM (SELECT *, max(loaded_at) OVER (PARTITION BY company, year, month) AS last_at FROM loaded_profits)
WHERE loaded_at = last_at
GROUP BY company, year, month, loaded_at"""

_NEW_VALUES_CTE = """
newest AS (SELECT symbol, max(run_ts) AS run_ts FROM price_bars GROUP BY symbol),
clean AS (
    SELECT DISTINCT symbol, run_ts, time, open, high, low, close, volume
    FROM price_bars JOIN newest USING (symbol, run_ts)
    WHERE time IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND volume IS NOT NULL
      AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)),
m AS (SELECT symbol AS COMPANY, CAST(year(time) AS INTEGER) AS YEAR, CAST(month(time) AS INTEGER) AS MONTH, time, close FROM clean),
b AS (SELECT COMPANY, YEAR, MONTH, min(time) AS lo, max(time) AS hi FROM m GROUP BY ALL),
g AS (SELECT b.COMPANY, b.YEAR, b.MONTH,
             CAST(min(m.close) FILTER (WHERE m.time = b.lo) AS DOUBLE) AS S,
             CAST(max(m.close) FILTER (WHERE m.time = b.hi) AS DOUBLE) AS E
      FROM m JOIN b USING (COMPANY, YEAR, MONTH) GROUP BY ALL),
new_values AS (SELECT YEAR, MONTH,
       (CASE WHEN S >= E THEN (S / nullif(E, 0) - 1) * -100 WHEN S < E THEN (E / nullif(S, 0) - 1) * 100 END) + 0.0 AS PROFIT,
       COMPANY FROM g),
current AS (""" + CURRENT_LOADED_PROFITS_SQL + ")"

MERGED_RESULT_TABLE_SQL = "WITH " + _NEW_VALUES_CTE + """
SELECT YEAR, MONTH, PROFIT, COMPANY, TIMESTAMP '2023-04-03 00:00:00' AS LOADED_AT FROM new_values
UNION ALL
SELECT c.YEAR, c.MONTH, c.PROFIT, c.COMPANY, c.LOADED_AT FROM current c
WHERE NOT EXISTS (SELECT 1 FROM new_values n WHERE n.COMPANY = c.COMPANY AND n.YEAR = c.YEAR AND n.MONTH = c.MONTH)"""

RESTATED_PROFITS_SQL = "WITH " + _NEW_VALUES_CTE + """
SELECT c.COMPANY, c.YEAR, c.MONTH, c.PROFIT AS OLD_PROFIT, n.PROFIT AS NEW_PROFIT
FROM current c JOIN new_values n USING (COMPANY, YEAR, MONTH)
WHERE c.PROFIT IS DISTINCT FROM n.PROFIT"""

PROFIT_EXTREMES_SQL = """
WITH cur AS (""" + CURRENT_LOADED_PROFITS_SQL + """),
c AS (SELECT * FROM cur WHERE PROFIT IS NOT NULL),
b AS (SELECT COMPANY, YEAR, MONTH, PROFIT,
             row_number() OVER (PARTITION BY COMPANY ORDER BY PROFIT DESC, YEAR DESC, MONTH DESC) AS rb,
             row_number() OVER (PARTITION BY COMPANY ORDER BY PROFIT ASC, YEAR DESC, MONTH DESC) AS rw,
             count(*) OVER (PARTITION BY COMPANY) AS n
      FROM c)
SELECT bb.COMPANY, bb.YEAR AS BEST_YEAR, bb.MONTH AS BEST_MONTH, bb.PROFIT AS BEST_PROFIT,
       ww.YEAR AS WORST_YEAR, ww.MONTH AS WORST_MONTH, ww.PROFIT AS WORST_PROFIT, bb.n AS MONTHS
FROM b bb JOIN b ww ON bb.COMPANY = ww.COMPANY AND bb.rb = 1 AND ww.rw = 1"""

SECTOR_PROFITS_SQL = "WITH current AS (" + CURRENT_LOADED_PROFITS_SQL + """)
SELECT t.sector AS SECTOR, YEAR, MONTH, count(*) AS COMPANIES, count(*) FILTER (WHERE PROFIT > 0) AS GAINERS,
       count(*) FILTER (WHERE PROFIT < 0) AS LOSERS, median(PROFIT) AS MEDIAN_PROFIT
FROM current LEFT JOIN tickers t ON t.symbol = COMPANY
WHERE PROFIT IS NOT NULL AND NOT isnan(PROFIT) GROUP BY ALL"""
