"""Jobs over the parsed bars table: cleaning, month boundaries and monthly profit.

Every job reads ``price_bars`` from the data folder it is given. Each landed run
is its own series: COMPANY is the symbol and RUN_TS the run, so a run's result
never depends on other runs of the same company.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import with_calendar
from ..operators.clean import clean_bars, distinct_rows, drop_incomplete_rows
from ..operators.columns import as_run_series, project_prices, uppercase_columns
from ..operators.months import (
    month_end_price,
    month_max_time,
    month_min_time,
    month_start_price,
    with_profit,
)
from ..operators.profit import boundary_pairs, monthly_profit, report_count_when_ready, transform_bars
from ..operators.runs import keep_newest_run, keep_newest_run_of_day
from ..schema import CLOSE, COMPANY, MONTH, RUN_TS, SYMBOL, TIME, YEAR
from ..session import fresh_path
from ..sources.tables import read_table, save_bucketed_bars

log = logging.getLogger(__name__)

SERIES = (COMPANY, RUN_TS)


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """price_bars with upper-case names (SYMBOL, RUN_TS, TIME, OPEN, ... VOLUME)."""
    return uppercase_columns(read_table(spark, data_dir, "price_bars"))


def uppercase_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with every column name upper-cased (SYMBOL, RUN_TS, TIME, OPEN, HIGH, LOW, CLOSE, VOLUME); values and order unchanged."""
    return raw_bars(spark, data_dir)


def distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct bar row over all columns (NULLs equal NULLs, NaNs equal NaNs)."""
    return distinct_rows(raw_bars(spark, data_dir))


def complete_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar rows with no NULL and no NaN in any column; repeats stay."""
    return drop_incomplete_rows(raw_bars(spark, data_dir))


def cleaned_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars: distinct rows with no NULL and no NaN."""
    return clean_bars(raw_bars(spark, data_dir))


def bar_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """SYMBOL, TIME, YEAR, MONTH of every bar with a time (repeats kept)."""
    bars = raw_bars(spark, data_dir).select(SYMBOL, TIME).where(F.col(TIME).isNotNull())
    return with_calendar(bars)


def projected_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars narrowed to COMPANY, RUN_TS, TIME, CLOSE; bars differing only in other columns stay as separate rows."""
    return project_prices(as_run_series(cleaned_bars(spark, data_dir)), SERIES)


def clean_run_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected clean bars with YEAR and MONTH, clustered by run-month.

    The one shuffle, on (company, run, year, month), serves the repeat removal
    and every later per-month window or join, which all key on a superset of
    it. YEAR and MONTH derive from TIME, so removing repeats with them gives
    the same rows as without.
    """
    rows = with_calendar(as_run_series(drop_incomplete_rows(raw_bars(spark, data_dir))))
    clean = rows.repartition(*SERIES, YEAR, MONTH).distinct()
    return clean.select(*SERIES, TIME, CLOSE, YEAR, MONTH)


def month_latest_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected clean bars with YEAR, MONTH and the latest bar time of their run-month."""
    return month_max_time(clean_run_months(spark, data_dir), SERIES)


def month_earliest_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected clean bars with YEAR, MONTH and the earliest bar time of their run-month."""
    return month_min_time(clean_run_months(spark, data_dir), SERIES)


def month_end_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars at their run-month's latest time; their close is the month's end price (ties all kept)."""
    return month_end_price(clean_run_months(spark, data_dir), SERIES)


def month_start_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars at their run-month's earliest time; their close is the month's start price (ties all kept)."""
    return month_start_price(clean_run_months(spark, data_dir), SERIES)


def month_boundary_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every start row paired with every end row of the same run-month.

    The same pairs as joining ``month_start_price`` to ``month_end_price``
    (``operators.months.month_boundary_join``), from one window and no join.
    """
    return boundary_pairs(clean_run_months(spark, data_dir), SERIES)


def boundary_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boundary pairs with the signed percentage profit from start to end price."""
    return with_profit(month_boundary_pairs(spark, data_dir))


def run_monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: profit of every run-month over clean bars, all tied pairs."""
    return monthly_profit(as_run_series(raw_bars(spark, data_dir)), SERIES, ties="all")


def run_monthly_profit_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profit per run-month: lowest first close against highest last close."""
    return monthly_profit(as_run_series(raw_bars(spark, data_dir)), SERIES, ties="one")


def newest_run_bars(bars: DataFrame) -> DataFrame:
    """Bars of each company's newest run (highest RUN_TS among all its rows)."""
    return keep_newest_run(bars, COMPANY, RUN_TS)


def latest_run_profit_of_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly profit per company from its newest run only; YEAR, MONTH, PROFIT, COMPANY."""
    bars = newest_run_bars(as_run_series(raw_bars(spark, data_dir)))
    return monthly_profit(bars, SERIES, ties="all").drop(RUN_TS)


def transform_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole transform on raw bars: upper-case, clean, monthly profit per run.

    The result row count is counted in the same pass that produces the rows
    and logged once the caller's action completes.
    """
    observed, obs = transform_bars(read_table(spark, data_dir, "price_bars"), SERIES)
    report_count_when_ready(obs, "transform_bars result rows")
    return observed


def boundary_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-months whose tied first or last times multiply profit rows.

    START_ROWS and END_ROWS count the projected clean rows at the first and
    last time; PAIRS is their product. Only months with PAIRS > 1 appear.
    """
    from ..operators.profit import boundary_rows, _IS_END, _IS_START

    rows = with_calendar(as_run_series(drop_incomplete_rows(raw_bars(spark, data_dir))))
    edges = boundary_rows(rows, SERIES, distinct=True)
    counts = edges.groupBy(*SERIES, YEAR, MONTH).agg(
        F.count_if(F.col(_IS_START)).alias("START_ROWS"),
        F.count_if(F.col(_IS_END)).alias("END_ROWS"),
    )
    return counts.withColumn("PAIRS", F.col("START_ROWS") * F.col("END_ROWS")).where(F.col("PAIRS") > 1)


def newest_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each company-month the newest run's clean bars cover.

    The bars of the newest runs are shuffled once, by run and month: repeats are removed and months
    summed up in place (each company has one newest run). Days are counted as the set bits of a number with one
    for each day of the month, which takes no step of its own.
    """
    newest = with_calendar(newest_run_bars(as_run_series(raw_bars(spark, data_dir))))
    clean = clean_bars(newest, (*SERIES, YEAR, MONTH))
    day = F.call_function("shiftleft", F.lit(1), F.dayofmonth(TIME) - 1)
    return clean.groupBy(*SERIES, YEAR, MONTH).agg(
        F.min(TIME).alias("FIRST_TIME"),
        F.max(TIME).alias("LAST_TIME"),
        F.count(F.lit(1)).alias("BARS"),
        F.bit_count(F.bit_or(day)).cast("long").alias("TRADING_DAYS"),
    ).select(COMPANY, YEAR, MONTH, "FIRST_TIME", "LAST_TIME", "BARS", "TRADING_DAYS")


def bars_outside_slices(spark: SparkSession, data_dir: str, anchor: str = "2023-01-02 00:00:00") -> DataFrame:
    """Bars whose time lies outside the slices their run asked for.

    Slice n covers the 30 days ending 30*(n-1) days before ``anchor``, so a
    run of m slices covers [anchor - 30*m days, anchor).
    """
    bars = raw_bars(spark, data_dir).where(F.col(TIME).isNotNull()).select(SYMBOL, RUN_TS, TIME, CLOSE)
    runs = (
        read_table(spark, data_dir, "ingest_runs")
        .where(F.col("months_number").between(1, 24))
        .select(F.col("run_ts").alias(RUN_TS), F.col("months_number").alias("MONTHS_NUMBER"))
    )
    anchor_ts = F.lit(anchor).cast("timestamp_ntz")
    start = F.timestamp_add("DAY", F.col("MONTHS_NUMBER") * -30, anchor_ts)
    late = (F.col(TIME) < start) | (F.col(TIME) >= anchor_ts)
    return bars.join(runs, RUN_TS, "inner").where(late).select(SYMBOL, RUN_TS, TIME, CLOSE, "MONTHS_NUMBER")


def merged_history_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly profit over each company's whole history: every day comes from the newest run that covers it.

    So a short new run adds to older, longer ones instead of hiding them.
    """
    history = keep_newest_run_of_day(drop_incomplete_rows(as_run_series(raw_bars(spark, data_dir))))
    return monthly_profit(history, (COMPANY,))


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per company and day, from the newest run that covers the day.

    Of several bars at one time the one with the greatest close counts, then volume, open, high and low.
    """
    bars = keep_newest_run_of_day(drop_incomplete_rows(as_run_series(raw_bars(spark, data_dir))))
    # The close is also gathered by itself, so jobs that need no other price don't shuffle the rest of the bar.
    chosen = F.max(F.struct(CLOSE, "VOLUME", "OPEN", "HIGH", "LOW")).alias("_bar")
    one = bars.groupBy(COMPANY, YEAR, MONTH, "DAY", TIME).agg(F.max(CLOSE).alias(CLOSE), chosen)
    one = one.select(COMPANY, YEAR, MONTH, "DAY", TIME, CLOSE, *[F.col("_bar")[c].alias(c) for c in ("VOLUME", "OPEN", "HIGH", "LOW")])
    return one.groupBy(COMPANY, YEAR, MONTH, "DAY").agg(
        F.min_by("OPEN", TIME).alias("OPEN"), F.max("HIGH").alias("HIGH"), F.min("LOW").alias("LOW"),
        F.max_by(CLOSE, TIME).alias("CLOSE"), F.sum("VOLUME").alias("VOLUME"), F.count(F.lit(1)).alias("BARS"),
    ).drop(YEAR, MONTH)


def bucketed_monthly_profit(spark: SparkSession, data_dir: str, table: str | None = None, path: str | None = None) -> DataFrame:
    """Save all bars as a catalog table bucketed by company and run, and compute monthly profit from it.

    The table lasts, so that later jobs on it need no shuffle either. It has as many buckets as the
    session has shuffle partitions.
    """
    table = table or f"bars_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    save_bucketed_bars(read_table(spark, data_dir, "price_bars"), table, path or fresh_path(spark, "bucketed-bars"), buckets)
    return monthly_profit(as_run_series(uppercase_columns(spark.table(table))), SERIES)


# Reference SQL (DuckDB dialect) over the tables as views of their own names.
# Each states what the job of the same name returns; tests compare the two.

_CLEAN_BARS_CTE = """
clean AS (
    SELECT DISTINCT symbol, run_ts, time, open, high, low, close, volume
    FROM price_bars
    WHERE symbol IS NOT NULL AND run_ts IS NOT NULL AND time IS NOT NULL
      AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND volume IS NOT NULL
      AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
)"""

_PAIRS_CTE = _CLEAN_BARS_CTE + """,
m AS (
    SELECT symbol AS COMPANY, run_ts AS RUN_TS, CAST(year(time) AS INTEGER) AS YEAR,
           CAST(month(time) AS INTEGER) AS MONTH, time, close
    FROM {source}
),
b AS (SELECT COMPANY, RUN_TS, YEAR, MONTH, min(time) AS lo, max(time) AS hi FROM m GROUP BY ALL),
s AS (SELECT m.COMPANY, m.RUN_TS, m.YEAR, m.MONTH, m.close AS START_PRICE
      FROM m JOIN b USING (COMPANY, RUN_TS, YEAR, MONTH) WHERE m.time = b.lo),
e AS (SELECT m.COMPANY, m.RUN_TS, m.YEAR, m.MONTH, m.close AS END_PRICE
      FROM m JOIN b USING (COMPANY, RUN_TS, YEAR, MONTH) WHERE m.time = b.hi),
pairs AS (SELECT COMPANY, RUN_TS, YEAR, MONTH, START_PRICE, END_PRICE FROM s JOIN e USING (COMPANY, RUN_TS, YEAR, MONTH))"""

_PROFIT_EXPR = """(CASE WHEN CAST({s} AS DOUBLE) >= CAST({e} AS DOUBLE)
            THEN (CAST({s} AS DOUBLE) / nullif(CAST({e} AS DOUBLE), 0) - 1) * -100
            WHEN CAST({s} AS DOUBLE) < CAST({e} AS DOUBLE)
            THEN (CAST({e} AS DOUBLE) / nullif(CAST({s} AS DOUBLE), 0) - 1) * 100 END) + 0.0"""

MONTHLY_PROFIT_SQL = "WITH " + _PAIRS_CTE.format(source="clean") + """
SELECT YEAR, MONTH, """ + _PROFIT_EXPR.format(s="START_PRICE", e="END_PRICE") + """ AS PROFIT, COMPANY, RUN_TS
FROM pairs"""

MONTHLY_PROFIT_ONE_SQL = "WITH " + _CLEAN_BARS_CTE + """,
m AS (SELECT symbol AS COMPANY, run_ts AS RUN_TS, CAST(year(time) AS INTEGER) AS YEAR,
             CAST(month(time) AS INTEGER) AS MONTH, time, close FROM clean),
b AS (SELECT COMPANY, RUN_TS, YEAR, MONTH, min(time) AS lo, max(time) AS hi FROM m GROUP BY ALL),
g AS (SELECT b.COMPANY, b.RUN_TS, b.YEAR, b.MONTH,
             min(m.close) FILTER (WHERE m.time = b.lo) AS S,
             max(m.close) FILTER (WHERE m.time = b.hi) AS E
      FROM m JOIN b USING (COMPANY, RUN_TS, YEAR, MONTH) GROUP BY ALL)
SELECT YEAR, MONTH, """ + _PROFIT_EXPR.format(s="S", e="E") + """ AS PROFIT, COMPANY, RUN_TS FROM g"""

NEWEST_RUN_PROFIT_OF_BARS_SQL = "WITH newest AS (SELECT symbol, max(run_ts) AS run_ts FROM price_bars GROUP BY symbol), " + _PAIRS_CTE.format(
    source="(SELECT c.* FROM clean c JOIN newest USING (symbol, run_ts))"
).replace("clean AS (", "clean AS (", 1) + """
SELECT YEAR, MONTH, """ + _PROFIT_EXPR.format(s="START_PRICE", e="END_PRICE") + """ AS PROFIT, COMPANY
FROM pairs"""

CLEAN_BARS_SQL = "WITH " + _CLEAN_BARS_CTE + """
SELECT symbol AS SYMBOL, run_ts AS RUN_TS, time AS TIME, open AS OPEN, high AS HIGH, low AS LOW,
       close AS CLOSE, volume AS VOLUME FROM clean"""

DISTINCT_BARS_SQL = """SELECT DISTINCT symbol AS SYMBOL, run_ts AS RUN_TS, time AS TIME, open AS OPEN, high AS HIGH,
       low AS LOW, close AS CLOSE, volume AS VOLUME FROM price_bars"""

COMPLETE_BARS_SQL = """SELECT symbol AS SYMBOL, run_ts AS RUN_TS, time AS TIME, open AS OPEN, high AS HIGH,
       low AS LOW, close AS CLOSE, volume AS VOLUME FROM price_bars
WHERE symbol IS NOT NULL AND run_ts IS NOT NULL AND time IS NOT NULL
  AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
  AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)"""

UPPERCASE_BARS_SQL = """SELECT symbol AS SYMBOL, run_ts AS RUN_TS, time AS TIME, open AS OPEN, high AS HIGH,
       low AS LOW, close AS CLOSE, volume AS VOLUME FROM price_bars"""

BAR_CALENDAR_SQL = """SELECT symbol AS SYMBOL, time AS TIME, CAST(year(time) AS INTEGER) AS YEAR,
       CAST(month(time) AS INTEGER) AS MONTH FROM price_bars WHERE time IS NOT NULL"""

PROJECTED_PRICES_SQL = "WITH " + _CLEAN_BARS_CTE + """
SELECT symbol AS COMPANY, run_ts AS RUN_TS, time AS TIME, close AS CLOSE FROM clean"""

_PROJECTED_CAL = "WITH " + _CLEAN_BARS_CTE + """,
p AS (SELECT symbol AS COMPANY, run_ts AS RUN_TS, time AS TIME, close AS CLOSE,
             CAST(year(time) AS INTEGER) AS YEAR, CAST(month(time) AS INTEGER) AS MONTH FROM clean)"""

MONTH_LATEST_TIMES_SQL = _PROJECTED_CAL + """
SELECT COMPANY, RUN_TS, TIME, CLOSE, YEAR, MONTH,
       max(TIME) OVER (PARTITION BY COMPANY, RUN_TS, YEAR, MONTH) AS MAX_DATE_IN_MONTH_YEAR FROM p"""

MONTH_EARLIEST_TIMES_SQL = _PROJECTED_CAL + """
SELECT COMPANY, RUN_TS, TIME, CLOSE, YEAR, MONTH,
       min(TIME) OVER (PARTITION BY COMPANY, RUN_TS, YEAR, MONTH) AS MIN_DATE_IN_MONTH_YEAR FROM p"""

MONTH_END_PRICES_SQL = _PROJECTED_CAL + """
SELECT COMPANY, RUN_TS, YEAR, MONTH, TIME, CLOSE AS END_PRICE FROM p
QUALIFY TIME = max(TIME) OVER (PARTITION BY COMPANY, RUN_TS, YEAR, MONTH)"""

MONTH_START_PRICES_SQL = _PROJECTED_CAL + """
SELECT COMPANY, RUN_TS, YEAR, MONTH, TIME, CLOSE AS START_PRICE FROM p
QUALIFY TIME = min(TIME) OVER (PARTITION BY COMPANY, RUN_TS, YEAR, MONTH)"""

MONTH_BOUNDARY_PAIRS_SQL = "WITH " + _PAIRS_CTE.format(source="clean") + """
SELECT COMPANY, RUN_TS, YEAR, MONTH, START_PRICE, END_PRICE FROM pairs"""

BOUNDARY_PROFITS_SQL = "WITH " + _PAIRS_CTE.format(source="clean") + """
SELECT COMPANY, RUN_TS, YEAR, MONTH, START_PRICE, END_PRICE,
       """ + _PROFIT_EXPR.format(s="START_PRICE", e="END_PRICE") + """ AS PROFIT FROM pairs"""

BOUNDARY_TIES_SQL = _PROJECTED_CAL + """,
b AS (SELECT COMPANY, RUN_TS, YEAR, MONTH, min(TIME) AS lo, max(TIME) AS hi FROM p GROUP BY ALL),
c AS (SELECT COMPANY, RUN_TS, YEAR, MONTH,
             count(*) FILTER (WHERE TIME = lo) AS START_ROWS,
             count(*) FILTER (WHERE TIME = hi) AS END_ROWS
      FROM p JOIN b USING (COMPANY, RUN_TS, YEAR, MONTH) GROUP BY ALL)
SELECT COMPANY, RUN_TS, YEAR, MONTH, START_ROWS, END_ROWS, START_ROWS * END_ROWS AS PAIRS
FROM c WHERE START_ROWS * END_ROWS > 1"""

NEWEST_MONTH_COVERAGE_SQL = "WITH newest AS (SELECT symbol, max(run_ts) AS run_ts FROM price_bars GROUP BY symbol), " + _CLEAN_BARS_CTE + """
SELECT symbol AS COMPANY, CAST(year(time) AS INTEGER) AS YEAR, CAST(month(time) AS INTEGER) AS MONTH,
       min(time) AS FIRST_TIME, max(time) AS LAST_TIME, count(*) AS BARS,
       count(DISTINCT CAST(time AS DATE)) AS TRADING_DAYS
FROM clean JOIN newest USING (symbol, run_ts) GROUP BY ALL"""

BARS_OUTSIDE_SLICES_SQL = """
SELECT b.symbol AS SYMBOL, b.run_ts AS RUN_TS, b.time AS TIME, b.close AS CLOSE, r.months_number AS MONTHS_NUMBER
FROM price_bars b JOIN ingest_runs r ON b.run_ts = r.run_ts AND r.months_number BETWEEN 1 AND 24
WHERE b.time IS NOT NULL
  AND (b.time < TIMESTAMP '2023-01-02 00:00:00' - to_days(30 * r.months_number)
       OR b.time >= TIMESTAMP '2023-01-02 00:00:00')"""

_HISTORY_CTE = _CLEAN_BARS_CTE + """,
history AS (SELECT * FROM clean QUALIFY run_ts = max(run_ts) OVER (PARTITION BY symbol, CAST(time AS DATE)))"""

MERGED_HISTORY_PROFIT_SQL = "WITH " + _HISTORY_CTE + """,
m AS (SELECT symbol AS COMPANY, CAST(year(time) AS INTEGER) AS YEAR, CAST(month(time) AS INTEGER) AS MONTH, time, close FROM history),
b AS (SELECT COMPANY, YEAR, MONTH, min(time) AS lo, max(time) AS hi FROM m GROUP BY ALL),
s AS (SELECT m.COMPANY, m.YEAR, m.MONTH, m.close AS S FROM m JOIN b USING (COMPANY, YEAR, MONTH) WHERE m.time = b.lo),
e AS (SELECT m.COMPANY, m.YEAR, m.MONTH, m.close AS E FROM m JOIN b USING (COMPANY, YEAR, MONTH) WHERE m.time = b.hi)
SELECT YEAR, MONTH, """ + _PROFIT_EXPR.format(s="S", e="E") + """ AS PROFIT, COMPANY FROM s JOIN e USING (COMPANY, YEAR, MONTH)"""

DAILY_BARS_SQL = "WITH " + _HISTORY_CTE + """,
one AS (SELECT * FROM history QUALIFY 1 = row_number() OVER (
          PARTITION BY symbol, time ORDER BY close DESC, volume DESC, open DESC, high DESC, low DESC))
SELECT symbol AS COMPANY, CAST(time AS DATE) AS DAY, arg_min(open, time) AS OPEN, max(high) AS HIGH, min(low) AS LOW,
       arg_max(close, time) AS CLOSE, CAST(sum(volume) AS BIGINT) AS VOLUME, count(*) AS BARS
FROM one GROUP BY ALL"""
