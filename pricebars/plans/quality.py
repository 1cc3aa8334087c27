"""Data-quality reports over bars and landed runs.

* Revised bars: a later run re-fetched a bar time with another close.
* Split runs: one ingest run landed under two run timestamps a second apart,
  so only its later part is read as the newest run.
* Inconsistent bars: clean bars whose high and low do not bound the open and
  close, or with a price that is not positive.
* Unlanded runs: accepted runs that left no file at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import clean_bars, drop_incomplete_rows
from ..schema import CLOSE, HIGH, LOW, OPEN, RUN_TS, SYMBOL, TIME
from ..sources.requests import final_answers, succeeded
from ..sources.tables import read_table
from .bars import raw_bars


def revised_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol and bar time found in two or more runs whose first and newest runs disagree on the close.

    Within one run the lowest close at that time counts. Exact repeats cannot
    change a minimum or a run count, so only incomplete rows are dropped.
    Two partial aggregations -- per (symbol, time, run), then per (symbol,
    time) -- keep a heavily traded symbol spread over its bar times.
    """
    complete = drop_incomplete_rows(raw_bars(spark, data_dir)).select(SYMBOL, TIME, RUN_TS, CLOSE)
    per_run = complete.groupBy(SYMBOL, TIME, RUN_TS).agg(F.min(CLOSE).alias(CLOSE))
    per_time = per_run.groupBy(SYMBOL, TIME).agg(
        F.min(F.struct(RUN_TS, CLOSE)).alias("_first"),
        F.max(F.struct(RUN_TS, CLOSE)).alias("_last"),
        F.count(F.lit(1)).alias("RUNS"),
    )
    out = per_time.select(
        SYMBOL, TIME,
        F.col("_first")[RUN_TS].alias("FIRST_RUN_TS"), F.col("_first")[CLOSE].alias("FIRST_CLOSE"),
        F.col("_last")[RUN_TS].alias("LAST_RUN_TS"), F.col("_last")[CLOSE].alias("LAST_CLOSE"), "RUNS",
    )
    return out.where((F.col("RUNS") >= 2) & (F.col("FIRST_CLOSE") != F.col("LAST_CLOSE")))


def split_runs(spark: SparkSession, data_dir: str, gap_ms: int = 1000) -> DataFrame:
    """Pairs of landed runs of one symbol at most ``gap_ms`` apart (one run split by the clock).

    Runs are matched by an equi-join on (symbol, time bucket of ``gap_ms``):
    each run meets only the runs of its own and the next bucket, never every
    run of its symbol.
    """
    runs = read_table(spark, data_dir, "landed_files").select("symbol", "run_ts").distinct()
    bucket = F.floor(F.col("run_ts") / gap_ms)
    earlier = runs.select(
        F.col("symbol").alias(SYMBOL), F.col("run_ts").alias("FIRST_RUN_TS"),
        F.explode(F.array(bucket, bucket + 1)).alias("_bucket"),
    )
    later = runs.select(F.col("symbol").alias(SYMBOL), F.col("run_ts").alias("SECOND_RUN_TS"), bucket.alias("_bucket"))
    gap = F.col("SECOND_RUN_TS") - F.col("FIRST_RUN_TS")
    return (
        earlier.join(later, [SYMBOL, "_bucket"], "inner")
        .where((gap > 0) & (gap <= gap_ms))
        .select(SYMBOL, "FIRST_RUN_TS", "SECOND_RUN_TS", gap.alias("GAP_MS"))
    )


def inconsistent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars with a high below the open or close, a low above them, or a price not above zero.

    One row per bar and problem; a narrow filter after cleaning.
    """
    clean = clean_bars(raw_bars(spark, data_dir))
    body_hi = F.greatest(F.col(OPEN), F.col(CLOSE))
    body_lo = F.least(F.col(OPEN), F.col(CLOSE))
    problems = F.array(
        F.when(F.col(HIGH) < body_hi, F.lit("high_below_body")),
        F.when(F.col(LOW) > body_lo, F.lit("low_above_body")),
        F.when(F.least(F.col(OPEN), F.col(HIGH), F.col(LOW), F.col(CLOSE)) <= 0, F.lit("non_positive_price")),
    )
    return clean.select(*clean.columns, F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("PROBLEM"))


# Reference SQL (DuckDB dialect) over the tables as views of their own names.

_CLEAN = """
clean AS (
    SELECT DISTINCT symbol, run_ts, time, open, high, low, close, volume FROM price_bars
    WHERE symbol IS NOT NULL AND run_ts IS NOT NULL AND time IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
      AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
      AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close))"""

REVISED_BARS_SQL = "WITH " + _CLEAN + """,
per_run AS (SELECT symbol, time, run_ts, min(close) AS close FROM clean GROUP BY ALL),
g AS (SELECT symbol, time, min(run_ts) AS first_run, max(run_ts) AS last_run, count(*) AS runs FROM per_run GROUP BY ALL)
SELECT g.symbol AS SYMBOL, g.time AS TIME, g.first_run AS FIRST_RUN_TS, f.close AS FIRST_CLOSE,
       g.last_run AS LAST_RUN_TS, l.close AS LAST_CLOSE, g.runs AS RUNS
FROM g JOIN per_run f ON f.symbol = g.symbol AND f.time = g.time AND f.run_ts = g.first_run
       JOIN per_run l ON l.symbol = g.symbol AND l.time = g.time AND l.run_ts = g.last_run
WHERE g.runs >= 2 AND f.close <> l.close"""

SPLIT_RUNS_SQL = """
WITH r AS (SELECT DISTINCT symbol, run_ts FROM landed_files)
SELECT a.symbol AS SYMBOL, a.run_ts AS FIRST_RUN_TS, b.run_ts AS SECOND_RUN_TS, b.run_ts - a.run_ts AS GAP_MS
FROM r a JOIN r b ON a.symbol = b.symbol AND b.run_ts > a.run_ts AND b.run_ts - a.run_ts <= 1000"""

INCONSISTENT_BARS_SQL = "WITH " + _CLEAN + """,
p AS (
    SELECT *, 'high_below_body' AS PROBLEM FROM clean WHERE high < greatest(open, close)
    UNION ALL SELECT *, 'low_above_body' FROM clean WHERE low > least(open, close)
    UNION ALL SELECT *, 'non_positive_price' FROM clean WHERE least(open, high, low, close) <= 0)
SELECT symbol AS SYMBOL, run_ts AS RUN_TS, time AS TIME, open AS OPEN, high AS HIGH, low AS LOW, close AS CLOSE,
       volume AS VOLUME, PROBLEM FROM p"""


def unlanded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted runs (sink 'local', 1..24 slices) with no landed file at all.

    FAILED_SLICES counts the run's slice requests without a successful last
    answer, unanswered ones included; NULL when no answer was recorded for the run. Landed runs
    are matched by run_ts, the folder name.
    """
    runs = read_table(spark, data_dir, "ingest_runs")
    accepted = runs.where(F.col("months_number").between(1, 24) & (F.col("sink_type") == "local"))
    landed = read_table(spark, data_dir, "landed_files").select("run_ts").distinct()
    answers = final_answers(read_table(spark, data_dir, "api_responses"), carry={})
    fetched = answers.groupBy("run_id").agg(F.count_if(succeeded(F.col("status_code"))).alias("_fetched"))
    return (
        accepted.join(landed, "run_ts", "left_anti")
        .join(fetched, "run_id", "left")
        .select(
            F.col("run_id").alias("RUN_ID"), F.col("symbol").alias(SYMBOL), F.col("run_ts").alias(RUN_TS),
            F.col("months_number").alias("MONTHS_NUMBER"), (F.col("months_number") - F.col("_fetched")).alias("FAILED_SLICES"),
        )
    )


UNLANDED_RUNS_SQL = """
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id, slice_label ORDER BY fetched_at DESC, response_id DESC) AS rn
                FROM api_responses),
fetched AS (SELECT run_id, count(*) FILTER (WHERE status_code < 400) AS slices FROM ranked WHERE rn = 1 GROUP BY run_id)
SELECT r.run_id AS RUN_ID, r.symbol AS SYMBOL, r.run_ts AS RUN_TS, r.months_number AS MONTHS_NUMBER,
       r.months_number - f.slices AS FAILED_SLICES
FROM ingest_runs r LEFT JOIN fetched f ON f.run_id = r.run_id
WHERE r.months_number BETWEEN 1 AND 24 AND r.sink_type = 'local'
  AND r.run_ts NOT IN (SELECT run_ts FROM landed_files)"""
