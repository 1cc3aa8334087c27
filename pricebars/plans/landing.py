"""Jobs over landed snapshot files: scanning, newest-run choice and run inventory.

Every job reads ``landed_files`` (one row per landed file) from the data
folder it is given; the profit job also writes nothing and returns the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.columns import tag_company
from ..operators.profit import count_rows, monthly_profit, report_count_when_ready
from ..schema import BAR_FIELDS, COMPANY, RUN_TS
from ..session import fresh_path
from ..sources.landed import (
    check_symbols_exist,
    file_lines,
    newest_landed_runs,
    newest_run_files,
    parse_files,
    run_counts,
)
from ..sources.tables import read_table
from ..functions.payload import bar_is_complete, with_bar

_FILE_KEYS = ("symbol", "run_ts", "file_name")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def scan_landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty line of every landed file as a bar row (bad fields NULL)."""
    files = landed_files(spark, data_dir)
    rows = parse_files(files, keep=_FILE_KEYS)
    return rows.select(
        F.col("symbol").alias("SYMBOL"), F.col("run_ts").alias(RUN_TS), F.col("file_name").alias("FILE_NAME"), *BAR_FIELDS
    )


def newest_run_file_scan(spark: SparkSession, data_dir: str, symbols=None) -> DataFrame:
    """Every file of each symbol's newest run with data (its empty files included).

    With ``symbols``, only those are scanned; one that has no landed files at
    all is a ValueError.
    """
    files = landed_files(spark, data_dir)
    if symbols is not None:
        check_symbols_exist(files.select("symbol"), symbols)
        files = files.where(F.col("symbol").isin(list(symbols)))
    files = newest_run_files(files)
    return files.select(
        F.col("symbol").alias("SYMBOL"), F.col("run_ts").alias(RUN_TS), F.col("file_name").alias("FILE_NAME"),
        F.col("content").alias("CONTENT"),
    )


def newest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol with data: its newest run with data, that run's file count and its run count."""
    keys = landed_files(spark, data_dir).select("symbol", "run_ts", "size_bytes")
    per_run = keys.groupBy("symbol", "run_ts").agg(
        F.count(F.lit(1)).alias("files"), F.max(F.col("size_bytes") > 0).alias("has_data")
    )
    per_symbol = per_run.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("RUNS"),
        F.max(F.when(F.col("has_data"), F.struct("run_ts", "files"))).alias("_newest"),
    )
    return per_symbol.where(F.col("_newest").isNotNull()).select(
        F.col("symbol").alias("SYMBOL"),
        F.col("_newest.run_ts").alias(RUN_TS),
        F.col("_newest.files").alias("FILES"),
        "RUNS",
    )


def _newest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    files = newest_run_files(landed_files(spark, data_dir))
    return parse_files(files, keep=("symbol", "run_ts")).withColumnRenamed("symbol", COMPANY).withColumnRenamed(
        "run_ts", RUN_TS
    )


def newest_run_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines of all files of every newest run, stacked; repeats kept."""
    return _newest_bars(spark, data_dir).select(COMPANY, RUN_TS, *BAR_FIELDS)


def newest_run_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed newest-run lines with the company appended as the last column."""
    bars = _newest_bars(spark, data_dir)
    return tag_company(bars.select(*BAR_FIELDS, F.col(COMPANY).alias("_company")), F.col("_company")).drop("_company")


def newest_snapshot_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly profit per company from the CSV files of its newest landed run.

    Per company, parsed rows equal in all six fields count once and rows with
    a NULL or NaN are dropped; then profit with all tied pairs.
    """
    bars = _newest_bars(spark, data_dir).select(COMPANY, RUN_TS, *BAR_FIELDS)
    # One run per company: keying by the run as well changes no group and lets
    # the month window reuse the newest-run join's partitioning.
    profit, rows = count_rows(monthly_profit(bars, (COMPANY, RUN_TS), ties="all").drop(RUN_TS), "latest_run_profit")
    report_count_when_ready(rows, "latest_run_profit result rows")
    return profit


def bad_landed_lines(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every non-empty landed line that does not give a complete bar, with its raw text.

    The rows are written to a quarantine table (Parquet at ``quarantine_path``,
    a fresh folder under the state root by default) and returned as read back.
    """
    files = landed_files(spark, data_dir)
    lines = file_lines(files, keep=_FILE_KEYS)
    bad = with_bar(lines.where(F.col("LINE") != "")).where(~bar_is_complete(F.col("_bar"))).select(
        F.col("symbol").alias("SYMBOL"), F.col("run_ts").alias(RUN_TS), F.col("file_name").alias("FILE_NAME"),
        F.col("LINE_NO").cast("int").alias("LINE_NO"), "LINE",
    )
    path = quarantine_path or fresh_path(spark, "quarantine-lines")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def landed_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed run: files, bytes, non-empty lines, complete bars and whether it is the newest."""
    files = landed_files(spark, data_dir)
    per_run = run_counts(files)
    newest = newest_landed_runs(files.select("symbol", "run_ts", "size_bytes")).withColumn("NEWEST", F.lit(True))
    return per_run.join(newest, ["symbol", "run_ts"], "left").select(
        F.col("symbol").alias("SYMBOL"), F.col("run_ts").alias(RUN_TS), "FILES", "BYTES", "LINES", "BARS",
        F.coalesce(F.col("NEWEST"), F.lit(False)).alias("NEWEST"),
    )


def runs_with_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested runs whose landed folder holds more or fewer non-empty files than slices asked."""
    runs = read_table(spark, data_dir, "ingest_runs")
    landed = (
        landed_files(spark, data_dir)
        .select("run_ts", "size_bytes")
        .groupBy("run_ts")
        .agg(F.count_if(F.col("size_bytes") > 0).alias("LANDED"))
    )
    return (
        runs.join(landed, "run_ts", "inner")
        .where(~F.col("LANDED").eqNullSafe(F.col("months_number").cast("bigint")))
        .select(
            F.col("run_id").alias("RUN_ID"), F.col("symbol").alias("SYMBOL"), F.col("run_ts").alias(RUN_TS),
            F.col("months_number").alias("EXPECTED"), "LANDED",
        )
    )


# Reference SQL (DuckDB dialect) over the tables as views of their own names.

_LINES_CTE = r"""
f AS (SELECT symbol, run_ts, file_name, string_split(content, chr(10)) AS parts FROM ({source})),
fi AS (SELECT symbol, run_ts, file_name, parts, unnest(range(1, len(parts) + 1)) AS i FROM f),
l AS (SELECT symbol, run_ts, file_name, CAST(i AS INTEGER) AS LINE_NO, regexp_replace(parts[i], '\r$', '') AS LINE FROM fi),
fs AS (SELECT *, string_split(LINE, ',') AS x FROM l WHERE LINE <> ''),
parsed AS (
    SELECT symbol, run_ts, file_name, LINE_NO, LINE,
        CASE WHEN regexp_full_match(x[1], '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') THEN TRY_CAST(x[1] AS TIMESTAMP) END AS TIME,
        CASE WHEN regexp_full_match(x[2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN') THEN TRY_CAST(x[2] AS FLOAT) END AS OPEN,
        CASE WHEN regexp_full_match(x[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN') THEN TRY_CAST(x[3] AS FLOAT) END AS HIGH,
        CASE WHEN regexp_full_match(x[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN') THEN TRY_CAST(x[4] AS FLOAT) END AS LOW,
        CASE WHEN regexp_full_match(x[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN') THEN TRY_CAST(x[5] AS FLOAT) END AS CLOSE,
        CASE WHEN regexp_full_match(x[6], '[+-]?\d+') THEN TRY_CAST(x[6] AS INTEGER) END AS VOLUME
    FROM fs
)"""


def _lines_cte(source: str) -> str:
    """CTEs ending in ``parsed``: every non-empty line of ``source``'s content, parsed."""
    return _LINES_CTE.format(source=source)


_LANDED_LINES_CTE = _lines_cte("SELECT symbol, run_ts, file_name, content FROM landed_files")

_COMPLETE = """(TIME IS NOT NULL AND OPEN IS NOT NULL AND HIGH IS NOT NULL AND LOW IS NOT NULL
     AND CLOSE IS NOT NULL AND VOLUME IS NOT NULL
     AND NOT isnan(OPEN) AND NOT isnan(HIGH) AND NOT isnan(LOW) AND NOT isnan(CLOSE))"""

_NEWEST_CTE = """
newest AS (SELECT symbol, max(run_ts) AS run_ts FROM landed_files WHERE size_bytes > 0 GROUP BY symbol)"""

SCAN_LANDED_CSV_SQL = "WITH " + _LANDED_LINES_CTE + """
SELECT symbol AS SYMBOL, run_ts AS RUN_TS, file_name AS FILE_NAME, TIME, OPEN, HIGH, LOW, CLOSE, VOLUME FROM parsed"""

NEWEST_RUN_FILE_SCAN_SQL = "WITH " + _NEWEST_CTE + """
SELECT symbol AS SYMBOL, run_ts AS RUN_TS, file_name AS FILE_NAME, content AS CONTENT
FROM landed_files JOIN newest USING (symbol, run_ts)"""

NEWEST_RUN_SUMMARY_SQL = "WITH " + _NEWEST_CTE + """
SELECT n.symbol AS SYMBOL, n.run_ts AS RUN_TS,
       (SELECT count(*) FROM landed_files l WHERE l.symbol = n.symbol AND l.run_ts = n.run_ts) AS FILES,
       (SELECT count(DISTINCT run_ts) FROM landed_files l WHERE l.symbol = n.symbol) AS RUNS
FROM newest n"""

NEWEST_RUN_SLICES_SQL = "WITH " + _NEWEST_CTE + "," + _LANDED_LINES_CTE + """
SELECT symbol AS COMPANY, run_ts AS RUN_TS, TIME, OPEN, HIGH, LOW, CLOSE, VOLUME
FROM parsed JOIN newest USING (symbol, run_ts)"""

NEWEST_RUN_TAGGED_SQL = "WITH " + _NEWEST_CTE + "," + _LANDED_LINES_CTE + """
SELECT TIME, OPEN, HIGH, LOW, CLOSE, VOLUME, symbol AS COMPANY
FROM parsed JOIN newest USING (symbol, run_ts)"""

_SNAPSHOT_PROFIT_TAIL = """,
clean AS (SELECT DISTINCT symbol, TIME, OPEN, HIGH, LOW, CLOSE, VOLUME FROM chosen WHERE """ + _COMPLETE + """),
m AS (SELECT symbol AS COMPANY, CAST(year(TIME) AS INTEGER) AS YEAR, CAST(month(TIME) AS INTEGER) AS MONTH,
             TIME, CAST(CLOSE AS DOUBLE) AS CLOSE FROM clean),
b AS (SELECT COMPANY, YEAR, MONTH, min(TIME) AS lo, max(TIME) AS hi FROM m GROUP BY ALL),
s AS (SELECT m.COMPANY, m.YEAR, m.MONTH, m.CLOSE AS S FROM m JOIN b USING (COMPANY, YEAR, MONTH) WHERE m.TIME = b.lo),
e AS (SELECT m.COMPANY, m.YEAR, m.MONTH, m.CLOSE AS E FROM m JOIN b USING (COMPANY, YEAR, MONTH) WHERE m.TIME = b.hi)
SELECT YEAR, MONTH,
       (CASE WHEN S >= E THEN (S / nullif(E, 0) - 1) * -100 WHEN S < E THEN (E / nullif(S, 0) - 1) * 100 END) + 0.0 AS PROFIT,
       COMPANY
FROM s JOIN e USING (COMPANY, YEAR, MONTH)"""

NEWEST_SNAPSHOT_PROFIT_SQL = (
    "WITH " + _NEWEST_CTE + "," + _LANDED_LINES_CTE
    + ",\nchosen AS (SELECT parsed.* FROM parsed JOIN newest USING (symbol, run_ts))"
    + _SNAPSHOT_PROFIT_TAIL
)

BAD_LANDED_LINES_SQL = "WITH " + _LANDED_LINES_CTE + """
SELECT symbol AS SYMBOL, run_ts AS RUN_TS, file_name AS FILE_NAME, LINE_NO, LINE
FROM parsed WHERE NOT coalesce(""" + _COMPLETE + """, false)"""

LANDED_INVENTORY_SQL = "WITH " + _NEWEST_CTE + "," + _LANDED_LINES_CTE + """,
lc AS (SELECT symbol, run_ts, count(*) AS LINES, count(*) FILTER (WHERE coalesce(""" + _COMPLETE + """, false)) AS BARS
       FROM parsed GROUP BY ALL),
fc AS (SELECT symbol, run_ts, count(*) AS FILES, sum(size_bytes) AS BYTES FROM landed_files GROUP BY ALL)
SELECT fc.symbol AS SYMBOL, fc.run_ts AS RUN_TS, FILES, CAST(BYTES AS BIGINT) AS BYTES,
       coalesce(LINES, 0) AS LINES, coalesce(BARS, 0) AS BARS, newest.run_ts IS NOT NULL AS NEWEST
FROM fc LEFT JOIN lc USING (symbol, run_ts) LEFT JOIN newest USING (symbol, run_ts)"""

RUNS_WITH_MISSING_FILES_SQL = """
WITH landed AS (SELECT run_ts, count(*) FILTER (WHERE size_bytes > 0) AS LANDED FROM landed_files GROUP BY run_ts)
SELECT r.run_id AS RUN_ID, r.symbol AS SYMBOL, r.run_ts AS RUN_TS, r.months_number AS EXPECTED, l.LANDED
FROM ingest_runs r JOIN landed l USING (run_ts)
WHERE l.LANDED IS DISTINCT FROM CAST(r.months_number AS BIGINT)"""
