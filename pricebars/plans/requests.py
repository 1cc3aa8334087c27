"""Jobs over requested ingest runs and the recorded answers of the price endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.requests import DEFAULT_ENDPOINT
from ..session import fresh_path
from ..sources.requests import (
    VALID_INTERVALS,
    VALID_SINKS,
    canonical_symbol,
    final_answers,
    months_in_range,
    rejected_runs,
    replay_answers,
    route_sink,
    slice_requests,
    with_request_url,
)
from ..sources.tables import read_table

# Largest payload a topic accepts as one message by default (1 MiB).
DEFAULT_MESSAGE_LIMIT = 1048576


def ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_runs")


def expand_slice_requests(spark: SparkSession, data_dir: str, rejected_path: str | None = None) -> DataFrame:
    """One request per accepted run and slice; rejected runs go to a report table.

    The report (RUN_ID, SYMBOL, MONTHS_NUMBER, REASON) is written as Parquet at
    ``rejected_path`` (a fresh folder under the state root by default).
    """
    runs = ingest_runs(spark, data_dir)
    rejected_runs(runs).write.mode("errorifexists").parquet(rejected_path or fresh_path(spark, "rejected-runs"))
    return slice_requests(runs)


def slice_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The API label of every requested slice: RUN_ID, SLICE_NO and SLICE (year<Y>month<M>)."""
    return slice_requests(ingest_runs(spark, data_dir)).select("RUN_ID", "SLICE_NO", "SLICE")


def slice_request_urls(spark: SparkSession, data_dir: str, endpoint: str = DEFAULT_ENDPOINT) -> DataFrame:
    """Address of every slice request, without the access key."""
    return with_request_url(slice_requests(ingest_runs(spark, data_dir)), endpoint).select("RUN_ID", "SLICE_NO", "URL")


def run_request_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem of every requested run, before anything is fetched; one row per run and problem."""
    runs = ingest_runs(spark, data_dir)
    tickers = read_table(spark, data_dir, "tickers").select(F.col("symbol").alias("_listed"))
    canon = canonical_symbol(F.col("symbol"))
    checked = runs.withColumn("_canon", canon).join(tickers, F.col("_canon") == F.col("_listed"), "left")
    problems = F.array(
        F.when(~months_in_range(F.col("months_number")), F.lit("months_out_of_range")),
        F.when(~F.coalesce(F.col("sink_type").isin(*VALID_SINKS), F.lit(False)), F.lit("unknown_sink")),
        F.when(
            F.col("interval_code").isNotNull() & ~F.col("interval_code").isin(*VALID_INTERVALS), F.lit("unknown_interval")
        ),
        F.when(F.col("symbol") != F.col("_canon"), F.lit("untidy_symbol")),
        F.when(F.col("_listed").isNull(), F.lit("unknown_symbol")),
    )
    return checked.select(
        F.col("run_id").alias("RUN_ID"), F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("PROBLEM")
    )


def resolve_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's typed symbol resolved to a listed company, its exchange and currency."""
    runs = ingest_runs(spark, data_dir).select("run_id", "symbol")
    tickers = read_table(spark, data_dir, "tickers").select(
        F.col("symbol").alias("COMPANY"), F.col("exchange").alias("EXCHANGE"), F.col("currency").alias("CURRENCY")
    )
    return runs.join(tickers, canonical_symbol(F.col("symbol")) == F.col("COMPANY"), "left").select(
        F.col("run_id").alias("RUN_ID"), F.col("symbol").alias("SYMBOL_RAW"), "COMPANY", "EXCHANGE", "CURRENCY"
    )


def failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice requests whose final answer is not a CSV document, with the reason."""
    # The body is classified before the aggregation, so only a short label
    # travels with each answer instead of the document itself.
    body = F.col("body")
    body_kind = F.when(body.isNull() | body.rlike(r"^\s*$"), "empty").when(body.rlike(r"^\s*\{"), "notice")
    answers = final_answers(read_table(spark, data_dir, "api_responses"), carry={"body_kind": body_kind})
    status = F.col("status_code")
    reason = F.when(status != 200, "http_error").otherwise(F.col("body_kind"))
    return answers.select(
        F.col("run_id").alias("RUN_ID"), F.col("slice_label").alias("SLICE_LABEL"), F.col("symbol").alias("SYMBOL"),
        status.alias("FINAL_STATUS"), "ATTEMPTS", reason.alias("REASON"),
    ).where(F.col("REASON").isNotNull())


def replayed_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slice request answered from the recorded endpoint answers.

    The recorded answers stand in for the remote endpoint; against the live
    endpoint the same columns come from ``sources.requests.fetch_slices``.
    """
    requests = slice_requests(ingest_runs(spark, data_dir))
    return replay_answers(requests, read_table(spark, data_dir, "api_responses"))


def oversized_answers(spark: SparkSession, data_dir: str, limit: int = DEFAULT_MESSAGE_LIMIT) -> DataFrame:
    """Successful answers whose body is too large to publish as one message."""
    responses = read_table(spark, data_dir, "api_responses")
    size = F.octet_length("body").cast("bigint")
    return responses.where((F.col("status_code") == 200) & (size > limit)).select(
        F.col("response_id").alias("RESPONSE_ID"), F.col("run_id").alias("RUN_ID"), F.col("symbol").alias("SYMBOL"),
        F.col("slice_label").alias("SLICE_LABEL"), size.alias("BYTES"),
    )


def sink_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sink each run's landing goes to: 'landing', 'console' or 'rejected'."""
    runs = ingest_runs(spark, data_dir)
    return runs.select(
        F.col("run_id").alias("RUN_ID"), F.col("sink_type").alias("SINK_TYPE"), route_sink(F.col("sink_type")).alias("ROUTE")
    )


# Reference SQL (DuckDB dialect) over the tables as views of their own names.

_CANON = r"upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g'))"

SLICE_REQUESTS_SQL = f"""
SELECT run_id AS RUN_ID, {_CANON} AS COMPANY, CAST(n AS INTEGER) AS SLICE_NO,
       'year' || CAST((n - 1) // 12 + 1 AS VARCHAR) || 'month' || CAST((n - 1) % 12 + 1 AS VARCHAR) AS SLICE,
       coalesce(interval_code, '60min') AS INTERVAL
FROM (SELECT *, unnest(range(1, months_number + 1)) AS n FROM ingest_runs WHERE months_number BETWEEN 1 AND 24)"""

SLICE_LABELS_SQL = f"""
SELECT run_id AS RUN_ID, CAST(n AS INTEGER) AS SLICE_NO,
       'year' || CAST((n - 1) // 12 + 1 AS VARCHAR) || 'month' || CAST((n - 1) % 12 + 1 AS VARCHAR) AS SLICE
FROM (SELECT *, unnest(range(1, months_number + 1)) AS n FROM ingest_runs WHERE months_number BETWEEN 1 AND 24)"""

SLICE_REQUEST_URLS_SQL = f"""
SELECT run_id AS RUN_ID, CAST(n AS INTEGER) AS SLICE_NO,
       'https://api.example.test/query?function=TIME_SERIES_INTRADAY_EXTENDED&symbol='
       || replace(url_encode({_CANON}), '+', '%20')
       || '&interval=' || coalesce(interval_code, '60min')
       || '&slice=year' || CAST((n - 1) // 12 + 1 AS VARCHAR) || 'month' || CAST((n - 1) % 12 + 1 AS VARCHAR) AS URL
FROM (SELECT *, unnest(range(1, months_number + 1)) AS n FROM ingest_runs WHERE months_number BETWEEN 1 AND 24)"""

RUN_REQUEST_PROBLEMS_SQL = f"""
WITH r AS (SELECT *, {_CANON} AS canon FROM ingest_runs)
SELECT run_id AS RUN_ID, 'months_out_of_range' AS PROBLEM FROM r WHERE months_number IS NULL OR months_number NOT BETWEEN 1 AND 24
UNION ALL SELECT run_id, 'unknown_sink' FROM r WHERE sink_type IS NULL OR sink_type NOT IN ('local', 'debug')
UNION ALL SELECT run_id, 'unknown_interval' FROM r WHERE interval_code IS NOT NULL AND interval_code NOT IN ('1min', '5min', '15min', '30min', '60min')
UNION ALL SELECT run_id, 'untidy_symbol' FROM r WHERE symbol <> canon
UNION ALL SELECT run_id, 'unknown_symbol' FROM r WHERE canon NOT IN (SELECT symbol FROM tickers WHERE symbol IS NOT NULL) OR canon IS NULL"""

RESOLVE_SYMBOLS_SQL = f"""
SELECT r.run_id AS RUN_ID, r.symbol AS SYMBOL_RAW, t.symbol AS COMPANY, t.exchange AS EXCHANGE, t.currency AS CURRENCY
FROM ingest_runs r LEFT JOIN tickers t ON t.symbol = upper(regexp_replace(r.symbol, '^\\s+|\\s+$', '', 'g'))"""

_FINAL_CTE = """
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id, slice_label ORDER BY fetched_at DESC, response_id DESC) AS rn,
                  count(*) OVER (PARTITION BY run_id, slice_label) AS attempts
           FROM api_responses),
final AS (SELECT * FROM ranked WHERE rn = 1)"""

FAILED_FETCHES_SQL = "WITH " + _FINAL_CTE + r"""
SELECT * FROM (
  SELECT run_id AS RUN_ID, slice_label AS SLICE_LABEL, symbol AS SYMBOL, status_code AS FINAL_STATUS, attempts AS ATTEMPTS,
         CASE WHEN status_code <> 200 THEN 'http_error'
              WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty'
              WHEN regexp_matches(body, '^\s*\{') THEN 'notice' END AS REASON
  FROM final) WHERE REASON IS NOT NULL"""

_REPLAYED_CTE = _FINAL_CTE + f""",
req AS (SELECT run_id, {_CANON} AS COMPANY, CAST(n AS INTEGER) AS SLICE_NO,
               'year' || CAST((n - 1) // 12 + 1 AS VARCHAR) || 'month' || CAST((n - 1) % 12 + 1 AS VARCHAR) AS SLICE
        FROM (SELECT *, unnest(range(1, months_number + 1)) AS n FROM ingest_runs WHERE months_number BETWEEN 1 AND 24)),
replayed AS (
SELECT req.run_id AS RUN_ID, SLICE_NO, COMPANY, f.status_code AS STATUS,
       CASE WHEN f.status_code = 200 THEN f.body END AS PAYLOAD,
       CASE WHEN f.status_code IS NULL THEN 'no response'
            WHEN f.status_code <> 200 THEN 'HTTP ' || CAST(f.status_code AS VARCHAR) || ': ' || coalesce(f.body, '') END AS ERROR,
       coalesce(f.attempts, 0) AS ATTEMPTS
FROM req LEFT JOIN final f ON f.run_id = req.run_id AND f.slice_label = req.SLICE)"""

REPLAYED_FETCH_SQL = "WITH " + _REPLAYED_CTE + """
SELECT * FROM replayed"""

OVERSIZED_ANSWERS_SQL = """
SELECT response_id AS RESPONSE_ID, run_id AS RUN_ID, symbol AS SYMBOL, slice_label AS SLICE_LABEL,
       CAST(octet_length(encode(body)) AS BIGINT) AS BYTES
FROM api_responses WHERE status_code = 200 AND octet_length(encode(body)) > 1048576"""

SINK_ROUTES_SQL = """
SELECT run_id AS RUN_ID, sink_type AS SINK_TYPE,
       CASE WHEN sink_type = 'local' THEN 'landing' WHEN sink_type = 'debug' THEN 'console' ELSE 'rejected' END AS ROUTE
FROM ingest_runs"""
