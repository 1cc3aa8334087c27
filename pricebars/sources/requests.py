"""Slice requests and their answers.

A requested ingest run names a company, a bar interval and a month count N;
it expands to N slice requests, one per monthly slice 1..N. The fetch runs on
the executors: requests are spread over a fixed number of partitions, which
caps how many requests are in flight at once, and each partition sends its
requests one after another with a timeout. Answers already kept in a table
(earlier attempts of the same requests) can stand in for the endpoint.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.requests import DEFAULT_ENDPOINT, DEFAULT_INTERVAL, MAX_SLICES, request_url, slice_label

# Bar intervals the price endpoint serves.
VALID_INTERVALS = ("1min", "5min", "15min", "30min", "60min")
# Sink names a run may ask for: land files, or print to the console.
VALID_SINKS = ("local", "debug")

FETCH_SCHEMA = "RUN_ID bigint, SLICE_NO int, COMPANY string, STATUS int, PAYLOAD string, ERROR string, ATTEMPTS bigint"


def canonical_symbol(symbol):
    """A typed symbol with surrounding white space removed and upper-cased."""
    return F.upper(F.regexp_replace(symbol, r"^\s+|\s+$", ""))


def months_in_range(months):
    return months.isNotNull() & months.between(1, MAX_SLICES)


def slice_requests(runs: DataFrame) -> DataFrame:
    """One request per accepted run and slice index 1..months_number.

    Columns RUN_ID, COMPANY, SLICE_NO, SLICE, INTERVAL. Runs whose month count
    is NULL or outside 1..24 give no rows (see ``rejected_runs``); the range is
    checked before the index sequence is built.
    """
    accepted = runs.where(months_in_range(F.col("months_number")))
    return accepted.select(
        F.col("run_id").alias("RUN_ID"),
        canonical_symbol(F.col("symbol")).alias("COMPANY"),
        F.explode(F.sequence(F.lit(1), F.col("months_number"))).alias("SLICE_NO"),
        F.coalesce(F.col("interval_code"), F.lit(DEFAULT_INTERVAL)).alias("INTERVAL"),
    ).select("RUN_ID", "COMPANY", "SLICE_NO", slice_label(F.col("SLICE_NO")).alias("SLICE"), "INTERVAL")


def rejected_runs(runs: DataFrame) -> DataFrame:
    """Runs that request no slices because their month count is outside 1..24."""
    return runs.where(~months_in_range(F.col("months_number"))).select(
        F.col("run_id").alias("RUN_ID"),
        F.col("symbol").alias("SYMBOL"),
        F.col("months_number").alias("MONTHS_NUMBER"),
        F.format_string("months_number %s is outside 1..%d", F.coalesce(F.col("months_number").cast("string"), F.lit("NULL")), F.lit(MAX_SLICES)).alias("REASON"),
    )


def with_request_url(requests: DataFrame, endpoint: str = DEFAULT_ENDPOINT) -> DataFrame:
    """Append URL, the request address without the access key."""
    return requests.withColumn("URL", request_url(F.col("COMPANY"), F.col("INTERVAL"), F.col("SLICE"), endpoint))


def final_answers(responses: DataFrame, carry=None) -> DataFrame:
    """The last answer of every (run_id, slice_label) and how many attempts it took.

    Latest fetched_at wins, ties go to the highest response_id. A partial
    aggregation: each task keeps one candidate per request before the shuffle.
    ``carry`` maps output names to columns of the answer to keep (by default
    the whole body); pass small derived columns instead of the body when the
    payload itself is not needed, so megabyte bodies never cross the shuffle.
    """
    carry = {"body": F.col("body")} if carry is None else carry
    kept = [c.alias(name) for name, c in carry.items()]
    last = F.max(F.struct("fetched_at", "response_id", "status_code", "symbol", *kept))
    return responses.groupBy("run_id", "slice_label").agg(last.alias("_last"), F.count(F.lit(1)).alias("ATTEMPTS")).select(
        "run_id", "slice_label", "ATTEMPTS",
        F.col("_last.status_code").alias("status_code"),
        F.col("_last.symbol").alias("symbol"),
        F.col("_last.response_id").alias("response_id"),
        *[F.col(f"_last.{name}").alias(name) for name in carry],
    )


def succeeded(status):
    """Whether an answer's status is a success: any below 400. No answer is none."""
    return F.coalesce(status < 400, F.lit(False))


def _error_text(status, body):
    return F.when(status.isNull(), F.lit("no response")).when(
        ~succeeded(status), F.format_string("HTTP %d: %s", status, F.coalesce(body, F.lit("")))
    )


def replay_answers(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Answer every slice request from recorded answers instead of the live endpoint.

    STATUS is the final answer's status (NULL when there is none), PAYLOAD its
    body when it is a success, ERROR names the status and body otherwise.
    """
    answers = final_answers(responses).withColumnsRenamed({"run_id": "_answer_run", "slice_label": "_answer_slice"})
    joined = requests.join(
        answers,
        (F.col("RUN_ID") == F.col("_answer_run")) & (F.col("SLICE") == F.col("_answer_slice")),
        "left",
    )
    status = F.col("status_code")
    return joined.select(
        "RUN_ID", "SLICE_NO", "COMPANY",
        status.alias("STATUS"),
        F.when(succeeded(status), F.col("body")).alias("PAYLOAD"),
        _error_text(status, F.col("body")).alias("ERROR"),
        F.coalesce(F.col("ATTEMPTS"), F.lit(0)).cast("bigint").alias("ATTEMPTS"),
    )


Transport = Callable[[str, float], tuple[int, str]]


def fetch_slices(
    requests: DataFrame,
    api_key: str,
    transport: Transport | None = None,
    concurrency: int = 4,
    timeout: float = 30.0,
    max_attempts: int = 3,
    retry_statuses=(429, 503),
    backoff: float = 1.0,
    min_interval: float = 0.0,
) -> DataFrame:
    """Fetch every request's payload on the executors.

    ``requests`` holds RUN_ID, SLICE_NO, COMPANY and URL. At most
    ``concurrency`` requests are in flight: one sequential fetch loop per
    partition. The access key is appended to the address only inside the
    fetch and scrubbed from any error text. Statuses in ``retry_statuses``,
    timeouts and lost connections are tried up to ``max_attempts`` times. Each
    payload is passed on before the next request, so a task holds one at a time. Each fetch loop waits at least
    ``min_interval`` seconds between requests, so the whole job sends at most
    ``concurrency / min_interval`` requests per second. Every action on the result fetches
    again, so write it out once (see ``plans.ingest``) before using it twice.

    ``transport(url, timeout) -> (status, body)`` defaults to an HTTP GET.
    Everything the executors run is defined inside this call, so workers need
    only pandas and requests installed, not this package.
    """
    key_param = "&apikey=" + quote(api_key, safe="")

    def scrub(text: str) -> str:
        return text.replace(api_key, "***").replace(quote(api_key, safe=""), "***") if api_key else text

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = transport
        if send is None:
            import requests as http

            def send(url, timeout):
                resp = http.get(url, timeout=timeout)
                return resp.status_code, resp.text

        last_sent = None

        def pace():
            nonlocal last_sent
            if last_sent is not None and min_interval > 0:
                wait = min_interval - (time.monotonic() - last_sent)
                if wait > 0:
                    time.sleep(wait)
            last_sent = time.monotonic()

        for pdf in batches:
            for run_id, slice_no, company, url in zip(pdf["RUN_ID"], pdf["SLICE_NO"], pdf["COMPANY"], pdf["URL"]):
                for attempt in range(1, max_attempts + 1):
                    status, body, error = None, None, None
                    pace()
                    try:
                        status, body = send(url + key_param, timeout)
                    except OSError as exc:
                        error = scrub(f"{type(exc).__name__}: {exc}")
                    if error is None and status not in retry_statuses:
                        break
                    if attempt < max_attempts:
                        time.sleep(backoff * attempt)
                if status is not None and status >= 400:
                    error, body = scrub(f"HTTP {status}: {body}"), None
                row = (run_id, slice_no, company, status, body, error, attempt)
                yield pd.DataFrame([row], columns=["RUN_ID", "SLICE_NO", "COMPANY", "STATUS", "PAYLOAD", "ERROR", "ATTEMPTS"]).astype(
                    {"STATUS": "Int32", "ATTEMPTS": "int64"}
                )

    spread = requests.select("RUN_ID", "SLICE_NO", "COMPANY", "URL").repartition(concurrency)
    return spread.mapInPandas(fetch_partition, FETCH_SCHEMA)


def route_sink(sink_type):
    """'landing' for exactly 'local', 'console' for exactly 'debug', else 'rejected'."""
    return F.when(sink_type == "local", "landing").when(sink_type == "debug", "console").otherwise("rejected")


def requested_run(spark, company: str, months_number: int = 2, interval: str = DEFAULT_INTERVAL,
                  run_ts: int | None = None, sink_type: str = "local", run_id: int | None = None) -> DataFrame:
    """A one-row table of requested runs, for ingesting a single company.

    ``run_ts`` (epoch milliseconds) names the run's landing folder and
    defaults to now; pass the same value again to retry the same run. The
    month count must lie in 1..24.
    """
    import time as clock

    if not 1 <= int(months_number) <= MAX_SLICES:
        raise ValueError(f"months_number {months_number} is outside 1..{MAX_SLICES}")
    run_ts = int(clock.time() * 1000) if run_ts is None else int(run_ts)
    run_id = run_ts if run_id is None else int(run_id)
    return spark.createDataFrame(
        [(run_id, company, run_ts, int(months_number), interval, sink_type)],
        "run_id bigint, symbol string, run_ts bigint, months_number int, interval_code string, sink_type string",
    )
