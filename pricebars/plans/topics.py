"""Jobs over topic records: draining, decoding, landing, parsing and auditing.

``topic_messages`` in the data folder is read as the topic source (a file of
records with the columns the Kafka source delivers); the same jobs run against
a broker by passing ``fmt="kafka"`` and its options to ``sources.topics``.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_path
from ..sources.landed import read_landed_text
from ..sources.requests import replay_answers, slice_requests
from ..sources.tables import read_table, stream_table
from ..sources.topics import (
    decode_records,
    publish,
    repeated_records,
    slice_messages,
    undecodable,
)
from ..streaming.bars import complete_bars_of_records, start_bar_parse
from ..streaming.drain import drain, drained_rows
from ..streaming.feeds import silent_companies, start_feed_watch
from ..streaming.landing import start_landing, start_quarantine
from .landing import _COMPLETE, _lines_cte
from .requests import _REPLAYED_CTE

TOPIC_TABLE = "topic_messages"
# Every task of a batch reports its state store to Spark's driver, however few records it saw, so batches are cut by size.
WATCH_BATCH_BYTES = 32 << 20


def topic_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """The topic records of the data folder as a stream, from the earliest record."""
    return stream_table(spark, data_dir, TOPIC_TABLE, **options)


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TOPIC_TABLE)


CONSUMED_COLUMNS = ("TOPIC", "PARTITION", "OFFSET", "KEY", "VALUE", "TIMESTAMP")


def drain_topics(spark: SparkSession, data_dir: str, sink_path: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Drain every available record once, saving offsets in ``checkpoint``.

    Returns the records this drain consumed. Calling it again with the same
    sink and checkpoint returns only records that arrived since; a fresh
    checkpoint starts from the earliest record.
    """
    sink_path = sink_path or fresh_path(spark, "consumed")
    checkpoint = checkpoint or fresh_path(spark, "consume-offsets")
    records = topic_stream(spark, data_dir).select(
        *[F.col(c.lower()).alias(c) for c in CONSUMED_COLUMNS]
    )
    drain_id = drain(records, sink_path, checkpoint)
    return drained_rows(spark, sink_path, drain_id, records.schema)


def decoded_records(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every record's key and value decoded as strict UTF-8.

    Undecodable records stay as rows with VALID false and are also written to
    a quarantine table at ``quarantine_path``.
    """
    records = topic_records(spark, data_dir)
    undecodable(records).write.mode("errorifexists").parquet(quarantine_path or fresh_path(spark, "quarantine-records"))
    return decode_records(records)


def undecodable_records(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Records whose value is missing or not valid UTF-8, written to a quarantine table and read back."""
    path = quarantine_path or fresh_path(spark, "quarantine-records")
    undecodable(topic_records(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of records the producer sent more than once."""
    return repeated_records(topic_records(spark, data_dir))


def land_records(spark: SparkSession, data_dir: str, run_ts: int | None = None, root: str | None = None) -> DataFrame:
    """Land every decodable record as one file under company and one run_ts for the whole run.

    Returns the landed files read back: COMPANY, RUN_TS, TEXT.
    """
    run_ts = int(time.time() * 1000) if run_ts is None else run_ts
    root = root or fresh_path(spark, "landing")
    start_landing(topic_stream(spark, data_dir), root, fresh_path(spark, "landing-offsets"), run_ts).awaitTermination()
    return read_landed_text(spark, root).select(F.col("company").alias("COMPANY"), F.col("run_ts").alias("RUN_TS"), "TEXT")


def stop_after_first_batch(query, timeout_s: float = 300.0) -> None:
    """Stop a running stream as soon as a batch with records has committed.

    A stream that has nothing to read counts as done after two triggers in a
    row found no records (a file source may report one empty trigger while it
    starts). Where batches outlast the trigger's interval, the next one has
    begun by then; it is broken off, and the next start runs it again. After
    ``timeout_s`` the stream stops regardless, which is safe too.
    """
    deadline = time.monotonic() + timeout_s
    while query.isActive and time.monotonic() < deadline:
        rows = [p["numInputRows"] for p in query.recentProgress]
        if any(n > 0 for n in rows) or rows[-2:] == [0, 0]:
            break
        time.sleep(0.05)
    # A stop cancels the jobs that run now; a batch between two of its jobs would go on to its end.
    SparkSession.active()._jsc.sc().cancelJobGroupAndFutureJobs(str(query.runId))
    query.stop()


def silent_feeds(spark: SparkSession, data_dir: str, path: str | None = None, checkpoint: str | None = None,
                 batch_bytes: int = WATCH_BATCH_BYTES) -> DataFrame:
    """Companies whose topic has brought no bars for a week, by the topics' own clock: COMPANY, LAST_BAR_AT.

    Watches the topic in batches of whole files of about ``batch_bytes``, so reports are made and withdrawn
    while it runs. With the same ``path`` and ``checkpoint`` it goes on where it stopped.
    """
    path = path or fresh_path(spark, "feeds")
    stream = topic_stream(spark, data_dir, maxBytesPerTrigger=batch_bytes)
    start_feed_watch(stream, path, checkpoint or fresh_path(spark, "feeds-state")).awaitTermination()
    return silent_companies(spark, path)


def land_records_with_restarts(spark: SparkSession, data_dir: str, restarts: int = 2) -> DataFrame:
    """Land the topic continuously, stopping and restarting it from the saved offsets.

    The table is streamed one part file per micro-batch. The landing is stopped after a batch
    ``restarts`` times and then drained to the end; each batch lands under a run_ts of its own. A
    restart resumes after the last committed batch, so no record lands twice and none is lost, and a
    batch with no records lands nothing. Undecodable records go to a quarantine table. Returns the
    landed files read back: COMPANY, TEXT.
    """
    stream = lambda: topic_stream(spark, data_dir, maxFilesPerTrigger=1)
    root = fresh_path(spark, "landing")
    checkpoint = fresh_path(spark, "landing-offsets")
    for _ in range(restarts):
        stop_after_first_batch(start_landing(stream(), root, checkpoint, available_now=False, processing_time="2 seconds"))
    start_landing(stream(), root, checkpoint).awaitTermination()
    start_quarantine(topic_stream(spark, data_dir), fresh_path(spark, "quarantine-records"), fresh_path(spark, "quarantine-offsets")).awaitTermination()
    return read_landed_text(spark, root).select(F.col("company").alias("COMPANY"), "TEXT")


def stream_parsed_bars(spark: SparkSession, data_dir: str, bars_path: str | None = None) -> DataFrame:
    """Append the complete bars of every decodable record to a bars table; returns the table."""
    bars_path = bars_path or fresh_path(spark, "stream-bars")
    start_bar_parse(topic_stream(spark, data_dir), bars_path, fresh_path(spark, "stream-bars-offsets")).awaitTermination()
    start_quarantine(
        topic_stream(spark, data_dir), fresh_path(spark, "quarantine-records"), fresh_path(spark, "quarantine-offsets")
    ).awaitTermination()
    return spark.read.schema(complete_bars_of_records(topic_records(spark, data_dir)).schema).parquet(bars_path)


def publish_fetched_slices(spark: SparkSession, data_dir: str, topic_path: str | None = None) -> DataFrame:
    """Publish each slice answered with status 200 as one message on its company's topic.

    The recorded endpoint answers stand in for the live fetch and a topic log
    folder for the broker. Returns the published records read back.
    """
    runs = read_table(spark, data_dir, "ingest_runs")
    fetched = replay_answers(slice_requests(runs), read_table(spark, data_dir, "api_responses"))
    with_run = fetched.where("STATUS = 200").join(runs.select(F.col("run_id").alias("RUN_ID"), F.col("run_ts").alias("RUN_TS")), "RUN_ID")
    topic_path = topic_path or fresh_path(spark, "topic-log")
    publish(slice_messages(with_run), fmt="parquet", options={"path": topic_path})
    return spark.read.parquet(topic_path).select(
        F.col("topic").alias("TOPIC"), F.col("key").alias("KEY"), F.col("value").alias("VALUE")
    )


# Reference SQL (DuckDB dialect) over the tables as views of their own names.

CONSUMED_RECORDS_SQL = """
SELECT topic AS TOPIC, "partition" AS PARTITION, "offset" AS OFFSET, "key" AS KEY, "value" AS VALUE,
       "timestamp" AS TIMESTAMP
FROM topic_messages"""

UNDECODABLE_RECORDS_SQL = """
SELECT topic AS TOPIC, "partition" AS PARTITION, "offset" AS OFFSET,
       CASE WHEN "value" IS NULL THEN 'null_value' ELSE 'invalid_utf8' END AS REASON,
       CAST(octet_length("value") AS BIGINT) AS BYTES
FROM topic_messages WHERE "value" IS NULL OR try(decode("value")) IS NULL"""

DUPLICATE_RECORDS_SQL = """
SELECT topic AS TOPIC, (first_at).p AS PARTITION, (first_at).o AS OFFSET, COPIES FROM (
  SELECT topic, count(*) AS COPIES, min({'p': "partition", 'o': "offset"}) AS first_at
  FROM topic_messages GROUP BY topic, "key", "value") WHERE COPIES >= 2"""

DECODED_RECORDS_SQL = r"""
SELECT topic AS TOPIC, "partition" AS PARTITION, "offset" AS OFFSET,
       CASE WHEN regexp_full_match(try(decode("key")), '\d+') THEN TRY_CAST(try(decode("key")) AS INTEGER) END AS SLICE_NO,
       try(decode("value")) AS TEXT, try(decode("value")) IS NOT NULL AS VALID
FROM topic_messages"""

LANDED_WITH_RESTARTS_SQL = """
SELECT topic AS COMPANY, try(decode("value")) AS TEXT FROM topic_messages WHERE try(decode("value")) IS NOT NULL"""

STREAM_PARSED_BARS_SQL = "WITH " + _lines_cte(
    """SELECT topic AS symbol, CASE WHEN regexp_full_match(try(decode("key")), '\\d+')
              THEN TRY_CAST(try(decode("key")) AS INTEGER) END AS run_ts, 'x' AS file_name,
              try(decode("value")) AS content
       FROM topic_messages WHERE try(decode("value")) IS NOT NULL"""
) + """
SELECT symbol AS COMPANY, run_ts AS SLICE_NO, TIME, OPEN, HIGH, LOW, CLOSE, VOLUME FROM parsed WHERE """ + _COMPLETE

PUBLISHED_SLICES_SQL = "WITH " + _REPLAYED_CTE + """
SELECT COMPANY AS TOPIC, encode(CAST(SLICE_NO AS VARCHAR)) AS KEY, encode(PAYLOAD) AS VALUE
FROM replayed WHERE STATUS = 200"""

SILENT_FEEDS_SQL = "WITH " + _lines_cte(
    """SELECT topic AS symbol, "timestamp" AS run_ts, NULL AS file_name, try(decode("value")) AS content
       FROM topic_messages WHERE try(decode("value")) IS NOT NULL"""
) + """,
lively AS (SELECT symbol, max(run_ts) AS LAST_BAR_AT FROM parsed WHERE """ + _COMPLETE + """ GROUP BY symbol),
feeds AS (SELECT topic, min("timestamp") AS first_at FROM topic_messages GROUP BY topic)
SELECT topic AS COMPANY, LAST_BAR_AT FROM feeds LEFT JOIN lively ON topic = symbol
WHERE coalesce(LAST_BAR_AT, first_at) < (SELECT max("timestamp") FROM topic_messages) - INTERVAL 7 DAY"""
