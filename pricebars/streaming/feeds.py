"""Watching the topic stream for companies whose bars have stopped coming.

The stream keeps three times per topic as state: the latest record with bars, and the first and the latest of
all. Each batch appends the topics that it changed to a table of feeds, then compares every feed with
the clock, which is the latest record of any topic. What changed since the last batch goes to a log: a report of a company
that has fallen silent, a report with a later bar time, or the withdrawal of one whose bars came again.

A batch that is run again after a failure finds the log as it was before the batch and appends the
same rows, which readers count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.payload import bar_is_complete, decode_utf8, parse_bar, payload_lines
from ..schema import COMPANY
from ..session import path_exists
from .landing import record_company

SILENCE = dt.timedelta(days=7)
_REPORTS = f"{COMPANY} string, LAST_BAR_AT timestamp, SILENT boolean, BATCH_ID long"


def brings_bars(value: Column) -> Column:
    """Whether a record's value holds at least one complete bar; each line is parsed once."""
    bars = F.transform(payload_lines(decode_utf8(value)), parse_bar)
    return F.coalesce(F.exists(bars, bar_is_complete), F.lit(False))


def start_feed_watch(records: DataFrame, path: str, checkpoint: str, silence: dt.timedelta = SILENCE, **trigger) -> StreamingQuery:
    """Watch topic records, keeping the feeds and the log of reports in two tables below ``path``.

    Records may arrive in any order. ``trigger`` says when batches run, as for a stream writer; without it all available records are
    drained.
    """
    spark = records.sparkSession
    feeds = records.groupBy(record_company(records).alias(COMPANY)).agg(
        F.max(F.when(brings_bars(F.col("value")), F.col("timestamp"))).alias("LAST_BAR_AT"),
        F.min("timestamp").alias("FIRST_AT"),
        F.max("timestamp").alias("LAST_AT"),
    )

    def report(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("append").parquet(f"{path}/feeds")
        current = spark.read.parquet(f"{path}/feeds").groupBy(COMPANY).agg(
            F.max("LAST_BAR_AT").alias("LAST_BAR_AT"), F.min("FIRST_AT").alias("FIRST_AT"), F.max("LAST_AT").alias("LAST_AT")
        )
        clock = current.agg(F.max("LAST_AT")).first()[0]
        if clock is None:
            return
        silent = F.coalesce("LAST_BAR_AT", "FIRST_AT") < F.lit(clock - silence)
        now = current.select(COMPANY, "LAST_BAR_AT", F.coalesce(silent, F.lit(False)).alias("SILENT"))
        before = newest_reports(spark, path, batch_id).select(
            F.col(COMPANY).alias("_company"), F.col("LAST_BAR_AT").alias("_last"), F.col("SILENT").alias("_silent")
        )
        known = F.coalesce("_silent", F.lit(False))
        differs = (F.col("SILENT") != known) | (F.col("SILENT") & ~F.col("LAST_BAR_AT").eqNullSafe(F.col("_last")))
        changes = now.join(before, F.col(COMPANY) == F.col("_company"), "left").where(differs)
        changes = changes.select(COMPANY, "LAST_BAR_AT", "SILENT", F.lit(batch_id).cast("long").alias("BATCH_ID"))
        changes.write.mode("append").parquet(f"{path}/reports")

    return (
        feeds.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(report)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def report_log(spark: SparkSession, path: str) -> DataFrame:
    """Every report (SILENT true) and withdrawal (false) so far: COMPANY, LAST_BAR_AT, SILENT, BATCH_ID."""
    if not path_exists(spark, f"{path}/reports"):
        return spark.createDataFrame([], _REPORTS)
    return spark.read.schema(_REPORTS).parquet(f"{path}/reports").distinct()


def newest_reports(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The newest log row of each company, of batches before ``before`` if given."""
    log = report_log(spark, path)
    log = log if before is None else log.where(F.col("BATCH_ID") < before)
    newest = log.groupBy(COMPANY).agg(F.max_by(F.struct("LAST_BAR_AT", "SILENT"), "BATCH_ID").alias("_row"))
    return newest.select(COMPANY, "_row.*")


def silent_companies(spark: SparkSession, path: str) -> DataFrame:
    """The companies reported silent now, and when each last had bars: COMPANY, LAST_BAR_AT."""
    return newest_reports(spark, path).where("SILENT").select(COMPANY, "LAST_BAR_AT")
