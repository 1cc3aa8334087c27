"""Bars parsed straight from the topic stream, and monthly profit kept current.

Parsing is a stateless projection of each record, so it scales with the
topic's partitions. Monthly profit is a streaming aggregation whose state
holds, per company, run and month, only the first and last (time, close)
seen so far -- a fixed-size value per group -- so the state grows with the
number of run-months, not with the bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.calendar import with_calendar
from ..functions.payload import bar_is_complete, computed_once, decode_utf8, payload_lines, slice_number, with_bar
from ..functions.profit import profit_percent
from ..operators.clean import drop_incomplete_rows
from ..schema import BAR_FIELDS, CLOSE, COMPANY, MONTH, PROFIT, RUN_TS, TIME, YEAR
from ..sources.sinks import write_new_parquet
from .landing import record_company


def complete_bars_of_records(records: DataFrame) -> DataFrame:
    """COMPANY, SLICE_NO and the six bar fields of every complete line of every decodable record."""
    texts = computed_once(records, "_text", decode_utf8(F.col("value"))).where("_text IS NOT NULL")
    lines = texts.select(
        record_company(records).alias(COMPANY),
        slice_number(F.col("key")).alias("SLICE_NO"),
        F.explode(payload_lines(F.col("_text"))).alias("LINE"),
    )
    bars = with_bar(lines.where(F.col("LINE") != "")).where(bar_is_complete(F.col("_bar")))
    return bars.select(COMPANY, "SLICE_NO", *[F.col("_bar")[c].alias(c) for c in BAR_FIELDS])


def start_bar_parse(records: DataFrame, bars_path: str, checkpoint: str) -> StreamingQuery:
    """Append the stream's complete bars to a Parquet bars table."""
    return (
        complete_bars_of_records(records)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(bars_path)
    )


def month_extremes(bars: DataFrame, series=(COMPANY, RUN_TS)) -> DataFrame:
    """Per series-month: the least (TIME, CLOSE) and the greatest (TIME, CLOSE) of clean bars."""
    rows = with_calendar(drop_incomplete_rows(bars))
    return rows.groupBy(*series, YEAR, MONTH).agg(
        F.min(F.struct(TIME, CLOSE)).alias("_first"), F.max(F.struct(TIME, CLOSE)).alias("_last")
    )


def start_profit_updates(bars: DataFrame, table_path: str, checkpoint: str, series=(COMPANY, RUN_TS)) -> StreamingQuery:
    """Keep one profit per series-month current while bars arrive.

    Each micro-batch appends the months it changed, tagged with its batch id,
    to a change table; ``current_profits`` reads the newest value per month.
    Late bars of old months simply update those months: nothing is dropped.
    """
    series = list(series)
    changes = month_extremes(bars, series).select(
        YEAR, MONTH, profit_percent(F.col("_first")[CLOSE], F.col("_last")[CLOSE]).alias(PROFIT), *series
    )

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("BATCH_ID", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table_path)

    return (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append_changes)
        .trigger(availableNow=True)
        .start()
    )


def current_profits(spark: SparkSession, table_path: str, series=(COMPANY, RUN_TS)) -> DataFrame:
    """The newest value of every series-month in a change table.

    A batch re-run after a failure appends the same values again under the
    same batch id, so taking the newest batch per month is exact.
    """
    series = list(series)
    changes = spark.read.parquet(table_path)
    newest = changes.groupBy(*series, YEAR, MONTH).agg(F.max(F.struct("BATCH_ID", PROFIT)).alias("_v"))
    return newest.select(YEAR, MONTH, F.col("_v")[PROFIT].alias(PROFIT), *series)


def compact_profits(spark: SparkSession, table_path: str, out_path: str, series=(COMPANY, RUN_TS)) -> int:
    """Write the current value of every series-month as a new change table; returns its row count.

    The change table grows by one set of changed months per batch; its
    compacted copy holds one row per month, tagged with the newest batch id,
    so ``current_profits`` over it gives the same result and readers (or the
    stream's next table) can switch to it. Nothing is removed.
    """
    series = list(series)
    changes = spark.read.parquet(table_path)
    newest = changes.groupBy(*series, YEAR, MONTH).agg(F.max(F.struct("BATCH_ID", PROFIT)).alias("_v"))
    compacted = newest.select(YEAR, MONTH, F.col("_v")[PROFIT].alias(PROFIT), *series, F.col("_v")["BATCH_ID"].alias("BATCH_ID"))
    return write_new_parquet(compacted, out_path)
