"""Monthly profit kept current while parsed bars arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.columns import uppercase_columns
from ..schema import COMPANY, RUN_TS, SYMBOL
from ..session import fresh_path
from ..sources.tables import stream_table
from ..streaming.bars import current_profits, start_profit_updates

BARS_TABLE = "price_bars"
# Every batch costs a round of state store commits, however few bars it brings, so batches are cut by size.
BATCH_BYTES = 256 << 20


def bar_stream(spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The parsed bars of the data folder as a stream, in batches of whole files of about ``batch_bytes``."""
    stream = stream_table(spark, data_dir, BARS_TABLE, maxBytesPerTrigger=batch_bytes)
    return uppercase_columns(stream).withColumnRenamed(SYMBOL, COMPANY)


def streamed_monthly_profit(spark: SparkSession, data_dir: str, table_path: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Drain the bar stream, updating one profit per company, run and month each batch.

    State (first and last time and close per run-month) and offsets live in
    ``checkpoint``, so a restart continues where it stopped. Returns the
    current profits once the stream is drained.
    """
    table_path = table_path or fresh_path(spark, "live-profit")
    checkpoint = checkpoint or fresh_path(spark, "live-profit-state")
    start_profit_updates(bar_stream(spark, data_dir), table_path, checkpoint, (COMPANY, RUN_TS)).awaitTermination()
    return current_profits(spark, table_path, (COMPANY, RUN_TS))
