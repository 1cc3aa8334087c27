"""How streams are cut into batches. All bars and records are made up for the tests."""

import datetime as dt
import time
from pricebars.plans.live_profit import streamed_monthly_profit
from pricebars.plans.topics import silent_feeds
from pricebars.streaming.feeds import report_log

BARS = "symbol string, run_ts bigint, time timestamp_ntz, open float, high float, low float, close float, volume int"
RECORDS = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, timestamp_type int"


def _bars(spark, folder, files=4):
    """One bar a day, each in a part file of its own."""
    for day in range(1, files + 1):
        row = ("A", 1, dt.datetime(2022, 3, day), 1.0, 1.0, 1.0, 10.0 * day, 1)
        spark.createDataFrame([row], BARS).coalesce(1).write.mode("append").parquet(f"{folder}/price_bars.parquet")


def test_small_bar_files_share_a_batch(spark, scratch):
    folder, table = scratch("tables"), scratch("profits")
    _bars(spark, folder)
    assert [row.PROFIT for row in streamed_monthly_profit(spark, folder, table).collect()] == [300.0]
    assert spark.read.parquet(table).select("BATCH_ID").distinct().count() == 1


def test_small_topic_files_share_a_batch(spark, scratch):
    folder, path = scratch("tables"), scratch("feeds")
    for i, day in enumerate((1, 2, 20, 28)):
        row = (f"T{i}", 0, i, b"1", b"{}", dt.datetime(2023, 1, day, tzinfo=dt.timezone.utc), 0)
        spark.createDataFrame([row], RECORDS).coalesce(1).write.mode("append").parquet(f"{folder}/topic_messages.parquet")
    assert {row.COMPANY for row in silent_feeds(spark, folder, path).collect()} == {"T0", "T1", "T2"}
    assert spark.read.parquet(f"{path}/feeds").count() == 4
    assert {row.BATCH_ID for row in report_log(spark, path).collect()} == {0}


def _topic_file(spark, folder, runs):
    """One part file of a topic log, with a record for each run."""
    rows = [("AA", b"1", b"text", dt.datetime(2023, 1, 1), [("run_ts", str(run).encode())]) for run in runs]
    schema = "topic string, key binary, value binary, timestamp timestamp, headers array<struct<key:string,value:binary>>"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
