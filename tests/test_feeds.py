"""Reports of silent feeds while made-up topic records arrive, with a restart between batches."""

import datetime as dt

from pyspark.sql import functions as F

from pricebars.streaming.feeds import report_log, silent_companies, start_feed_watch

LINE = b"time,open,high,low,close,volume\r\n2022-01-03 10:00:00,1,1,1,1,5\r\n"
SCHEMA = "topic string, value binary, timestamp timestamp"


def test_reports_come_go_and_survive_restarts(spark, scratch):
    source, path, checkpoint = scratch("records"), scratch("feeds"), scratch("feeds-state")
    day = lambda d: dt.datetime(2023, 1, d, tzinfo=dt.timezone.utc)

    def arrive(*records):
        spark.createDataFrame(list(records), SCHEMA).coalesce(1).write.mode("append").parquet(source)
        start_feed_watch(spark.readStream.schema(SCHEMA).parquet(source), path, checkpoint).awaitTermination()
        return {row.COMPANY: row.LAST_BAR_AT for row in silent_companies(spark, path).withColumn("LAST_BAR_AT", F.date_format("LAST_BAR_AT", "d")).collect()}

    assert arrive(("A", LINE, day(1)), ("B", LINE, day(8)), ("N", b"{}", day(2))) == {}  # seven days exactly
    assert arrive(("B", LINE, day(10))) == {"A": "1", "N": None}
    assert arrive(("A", LINE, day(2)), ("B", b"\xff", day(9))) == {"A": "2", "N": None}  # late, still silent
    assert arrive(("A", LINE, day(9)), ("B", None, day(3))) == {"N": None}  # its bars came again
    assert arrive(("N", LINE, day(18))) == {"A": "9", "B": "10"}
    log = [(row.COMPANY, row.SILENT) for row in report_log(spark, path).orderBy("BATCH_ID", "COMPANY").collect()]
    assert log == [("A", True), ("N", True), ("A", True), ("A", False), ("A", True), ("B", True), ("N", False)]
