"""Each ingest keeps to its own files, and reports every problem of a run."""

import os

from pyspark.sql import functions as F
from pricebars.plans.landing import bad_landed_lines
from pricebars.session import finished_writes, write_whole
from pricebars.sources.landed import parse_files

RUNS = "run_id bigint, symbol string, run_ts bigint, months_number int, interval_code string, sink_type string"


def _answers(status=200):
    """A made-up endpoint: every slice answers with its company and number."""
    return lambda requests: requests.select(
        "RUN_ID", "SLICE_NO", "COMPANY", F.lit(status).alias("STATUS"), F.concat_ws(" ", "COMPANY", "SLICE_NO").alias("PAYLOAD"),
        F.lit(None).cast("string").alias("ERROR"), F.lit(1).cast("bigint").alias("ATTEMPTS"),
    )


def test_finished_writes_need_no_success_marker(spark, scratch):
    folder = scratch("tables")
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        write_whole(spark.range(3), folder, "one")
        spark.range(3).write.parquet(f"{folder}/unfinished")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert finished_writes(spark, folder) == [f"{folder}/one"]
    assert spark.read.parquet(f"{folder}/one").count() == 3 and finished_writes(spark, scratch("none")) == []


def test_each_line_is_split_once(spark, sf0001):
    files = spark.read.parquet(os.path.join(sf0001, "landed_files.parquet"))
    bars = parse_files(files, keep=("symbol",)).where("CLOSE IS NOT NULL AND VOLUME > 0 AND OPEN < HIGH")
    plan = bars._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 2  # the payload into lines, and a line into fields
    assert bad_landed_lines(spark, sf0001).count() > 0
