"""Renaming, cleaning and CSV parsing, including a deliberately dirty payload."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pricebars.functions.calendar import with_calendar
from pricebars.operators.clean import clean_bars, distinct_rows, drop_incomplete_rows
from pricebars.operators.columns import tag_company, uppercase_columns
from pricebars.operators.profit import monthly_profit
from pricebars.plans import bars, quality
from pricebars.sources.landed import file_lines, parse_files, run_counts

# A made-up payload with the defects real answers show: header, repeats written
# differently, empty and NaN closes, oversized and fractional volumes, short and
# long lines, a bad time, a JSON notice and an empty line; CRLF line ends.
DIRTY_CSV = "\r\n".join(
    [
        "time,open,high,low,close,volume",
        "2023-03-01 10:00:00,10,11,9,10,100",
        "2023-03-01 10:00:00,10.0,11,9,10.00,100",
        "2023-03-02 10:00:00,10,11,9,,100",
        "2023-03-03 10:00:00,10,11,9,NaN,100",
        "2023-03-06 10:00:00,10,11,9,10,3000000000",
        "2023-03-07 10:00:00,10,11,9,10,1.5",
        "2023-03-08 10:00:00,10,11",
        "2023-03-09 10:00:00,10,11,9,11,100,extra",
        "not-a-time,10,11,9,10,100",
        '{"Note": "rate limit"}',
        "",
        "2023-03-31 16:00:00,12,13,11,12.5,100",
    ]
) + "\r\n"


@pytest.fixture
def dirty_bars(spark):
    files = spark.createDataFrame([("ACME", 1, "part_1.csv", DIRTY_CSV)], "symbol string, run_ts bigint, file_name string, content string")
    return uppercase_columns(parse_files(files, keep=("symbol",)))


def test_uppercase_names(spark):
    df = spark.createDataFrame([(1, "p")], "id int, path string")
    out = uppercase_columns(df)
    assert out.columns == ["ID", "PATH"]
    assert uppercase_columns(out).columns == ["ID", "PATH"]
    assert out.first() == (1, "p")


def test_uppercase_collision_raises(spark):
    clash = spark.createDataFrame([(1, 2)], "a int, b int").toDF("Name", "nAme")
    with pytest.raises(ValueError, match="NAME"):
        uppercase_columns(clash)


def test_dirty_csv_counts(dirty_bars):
    assert dirty_bars.count() == 12
    assert distinct_rows(dirty_bars).count() == 10
    assert drop_incomplete_rows(dirty_bars).count() == 4
    clean = clean_bars(dirty_bars)
    assert sorted(r["TIME"].day for r in clean.collect()) == [1, 9, 31]
    assert clean_bars(clean).count() == 3


def test_dirty_csv_profit(dirty_bars):
    bars = dirty_bars.withColumnRenamed("SYMBOL", "COMPANY")
    assert [r["PROFIT"] for r in monthly_profit(bars, ("COMPANY",)).collect()] == [25.0]


def test_parse_fields(spark, dirty_bars):
    rows = {r["TIME"]: r for r in dirty_bars.where(F.col("TIME").isNotNull()).collect()}
    assert rows[dt.datetime(2023, 3, 6, 10)]["VOLUME"] is None
    assert rows[dt.datetime(2023, 3, 7, 10)]["VOLUME"] is None
    assert rows[dt.datetime(2023, 3, 8, 10)]["CLOSE"] is None
    assert rows[dt.datetime(2023, 3, 9, 10)]["CLOSE"] == 11.0
    iso = spark.createDataFrame([("X", 1, "f", "2022-12-23T16:00:00Z,1,1,1,1,1\n")], "symbol string, run_ts bigint, file_name string, content string")
    assert parse_files(iso).first()["TIME"] is None


def test_line_numbers_and_counts(spark):
    files = spark.createDataFrame([("X", 1, "f", "a\r\n\r\nb\n")], "symbol string, run_ts bigint, file_name string, content string")
    lines = [(r["LINE_NO"], r["LINE"]) for r in file_lines(files).collect()]
    assert lines == [(1, "a"), (2, ""), (3, "b"), (4, "")]
    landed = [("X", 1, 3, DIRTY_CSV), ("X", 1, 0, ""), ("X", 1, 0, None)]
    got = run_counts(spark.createDataFrame(landed, "symbol string, run_ts bigint, size_bytes bigint, content string")).first()
    assert (got["FILES"], got["BYTES"], got["LINES"], got["BARS"]) == (3, 3, 12, 4)


def test_only_one_return_and_no_line_end_is_dropped(spark):
    from pricebars.functions.payload import slice_number

    files = spark.createDataFrame([("X", 1, "f", "a\r\r\nb\r\n")], "symbol string, run_ts bigint, file_name string, content string")
    assert [r["LINE"] for r in file_lines(files).collect()] == ["a\r", "b", ""]
    keys = spark.createDataFrame([(b"3\n",), (b"3",)], "key binary").select(slice_number(F.col("key")).alias("n"))
    assert [r["n"] for r in keys.collect()] == [None, 3]


def test_tag_company_keeps_text(spark):
    df = spark.createDataFrame([(1,)], "x int")
    out = tag_company(df, "012345")
    assert out.columns[-1] == "COMPANY" and out.first()["COMPANY"] == "012345"


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_calendar_is_wall_clock(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2022, 1, 31, 23, 59, 59),), (dt.datetime(2022, 2, 1, 0, 0, 0),)], "TIME timestamp_ntz"
        )
        assert sorted((r["YEAR"], r["MONTH"]) for r in with_calendar(df).collect()) == [(2022, 1), (2022, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_split_runs_pairs_only_close_runs(spark, scratch):
    from pricebars.plans.quality import split_runs

    root = scratch("tables")
    files = spark.createDataFrame(
        [("A", 1000, "f", "x", 1), ("A", 1999, "f", "x", 1), ("A", 2999, "f", "x", 1), ("A", 9000, "f", "x", 1),
         ("B", 1500, "f", "x", 1)],
        "symbol string, run_ts bigint, file_name string, content string, size_bytes bigint",
    )
    files.write.parquet(f"{root}/landed_files.parquet")
    got = sorted(tuple(r) for r in split_runs(spark, root).collect())
    assert got == [("A", 1000, 1999, 999), ("A", 1999, 2999, 1000)]


def test_scale_settings_bound_partitions():
    from pricebars.session import scale_settings

    small = scale_settings(10 << 20, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    huge = scale_settings(100 * 10**12, total_cores=4000)
    assert huge["spark.sql.shuffle.partitions"] == str(-(-100 * 10**12 // (256 << 20)))
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_plain_csv_files_read_like_payloads(spark, scratch):
    from pricebars.session import path_exists
    from pricebars.sources.landed import read_bar_csv

    folder = scratch("csv")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local)
    half = DIRTY_CSV.split("\r\n")
    with open(os.path.join(local, "part_1.csv"), "w", newline="") as f:
        f.write("\r\n".join(half[:7]) + "\r\n")
    with open(os.path.join(local, "part_2.csv"), "w", newline="") as f:
        f.write("\r\n".join(half[7:]))
    assert path_exists(spark, folder)
    bars = read_bar_csv(spark, [f"{folder}/part_1.csv", f"{folder}/part_2.csv"])
    assert bars.columns == ["TIME", "OPEN", "HIGH", "LOW", "CLOSE", "VOLUME"]
    assert bars.count() == 12
    assert distinct_rows(bars).count() == 10
    assert clean_bars(bars).count() == 3


def test_union_all_keeps_repeats_by_position(spark):
    from pricebars.operators.columns import union_all

    a = spark.createDataFrame([(1, "path_1")], "id int, path string")
    b = spark.createDataFrame([(2, "path_2")], "n int, p string")
    assert sorted(map(tuple, union_all([a, b]).collect())) == [(1, "path_1"), (2, "path_2")]
    assert union_all([a, a]).count() == 2


ONE_PARTITION = {"spark.sql.shuffle.partitions": "1"}
# Adaptive execution merges shuffle partitions up to a size that this table doesn't reach.
MERGED_PARTITIONS = {"spark.sql.shuffle.partitions": "200", "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}


def _largest_share(spark, job, folder, settings=ONE_PARTITION):
    """The largest part of a job's rows that one task holds under these session settings."""
    # Bars made up for the test; random prices take about as much of a file as in memory.
    rows = spark.range(600_000).select(
        F.concat(F.lit("S"), F.col("id") % 50).alias("symbol"), F.lit(1).cast("bigint").alias("run_ts"),
        F.timestamp_seconds(F.col("id") * 60).cast("timestamp_ntz").alias("time"),
        *[(F.rand(seed) - 0.2).cast("float").alias(name) for seed, name in enumerate(("open", "high", "low", "close"))],
        (F.rand(4) * 1e9).cast("int").alias("volume"),
    )
    rows.write.parquet(f"{folder}/price_bars.parquet")
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        held = [row["count"] for row in job(spark, folder).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return max(held) / sum(held)


@pytest.mark.parametrize("job", [bars.distinct_bars, quality.inconsistent_bars, bars.projected_prices])
def test_a_large_table_is_made_distinct_in_several_tasks(spark, scratch, job):
    assert _largest_share(spark, job, scratch("tables")) < 0.6


@pytest.mark.parametrize("job", [quality.inconsistent_bars, bars.projected_prices])
def test_partitions_of_a_large_table_are_not_merged(spark, scratch, job):
    assert _largest_share(spark, job, scratch("tables"), MERGED_PARTITIONS) < 0.6


@pytest.mark.parametrize("large", [False, True])
def test_month_coverage_of_odd_rows(spark, scratch, monkeypatch, large):
    if large:
        monkeypatch.setattr("pricebars.operators.runs.TASK_BYTES", 1)
    at = lambda month, day, hour=10: dt.datetime(2022, month, day, hour)
    # Bars made up for the test: repeats, a revised bar, missing values, and a newest run without a complete bar.
    rows = [
        ("A", 1, at(1, 5), 1.0, 5), ("A", 2, at(1, 1), 1.0, 5), ("A", 2, at(1, 1), 1.0, 5), ("A", 2, at(1, 1), 2.0, 5),
        ("A", 2, at(1, 31, 9), 1.0, 5), ("A", 2, at(1, 31, 11), 1.0, 5), ("A", 2, at(1, 31, 12), None, 5), ("A", 2, at(3, 2), 1.0, 5),
        ("B", 1, at(1, 5), 1.0, 5), ("B", 2, at(1, 5), float("nan"), 5), ("B", 2, None, 1.0, 5),
        ("C", 1, at(2, 5), 1.0, 5), ("C", None, at(2, 6), 1.0, 5), (None, 3, at(2, 5), 1.0, 5), ("", 7, at(2, 28), 1.0, 5),
    ]
    folder = scratch("tables")
    schema = "symbol string, run_ts long, time timestamp_ntz, close float, volume int"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/price_bars.parquet")
    assert sorted(map(tuple, bars.newest_month_coverage(spark, folder).collect())) == [
        ("", 2022, 2, at(2, 28), at(2, 28), 1, 1), ("A", 2022, 1, at(1, 1), at(1, 31, 11), 4, 2),
        ("A", 2022, 3, at(3, 2), at(3, 2), 1, 1), ("C", 2022, 2, at(2, 5), at(2, 5), 1, 1),
    ]
