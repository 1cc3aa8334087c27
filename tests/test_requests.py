"""Slice requests, request addresses and fetching on the executors."""

import pytest
from pyspark.sql import functions as F

from pricebars.functions.requests import slice_label
from pricebars.sources.requests import (
    fetch_slices,
    rejected_runs,
    replay_answers,
    slice_requests,
    with_request_url,
)

RUNS_SCHEMA = "run_id bigint, symbol string, run_ts bigint, months_number int, interval_code string, sink_type string"


def runs(spark, rows):
    return spark.createDataFrame(rows, RUNS_SCHEMA)


@pytest.mark.parametrize("n,label", [(1, "year1month1"), (12, "year1month12"), (13, "year2month1"), (24, "year2month12")])
def test_slice_label(spark, n, label):
    assert spark.range(1).select(slice_label(F.lit(n)).alias("s")).first()["s"] == label


def test_requests_expand_and_reject(spark):
    df = runs(spark, [
        (1, " acme ", 10, 12, None, "local"), (2, "B", 11, 0, "5min", "local"),
        (3, "C", 12, 25, "5min", "local"), (4, "D", 13, None, "5min", "local"),
        (5, "012345", 14, 2, "15min", "debug"),
    ])
    req = slice_requests(df)
    assert req.count() == 14
    assert {r["COMPANY"] for r in req.collect()} == {"ACME", "012345"}
    assert req.where("RUN_ID = 1").select("INTERVAL").distinct().first()[0] == "60min"
    assert sorted(r["RUN_ID"] for r in rejected_runs(df).collect()) == [2, 3, 4]


def test_url_escapes_symbol_and_has_no_key(spark):
    df = runs(spark, [(1, "A&B", 10, 3, "60min", "local")])
    urls = [r["URL"] for r in with_request_url(slice_requests(df), "https://h/q").orderBy("SLICE_NO").collect()]
    assert urls[2] == "https://h/q?function=TIME_SERIES_INTRADAY_EXTENDED&symbol=A%26B&interval=60min&slice=year1month3"
    assert all("apikey" not in u for u in urls)


# Access keys below ("test_key", "k") are made up for the tests.


def _requests_with_url(spark):
    return with_request_url(slice_requests(runs(spark, [(1, "test_name", 10, 3, "60min", "local")])), "https://h/q")


def test_fetch_success_on_executors(spark):
    # A made-up transport that echoes the address it was asked for.
    def echo(url, timeout):
        return 200, url

    out = fetch_slices(_requests_with_url(spark), api_key="test_key", transport=echo, concurrency=2).orderBy("SLICE_NO").collect()
    assert len(out) == 3
    body = out[2]["PAYLOAD"]
    assert "symbol=TEST_NAME" in body and "60min" in body and "year1month3" in body and "apikey=test_key" in body
    assert out[2]["ERROR"] is None and out[2]["STATUS"] == 200


def test_fetch_failure_names_status_not_key(spark):
    # A made-up transport that refuses every request and echoes the key back.
    def refuse(url, timeout):
        return 401, "Error for " + url

    out = fetch_slices(_requests_with_url(spark), api_key="test_key", transport=refuse, backoff=0).collect()
    for row in out:
        assert row["STATUS"] == 401 and row["PAYLOAD"] is None
        assert "401" in row["ERROR"] and "Error" in row["ERROR"] and "test_key" not in row["ERROR"]


def test_fetch_retries_rate_limits(spark):
    calls = {"n": 0}

    # A made-up transport: rate-limited once per request, then answers.
    def flaky(url, timeout):
        calls["n"] += 1
        return (429, "slow down") if calls["n"] % 2 == 1 else (200, "time,open\n")

    out = fetch_slices(_requests_with_url(spark), api_key="k", transport=flaky, concurrency=1, backoff=0).collect()
    assert all(r["STATUS"] == 200 and r["ATTEMPTS"] == 2 for r in out)


def test_replay_picks_final_answer(spark):
    req = slice_requests(runs(spark, [(7, "X", 10, 2, None, "local")]))
    answers = spark.createDataFrame(
        [
            (1, 7, "X", "60min", "year1month1", "2023-01-01 00:00:00", 429, "Error"),
            (2, 7, "X", "60min", "year1month1", "2023-01-01 00:00:05", 200, "time\n"),
        ],
        "response_id bigint, run_id bigint, symbol string, interval_code string, slice_label string, fetched_at string, status_code int, body string",
    ).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    out = {r["SLICE_NO"]: r for r in replay_answers(req, answers).collect()}
    assert out[1]["STATUS"] == 200 and out[1]["PAYLOAD"] == "time\n" and out[1]["ATTEMPTS"] == 2
    assert out[2]["STATUS"] is None and out[2]["ERROR"] == "no response" and out[2]["ATTEMPTS"] == 0


@pytest.mark.parametrize("n", [0, 25, -1])
def test_checked_slice_label_rejects_out_of_range(spark, n):
    from pricebars.functions.requests import checked_slice_label

    with pytest.raises(Exception, match="outside 1..24"):
        spark.range(1).select(checked_slice_label(F.lit(n))).collect()
    assert spark.range(1).select(checked_slice_label(F.lit(24)).alias("s")).first()["s"] == "year2month12"


def test_fetch_keeps_a_minimum_interval(spark):
    import time

    # A made-up transport that records when it was called.
    def stamp(url, timeout):
        return 200, str(time.monotonic())

    out = fetch_slices(_requests_with_url(spark), api_key="k", transport=stamp, concurrency=1, min_interval=0.3).collect()
    times = sorted(float(r["PAYLOAD"]) for r in out)
    assert all(b - a >= 0.29 for a, b in zip(times, times[1:]))


def test_requested_run_for_one_company(spark):
    from pricebars.sources.requests import requested_run

    run = requested_run(spark, "A&B", months_number=3, run_ts=1700000000000)
    req = slice_requests(run).orderBy("SLICE_NO").collect()
    assert [(r["COMPANY"], r["SLICE"]) for r in req] == [("A&B", "year1month1"), ("A&B", "year1month2"), ("A&B", "year1month3")]
    with pytest.raises(ValueError):
        requested_run(spark, "A", months_number=25)
