"""Streaming profit across restarts and late data; ingest retries and failed runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricebars.operators.profit import monthly_profit
from pricebars.streaming.bars import compact_profits, current_profits, start_profit_updates

T = dt.datetime
BARS = "COMPANY string, RUN_TS bigint, TIME timestamp_ntz, OPEN float, HIGH float, LOW float, CLOSE float, VOLUME int"


def _bar(c, r, t, close):
    return (c, r, t, 1.0, 1.0, 1.0, close, 1)


def test_streaming_profit_survives_restart_and_late_bars(spark, scratch):
    src, table, ck = scratch("bars-src"), scratch("live"), scratch("live-ck")
    batch1 = [_bar("A", 1, T(2022, 6, 10), 10.0), _bar("A", 1, T(2022, 6, 20), 20.0), _bar("B", 2, T(2022, 6, 1), 5.0)]
    batch2 = [_bar("A", 1, T(2022, 5, 3), 8.0), _bar("A", 1, T(2022, 5, 30), 4.0), _bar("A", 1, T(2022, 6, 1), 40.0),
              _bar("A", 1, T(2022, 6, 1), 41.0), _bar("B", 2, T(2022, 6, 2), float("nan"))]
    schema = spark.createDataFrame([], BARS).schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        start_profit_updates(stream, table, ck).awaitTermination()

    spark.createDataFrame(batch1, BARS).coalesce(1).write.mode("append").parquet(src)
    run()
    spark.createDataFrame(batch2, BARS).coalesce(1).write.mode("append").parquet(src)
    run()
    got = sorted(tuple(r) for r in current_profits(spark, table).collect())
    want = sorted(tuple(r) for r in monthly_profit(spark.createDataFrame(batch1 + batch2, BARS), ties="one").collect())
    assert got == want
    assert ("A", 1) in {(r[3], r[4]) for r in got}
    compacted = scratch("live-compacted")
    assert compact_profits(spark, table, compacted) == len(want)
    assert sorted(tuple(r) for r in current_profits(spark, compacted).collect()) == want


API = "response_id bigint, run_id bigint, symbol string, interval_code string, slice_label string, fetched_at timestamp, status_code int, body string"


def _data_dir(spark, scratch):
    root = scratch("tables")
    runs = spark.createDataFrame(
        [(1, "aa ", 1000, 2, None, "local", T(2023, 1, 1)), (2, "BB", 2000, 1, "5min", "local", T(2023, 1, 1)),
         (3, "CC", 3000, 1, None, "debug", T(2023, 1, 1)), (4, "DD", 4000, 30, None, "local", T(2023, 1, 1))],
        "run_id bigint, symbol string, run_ts bigint, months_number int, interval_code string, sink_type string, requested_at timestamp",
    )
    answers = spark.createDataFrame(
        [(1, 1, "AA", "60min", "year1month1", T(2023, 1, 1, 0, 0, 1), 200, "time\r\n2022-12-01 10:00:00,1,1,1,1,1\r\n"),
         (2, 1, "AA", "60min", "year1month2", T(2023, 1, 1, 0, 0, 2), 503, None),
         (3, 1, "AA", "60min", "year1month2", T(2023, 1, 1, 0, 0, 3), 200, ""),
         (4, 2, "BB", "5min", "year1month1", T(2023, 1, 1, 0, 0, 1), 401, "Error"),
         (5, 3, "CC", "60min", "year1month1", T(2023, 1, 1, 0, 0, 1), 200, "x")],
        API,
    )
    runs.write.parquet(f"{root}/ingest_runs.parquet")
    answers.write.parquet(f"{root}/api_responses.parquet")
    return root


def test_merge_is_idempotent_and_restatements_are_null_aware(spark):
    from pricebars.operators.results import current_loaded, merge_results, restatements

    loaded = spark.createDataFrame(
        [(2022, 1, 1.0, "A", T(2023, 1, 1)), (2022, 1, None, "A", T(2023, 2, 1)), (2022, 1, 5.0, "A", T(2023, 2, 1)),
         (2022, 2, None, "A", T(2023, 1, 1)), (2022, 3, 7.0, "B", T(2023, 1, 1))],
        "year int, month int, profit double, company string, loaded_at timestamp",
    )
    current = current_loaded(loaded)
    assert sorted((r["MONTH"], r["PROFIT"]) for r in current.where("COMPANY = 'A'").collect()) == [(1, 5.0), (2, None)]
    new = spark.createDataFrame([(2022, 1, 5.0, "A"), (2022, 2, 3.0, "A"), (2022, 4, None, "C")], "YEAR int, MONTH int, PROFIT double, COMPANY string")
    now = T(2023, 4, 1)
    once = merge_results(current, new, now)
    twice = merge_results(once, new, now)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == 4
    changed = [(r["MONTH"], r["OLD_PROFIT"], r["NEW_PROFIT"]) for r in restatements(current, new).collect()]
    assert changed == [(2, None, 3.0)]


def test_loading_twice_appends_twice(spark, scratch):
    from pricebars.sources.sinks import append_parquet, write_new_parquet

    rows = spark.createDataFrame([(2022, 1, 1.5, "A"), (2022, 2, None, "A")], "YEAR int, MONTH int, PROFIT double, COMPANY string")
    table = scratch("results")
    assert append_parquet(rows, table) == 2
    assert append_parquet(rows, table) == 2
    assert spark.read.parquet(table).count() == 4
    fresh = scratch("profit")
    assert write_new_parquet(rows, fresh) == 2
    with pytest.raises(Exception):
        write_new_parquet(rows, fresh)
    assert sorted(map(tuple, spark.read.parquet(fresh).collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_jdbc_append_passes_credentials_as_options(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from pricebars.sources.sinks import append_jdbc

    calls = {"options": {}, "format": None, "mode": None, "saved": 0}

    def record_format(self, source):
        calls["format"] = source
        return self

    def record_option(self, key, value):
        calls["options"][key] = value
        return self

    def record_mode(self, mode):
        calls["mode"] = mode
        return self

    def run_instead_of_save(self, *args, **kwargs):
        # No database here: run the observed plan so the row count fills, and stop.
        self._df.collect()
        calls["saved"] += 1

    monkeypatch.setattr(DataFrameWriter, "format", record_format)
    monkeypatch.setattr(DataFrameWriter, "option", record_option)
    monkeypatch.setattr(DataFrameWriter, "mode", record_mode)
    monkeypatch.setattr(DataFrameWriter, "save", run_instead_of_save)
    rows = spark.createDataFrame([(2022, 1, 1.5, "A"), (2022, 2, None, "B")], "YEAR int, MONTH int, PROFIT double, COMPANY string")
    # The address and credentials are made up for the test.
    n = append_jdbc(rows, "jdbc:postgresql://db.example.test/test", "stock_profits", user="etl", password="not-a-secret",
                    connections=4, column_types="COMPANY VARCHAR(32)")
    assert n == 2 and calls["saved"] == 1 and calls["format"] == "jdbc" and calls["mode"] == "append"
    opts = calls["options"]
    assert opts["url"] == "jdbc:postgresql://db.example.test/test" and "not-a-secret" not in opts["url"]
    assert opts["dbtable"] == "stock_profits" and opts["user"] == "etl" and opts["password"] == "not-a-secret"
    assert opts["numPartitions"] == 4 and opts["createTableColumnTypes"] == "COMPANY VARCHAR(32)"


RUNS = "run_id bigint, symbol string, run_ts bigint, months_number int, interval_code string, sink_type string"


def _answers(status=200, text="text"):
    """A made-up endpoint: every slice answers with its company and ``text``; BB's status is ``status``."""
    return lambda requests: requests.select(
        "RUN_ID", "SLICE_NO", "COMPANY", F.when(F.col("COMPANY") == "BB", status).otherwise(200).alias("STATUS"),
        F.concat("COMPANY", F.lit(f" {text}")).alias("PAYLOAD"), F.lit(None).cast("string").alias("ERROR"), F.lit(1).cast("bigint").alias("ATTEMPTS"),
    )


def test_fetch_retries_lost_connections(spark, scratch):
    from pricebars.sources.requests import fetch_slices

    seen = scratch("seen").replace("file:", "")

    # A made-up endpoint that loses the first connection of each address.
    def endpoint(url, timeout):
        import os

        mark = f"{seen}/{url[-12:-11]}"
        if not os.path.exists(mark):
            os.makedirs(mark)
            raise ConnectionError("lost")
        return 201, "text"

    requests = spark.createDataFrame([(1, 1, "AA", "u1"), (1, 2, "AA", "u2")], "RUN_ID bigint, SLICE_NO int, COMPANY string, URL string")
    rows = fetch_slices(requests, "key", transport=endpoint, backoff=0.0).collect()
    assert [(r["STATUS"], r["PAYLOAD"], r["ERROR"], r["ATTEMPTS"]) for r in rows] == [(201, "text", None, 2)] * 2


def test_a_drain_stopped_before_it_returned_gives_its_rows_later(spark, scratch):
    from pricebars.streaming.drain import drain, drained_rows, start_drain

    source, sink, offsets = scratch("records"), scratch("drained"), scratch("offsets")
    spark.range(5).write.parquet(source)
    stream = spark.readStream.schema("id bigint").parquet(source)
    start_drain(stream, sink, offsets)[0].awaitTermination()
    rows = lambda: drained_rows(spark, sink, drain(stream, sink, offsets), stream.schema).count()
    assert (rows(), rows()) == (5, 0)


def test_merges_build_on_each_other(spark, sf0001, scratch):
    from pricebars.plans.results import merged_result_table

    table = scratch("merged")
    first = merged_result_table(spark, sf0001, T(2023, 5, 1), table)
    kept = first.where(F.col("LOADED_AT") < "2023-05-01").count()
    second = merged_result_table(spark, sf0001, T(2023, 6, 1), table)
    assert second.count() == first.count() and second.where(F.col("LOADED_AT") < "2023-05-01").count() == kept
    assert second.where(F.col("LOADED_AT") == "2023-05-01").count() == 0


def test_unanswered_slices_count_as_failed(spark, scratch):
    from pricebars.plans.quality import unlanded_runs

    # A made-up run of three slices: one fetched, one refused, one never answered.
    data = scratch("tables")
    spark.createDataFrame([(1, "AA", 1, 3, "60min", "local")], RUNS).write.parquet(f"{data}/ingest_runs.parquet")
    answers = [(i, 1, "AA", "60min", f"year1month{i}", T(2023, 1, 1), status, "") for i, status in [(1, 200), (2, 401)]]
    spark.createDataFrame(answers, API).write.parquet(f"{data}/api_responses.parquet")
    spark.createDataFrame([], "symbol string, run_ts bigint").write.parquet(f"{data}/landed_files.parquet")
    assert [row["FAILED_SLICES"] for row in unlanded_runs(spark, data).collect()] == [2]
