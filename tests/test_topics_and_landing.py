"""Topics, draining with saved offsets, landing and newest-run selection."""

import os
from collections import Counter

import pytest

from pricebars.sources.landed import (
    check_symbols_exist,
    newest_run_files,
    read_newest_landed,
    write_landed_text,
)

def local(path):
    """A local file system path for a path that may carry a file: scheme."""
    return path[len("file:"):] if path.startswith("file:") else path


REC = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, timestamp_type int"


def records(spark, rows):
    return spark.createDataFrame(
        [(t, p, o, None if k is None else bytearray(k), None if v is None else bytearray(v), None, 0) for t, p, o, k, v in rows], REC
    )


def _landing(spark, root, rows):
    df = spark.createDataFrame(rows, "company string, run_ts bigint, value string")
    write_landed_text(df, root)


def test_newest_run_is_numeric_and_skips_empty_runs(spark, scratch):
    root = scratch("landing")
    _landing(spark, root, [
        ("A", 99, "old"), ("A", 100, "new"), ("0700", 99, "only"),
        ("B", 5, "kept"), ("B", 7, ""),
    ])
    got = sorted((r["company"], r["run_ts"], r["TEXT"]) for r in read_newest_landed(spark, root).collect())
    assert got == [("0700", 99, "only"), ("A", 100, "new"), ("B", 5, "kept")]


def test_newest_run_read_prunes_folders(spark, scratch):
    root = scratch("landing")
    _landing(spark, root, [("A", 1, "x"), ("A", 2, "y")])
    df = read_newest_landed(spark, root)
    assert [r["TEXT"] for r in df.collect()] == ["y"]
    text_scans = [n for name, n in _scan_file_counts(df._jdf.queryExecution().executedPlan()) if name == "Scan text "]
    assert text_scans == [1]


def _scan_file_counts(node, out=None):
    """(node name, files read) of every file scan in an executed plan, adaptive stages included."""
    out = [] if out is None else out
    if "Scan" in node.nodeName() and node.metrics().contains("numFiles"):
        out.append((node.nodeName(), node.metrics().apply("numFiles").value()))
    for inner in ("plan", "executedPlan"):
        if hasattr(node, inner):
            try:
                _scan_file_counts(getattr(node, inner)(), out)
            except Exception:
                pass
    children = node.children().iterator()
    while children.hasNext():
        _scan_file_counts(children.next(), out)
    return out


def test_newest_run_files_table(spark):
    files = spark.createDataFrame(
        [("A", 99, "f1", "x", 1), ("A", 100, "f1", "y", 1), ("A", 100, "f2", "", 0), ("C", 3, "f1", "", 0)],
        "symbol string, run_ts bigint, file_name string, content string, size_bytes bigint",
    )
    got = sorted((r["symbol"], r["run_ts"], r["file_name"]) for r in newest_run_files(files).collect())
    assert got == [("A", 100, "f1"), ("A", 100, "f2")]
    check_symbols_exist(files, ["A"])
    with pytest.raises(ValueError, match="ZZZ"):
        check_symbols_exist(files, ["A", "ZZZ"])


def test_newest_landed_for_named_companies(spark, scratch):
    root = scratch("landing")
    _landing(spark, root, [("A", 1, "x"), ("A", 2, "y"), ("B", 1, "z")])
    assert [r["TEXT"] for r in read_newest_landed(spark, root, ["A"]).collect()] == ["y"]
    with pytest.raises(ValueError, match="Q"):
        read_newest_landed(spark, root, ["A", "Q"])


def test_newest_run_scan_for_named_symbols(spark, sf0001):
    from pricebars.plans.landing import newest_run_file_scan

    some = newest_run_file_scan(spark, sf0001).select("SYMBOL").first()[0]
    picked = newest_run_file_scan(spark, sf0001, [some])
    assert {r["SYMBOL"] for r in picked.collect()} == {some}
    with pytest.raises(ValueError, match="NO_SUCH"):
        newest_run_file_scan(spark, sf0001, [some, "NO_SUCH"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_records_round_trip_exactly(spark, data_root, folder):
    from collections import Counter

    import pyarrow.parquet as pq

    from pricebars.plans.topics import land_records

    path = os.path.join(data_root, folder)
    want = Counter()
    for rec in pq.read_table(os.path.join(path, "topic_messages.parquet"), columns=["topic", "value"]).to_pylist():
        if rec["value"] is None:
            continue
        try:
            want[(rec["topic"], 1700000000000, rec["value"].decode("utf-8"))] += 1
        except UnicodeDecodeError:
            continue
    got = Counter(tuple(r) for r in land_records(spark, path, run_ts=1700000000000).collect())
    assert got == want


def test_streamed_tables_may_be_folders(spark, sf0001, scratch):
    from pricebars.plans import live_profit, topics

    folder = scratch("tables")
    for name in ("topic_messages", "price_bars"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(5).write.parquet(f"{folder}/{name}.parquet")
    jobs = (topics.drain_topics, topics.stream_parsed_bars, live_profit.streamed_monthly_profit, topics.land_records_with_restarts)
    for job in jobs:
        count = lambda data_dir: Counter(map(str, job(spark, data_dir).collect()))
        assert count(folder) == count(sf0001) != Counter()
    assert topics.land_records(spark, folder, run_ts=5).count() == topics.land_records(spark, sf0001, run_ts=5).count() > 0
