"""Jobs over whole histories against plain versions, on made-up prices."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricebars.operators.correlation import best_partners, correlation, most_correlated
from pricebars.operators.price_ranges import add_price_ranges, price_ranges
from pricebars.operators.splits import split_adjusted_profit
from pricebars.plans.history import correlated_companies, daily_returns, monthly_price_ranges
from pricebars.plans.bars import cleaned_bars, daily_bars

BARS = "COMPANY string, RUN_TS long, TIME timestamp_ntz, CLOSE float"


def test_a_split_leaves_profit_unchanged(spark):
    day = lambda d: dt.datetime(2021, 5, d, 10)
    rows = [("A", 1, day(3), 300.0), ("A", 1, day(10), 330.0), ("A", 1, day(20), 120.0), ("B", 1, day(3), 10.0), ("B", 1, day(20), 5.0)]
    splits = [("A", dt.date(2021, 5, 20), 3.0), ("A", dt.date(2021, 6, 1), 2.0), ("A", None, 9.0), ("C", dt.date(2021, 1, 1), 2.0)]
    result = split_adjusted_profit(spark.createDataFrame(rows, BARS), spark.createDataFrame(splits, "COMPANY string, DAY date, RATIO double"))
    found = {row.COMPANY: (row.PROFIT, row.TRADED_PROFIT) for row in result.collect()}
    # A goes from 50 to 60 in today's shares, though its traded price falls from 300 to 120.
    assert found["A"] == (pytest.approx(20.0), pytest.approx(-150.0))
    assert found["B"] == (-100.0, -100.0)


def _plain_partners(returns, partners, min_days):
    """Every pair of companies compared over the stretches that they share."""
    series = {}
    for row in returns.collect():
        series.setdefault(row.COMPANY, {})[(row.DAY, row.PREVIOUS)] = row.RETURN
    result = {}
    for one in series:
        found = []
        for two in series:
            shared = sorted(series[one].keys() & series[two].keys())
            if one != two and len(shared) >= min_days:
                value = correlation(*[np.array([series[name][key] for key in shared]) for name in (one, two)])
                if value is not None:
                    found.append((-value, two, len(shared)))
        for place, (value, two, days) in enumerate(sorted(found)[:partners], 1):
            result[(one, place)] = (two, pytest.approx(-value, abs=1e-12), days)
    return result


@pytest.mark.parametrize("block", [256, 7])
def test_partners_equal_a_comparison_of_all_pairs(spark, sf001, monkeypatch, block):
    monkeypatch.setattr("pricebars.operators.correlation.BLOCK", block)
    found = {(r.COMPANY, r.PLACE): (r.PARTNER, r.CORRELATION, r.DAYS) for r in correlated_companies(spark, sf001).collect()}
    assert found and found == _plain_partners(daily_returns(daily_bars(spark, sf001)), 10, 20)


def test_constant_and_equal_returns(spark, scratch):
    """Flat companies have no partner, and equal histories tie exactly."""
    rng = np.random.default_rng(1)
    moves = rng.normal(0, 0.01, 30)
    series = {"FLAT": [0.0] * 30, "B": moves, "A": moves, "C": moves * 2, "D": rng.normal(0, 0.01, 30), "STEADY": [0.01] * 30}
    start = dt.date(2022, 1, 1)
    rows = [(name, start + dt.timedelta(k + 1), start + dt.timedelta(k), float(value)) for name, each in series.items() for k, value in enumerate(each)]
    frame = spark.createDataFrame(rows, "COMPANY string, DAY date, PREVIOUS date, RETURN double")
    found = most_correlated(frame, scratch("returns"), 2, 20).collect()
    assert {row.COMPANY for row in found} == set("ABCD")
    best = {(row.COMPANY, row.PLACE): row.PARTNER for row in found}
    assert best[("A", 1)] == "B" and best[("D", 1)] == "A" and best[("D", 2)] == "B"
    assert most_correlated(frame.limit(0), scratch("returns"), 2, 20).collect() == []


@pytest.mark.parametrize("same", [True, False])
def test_partners_do_not_depend_on_the_size_of_tiles(monkeypatch, same):
    rng = np.random.default_rng(2)
    days = [np.sort(rng.choice(60, rng.integers(1, 60), replace=False)) for _ in range(23)]
    returns = [rng.normal(size=len(each)) for each in days]
    names, left = [f"C{i:02d}" for i in range(23)], np.arange(23) if same else np.arange(0, 23, 2)
    right = left if same else np.arange(1, 23, 2)
    found = {}
    for tile in (5, 100):
        monkeypatch.setattr("pricebars.operators.correlation.TILE", tile)
        found[tile] = best_partners(names, days, returns, left, right, 3, 10)
    assert found[5] and found[5] == found[100]


def test_daily_bars_of_odd_rows(spark, scratch):
    at = lambda day, hour: dt.datetime(2022, 5, day, hour)
    nan, day = float("nan"), lambda d: dt.date(2022, 5, d)
    # Bars made up for the test: repeats, several bars at one time, incomplete ones, and days that a newer run covers in part.
    rows = [
        ("A", 1, at(2, 10), 1.0, 9.0, 1.0, 5.0, 10), ("A", 1, at(2, 11), 2.0, 8.0, 2.0, 6.0, 10),
        ("A", 2, at(2, 10), 3.0, 7.0, 3.0, 4.0, 20), ("A", 2, at(2, 10), 3.0, 7.0, 3.0, 4.0, 20),
        ("A", 2, at(2, 12), 2.0, 6.0, 1.0, 3.0, 5), ("A", 2, at(2, 12), 1.0, 5.0, 2.0, 3.0, 7), ("A", 2, at(2, 12), 9.0, 9.0, 9.0, 2.0, 9),
        ("A", 3, at(2, 13), 1.0, 1.0, 1.0, None, 1), ("A", 3, at(2, 13), nan, 1.0, 1.0, 1.0, 1), ("A", 3, None, 1.0, 1.0, 1.0, 1.0, 1),
        ("A", 1, at(3, 10), 1.0, 2.0, 1.0, 0.0, 1), ("", 1, at(3, 10), 1.0, 2.0, 1.0, 2.0, 1), (None, 1, at(3, 10), 1.0, 2.0, 1.0, 2.0, 1),
    ]
    schema = "symbol string, run_ts long, time timestamp_ntz, open float, high float, low float, close float, volume int"
    folder = scratch("tables")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/price_bars.parquet")
    assert sorted(map(tuple, daily_bars(spark, folder).collect())) == [
        ("", day(3), 1.0, 2.0, 1.0, 2.0, 1, 1), ("A", day(2), 3.0, 7.0, 2.0, 3.0, 27, 2), ("A", day(3), 1.0, 2.0, 1.0, 0.0, 1, 1),
    ]
    assert daily_returns(daily_bars(spark, folder)).collect() == []


def _check_ranges(spark, bars, ranges):
    closes = {}
    for row in bars.select("COMPANY", "TIME", "CLOSE").collect():
        closes.setdefault((row.COMPANY, row.TIME.year, row.TIME.month), []).append(row.CLOSE)
    found = ranges.collect()
    assert {(row.COMPANY, row.YEAR, row.MONTH): row.BARS for row in found} == {key: len(each) for key, each in closes.items()}
    for row in found:
        each = np.array(closes[(row.COMPANY, row.YEAR, row.MONTH)], np.float32)
        assert row.P05 <= row.MEDIAN <= row.P95
        for share, value in ((0.05, row.P05), (0.5, row.MEDIAN), (0.95, row.P95)):
            assert (each < value).mean() <= share + 0.02 and (each <= value).mean() >= share - 0.02


def test_price_ranges_keep_their_bounds(spark, sf001):
    bars = cleaned_bars(spark, sf001).withColumnRenamed("SYMBOL", "COMPANY")
    _check_ranges(spark, bars, monthly_price_ranges(spark, sf001))


def test_a_repeated_or_half_written_batch_counts_once(spark, scratch):
    path, start = scratch("ranges"), dt.datetime(2022, 3, 1)
    made = lambda run, n: spark.createDataFrame([("A", run, start + dt.timedelta(minutes=k), float(k % 977)) for k in range(n)], BARS)
    add_price_ranges(made(1, 5000), path, "one")
    before = {row.COMPANY: row for row in price_ranges(spark, path).collect()}
    add_price_ranges(made(2, 3000), path, "two")
    add_price_ranges(made(1, 5000), path, "one")
    _check_ranges(spark, made(1, 5000).union(made(2, 3000)), price_ranges(spark, path))
    assert before["A"].BARS == 5000
    assert price_ranges(spark, scratch("none")).collect() == []
