"""Monthly profit: the classic golden case, the edge cases of the formula, ties and properties."""

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricebars.functions.profit import profit_percent
from pricebars.operators.months import month_boundary_join, month_end_price, month_start_price, with_profit
from pricebars.operators.profit import monthly_profit

T = dt.datetime


def bars_df(spark, rows, schema="COMPANY string, RUN_TS bigint, TIME timestamp_ntz, CLOSE float"):
    return spark.createDataFrame(rows, schema)


def profits(df):
    return sorted(
        ((r["YEAR"], r["MONTH"], r["PROFIT"]) for r in df.collect()),
        key=lambda x: (x[0], x[1], -math.inf if x[2] is None else x[2]),
    )


def test_golden_two_months(spark):
    rows = [
        (T(2007, 1, 1, 12), 100.0), (T(2007, 1, 1, 13), 50.0), (T(2007, 1, 1, 14), 60.0),
        (T(2007, 1, 15, 12), 100.0), (T(2007, 1, 15, 13), 150.0), (T(2007, 1, 25, 12), 100.0),
        (T(2007, 1, 25, 13), 200.0), (T(2007, 1, 25, 0), 200.0), (T(2007, 2, 1, 0), 200.0),
        (T(2007, 2, 25, 0), 100.0),
    ]
    df = bars_df(spark, [("X", 1, t, c) for t, c in rows])
    assert profits(monthly_profit(df)) == [(2007, 1, 100.0), (2007, 2, -100.0)]
    assert profits(monthly_profit(df, ties="one")) == [(2007, 1, 100.0), (2007, 2, -100.0)]


@pytest.mark.parametrize(
    "start,end,expected",
    [
        (100.0, 125.0, 25.0),
        (400.0, 100.0, -300.0),
        (200.0, 100.0, -100.0),
        (0.0, 10.0, None),
        (10.0, 0.0, None),
        (0.0, 0.0, None),
        (50.0, 50.0, 0.0),
        (100.1, 100.2, 0.09989857706835803),
    ],
)
def test_profit_formula(spark, start, end, expected):
    df = spark.createDataFrame([(start, end)], "S float, E float")
    got = df.select(profit_percent(F.col("S"), F.col("E")).alias("P")).first()["P"]
    if expected is None:
        assert got is None
    else:
        assert got == expected
        assert math.copysign(1.0, got) == math.copysign(1.0, expected)


def test_flat_month_is_positive_zero(spark):
    df = bars_df(spark, [("X", 1, T(2022, 3, 1, 10), 50.0), ("X", 1, T(2022, 3, 9, 10), 50.0)])
    (p,) = [r["PROFIT"] for r in monthly_profit(df).collect()]
    assert p == 0.0 and math.copysign(1.0, p) == 1.0


def test_ties_multiply_rows(spark):
    rows = [
        ("X", 1, T(2022, 5, 2, 10), 10.0), ("X", 1, T(2022, 5, 2, 10), 20.0),
        ("X", 1, T(2022, 5, 9, 10), 30.0),
        ("X", 1, T(2022, 5, 31, 10), 40.0), ("X", 1, T(2022, 5, 31, 10), 80.0),
    ]
    df = bars_df(spark, rows)
    got = sorted(r["PROFIT"] for r in monthly_profit(df).collect())
    assert got == [100.0, 300.0, 300.0, 700.0]
    assert [r["PROFIT"] for r in monthly_profit(df, ties="one").collect()] == [700.0]


def test_repeats_count_once_but_revised_rows_count_separately(spark):
    schema = "COMPANY string, RUN_TS bigint, TIME timestamp_ntz, OPEN float, CLOSE float"
    rows = [
        ("X", 1, T(2022, 5, 2, 10), 1.0, 10.0), ("X", 1, T(2022, 5, 2, 10), 1.0, 10.0),
        ("X", 1, T(2022, 5, 2, 10), 2.0, 10.0),
        ("X", 1, T(2022, 5, 31, 10), 1.0, 20.0),
    ]
    df = spark.createDataFrame(rows, schema)
    assert [r["PROFIT"] for r in monthly_profit(df).collect()] == [100.0, 100.0]


def test_null_and_nan_rows_are_dropped(spark):
    schema = "COMPANY string, RUN_TS bigint, TIME timestamp_ntz, CLOSE float, VOLUME int"
    rows = [
        ("X", 1, T(2022, 5, 2, 10), 10.0, 5), ("X", 1, T(2022, 5, 1, 10), float("nan"), 5),
        ("X", 1, T(2022, 5, 1, 9), 99.0, None), ("X", 1, None, 1.0, 5),
        ("X", 1, T(2022, 5, 31, 10), 20.0, 5),
    ]
    df = spark.createDataFrame(rows, schema)
    assert [r["PROFIT"] for r in monthly_profit(df).collect()] == [100.0]


def test_runs_are_separate_series(spark):
    rows = [
        ("X", 1, T(2022, 5, 2, 10), 10.0), ("X", 1, T(2022, 5, 31, 10), 20.0),
        ("X", 2, T(2022, 5, 1, 10), 40.0), ("X", 2, T(2022, 5, 30, 10), 20.0),
    ]
    got = sorted((r["RUN_TS"], r["PROFIT"]) for r in monthly_profit(bars_df(spark, rows)).collect())
    assert got == [(1, 100.0), (2, -100.0)]


def test_self_join_path_equals_flagship(spark):
    rows = [
        ("X", 1, T(2022, 5, 2, 10), 10.0), ("X", 1, T(2022, 5, 2, 10), 20.0),
        ("X", 1, T(2022, 5, 31, 10), 40.0), ("X", 1, T(2022, 5, 31, 10), 80.0),
        ("Y", 1, T(2022, 6, 3, 10), 0.0), ("Y", 1, T(2022, 6, 30, 10), 5.0),
        ("Y", 1, T(2022, 7, 3, 10), 5.0),
    ]
    df = bars_df(spark, rows)
    joined = with_profit(month_boundary_join(month_start_price(df), month_end_price(df)))
    a = sorted(((r["COMPANY"], r["YEAR"], r["MONTH"], r["PROFIT"]) for r in joined.collect()), key=str)
    b = sorted(((r["COMPANY"], r["YEAR"], r["MONTH"], r["PROFIT"]) for r in monthly_profit(df).collect()), key=str)
    assert a == b


price = st.floats(min_value=0.0, max_value=1e6, allow_nan=False, width=32)


@settings(max_examples=25, deadline=None)
@given(s=price, e=price)
def test_swapping_start_and_end_negates(spark, s, e):
    df = spark.createDataFrame([(s, e)], "S float, E float")
    r = df.select(profit_percent(F.col("S"), F.col("E")).alias("a"), profit_percent(F.col("E"), F.col("S")).alias("b")).first()
    if r["a"] is None:
        assert r["b"] is None
    else:
        assert r["a"] == -r["b"] or (r["a"] == 0.0 and r["b"] == 0.0)


@settings(max_examples=10, deadline=None)
@given(
    closes=st.lists(
        st.tuples(st.integers(1, 3), st.integers(1, 28), st.integers(0, 3), st.sampled_from([1.0, 2.0, 3.0, 0.0])),
        min_size=1, max_size=30,
    ),
    parts=st.integers(1, 6),
)
def test_order_and_partitioning_do_not_matter(spark, closes, parts):
    rows = [("C" + str(m % 2), 1, T(2022, m, d, h), c) for m, d, h, c in closes]
    df = bars_df(spark, rows)
    base = sorted(map(tuple, monthly_profit(df).collect()), key=str)
    shuffled = sorted(map(tuple, monthly_profit(bars_df(spark, list(reversed(rows))).repartition(parts)).collect()), key=str)
    assert base == shuffled
    one_company = [
        sorted(map(tuple, monthly_profit(df.where(F.col("COMPANY") == c)).collect()), key=str) for c in ("C0", "C1")
    ]
    assert sorted(one_company[0] + one_company[1], key=str) == base


def test_uncleaned_null_close_still_pairs(spark):
    rows = [("X", 1, T(2022, 5, 2, 10), None), ("X", 1, T(2022, 5, 2, 10), 10.0), ("X", 1, T(2022, 5, 31, 10), 20.0)]
    df = bars_df(spark, rows)
    got = sorted((r["PROFIT"] is None, r["PROFIT"]) for r in monthly_profit(df, clean=False).collect())
    assert got == [(False, 100.0), (True, None)]
    joined = with_profit(month_boundary_join(month_start_price(df), month_end_price(df)))
    assert sorted((r["PROFIT"] is None, r["PROFIT"]) for r in joined.collect()) == got


def test_transform_reports_its_row_count(spark):
    from pricebars.operators.profit import transform_bars

    raw = spark.createDataFrame(
        [("X", 1, T(2022, 5, 2, 10), 10.0, 1), ("X", 1, T(2022, 5, 2, 10), 10.0, 1), ("X", 1, T(2022, 5, 31, 10), 20.0, 1),
         ("Y", 1, T(2022, 5, 3, 10), None, 1)],
        "symbol string, run_ts bigint, time timestamp_ntz, close float, volume int",
    )
    result, obs = transform_bars(raw)
    assert [tuple(r) for r in result.collect()] == [(2022, 5, 100.0, "X", 1)]
    assert obs.get["ROWS"] == 1
