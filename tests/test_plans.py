"""Plan shape: the flagship shuffles bars once, the one-per-month variant only
partial aggregates, and filters and column pruning reach the Parquet scan."""

import re

import pytest

from pricebars.operators import clean
from pricebars.plans import bars, history, landing
from pricebars.session import input_bytes


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module", autouse=True)
def no_broadcast(spark):
    # Plans are compared as a large deployment would see them: no side small
    # enough to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_flagship_one_exchange_no_join(spark, sf001):
    plan = physical(bars.run_monthly_profit(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan
    assert plan.count("FileScan parquet") == 1
    assert "PushedFilters: [IsNotNull(symbol)" in plan


def test_pairs_of_a_month_are_made_one_start_at_a_time(spark, sf001):
    # A generator over another one's rows holds all pairs of a month in memory.
    plan = physical(bars.month_boundary_pairs(spark, sf001))
    assert plan.count("Generate explode") == 1


def test_one_per_month_is_partial_aggregation(spark, sf001):
    plan = physical(bars.run_monthly_profit_one(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_min" in plan and "partial_max" in plan
    assert "Window" not in plan and "Join" not in plan


def test_calendar_reads_two_columns(spark, sf001):
    plan = physical(bars.bar_calendar(spark, sf001))
    assert re.search(r"ReadSchema: struct<symbol:string,time:timestamp_ntz>", plan)
    assert "Exchange" not in plan


def test_inventory_counts_lines_without_shuffling_them(spark, sf001):
    plan = physical(landing.landed_inventory(spark, sf001))
    above, below = plan.split("Generate", 1)
    # Lines are counted where they are split: partial counts lie between them and the next exchange.
    assert "partial_count" in above.rsplit("Exchange", 1)[1]
    assert "Exchange" not in below.split("FileScan", 1)[0]


def test_bucketed_bars_need_no_shuffle(spark, sf001, scratch):
    import uuid

    from pyspark.sql import functions as F

    from pricebars.operators.columns import as_run_series, uppercase_columns
    from pricebars.operators.profit import monthly_profit
    from pricebars.sources.tables import read_table, save_bucketed_bars

    bars = read_table(spark, sf001, "price_bars")
    table = f"bars_{uuid.uuid4().hex}"
    save_bucketed_bars(bars, table, scratch("bucketed-bars"), buckets=8)
    bucketed = monthly_profit(as_run_series(uppercase_columns(spark.table(table))))
    assert "Exchange" not in physical(bucketed)
    plain = monthly_profit(as_run_series(uppercase_columns(bars)))
    key = [F.col(c) for c in plain.columns]
    assert bucketed.sort(*key).collect() == plain.sort(*key).collect()


def test_bars_are_shuffled_before_distinct_rows_are_gathered(spark, sf001):
    plan = physical(bars.cleaned_bars(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")


@pytest.mark.parametrize("tasks, partitions", [(100, 100), (300, 200), (900, 900)])
def test_tasks_that_read_bars_sort_them_only_for_very_large_tables(spark, scratch, monkeypatch, tasks, partitions):
    # Spark sorts a task's output in memory where there are more than 200 shuffle partitions.
    folder = scratch("tables")
    # Bars made up for the test.
    rows = spark.range(20_000).selectExpr("'S' AS symbol", "id AS run_ts", "CAST(rand(1) AS float) AS close")
    rows.write.parquet(f"{folder}/price_bars.parquet")
    size = input_bytes(bars.raw_bars(spark, folder))
    monkeypatch.setattr(clean, "TASK_BYTES", -(-size // tasks))
    found = re.search(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", physical(bars.distinct_bars(spark, folder)))
    assert int(found[1]) == pytest.approx(partitions, rel=0.01)


def test_daily_returns_shuffle_only_the_close_of_a_bar(spark, sf001):
    plan = physical(history.daily_returns(bars.daily_bars(spark, sf001)))
    shuffled = plan.split("REPARTITION_BY_", 1)[1].split("Project [", 1)[1].split("\n", 1)[0]
    assert re.findall(r" AS (\w+)#", shuffled) == ["COMPANY", "RUN_TS", "TIME", "CLOSE"]
    # The steps per day find the bars of a month in place; only daily closes move again, to their company.
    assert plan.count("Exchange hashpartitioning") == 2


def test_newest_runs_of_days_are_chosen_in_more_tasks_for_larger_tables(spark, sf001, monkeypatch):
    monkeypatch.setattr(clean, "TASK_BYTES", -(-input_bytes(bars.raw_bars(spark, sf001)) // 50))
    assert re.search(r"hashpartitioning\(.*, (100|99)\), REPARTITION_BY_NUM", physical(bars.daily_bars(spark, sf001)))


def test_coverage_shuffles_the_bars_of_newest_runs_once(spark, sf001, monkeypatch):
    monkeypatch.setattr("pricebars.operators.runs.TASK_BYTES", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100KB")
    try:
        # The table is larger than what may be broadcast, its list of newest runs is not.
        assert input_bytes(bars.raw_bars(spark, sf001)) > 100 << 10
        plan = physical(bars.newest_month_coverage(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert plan.count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plan
