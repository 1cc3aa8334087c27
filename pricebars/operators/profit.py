"""Monthly profit: from the first close to the last close of every calendar month.

Plan, for bars keyed by a series (company and run) and calendar month:

1. Drop incomplete rows (a narrow filter whose null checks reach the scan).
2. One window partitioned by (series, year, month) puts each month's first
   and last time on its rows. This is the only exchange of the bars: one
   shuffle, hash-partitioned on the run-month key.
3. Keep only rows at a boundary, then remove exact repeats among them (repeats
   share their time, so cleaning commutes with the boundary filter) and gather
   the closes at each month's end for its start rows. Both steps need clustering
   by a superset of the run-month key, which the window's partitioning already
   provides, so neither shuffles again.

A group is one run-month of one company, bounded by the bars one monthly
slice can hold, so a company holding a large share of all bars is spread over
its many runs and months rather than landing in one task.

``ties="all"`` reproduces the classic self-join result: m closes at the first
time and n at the last give m x n rows. ``ties="one"`` gives one row per
month -- the lowest close at the first time against the highest close at the
last -- from a single partial aggregation: each task sends one row per month it
saw, so the exchange is tiny and needs no repeat removal (min and max ignore
repeats).
"""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ..functions.calendar import with_calendar
from ..functions.profit import profit_percent
from ..schema import CLOSE, COMPANY, MONTH, PROFIT, RUN_TS, TIME, YEAR
from .clean import drop_incomplete_rows

log = logging.getLogger(__name__)

START_PRICE = "START_PRICE"
END_PRICE = "END_PRICE"

_FIRST = "_FIRST_TIME"
_LAST = "_LAST_TIME"
_IS_START = "_IS_START"
_IS_END = "_IS_END"


def boundary_rows(rows: DataFrame, series, distinct: bool = True) -> DataFrame:
    """Rows at their series-month's first or last time, flagged as start and/or end.

    ``rows`` must carry YEAR and MONTH. With ``distinct``, rows equal in every
    input column count once.
    """
    month = Window.partitionBy(*series, YEAR, MONTH)
    time = F.col(TIME)
    flagged = rows.withColumns({_FIRST: F.min(TIME).over(month), _LAST: F.max(TIME).over(month)})
    at_edges = (
        flagged.where((time == F.col(_FIRST)) | (time == F.col(_LAST)))
        .withColumns({_IS_START: time == F.col(_FIRST), _IS_END: time == F.col(_LAST)})
        .drop(_FIRST, _LAST)
    )
    return at_edges.distinct() if distinct else at_edges


def monthly_profit(
    bars: DataFrame,
    series=(COMPANY, RUN_TS),
    ties: str = "all",
    clean: bool = True,
) -> DataFrame:
    """Profit of every series-month, columns YEAR, MONTH, PROFIT, *series.

    ``bars`` holds the series columns, TIME and CLOSE (other columns take part
    in cleaning only). With ``clean`` the bars are cleaned on the way -- rows
    with NULL or NaN dropped, exact repeats counted once -- so raw bars can be
    passed directly; without it the rows are taken as they are, repeats
    included.
    """
    series = list(series)
    if ties not in ("all", "one"):
        raise ValueError(f"ties must be 'all' or 'one', not {ties!r}")
    rows = drop_incomplete_rows(bars) if clean else bars
    rows = with_calendar(rows)
    key = [*series, YEAR, MONTH]
    if ties == "one":
        first = F.min(F.struct(TIME, CLOSE))
        last = F.max(F.struct(TIME, CLOSE))
        per_month = rows.groupBy(*key).agg(first.alias("_first"), last.alias("_last"))
        return per_month.select(
            YEAR, MONTH, profit_percent(F.col("_first")[CLOSE], F.col("_last")[CLOSE]).alias(PROFIT), *series
        )
    pairs = boundary_pairs(rows, series, distinct=clean)
    profit = profit_percent(F.col(START_PRICE), F.col(END_PRICE))
    return pairs.select(YEAR, MONTH, profit.alias(PROFIT), *series)


def boundary_pairs(rows: DataFrame, series=(COMPANY, RUN_TS), distinct: bool = False) -> DataFrame:
    """Every close at a series-month's first time paired with every close at its last time.

    Columns: *series, YEAR, MONTH, START_PRICE, END_PRICE -- the rows an inner
    self-join of month-start rows to month-end rows gives, m x n per month,
    computed without a join or another shuffle. Every start row gets the list of its
    month's ends and is paired with them by itself, so a task holds the pairs of one start
    at a time, however many bars share a month's first and last time. ``rows``
    carries TIME and CLOSE (YEAR and MONTH are added unless present); with
    ``distinct`` rows equal in every column count once.
    """
    series = list(series)
    key = [*series, YEAR, MONTH]
    edges = boundary_rows(with_calendar(rows), series, distinct=distinct)
    # Closes travel wrapped in a struct so that a NULL close (possible only
    # without cleaning) still forms its pairs, as the self-join would.
    ends = F.collect_list(F.when(F.col(_IS_END), F.struct(CLOSE))).over(Window.partitionBy(*key))
    starts = edges.withColumn("_ends", ends).where(F.col(_IS_START))
    pairs = starts.select(*key, F.col(CLOSE).alias(START_PRICE), F.explode("_ends").alias("_e"))
    return pairs.select(*key, START_PRICE, F.col("_e")[CLOSE].alias(END_PRICE))


def count_rows(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Attach a row counter that fills when ``df`` is written or collected.

    The count comes from the same pass that produces the rows, so reporting it
    costs no second computation: ``obs.get["ROWS"]`` after the action.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("ROWS")), obs


def report_count_when_ready(obs: Observation, label: str) -> None:
    """Log an observed row count as soon as the action that fills it finishes."""

    def wait_and_log():
        try:
            log.info("%s: %s", label, obs.get["ROWS"])
        except Exception as exc:
            # The session stopped before any action produced the count.
            log.debug("%s: no count (%s)", label, exc)

    threading.Thread(target=wait_and_log, name=f"count-{label}", daemon=True).start()


def transform_bars(bars: DataFrame, series=(COMPANY, RUN_TS), ties: str = "all") -> tuple[DataFrame, Observation]:
    """The whole transform of a raw bar frame: upper-case names, clean, monthly profit.

    Returns the result and an observation that holds its row count once the
    result has been written or collected (``obs.get["ROWS"]``), counted in the
    same pass. A frame whose company column is called SYMBOL is keyed by it.
    """
    from .columns import as_run_series, uppercase_columns

    result = monthly_profit(as_run_series(uppercase_columns(bars)), series, ties=ties)
    return count_rows(result, "transform_bars")
