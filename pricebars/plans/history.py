"""Jobs over whole price histories: closes at one moment for all companies, missing bars, and companies that move alike.

Bars shrink to one row per company and day before anything looks at a company as a whole, so a
company with a large share of all bars is no larger than any other there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.clean import clean_bars, drop_incomplete_rows
from ..operators.columns import as_run_series
from ..operators.correlation import most_correlated
from ..operators.price_ranges import add_price_ranges, price_ranges
from ..operators.runs import keep_newest_run_of_day
from ..schema import CLOSE, COMPANY, MONTH, RUN_TS, TIME, YEAR
from ..session import fresh_path
from ..sources.tables import read_table
from .bars import daily_bars, raw_bars

CUTOFF = dt.time(16)
#: Days that two companies must have in common to be compared.
MIN_DAYS = 20
PARTNERS = 10


def aligned_closes(spark: SparkSession, data_dir: str, cutoff: dt.time = CUTOFF) -> DataFrame:
    """Every company's last close before ``cutoff`` on every day on which any company has a bar, and its age.

    A close is carried over days without bars, however many. Of several bars at one time the newest run's
    counts, then the greatest close. The bars are aggregated once, to the last one before and after each day's cutoff.
    """
    seconds = cutoff.hour * 3600 + cutoff.minute * 60 + cutoff.second
    as_of = lambda day: F.timestamp_add("SECOND", F.lit(seconds), day.cast("timestamp_ntz"))
    bars = drop_incomplete_rows(as_run_series(raw_bars(spark, data_dir))).withColumn("DAY", F.to_date(TIME))
    bar = F.struct(TIME, RUN_TS, CLOSE)
    daily = bars.groupBy(COMPANY, "DAY").agg(
        F.max(F.when(F.col(TIME) < as_of(F.col("DAY")), bar)).alias("_early"), F.max(bar).alias("_late")
    )
    days = daily.select("DAY").distinct()
    ends = days.agg(F.min("DAY").alias("first"), F.max("DAY").alias("last"))
    history = Window.partitionBy(COMPANY).orderBy("DAY")
    before, after = F.lag("_late").over(history), F.lead("DAY").over(history)
    spans = daily.select(
        COMPANY,
        F.col("DAY").alias("_day"),
        F.coalesce("_early", before).alias("_early"),
        "_late",
        F.when(before.isNotNull(), F.col("DAY")).alias("_from"),
        F.date_sub(after, 1).alias("_to"),
    )
    first, last = ends.select("first").scalar(), ends.select("last").scalar()
    covered = F.sequence(F.coalesce("_from", first), F.coalesce("_to", last))
    known = F.when(F.col("DAY") > F.col("_day"), F.col("_late")).when(F.col("DAY") == F.col("_day"), F.col("_early"))
    rows = spans.withColumn("DAY", F.explode(covered)).join(days, "DAY", "left_semi").withColumn("_bar", known)
    moment = as_of(F.col("DAY"))
    return rows.select(
        COMPANY,
        moment.alias("AS_OF"),
        F.col("_bar")[CLOSE].alias(CLOSE),
        F.col("_bar")[TIME].alias("BAR_TIME"),
        F.timestamp_diff("SECOND", F.col("_bar")[TIME], moment).alias("AGE_SECONDS"),
    )


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of missing bars between two bars of a company's day, by the interval of the run that covers the day.

    The interval is that of the run's request, 60 minutes if it names none. Days of runs without a request,
    or with an interval that isn't a number of minutes, are left out. No interval is
    shorter than a minute, so only bars followed by a longer pause meet the requests.
    """
    bars = keep_newest_run_of_day(drop_incomplete_rows(as_run_series(raw_bars(spark, data_dir))))
    day = Window.partitionBy(COMPANY, YEAR, MONTH, "DAY").orderBy(TIME)
    paused = bars.select(COMPANY, YEAR, MONTH, "DAY", RUN_TS, TIME, F.lead(TIME).over(day).alias("_next"))
    paused = paused.withColumn("_pause", F.timestamp_diff("MICROSECOND", TIME, "_next")).where(F.col("_pause") > 60_000_000)
    runs = read_table(spark, data_dir, "ingest_runs").groupBy(F.col("run_ts").alias(RUN_TS))
    code = F.coalesce(F.max(F.struct("run_id", "interval_code"))["interval_code"], F.lit("60min"))
    minutes = F.regexp_extract(code, r"\A([0-9]+)min\z", 1).try_cast("int")
    paused = paused.join(runs.agg(minutes.alias("_minutes")).where("_minutes > 0"), RUN_TS)
    missing = F.floor((F.col("_pause") - 1) / (F.col("_minutes") * F.lit(60_000_000).cast("long"))).alias("MISSING")
    gaps = paused.select(COMPANY, "DAY", RUN_TS, TIME, "_minutes", missing).where("MISSING > 0")
    moved = lambda steps: F.timestamp_add("MINUTE", (F.col("_minutes") * steps).cast("int"), F.col(TIME))
    return gaps.select(COMPANY, "DAY", RUN_TS, moved(F.lit(1)).alias("GAP_START"), moved(F.col("MISSING")).alias("GAP_END"), "MISSING")


def daily_returns(daily: DataFrame) -> DataFrame:
    """COMPANY, DAY, PREVIOUS and RETURN: the change of each company's close since its previous day with one above zero."""
    history = Window.partitionBy(COMPANY).orderBy("DAY")
    before = F.lag(F.struct("DAY", CLOSE)).over(history)
    rows = daily.where(F.col(CLOSE) > 0).select(COMPANY, "DAY", CLOSE, before.alias("_before")).where("_before IS NOT NULL")
    change = F.col(CLOSE).cast("double") / F.col("_before")[CLOSE].cast("double") - 1
    return rows.select(COMPANY, "DAY", F.col("_before")["DAY"].alias("PREVIOUS"), change.alias("RETURN"))


def correlated_companies(spark: SparkSession, data_dir: str, partners: int = PARTNERS, min_days: int = MIN_DAYS) -> DataFrame:
    """For every company the ten others whose daily returns correlate most with its own.

    Returns are written once to the shared folder, one row per company.
    """
    return most_correlated(daily_returns(daily_bars(spark, data_dir)), fresh_path(spark, "returns"), partners, min_days)


def monthly_price_ranges(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The 5%, 50% and 95% closes of every company-month, from sketches in a lasting table at ``path``.

    Runs are added in batches, one per calendar month (UTC) in which they ran. Each batch reads its own bars
    only, and writes only the company-months that it has bars for.
    """
    path = path or fresh_path(spark, "price-ranges")
    bars = as_run_series(raw_bars(spark, data_dir))
    ran = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col(RUN_TS) / 86_400_000).cast("int"))
    batches = bars.select(F.trunc(ran, "month").alias("start")).distinct().orderBy("start").collect()
    for start, in batches:
        first = dt.datetime(start.year, start.month, 1, tzinfo=dt.timezone.utc)
        end = dt.datetime(start.year + start.month // 12, start.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
        own = (F.col(RUN_TS) >= int(first.timestamp() * 1000)) & (F.col(RUN_TS) < int(end.timestamp() * 1000))
        add_price_ranges(clean_bars(bars.where(own)), path, f"{start:%Y-%m}")
    return price_ranges(spark, path)


# Reference SQL (DuckDB dialect) over the tables as views of their own names.

_CLEAN = """
clean AS (
    SELECT DISTINCT * FROM price_bars
    WHERE time IS NOT NULL AND volume IS NOT NULL
      AND NOT isnan(coalesce(open, 'NaN')) AND NOT isnan(coalesce(high, 'NaN'))
      AND NOT isnan(coalesce(low, 'NaN')) AND NOT isnan(coalesce(close, 'NaN'))
)"""

ALIGNED_CLOSES_SQL = "WITH " + _CLEAN + """,
moments AS (SELECT DISTINCT CAST(time AS DATE) + TIME '16:00:00' AS AS_OF FROM clean),
companies AS (SELECT DISTINCT symbol FROM clean)
SELECT symbol AS COMPANY, AS_OF, b.close AS CLOSE, b.time AS BAR_TIME,
       CAST(floor(epoch(AS_OF) - epoch(b.time)) AS BIGINT) AS AGE_SECONDS
FROM companies CROSS JOIN moments LEFT JOIN LATERAL (
    SELECT time, close FROM clean WHERE clean.symbol = companies.symbol AND clean.time < AS_OF
    ORDER BY time DESC, run_ts DESC, close DESC LIMIT 1) b ON true"""

PRICE_GAPS_SQL = "WITH " + _CLEAN + """,
kept AS (SELECT DISTINCT symbol, CAST(time AS DATE) AS DAY, run_ts, time FROM clean
         QUALIFY run_ts = max(run_ts) OVER (PARTITION BY symbol, CAST(time AS DATE))),
runs AS (SELECT run_ts, coalesce(interval_code, '60min') AS code FROM ingest_runs
         QUALIFY 1 = row_number() OVER (PARTITION BY run_ts ORDER BY run_id DESC)),
steps AS (SELECT run_ts, to_minutes(CAST(replace(code, 'min', '') AS INTEGER)) AS step FROM runs
          WHERE regexp_full_match(code, '0*[1-9][0-9]*min')),
pairs AS (SELECT *, lead(time) OVER (PARTITION BY symbol, DAY ORDER BY time) AS next FROM kept),
expected AS (SELECT symbol, DAY, run_ts, time, unnest(generate_series(time + step, next - INTERVAL 1 MICROSECOND, step)) AS due
             FROM pairs JOIN steps USING (run_ts) WHERE next IS NOT NULL)
SELECT symbol AS COMPANY, DAY, run_ts AS RUN_TS, min(due) AS GAP_START, max(due) AS GAP_END, count(*) AS MISSING
FROM expected GROUP BY symbol, DAY, run_ts, time"""
