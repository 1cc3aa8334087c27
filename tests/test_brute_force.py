"""Spark results against small brute-force Python versions on generated input."""

import datetime as dt
import math
import re
import struct
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricebars.functions.payload import parse_bar
from pricebars.operators.profit import monthly_profit

TIME_RE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
NUM_RE = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN")
INT_RE = re.compile(r"[+-]?\d+")


def as_float32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def parse_line(line: str):
    """The field rules, written out directly."""
    fields = line.split(",")
    def get(i):
        return fields[i] if i < len(fields) else None

    t = get(0)
    time = None
    if t is not None and TIME_RE.fullmatch(t):
        try:
            time = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            time = None
    prices = []
    for i in range(1, 5):
        p = get(i)
        prices.append(as_float32(float(p)) if p is not None and NUM_RE.fullmatch(p) else None)
    v = get(5)
    volume = int(v) if v is not None and INT_RE.fullmatch(v) and -(2**31) <= int(v) < 2**31 else None
    return (time, *prices, volume)


field_text = st.one_of(
    st.sampled_from(["", "NaN", "nan", "abc", "1.5", "10", "-3", "+2.25", ".5", "7.", "1e3", "3000000000", "2147483647",
                     "2147483648", "-2147483648", " 5", "2022-12-23T16:00:00Z", "2023-02-30 10:00:00",
                     "2022-01-31 23:59:59", "{\"Note\": \"x\"}"]),
    st.integers(-(2**33), 2**33).map(str),
    st.floats(0, 1e6, allow_nan=False).map(lambda x: f"{x:.2f}"),
)
lines = st.lists(field_text, min_size=1, max_size=8).map(lambda fs: ",".join(fs))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(max_examples=15, deadline=None)
@given(batch=st.lists(lines, min_size=1, max_size=40))
def test_line_parsing_matches_rules(spark, batch):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(batch)], "i int, line string")
    got = {r["i"]: tuple(r["b"]) for r in df.select("i", parse_bar(F.col("line")).alias("b")).collect()}
    for i, line in enumerate(batch):
        want = parse_line(line)
        assert all(_same(a, b) for a, b in zip(got[i], want)), (line, got[i], want)


def brute_force_profits(rows):
    """Every pair of a close at a month's first time with a close at its last time."""
    clean = set(rows)
    months = {}
    for company, run, time, close, volume in clean:
        months.setdefault((company, run, time.year, time.month), []).append((time, close))
    out = Counter()
    for (company, run, year, month), bars in months.items():
        lo = min(t for t, _ in bars)
        hi = max(t for t, _ in bars)
        for s in [c for t, c in bars if t == lo]:
            for e in [c for t, c in bars if t == hi]:
                if s >= e:
                    p = None if e == 0 else (s / e - 1) * -100
                else:
                    p = None if s == 0 else (e / s - 1) * 100
                out[(year, month, None if p is None else p + 0.0, company, run)] += 1
    return out


bar = st.tuples(
    st.sampled_from(["A", "B"]), st.sampled_from([1, 2]),
    st.builds(dt.datetime, st.just(2022), st.integers(1, 2), st.integers(1, 3), st.integers(9, 10)),
    st.sampled_from([0.0, 1.0, 2.0, 2.5, 4.0]), st.sampled_from([1, 2]),
)


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(bar, min_size=1, max_size=40))
def test_monthly_profit_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "COMPANY string, RUN_TS bigint, TIME timestamp_ntz, CLOSE float, VOLUME int")
    got = Counter(tuple(r) for r in monthly_profit(df).collect())
    assert got == brute_force_profits(rows)


def brute_force_newest(files):
    """Per symbol, the highest run holding a non-empty file, and all files of that run."""
    best = {}
    for symbol, run_ts, name, size in files:
        if size > 0 and (symbol not in best or run_ts > best[symbol]):
            best[symbol] = run_ts
    return sorted((s, r, n) for s, r, n, _ in files if best.get(s) == r)


landed_file = st.tuples(
    st.sampled_from(["A", "012345", "A&B", "X.Y"]), st.sampled_from([99, 100, 1000, 5]),
    st.sampled_from(["part_1.csv", "part_2.csv"]), st.sampled_from([0, 10]),
)


@settings(max_examples=15, deadline=None)
@given(files=st.lists(landed_file, min_size=1, max_size=20, unique_by=lambda f: (f[0], f[1], f[2])))
def test_newest_run_files_match_brute_force(spark, files):
    from pricebars.sources.landed import newest_run_files

    df = spark.createDataFrame(
        [(s, r, n, "x" * z, z) for s, r, n, z in files],
        "symbol string, run_ts bigint, file_name string, content string, size_bytes bigint",
    )
    got = sorted((r["symbol"], r["run_ts"], r["file_name"]) for r in newest_run_files(df).collect())
    assert got == brute_force_newest(files)


@settings(max_examples=5, deadline=None)
@given(files=st.lists(landed_file, min_size=1, max_size=12, unique_by=lambda f: (f[0], f[1], f[2])))
def test_newest_landed_folders_match_brute_force(spark, files):
    import uuid

    from pricebars.session import fresh_path
    from pricebars.sources.landed import read_newest_landed, write_landed_text

    root = fresh_path(spark, f"landing-{uuid.uuid4().hex}")
    rows = [(s, r, f"{n}:" + "x" * z if z else "") for s, r, n, z in files]
    write_landed_text(spark.createDataFrame(rows, "company string, run_ts bigint, value string"), root)
    got = sorted((r["company"], r["run_ts"], r["TEXT"]) for r in read_newest_landed(spark, root).collect())
    want = sorted((s, r, f"{n}:" + "x" * z if z else "") for s, r, n in brute_force_newest(files) for s2, r2, n2, z in files
                  if (s2, r2, n2) == (s, r, n))
    assert got == want
