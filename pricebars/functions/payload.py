"""Parsing of payload text: UTF-8 decoding, line splitting and CSV bar fields.

A payload is one whole CSV document. Lines split at LF with a trailing CR
removed; fields split at commas with no quoting and map by position to time,
open, high, low, close and volume. A field that does not parse becomes NULL, so
a header line, a JSON notice or a broken line yields an incomplete bar that
cleaning drops.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import BAR_FIELDS, CLOSE, HIGH, LOW, OPEN, TIME, VOLUME

TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z|^NaN\z"
INTEGER_PATTERN = r"^[+-]?\d+\z"


def decode_utf8(value: Column) -> Column:
    """Strict UTF-8 text of a binary value; NULL when it holds invalid bytes."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def slice_number(key: Column) -> Column:
    """Slice index carried in a message key as decimal text; NULL otherwise."""
    text = decode_utf8(key)
    return F.when(text.rlike(r"^\d+\z"), text.try_cast("int"))


def payload_lines(text: Column) -> Column:
    """Lines of a payload, split at LF with one trailing CR removed (empty lines kept)."""
    return F.split(F.regexp_replace(text, r"\r\z", ""), r"\r?\n", -1)


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Append a column whose value later steps read instead of computing it again.

    Spark copies an expression into every filter and column that uses it. It doesn't copy one out
    of a generator, here that of a single element.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def parse_bar(line: Column) -> Column:
    """Struct TIME, OPEN, HIGH, LOW, CLOSE, VOLUME of one CSV line (see ``bar_of_fields``)."""
    return bar_of_fields(F.split(line, ",", -1))


def with_bar(lines: DataFrame, line: str = "LINE", name: str = "_bar") -> DataFrame:
    """Append the bar of every row's line. Each line is split once and each of its fields parsed once."""
    split = computed_once(lines, "_fields", F.split(line, ",", -1))
    return computed_once(split, name, bar_of_fields(F.col("_fields"))).drop("_fields")


def bar_of_fields(fields: Column) -> Column:
    """Struct TIME, OPEN, HIGH, LOW, CLOSE, VOLUME of a line's fields.

    Fields beyond the sixth are ignored; missing ones are NULL. TIME must read
    ``yyyy-MM-dd HH:mm:ss`` and is taken as wall-clock time; prices are 32-bit
    floats ('NaN' allowed) and the volume a 32-bit integer.
    """
    t = _field(fields, 0)
    prices = [_field(fields, i) for i in range(1, 5)]
    v = _field(fields, 5)
    parsed = [F.when(t.rlike(TIME_PATTERN), t.try_cast("timestamp_ntz")).alias(TIME)]
    for name, p in zip((OPEN, HIGH, LOW, CLOSE), prices):
        parsed.append(F.when(p.rlike(DECIMAL_PATTERN), p.try_cast("float")).alias(name))
    parsed.append(F.when(v.rlike(INTEGER_PATTERN), v.try_cast("int")).alias(VOLUME))
    return F.struct(*parsed)


def bar_is_complete(bar: Column) -> Column:
    """True when no field of a parsed bar is NULL and no price is NaN."""
    cond = F.lit(True)
    for name in BAR_FIELDS:
        cond = cond & bar[name].isNotNull()
    for name in (OPEN, HIGH, LOW, CLOSE):
        cond = cond & ~F.isnan(bar[name])
    return cond
