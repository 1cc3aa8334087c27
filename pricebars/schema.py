"""Column names and schemas shared by every step."""

from pyspark.sql.types import (
    FloatType,
    IntegerType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Upper-case names used after the rename step.
TIME = "TIME"
OPEN = "OPEN"
HIGH = "HIGH"
LOW = "LOW"
CLOSE = "CLOSE"
VOLUME = "VOLUME"
YEAR = "YEAR"
MONTH = "MONTH"
PROFIT = "PROFIT"
COMPANY = "COMPANY"
SYMBOL = "SYMBOL"
RUN_TS = "RUN_TS"

PRICE_FIELDS = (OPEN, HIGH, LOW, CLOSE)
BAR_FIELDS = (TIME, OPEN, HIGH, LOW, CLOSE, VOLUME)

# One series is one landed run of one company.
RUN_SERIES = (COMPANY, RUN_TS)

# Positional schema of a CSV payload line: time, four prices, volume.
# Prices are 32-bit floats and the volume a 32-bit integer, so a fractional
# or oversized volume does not parse.
BAR_SCHEMA = StructType(
    [
        StructField("time", TimestampNTZType(), True),
        StructField("open", FloatType(), True),
        StructField("high", FloatType(), True),
        StructField("low", FloatType(), True),
        StructField("close", FloatType(), True),
        StructField("volume", IntegerType(), True),
    ]
)

# Header line of a payload, as the price endpoint writes it.
CSV_HEADER = "time,open,high,low,close,volume"

# Result columns of the monthly profit, in load order.
RESULT_COLUMNS = (YEAR, MONTH, PROFIT, COMPANY)
