"""Request labels and addresses of monthly slices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The endpoint's function name for extended intraday history, as the API expects it.
INTRADAY_FUNCTION = "TIME_SERIES_INTRADAY_EXTENDED"

DEFAULT_ENDPOINT = "https://api.example.test/query"
DEFAULT_INTERVAL = "60min"
MAX_SLICES = 24


def slice_label(slice_no: Column) -> Column:
    """Slice index 1..24 as the API labels it: 1 -> year1month1, 13 -> year2month1."""
    n = slice_no.cast("int") - F.lit(1)
    return F.format_string("year%dmonth%d", F.floor(n / 12).cast("int") + 1, F.pmod(n, F.lit(12)) + 1)


def checked_slice_label(slice_no: Column) -> Column:
    """``slice_label``, but an index outside 1..24 fails the query with an error naming it.

    For building single requests; the batch expansion rejects and reports
    such runs instead of failing.
    """
    n = slice_no.cast("int")
    return F.when(n.between(1, MAX_SLICES), slice_label(n)).otherwise(
        F.raise_error(F.format_string("slice index %s is outside 1..%d", F.coalesce(n.cast("string"), F.lit("NULL")), F.lit(MAX_SLICES)))
    )


def url_form_encode(value: Column) -> Column:
    """Percent-encode a form value: letters, digits, '.', '-', '_', '*' stay,
    every other UTF-8 byte becomes %XX. A space is %20, not '+'."""
    return F.regexp_replace(F.url_encode(value), r"\+", "%20")


def request_url(company: Column, interval: Column, slice_: Column, endpoint: str = DEFAULT_ENDPOINT) -> Column:
    """Address of one slice request, without the access key.

    The key is appended only inside the fetch function, so it never lands in a
    column, a log line or an error text.
    """
    return F.concat(
        F.lit(f"{endpoint}?function={INTRADAY_FUNCTION}&symbol="),
        url_form_encode(company),
        F.lit("&interval="),
        interval,
        F.lit("&slice="),
        slice_,
    )
