"""Column expressions: calendar keys, profit, request labels and payload parsing."""

from .calendar import calendar_month, calendar_year, with_calendar
from .payload import bar_is_complete, decode_utf8, parse_bar, payload_lines, slice_number
from .profit import profit_percent
from .requests import checked_slice_label, request_url, slice_label, url_form_encode

__all__ = [
    "bar_is_complete",
    "checked_slice_label",
    "calendar_month",
    "calendar_year",
    "decode_utf8",
    "parse_bar",
    "payload_lines",
    "profit_percent",
    "request_url",
    "slice_label",
    "slice_number",
    "url_form_encode",
    "with_calendar",
]
