"""Column helpers shared by the operators.  All of them are native Spark expressions."""

from assistlog.functions.calendar import utc_date, utc_day, utc_hour, utc_weekday, weekday_order
from assistlog.functions.json import (
    json_array,
    json_scalar,
    json_string,
    label_value,
    parse_json,
    with_json,
)
from assistlog.functions.numeric import pct, round_ratio
from assistlog.functions.text import path_segment, uri_host

__all__ = [
    "json_array",
    "json_scalar",
    "json_string",
    "label_value",
    "parse_json",
    "with_json",
    "pct",
    "path_segment",
    "round_ratio",
    "uri_host",
    "utc_date",
    "utc_day",
    "utc_hour",
    "utc_weekday",
    "weekday_order",
]
