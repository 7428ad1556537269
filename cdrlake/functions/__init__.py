"""Column expressions used across the jobs; all are built-in Spark functions."""

from cdrlake.functions.fields import parse_fields, parse_int, parse_decimal
from cdrlake.functions.names import (
    file_time_columns, is_station_file, DAILY_NAME, HOURLY_NAME,
)
from cdrlake.functions.periods import (
    month_label, parse_month, parse_year, month_start, next_month_start,
)

__all__ = [
    "parse_fields", "parse_int", "parse_decimal", "file_time_columns",
    "is_station_file", "DAILY_NAME", "HOURLY_NAME", "month_label", "parse_month",
    "parse_year", "month_start", "next_month_start",
]
