"""Report periods: validated 'YYYY' and 'YYYY-MM' arguments and month labels."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = re.compile(r"[0-9]{4}")
_MONTH = re.compile(r"([0-9]{4})-(0[1-9]|1[0-2])")


def parse_year(year: str) -> str:
    """Return ``year`` if it is 'YYYY', else raise ValueError."""
    if not isinstance(year, str) or not _YEAR.fullmatch(year):
        raise ValueError(f"year must look like YYYY, got {year!r}")
    return year


def parse_month(month: str) -> tuple[str, str]:
    """Split 'YYYY-MM' into ('YYYY', 'MM'), else raise ValueError."""
    m = _MONTH.fullmatch(month) if isinstance(month, str) else None
    if not m:
        raise ValueError(f"month must look like YYYY-MM, got {month!r}")
    return m.group(1), m.group(2)


def month_start(month: str) -> dt.datetime:
    """Midnight on the first day of 'YYYY-MM'."""
    y, m = parse_month(month)
    return dt.datetime(int(y), int(m), 1)


def next_month_start(month: str) -> dt.datetime:
    """Midnight on the first day of the month after 'YYYY-MM'."""
    start = month_start(month)
    return dt.datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)


def month_label(date_col: Column) -> Column:
    """'YYYY-MM' of a date column (NULL stays NULL)."""
    return F.date_format(date_col, "yyyy-MM")
