"""Time and station from a delivered file's name.

Rows carry no timestamp; the file name is the only clock. Hourly files are
``Telecom-<station>-<YYYYMMDD>-<hh>.csv`` and merged days
``Telecom-ALL-<YYYYMMDD>.csv``. Anything else, or an impossible date or
hour, leaves every time column NULL.

The expressions run once per line, so they are kept cheap: one anchored
regex decides the shape, fixed-position slicing (``substring_index``,
``substring``) takes the pieces, and the date is built from its numbers
(``try_make_timestamp_ntz``, NULL for 30 February) instead of being parsed
with a formatter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name patterns; digits are ASCII only and hours run 00-23.
HOURLY_NAME = r"^Telecom-[0-9]+-[0-9]{8}-([01][0-9]|2[0-3])\.csv\z"
DAILY_NAME = r"^Telecom-ALL-[0-9]{8}\.csv\z"
DAILY_PART_NAME = r"^Telecom-ALL-[0-9]{8}(-[0-9]+)?\.csv\z"  # compaction cuts a very large day into numbered parts


def is_station_file(name: Column) -> Column:
    """True for names the raw store loads: ``Telecom-...`` ending ``.csv``, case-sensitive."""
    return name.startswith("Telecom-") & name.endswith(".csv")


def file_time_columns(name: Column, parts: bool = False) -> dict[str, Column]:
    """Expressions for file_station, file_date, file_hour, year and month.

    Returned as a name -> column map so callers can add them with one
    ``withColumns``. With ``parts``, numbered parts of a compacted day have its
    date too; stations never deliver such names.
    """
    hourly = name.rlike(HOURLY_NAME)
    digits = (F.when(hourly, F.substring_index(F.substring_index(name, "-", 3), "-", -1))
              .when(name.rlike(DAILY_PART_NAME if parts else DAILY_NAME), F.substring(name, 13, 8)))
    file_date = F.try_make_timestamp_ntz(
        F.substring(digits, 1, 4).cast("int"), F.substring(digits, 5, 2).cast("int"),
        F.substring(digits, 7, 2).cast("int"), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    dated = file_date.isNotNull()
    dated_hourly = hourly & dated
    return {
        "file_station": F.when(
            dated_hourly, F.substring_index(F.substring_index(name, "-", 2), "-", -1)
            .try_cast("int")),
        "file_date": file_date,
        "file_hour": F.when(
            dated_hourly, F.substring(F.substring_index(name, "-", -1), 1, 2).cast("int")),
        "year": F.when(dated, F.substring(digits, 1, 4)),
        "month": F.when(dated, F.substring(digits, 5, 2)),
    }
