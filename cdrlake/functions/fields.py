"""Typed fields from a raw comma-separated line.

Lines are split at every comma with no quoting. Missing and empty fields are
NULL, fields after the seventh are ignored, and a number that does not parse
is NULL rather than an error, so a malformed line still yields a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cdrlake.schema import RECORD_FIELDS

# Accepted number shapes (ASCII digits, optional sign).
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_int(text: Column) -> Column:
    """INT value of an optionally signed whole number, else NULL (also on overflow)."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """DOUBLE value of a plain decimal number, else NULL."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def split_line(line: Column) -> Column:
    """The comma-separated fields of a raw line as an array (no quoting)."""
    return F.split(line, ",", -1)


def parse_fields(line: Column) -> list[Column]:
    """The seven typed record columns of a raw line, named as in the record schema.

    For many rows, select ``split_line`` into a column first and pass it to
    ``fields_from_parts``: the line is then split once instead of per field.
    """
    return fields_from_parts(split_line(line))


def fields_from_parts(parts: Column) -> list[Column]:
    """The seven typed record columns from an already split line."""
    out = []
    for i, (name, dtype) in enumerate(RECORD_FIELDS):
        raw = F.nullif(F.get(parts, i), F.lit(""))
        if name == "duration":
            value = parse_int(raw)
        elif name == "cost":
            value = parse_decimal(raw)
        else:
            value = raw
        out.append(value.alias(name))
    return out
