"""Charges between the operator and others: callers' monthly bills and settlement between number ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrlake.functions.fields import split_line
from cdrlake.functions.names import file_time_columns, is_station_file
from cdrlake.functions.periods import month_label, parse_month
from cdrlake.operators.quality import violation


def bill_changes(landed: DataFrame, lines: DataFrame, month: str) -> DataFrame:
    """What each number's charges changed by with the deliveries that landed in ``month``.

    Returns caller_prefix_full, usage_month and amount, without zero amounts. A valid
    record counts once per file date, however often its line was delivered. Only days
    for which something landed in the month are compared: as they stood before it, and
    as they stand after it.
    """
    y, m = map(int, parse_month(month))
    start, end = dt.datetime(y, m, 1), dt.datetime(y + m // 12, m % 12 + 1, 1)
    earlier = F.col("landed_at") < F.lit(start)
    newest = [F.col("landed_at").desc(), F.col("delivery_id").desc()]
    seen = (landed.where(is_station_file(F.col("file_name")) & (F.col("landed_at") < F.lit(end)))
            .select("delivery_id", "file_name", "landed_at", earlier.alias("earlier"),
                    file_time_columns(F.col("file_name"))["file_date"].alias("file_date"))
            .where("file_date IS NOT NULL"))
    days = seen.where("NOT earlier").select("file_date").distinct()
    files = (seen.join(days, "file_date", "left_semi").select(
        "delivery_id", "file_date",
        (F.row_number().over(Window.partitionBy("file_name").orderBy(*newest)) == 1).alias("after"),
        (F.col("earlier") & (F.row_number().over(Window.partitionBy("file_name", "earlier").orderBy(*newest)) == 1))
        .alias("before")).where("before OR after"))
    records = (lines.where(F.col("line") != "").join(files, "delivery_id").where(violation(F.col("line")).isNull())
               .groupBy("file_date", "line").agg(F.max("before").alias("before"), F.max("after").alias("after"))
               .where("before != after").select("file_date", "after", split_line(F.col("line")).alias("parts")))
    cost = F.get("parts", F.lit(5)).try_cast("bigint")
    return (records.groupBy(F.get("parts", F.lit(1)).alias("caller_prefix_full"),
                            month_label(F.col("file_date")).alias("usage_month"))
            .agg(F.sum(F.when(F.col("after"), cost).otherwise(-cost)).alias("amount")).where("amount != 0"))


def range_settlement(lines: DataFrame, digits: int = 3) -> DataFrame:
    """Call seconds and messages that number ranges exchanged, per month and pair of ranges.

    A range is the first ``digits`` digits of a ten-digit number with a leading 0. ``lines``
    are those of the loaded files; equal lines of one day count once. Calls and messages with another
    kind of number, or within one range, are left out.
    """
    day = file_time_columns(F.col("src_file"))["file_date"]
    parts = split_line(F.col("line"))
    rows = (lines.select(day.alias("file_date"), "line", parts.alias("parts"))
            .where(F.col("file_date").isNotNull() & F.get("parts", F.lit(4)).isin("Call", "SMS")
                   & F.get("parts", F.lit(1)).rlike(r"^0[0-9]{9}\z") & F.get("parts", F.lit(2)).rlike(r"^0[0-9]{9}\z")
                   & (F.substring(F.get("parts", F.lit(1)), 1, digits) != F.substring(F.get("parts", F.lit(2)), 1, digits)))
            .select("file_date", "line").distinct().select("file_date", split_line(F.col("line")).alias("parts")))
    caller, receiver = (F.substring(F.get("parts", F.lit(i)), 1, digits) for i in (1, 2))
    seconds = F.when(F.get("parts", F.lit(3)).rlike(r"^[+-]?[0-9]+\z"), F.get("parts", F.lit(3)).try_cast("int"))
    rows = rows.select(month_label(F.col("file_date")).alias("report_month"), F.least(caller, receiver).alias("range_a"),
                       F.greatest(caller, receiver).alias("range_b"), (caller < receiver).alias("a_to_b"),
                       (F.get("parts", F.lit(4)) == "Call").alias("call"), seconds.alias("seconds"))

    def call_seconds(way: str):
        return F.coalesce(F.sum(F.when(F.expr(f"call AND {way}"), F.col("seconds").cast("bigint"))), F.lit(0))

    return rows.groupBy("report_month", "range_a", "range_b").agg(
        call_seconds("a_to_b").alias("call_seconds_a_to_b"), call_seconds("NOT a_to_b").alias("call_seconds_b_to_a"),
        F.count_if(F.expr("NOT call AND a_to_b")).alias("sms_a_to_b"),
        F.count_if(F.expr("NOT call AND NOT a_to_b")).alias("sms_b_to_a"))
