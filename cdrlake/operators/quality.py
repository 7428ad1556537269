"""Delivery-quality checks on raw lines, deliveries and records.

Each check reduces lines to file granularity (counts per delivery) before it
meets the delivery list, so joins never run at line granularity against the
log; the only line-level shuffle is the one a check inherently needs
(grouping identical lines).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.functions.fields import parse_decimal
from cdrlake.functions.names import file_time_columns, is_station_file
from cdrlake.functions.periods import month_label
from cdrlake.schema import RECORD_COLUMNS
from cdrlake.sources.landing_log import delivery_order

# Delivery-format rules in the order they are checked: (reason, pattern) on
# fields 1-7; every pattern must match the whole field.
FIELD_RULES = [
    ("call_id", r"^[0-9]{18}\z"),
    ("caller", r"^0[0-9]{9}\z"),
    ("receiver", r"^0[0-9]{9}\z"),
    ("duration", r"^[0-9]+\z"),
    ("service_type", None),
    ("cost", r"^[0-9]+\z"),
    ("station_id", r"^BTS-[0-9]{3}\z"),
]
SERVICE_TYPES = ["Call", "SMS", "Data"]


def violation(line: Column) -> Column:
    """The first format rule a raw line breaks, or NULL when it holds them all."""
    parts = F.split(line, ",", -1)
    reason = F.when(F.size(parts) != 7, F.lit("field_count"))
    for i, (name, pattern) in enumerate(FIELD_RULES):
        field = F.get(parts, i)
        bad = ~field.isin(*SERVICE_TYPES) if pattern is None else ~field.rlike(pattern)
        reason = reason.when(bad, F.lit(name))
    return reason


def validate_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines with ``reason`` (first broken rule) and ``is_valid``."""
    return (lines.where(F.col("line") != "")
            .withColumn("reason", violation(F.col("line")))
            .withColumn("is_valid", F.col("reason").isNull()))


def rejected_deliveries(landed: DataFrame, lines: DataFrame) -> DataFrame:
    """Deliveries that yield no dated records, with the first reason that applies."""
    with_lines = (lines.where(F.col("line") != "").groupBy("delivery_id")
                  .agg(F.count(F.lit(1)).alias("n_nonempty")))
    ordered = delivery_order(landed).join(with_lines, "delivery_id", "left")
    dated = file_time_columns(F.col("file_name"))["file_date"].isNotNull()
    reason = (F.when(~is_station_file(F.col("file_name")), F.lit("name"))
              .when(F.col("recency") > 1, F.lit("superseded"))
              .when(F.col("n_nonempty").isNull(), F.lit("empty"))
              .when(~dated, F.lit("undated")))
    return (ordered.select("delivery_id", "file_name", "landed_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def duplicate_lines(loaded: DataFrame) -> DataFrame:
    """Line texts stored two or more times, with copies and distinct files holding them."""
    return (loaded.where(F.col("line") != "").groupBy("line")
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.count_distinct("src_file").alias("n_files"))
            .where(F.col("n_copies") >= 2))


def station_mismatches(cdr: DataFrame) -> DataFrame:
    """Records whose station field differs from the station number of their hourly file."""
    expected = F.format_string("BTS-%03d", F.col("file_station"))
    return (cdr.where(F.col("file_station").isNotNull()
                      & (F.col("station_id").isNull() | (F.col("station_id") != expected)))
            .select("src_file", "line_no", "station_id", "file_station"))


NULL_PROFILE_NAMES = {
    "call_id": "null_call_id", "caller_prefix_full": "null_caller",
    "receiver_prefix_full": "null_receiver", "duration": "null_duration",
    "service_type": "null_service_type", "cost": "null_cost", "station_id": "null_station_id",
}


def null_profile(cdr: DataFrame) -> DataFrame:
    """Per month (NULL for undated records), records and NULL counts per field."""
    return (cdr.groupBy(month_label(F.col("file_date")).alias("report_month"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 *[F.count_if(F.col(c).isNull()).alias(NULL_PROFILE_NAMES[c])
                   for c in RECORD_COLUMNS]))


def missing_hours(spark: SparkSession, cdr: DataFrame) -> DataFrame:
    """Per station, active hours (some station delivered) it covered and missed.

    The number of active hours is one scalar, taken with a single aggregate
    and applied as a literal, so stations are never joined to all hours.
    """
    presence = (cdr.where(F.col("file_hour").isNotNull())
                .select("file_station", "file_date", "file_hour").distinct())
    n_active = presence.select("file_date", "file_hour").distinct().count()
    return (presence.groupBy("file_station").agg(F.count(F.lit(1)).alias("hours_present"))
            .withColumn("hours_missing", F.lit(n_active) - F.col("hours_present")))


def late_files(loaded: DataFrame, lines: DataFrame) -> DataFrame:
    """Loaded dated files that landed on or after the first day of the next month."""
    t = file_time_columns(F.col("file_name"))
    dated = loaded.select("delivery_id", "file_name", "landed_at",
                          t["file_date"].alias("file_date")).where(F.col("file_date").isNotNull())
    month_end = F.add_months(F.trunc("file_date", "month"), 1).cast("timestamp_ntz")
    late = dated.where(F.col("landed_at") >= month_end)
    counts = (lines.where(F.col("line") != "").groupBy("delivery_id")
              .agg(F.count(F.lit(1)).alias("n")))
    return (late.join(counts, "delivery_id", "left")
            .select(F.col("file_name").alias("src_file"), "file_date", "landed_at",
                    month_label(F.col("file_date")).alias("report_month"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n_records")))


def resend_comparison(landed: DataFrame, lines: DataFrame) -> DataFrame:
    """For names delivered more than once: first against latest delivery."""
    station = landed.where(is_station_file(F.col("file_name")))
    key = F.struct("landed_at", "delivery_id")
    names = (station.groupBy("file_name")
             .agg(F.count(F.lit(1)).alias("n_deliveries"),
                  F.min(key).delivery_id.alias("first_id"),
                  F.max(key).delivery_id.alias("latest_id"))
             .where(F.col("n_deliveries") >= 2))
    ids = (names.select(F.col("first_id").alias("delivery_id"), F.lit("first").alias("which"))
           .unionByName(names.select(F.col("latest_id").alias("delivery_id"),
                                     F.lit("latest").alias("which"))))
    rec = (lines.where(F.col("line") != "").join(ids, "delivery_id")
           .withColumn("cost", parse_decimal(F.nullif(F.get(F.split("line", ",", -1), 5),
                                                       F.lit("")))))
    stats = rec.groupBy("src_file").agg(
        F.count_if(F.col("which") == "first").alias("first_records"),
        F.count_if(F.col("which") == "latest").alias("latest_records"),
        F.sum(F.when(F.col("which") == "first", F.col("cost"))).alias("first_revenue"),
        F.sum(F.when(F.col("which") == "latest", F.col("cost"))).alias("latest_revenue"))
    first_lines = rec.where(F.col("which") == "first").select("src_file", "line").distinct()
    changed = (rec.where(F.col("which") == "latest")
               .join(first_lines, ["src_file", "line"], "left_anti")
               .groupBy("src_file").agg(F.count(F.lit(1)).alias("changed_lines")))
    return (names.join(stats, names.file_name == stats.src_file, "left").drop("src_file")
            .join(changed, names.file_name == changed.src_file, "left")
            .select("file_name", "n_deliveries",
                    F.coalesce("first_records", F.lit(0)).cast("bigint").alias("first_records"),
                    F.coalesce("latest_records", F.lit(0)).cast("bigint").alias("latest_records"),
                    "first_revenue", "latest_revenue",
                    F.coalesce("changed_lines", F.lit(0)).cast("bigint").alias("changed_lines")))


def outage_spans(cdr: DataFrame) -> DataFrame:
    """Runs of consecutive clock hours without a delivery, between two delivered hours.

    Hours are numbered from the epoch (date * 24 + hour); the previous
    delivered hour of the same station comes from ``lag`` over that station's
    distinct delivered hours, a partition bounded by the hours in the data.
    """
    from pyspark.sql import Window

    hours = (cdr.where(F.col("file_hour").isNotNull())
             .select("file_station",
                     (F.unix_date("file_date") * 24 + F.col("file_hour")).alias("h"))
             .distinct())
    prev = F.lag("h").over(Window.partitionBy("file_station").orderBy("h"))
    gaps = hours.withColumn("prev", prev).where(F.col("h") - F.col("prev") > 1)

    def day(h):
        return F.date_from_unix_date(F.floor(h / 24).cast("int"))

    start, end = F.col("prev") + 1, F.col("h") - 1
    return gaps.select(
        "file_station",
        day(start).alias("start_date"), (start % 24).cast("int").alias("start_hour"),
        day(end).alias("end_date"), (end % 24).cast("int").alias("end_hour"),
        (F.col("h") - F.col("prev") - 1).cast("bigint").alias("n_hours"))


def duplicate_revenue(loaded: DataFrame) -> DataFrame:
    """Per month, records and revenue that repeated line texts add to the reports.

    A text stored n times adds n - 1 extra records, each with its cost.
    """
    t = file_time_columns(F.col("src_file"))
    cost = parse_decimal(F.nullif(F.get(F.split("line", ",", -1), 5), F.lit("")))
    rows = (loaded.where(F.col("line") != "")
            .select(month_label(t["file_date"]).alias("report_month"), "line",
                    cost.alias("cost"))
            .where(F.col("report_month").isNotNull()))
    per_text = rows.groupBy("report_month", "line").agg(
        F.count(F.lit(1)).alias("n"), F.first("cost").alias("cost"))
    return per_text.groupBy("report_month").agg(
        F.sum("n").alias("n_records"),
        F.sum(F.col("n") - 1).alias("n_extra_records"),
        F.sum(F.col("n") * F.col("cost")).alias("total_revenue"),
        F.sum((F.col("n") - 1) * F.col("cost")).alias("extra_revenue"),
    ).withColumn("extra_share", F.when(F.col("total_revenue") != 0,
                                       F.col("extra_revenue") / F.col("total_revenue")))


def delivery_timeliness(landed: DataFrame, on_time_minutes: int = 60) -> DataFrame:
    """Per station and month: delivered hours, on time or late by their first delivery.

    A station-hour is on time when its first delivery landed within
    ``on_time_minutes`` after the hour ended. Works on the delivery list
    only (one row per file), never on lines.
    """
    t = file_time_columns(F.col("file_name"))
    hourly = (landed.where(is_station_file(F.col("file_name")))
              .select("file_name", "landed_at", t["file_station"].alias("file_station"),
                      t["file_date"].alias("file_date"), t["file_hour"].alias("file_hour"))
              .where(F.col("file_hour").isNotNull()))
    first = hourly.groupBy("file_name", "file_station", "file_date", "file_hour").agg(
        F.min("landed_at").alias("first_landed"))
    hour_end = F.make_timestamp_ntz(F.year("file_date"), F.month("file_date"),
                                    F.dayofmonth("file_date"), F.col("file_hour"),
                                    F.lit(0), F.lit(0)) + F.expr("INTERVAL 1 HOUR")
    lateness = F.timestamp_diff("SECOND", hour_end, F.col("first_landed")) / 60.0
    on_time = lateness <= on_time_minutes
    return (first.groupBy(month_label(F.col("file_date")).alias("report_month"), "file_station")
            .agg(F.count(F.lit(1)).alias("n_hours"),
                 F.count_if(on_time).alias("n_on_time"),
                 F.count_if(~on_time).alias("n_late"),
                 F.max(lateness).alias("max_late_minutes"))
            .withColumn("on_time_share", F.col("n_on_time") / F.col("n_hours")))


WHOLE_DAY = (1 << 24) - 1


def undelivered_hours(landed: DataFrame, cdr: DataFrame, sites: DataFrame, year: str) -> DataFrame:
    """Hours of a year in which a station was in service and no delivery covers it, per station and month.

    Each station and day is one bitmap of 24 hours. An hourly file delivers its hour,
    lines or not. A merged day hides its hours, so it delivers the whole day for
    every station on its records.
    """
    time = file_time_columns(F.col("file_name"))
    hourly = landed.select(
        F.format_string("BTS-%03d", time["file_station"]).alias("station_id"), time["file_date"].alias("day"),
        F.call_function("shiftleft", F.lit(1), time["file_hour"]).alias("hours")).where("hours IS NOT NULL")
    merged = cdr.where("file_hour IS NULL AND file_date IS NOT NULL AND station_id IS NOT NULL").select(
        "station_id", F.col("file_date").alias("day"), F.lit(WHOLE_DAY).alias("hours"))
    delivered = hourly.unionByName(merged).groupBy("station_id", "day").agg(F.bit_or("hours").alias("hours"))
    first, last = (F.lit(f"{year}-{day}").cast("date") for day in ("01-01", "12-31"))
    start, end = F.greatest("in_service_from", first), F.least("in_service_to", last)  # these skip NULL
    days = sites.select("station_id", F.explode(F.when(start <= end, F.sequence(start, end))).alias("day"))
    missing = days.join(delivered, ["station_id", "day"], "left").select(
        "station_id", "day", F.bitwise_not(F.coalesce("hours", F.lit(0))).bitwiseAND(WHOLE_DAY).alias("missing"))
    hours = F.filter(F.sequence(F.lit(0), F.lit(23)), lambda h: F.getbit("missing", h) == 1)
    named = F.transform(hours, lambda h: F.concat(F.col("day").cast("string"), F.format_string(" %02d", h)))
    return missing.groupBy("station_id", F.date_format("day", "yyyy-MM").alias("report_month")).agg(
        (F.count(F.lit(1)) * 24).alias("hours_expected"), F.sum(F.bit_count("missing")).alias("hours_missing"),
        F.sort_array(F.flatten(F.collect_list(named))).alias("missing_hours"))


def one_per_record(lines: DataFrame) -> DataFrame:
    """Of lines that are equal in text and file date, one copy and how many there were (``n_copies``).

    An hourly file's copy comes before any other, then the smallest file name and
    line number. Copies are combined before they are shuffled, so a very common
    line isn't one task's work.
    """
    time = file_time_columns(F.col("src_file"))
    return (lines.groupBy(time["file_date"].alias("day"), "line").agg(
        F.min(F.struct(time["file_hour"].isNull().alias("merged"), "src_file", "line_no")).alias("first"),
        F.count(F.lit(1)).alias("n_copies")).select("first.src_file", "first.line_no", "line", "n_copies"))
