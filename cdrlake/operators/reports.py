"""The five standard reports and the series behind the dashboard.

All take the record frame (see ``schema.RECORD_SCHEMA``) and return a lazy
DataFrame; groups are exact text with NULL as a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdrlake.functions.periods import month_label, parse_month, parse_year
from cdrlake.operators.topk import check_k, ranking_order, top_k


def is_call() -> F.Column:
    return F.col("service_type") == "Call"


def call_seconds() -> F.Column:
    """Seconds of voice calls, other services counted as 0 (NULL durations skipped)."""
    return F.sum(F.when(is_call(), F.col("duration")).otherwise(F.lit(0)))


def to_minutes(seconds: F.Column) -> F.Column:
    """Seconds to minutes, rounded half-up to 2 decimals."""
    return F.round(seconds / 60.0, 2)


def _name_prefilter(cdr: DataFrame, digits: str) -> DataFrame:
    """Keep rows whose source file name could carry the period (``-<digits>``).

    Every name dated in the period contains it, so this cheap string test
    only skips the file-name parsing for rows of other periods; the exact
    period filter still decides.
    """
    if "src_file" not in cdr.columns:
        return cdr
    return cdr.where(F.col("src_file").contains(f"-{digits}"))


def in_year(cdr: DataFrame, year: str) -> DataFrame:
    y = parse_year(year)
    return _name_prefilter(cdr, y).where(F.col("year") == y)


def in_month(cdr: DataFrame, month: str) -> DataFrame:
    y, m = parse_month(month)
    return _name_prefilter(cdr, y + m).where((F.col("year") == y) & (F.col("month") == m))


def measure_rows(df: DataFrame, key: str, **labels: Column | str | None) -> DataFrame:
    """One row per group and measure: the labels, key (the group), measure (a column's name) and value (a DOUBLE)."""
    measures = [c for c in df.columns if c != key and c not in labels]
    pairs = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures))
    kept = [(v if isinstance(v, Column) else F.lit(v).cast("string")).alias(n) for n, v in labels.items()]
    return df.select(*kept, F.col(key).alias("key"), F.inline(pairs))


def top_callers(cdr: DataFrame, k: int = 10) -> DataFrame:
    """K callers with the most records of any service, with their voice-call count."""
    check_k(k)
    agg = cdr.groupBy("caller_prefix_full").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(is_call()).alias("total_calls"))
    return top_k(agg, ["total_transactions"], ["caller_prefix_full"], k)


def top_stations(cdr: DataFrame, k: int = 10) -> DataFrame:
    """K stations with the most records, with the seconds of all their services."""
    check_k(k)
    agg = cdr.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.sum("duration").cast("bigint").alias("total_duration_sec"))
    return top_k(agg, ["total_records"], ["station_id"], k)


def traffic_by_month(cdr: DataFrame, month: str) -> DataFrame:
    """One month's records per service with voice-call seconds and minutes."""
    return (in_month(cdr, month).groupBy("service_type")
            .agg(F.count(F.lit(1)).alias("total_records"),
                 call_seconds().cast("bigint").alias("total_call_seconds"))
            .withColumn("total_call_minutes", to_minutes(F.col("total_call_seconds"))))


def revenue_by_service(cdr: DataFrame, year: str) -> DataFrame:
    """One year's revenue and record count per service, highest revenue first."""
    return (in_year(cdr, year).groupBy("service_type")
            .agg(F.sum("cost").alias("total_revenue"),
                 F.count(F.lit(1)).alias("total_records"))
            .orderBy(*ranking_order(["total_revenue"], ["service_type"])))


def revenue_by_station(cdr: DataFrame, month: str) -> DataFrame:
    """One month's revenue and record count per station, highest first, no limit."""
    return (in_month(cdr, month).groupBy("station_id")
            .agg(F.sum("cost").alias("total_revenue"),
                 F.count(F.lit(1)).alias("total_records"))
            .orderBy(*ranking_order(["total_revenue"], ["station_id"])))


def traffic_series(cdr: DataFrame) -> DataFrame:
    """Month-by-month records and voice minutes per service (dated records only)."""
    return (cdr.where(F.col("file_date").isNotNull())
            .groupBy(month_label(F.col("file_date")).alias("report_month"), "service_type")
            .agg(F.count(F.lit(1)).alias("total_records"),
                 to_minutes(call_seconds()).alias("total_call_minutes"))
            .orderBy("report_month", F.col("service_type").asc_nulls_last()))


def available_days(cdr: DataFrame) -> DataFrame:
    """Distinct dates carried by records, ascending."""
    return (cdr.where(F.col("file_date").isNotNull()).select("file_date").distinct()
            .orderBy("file_date"))


def hourly_arrivals(cdr: DataFrame, expected: int = 150) -> DataFrame:
    """Station files per (date, hour) against the number expected, in time order."""
    files = (cdr.where(F.col("file_hour").isNotNull())
             .select("file_date", "file_hour", "src_file").distinct())
    return (files.groupBy("file_date", "file_hour")
            .agg(F.count(F.lit(1)).alias("n_files"))
            .withColumn("expected", F.lit(int(expected)))
            .withColumn("is_complete", F.col("n_files") >= F.col("expected"))
            .orderBy("file_date", "file_hour"))
