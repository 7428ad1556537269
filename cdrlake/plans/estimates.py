"""Approximate jobs: cheap distinct counts, quantiles, heavy hitters, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdrlake.operators import sketches as S
from cdrlake.sources.landing_log import records_from_dir


def approx_distinct_callers_by_station_month(spark: SparkSession, data_dir: str,
                                             max_rel_error: float = 0.05) -> DataFrame:
    """Estimated distinct callers per station and month (within 5%), exact record counts."""
    return S.approx_distinct_by(S.dated(records_from_dir(spark, data_dir)),
                                ["report_month", "station_id"], "caller_prefix_full",
                                max_rel_error)


def approx_monthly_active_callers(spark: SparkSession, data_dir: str,
                                  max_rel_error: float = 0.02) -> DataFrame:
    """Estimated distinct callers per month (within 2%), exact record counts."""
    return (S.approx_distinct_by(S.dated(records_from_dir(spark, data_dir)), ["report_month"],
                                 "caller_prefix_full", max_rel_error)
            .orderBy("report_month"))


def approx_duration_percentiles(spark: SparkSession, data_dir: str,
                                accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile session length per service."""
    return S.duration_percentiles(records_from_dir(spark, data_dir), accuracy)


def approx_top_callers(spark: SparkSession, data_dir: str, support: float = 0.0005,
                       epsilon: float = 0.00002) -> DataFrame:
    """Calling numbers holding at least ``support`` of all records, one bounded pass."""
    cdr = records_from_dir(spark, data_dir)
    return S.heavy_hitters(cdr, "caller_prefix_full", support, epsilon)


def sampled_station_revenue(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                            seed: int = 20250101) -> DataFrame:
    """Monthly revenue per station estimated from a Bernoulli sample of records."""
    return S.sampled_totals(S.dated(records_from_dir(spark, data_dir)),
                            ["report_month", "station_id"], fraction, seed)
