"""Usage rating: price each record from a tariff by service type.

``rated_cost`` is the flat ``rate`` when ``unit_seconds`` is NULL, else
``seconds * rate / unit_seconds`` rounded half-to-even to a whole amount,
where a zero-second record is billed as one second. Services without a
tariff row (``VoLTE``, ``call``, NULL) get NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlake.operators.joins import broadcast_if_small

# Largest tariff that is broadcast; a price list is a handful of rows.
MAX_TARIFF_ROWS = 10_000


def rated_cost(duration: F.Column, rate: F.Column, unit_seconds: F.Column) -> F.Column:
    seconds = F.when(duration == 0, F.lit(1)).otherwise(duration)
    return F.when(unit_seconds.isNull(), rate).otherwise(
        F.bround(seconds * rate / unit_seconds, 0))


def rate_usage(cdr: DataFrame, tariff: DataFrame) -> DataFrame:
    """The records with ``rated_cost`` added (and the tariff's columns dropped)."""
    prices = broadcast_if_small(
        tariff.select("service_type", "rate", "unit_seconds"), MAX_TARIFF_ROWS)
    joined = cdr.join(prices, "service_type", "left")
    return (joined.withColumn(
        "rated_cost", rated_cost(F.col("duration"), F.col("rate"), F.col("unit_seconds")))
        .drop("rate", "unit_seconds"))


def billed_vs_rated(rated: DataFrame, keys: list[str]) -> DataFrame:
    """Billed and tariff revenue per group of rated records."""
    return rated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("cost").alias("billed_revenue"),
        F.sum("rated_cost").alias("rated_revenue"))
