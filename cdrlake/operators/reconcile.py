"""Compare two versions of a report row by row.

Both sides are turned into long form (check, key, measure, value) and matched
with a full outer join on null-safe keys. Presence markers, not values,
decide ``left_only`` and ``right_only``, since keys and values may be NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def long_form(df: DataFrame, check: str, key: str, measures: dict[str, str]) -> DataFrame:
    """Rows (check_name, key, measure, value) for each named measure column."""
    parts = [
        df.select(F.lit(check).alias("check_name"),
                  F.col(key).cast("string").alias("key"),
                  F.lit(name).alias("measure"),
                  F.col(column).cast("double").alias("value"))
        for name, column in measures.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# Adding the same DOUBLE values in another order moves their sum by less than this share.
SUM_NOISE = 1e-11


def reconcile(left: DataFrame, right: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    """Status per (check_name, key, measure): match, mismatch, left_only or right_only.

    Values match when they are equal. Measures named in ``sums`` add up DOUBLE
    values, and may differ by what the order of the rows does to a sum.
    """
    lhs = left.select("check_name", "key", "measure",
                      F.col("value").alias("report_value"), F.lit(True).alias("_l"))
    rhs = right.select(F.col("check_name").alias("r_check"), F.col("key").alias("r_key"),
                       F.col("measure").alias("r_measure"),
                       F.col("value").alias("sql_value"), F.lit(True).alias("_r"))
    cond = ((lhs.check_name == rhs.r_check) & lhs.key.eqNullSafe(rhs.r_key)
            & (lhs.measure == rhs.r_measure))
    both = lhs.join(rhs, cond, "full_outer")
    status = (F.when(F.col("_l").isNull(), "right_only")
              .when(F.col("_r").isNull(), "left_only")
              .when(F.col("report_value").eqNullSafe(F.col("sql_value")), "match")
              .when(F.coalesce("measure", "r_measure").isin(*sums)
                    & (F.abs(F.col("report_value") - F.col("sql_value"))
                       <= SUM_NOISE * F.abs(F.col("report_value"))), "match")
              .otherwise("mismatch"))
    return both.select(
        F.coalesce("check_name", "r_check").alias("check_name"),
        F.when(F.col("_l").isNotNull(), F.col("key")).otherwise(F.col("r_key")).alias("key"),
        F.coalesce("measure", "r_measure").alias("measure"),
        "report_value", "sql_value", status.alias("status"))
