"""Ranking helpers with a deterministic tie-break.

Ties go to the smaller key in code-point order (Spark compares strings as
UTF-8 bytes, which is code-point order), NULL keys last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_k(k: int) -> int:
    if not isinstance(k, int) or isinstance(k, bool) or k < 1:
        raise ValueError(f"K must be a whole number of at least 1, got {k!r}")
    return k


def ranking_order(measures: list[str], keys: list[str]) -> list[Column]:
    """Measures descending (NULL last), then keys ascending (NULL last)."""
    return ([F.col(m).desc_nulls_last() for m in measures]
            + [F.col(k).asc_nulls_last() for k in keys])


def top_k(df: DataFrame, measures: list[str], keys: list[str], k: int) -> DataFrame:
    """The K best rows of ``df``.

    ``orderBy`` followed directly by ``limit`` plans as TakeOrderedAndProject:
    every task keeps only its own K best rows, so no full sort happens.
    """
    return df.orderBy(*ranking_order(measures, keys)).limit(check_k(k))


def top_k_per_group(df: DataFrame, group: list[str], measures: list[str],
                    keys: list[str], k: int, rank_col: str = "rank") -> DataFrame:
    """The K best rows per group, numbered 1..K without gaps.

    A ``row_number() <= K`` filter lets Spark insert a partial group limit
    before the shuffle, so each map task sends at most K rows per group even
    when one group (a hot station) holds a large share of the data.
    """
    w = Window.partitionBy(*group).orderBy(*ranking_order(measures, keys))
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= check_k(k)))
