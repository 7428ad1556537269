"""Approximate answers with stated error: distinct counts, quantiles, heavy
hitters and sampled totals.

* Distinct counts use the DataSketches HLL aggregate (``hll_sketch_agg``):
  exact list/set modes for small groups, at most ``2^lgK`` one-byte
  registers for large ones, merged in the partial aggregation. Sketches can
  also be kept and unioned later for roll-ups.
* Quantiles use ``percentile_approx`` (Greenwald-Khanna summaries merged per
  group); its rank error is ``1 / accuracy`` of the group size.
* Heavy hitters use a Misra-Gries summary per partition (``mapInPandas``,
  bounded counters per task), merged by key. The merged count of a key
  undercounts by at most ``N / (counters + 1)`` plus the pruning floor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdrlake.functions.periods import month_label
from cdrlake.session import checkpoint_dir


def lg_k_for(max_rel_error: float) -> int:
    """Smallest HLL size whose standard error (1.04 / sqrt(2^lgK)) is a fifth of the bound.

    Raises ValueError for a bound that the largest sketch can't keep.
    """
    needed = (1.04 * 5.0 / max_rel_error) ** 2
    size = max(math.ceil(math.log2(needed)), 4)
    if size > 21:
        raise ValueError(f"no sketch estimates within {max_rel_error:g}; count exactly instead")
    return size


def approx_distinct_by(cdr: DataFrame, keys: list[str], value: str,
                       max_rel_error: float) -> DataFrame:
    """Exact record count and estimated distinct non-NULL ``value`` per group."""
    sketch = F.hll_sketch_agg(value, lg_k_for(max_rel_error))
    return cdr.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.hll_sketch_estimate(sketch).cast("double").alias("n_callers_est"))


def dated(cdr: DataFrame) -> DataFrame:
    return cdr.where(F.col("file_date").isNotNull()).withColumn(
        "report_month", month_label(F.col("file_date")))


def duration_percentiles(cdr: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile duration per service (rank error 1/accuracy)."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (cdr.where(F.col("duration").isNotNull()).groupBy("service_type")
            .agg(F.count(F.lit(1)).alias("n_durations"), q.alias("p"))
            .select("service_type", "n_durations",
                    F.col("p")[0].cast("int").alias("p50"),
                    F.col("p")[1].cast("int").alias("p90"),
                    F.col("p")[2].cast("int").alias("p99")))


_SUMMARY_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("rows", T.LongType()),
])


def _misra_gries(counters: int, floor_share: float):
    """Per-partition Misra-Gries summary over an Arrow stream of keys.

    Keeps at most ``counters`` keys whatever the partition size; emits the
    surviving keys whose count is above ``floor_share`` of the partition's
    rows, and one row (key NULL) carrying the partition's row count.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            keys = batch["key"]
            rows += len(keys)
            counts = keys.dropna().value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = np.partition(summary.to_numpy(), -(counters + 1))[-(counters + 1)]
                summary = summary[summary > cut] - cut
        kept = summary[summary > floor_share * rows]
        out = pd.DataFrame({"key": kept.index.astype(object), "count": kept.to_numpy(),
                            "rows": 0})
        total = pd.DataFrame({"key": [None], "count": [0], "rows": [rows]})
        yield pd.concat([out, total], ignore_index=True).astype(
            {"count": "int64", "rows": "int64"})
    return summarize


def heavy_hitters(df: DataFrame, column: str, support: float,
                  epsilon: float) -> DataFrame:
    """Keys whose share of all rows may reach ``support``, with estimated share.

    Guarantees: every key with share >= ``support`` is returned; every
    returned key has share >= ``support - epsilon``; ``est_share``
    undercounts the share by at most ``epsilon``. NULL keys count in the
    total but are never returned. The data is read once; each task holds at
    most ``2 / epsilon`` counters. The per-task summaries are small and are
    checkpointed, so the grand total and the merge reuse them.
    """
    if not 0 < epsilon < support < 1:
        raise ValueError("need 0 < epsilon < support < 1")
    counters = math.ceil(2.0 / epsilon)
    floor_share = epsilon / 2.0
    checkpoint_dir(df.sparkSession)
    summaries = (df.select(F.col(column).cast("string").alias("key"))
                 .mapInPandas(_misra_gries(counters, floor_share), _SUMMARY_SCHEMA)
                 .checkpoint())
    n_total = summaries.agg(F.sum("rows")).first()[0] or 0
    merged = (summaries.where(F.col("key").isNotNull()).groupBy("key")
              .agg(F.sum("count").alias("count")))
    if n_total == 0:
        return merged.select(F.col("key").alias(column), F.lit(0.0).alias("est_share")).limit(0)
    est = F.col("count") / F.lit(float(n_total))
    return (merged.select(F.col("key").alias(column), est.alias("est_share"))
            .where(F.col("est_share") >= support - epsilon))


def sampled_totals(cdr: DataFrame, keys: list[str], fraction: float,
                   seed: int) -> DataFrame:
    """Horvitz-Thompson estimates of record counts and revenue per group.

    Each record is kept with probability ``fraction``; totals are scaled by
    ``1 / fraction`` and come with a standard error from the sample.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    w = 1.0 / fraction
    sample = cdr.sample(withReplacement=False, fraction=fraction, seed=seed)
    cost = F.coalesce(F.col("cost"), F.lit(0.0))
    return (sample.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("sampled_records"),
                 F.sum(cost).alias("_s"), F.sum(cost * cost).alias("_ss"))
            .select(*keys, "sampled_records",
                    (F.col("sampled_records") * w).alias("est_records"),
                    (F.col("_s") * w).alias("est_revenue"),
                    F.sqrt(F.col("_ss") * (1 - fraction) * w * w).alias("est_revenue_se")))
