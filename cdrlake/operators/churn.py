"""The risk that a calling number falls silent, learned from earlier months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrlake.functions.periods import month_start

FEATURES = ["log_records", "log_before", "was_active", "share_active", "log_usual"]


def monthly_activity(cdr: DataFrame) -> DataFrame:
    """Records per calling number and month; ``at`` counts months without gaps."""
    at = F.year("file_date") * 12 + F.month("file_date")
    return (cdr.where("caller_prefix_full IS NOT NULL AND file_date IS NOT NULL")
            .groupBy("caller_prefix_full", at.alias("at")).agg(F.count(F.lit(1)).alias("n_records")))


def _with_history(activity: DataFrame) -> DataFrame:
    """What is known of each active number by the end of each month. A number has few months."""
    months = Window.partitionBy("caller_prefix_full").orderBy("at")
    earlier = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.when(F.lag("at").over(months) == F.col("at") - 1, F.lag("n_records").over(months))
    first, seen = F.min("at").over(earlier), F.count(F.lit(1)).over(earlier)
    return activity.select(
        "*", F.log1p("n_records").alias("log_records"), F.log1p(F.coalesce(before, F.lit(0))).alias("log_before"),
        before.isNotNull().cast("double").alias("was_active"),
        (seen / (F.col("at") - first + 1)).alias("share_active"),
        F.log1p(F.avg("n_records").over(earlier)).alias("log_usual"),
        (~F.lead("at").over(months).eqNullSafe(F.col("at") + 1)).cast("double").alias("silent"))


def churn_risk(cdr: DataFrame, month: str) -> DataFrame:
    """Per number active in ``month``, its records, whether it went silent, and the learned risk of that.

    A logistic regression learns from every pair of a number and an earlier month
    in which it was active; its probabilities match the silent share on average.
    Records after ``month`` only tell ``went_silent``. Without earlier months the
    risk is 0.5, and if all outcomes were alike it is their share.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    start = month_start(month)
    now = start.year * 12 + start.month
    activity = monthly_activity(cdr).where(F.col("at") <= now + 1).persist()
    try:
        known = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
            _with_history(activity.where(F.col("at") <= now))).select("caller_prefix_full", "at", "n_records", "features", "silent")
        past = known.where(F.col("at") < now).persist()
        n, silent = past.agg(F.count(F.lit(1)), F.sum("silent")).first()
        active = known.where(F.col("at") == now)
        if not n or silent in (0, n):
            active = active.withColumn("churn_risk", F.lit(silent / n if n else 0.5))
        else:
            model = LogisticRegression(labelCol="silent", regParam=1e-4, maxIter=50).fit(past)
            active = model.transform(active).withColumn("churn_risk", vector_to_array("probability")[1])
        past.unpersist()
        later = activity.where(F.col("at") == now + 1).select("caller_prefix_full", F.lit(True).alias("back"))
        return active.join(later, "caller_prefix_full", "left").select(
            "caller_prefix_full", "n_records", F.col("back").isNull().alias("went_silent"), "churn_risk")
    finally:
        activity.unpersist()
