"""Traffic, revenue and usage breakdowns over the record frame.

Every breakdown is a grouped aggregate with map-side partial aggregation, so
the hot caller and the busiest stations are pre-summed in each task before
anything is shuffled. Window steps run only on already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrlake.functions.periods import month_label
from cdrlake.operators.topk import top_k, top_k_per_group

SERVICES = {"n_call": "Call", "n_sms": "SMS", "n_data": "Data"}


def _dated(cdr: DataFrame) -> DataFrame:
    return cdr.where(F.col("file_date").isNotNull()).withColumn(
        "report_month", month_label(F.col("file_date")))


def _service_counts() -> list[F.Column]:
    counts = [F.count_if(F.col("service_type") == s).alias(n) for n, s in SERVICES.items()]
    known = F.col("service_type").isin(*SERVICES.values())
    return counts + [F.count_if(~known | F.col("service_type").isNull()).alias("n_other")]


def station_hourly_load(cdr: DataFrame) -> DataFrame:
    """Records, seconds and revenue per station and delivered hour."""
    return (cdr.where(F.col("file_hour").isNotNull())
            .groupBy("station_id", "file_date", "file_hour")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.sum("duration").cast("bigint").alias("total_duration_sec"),
                 F.sum("cost").alias("total_revenue")))


def hour_of_day_profile(cdr: DataFrame) -> DataFrame:
    """Records and seconds per hour of day and service."""
    return (cdr.where(F.col("file_hour").isNotNull())
            .groupBy("file_hour", "service_type")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.sum("duration").cast("bigint").alias("total_duration_sec"))
            .orderBy("file_hour", F.col("service_type").asc_nulls_last()))


def caller_monthly_statement(cdr: DataFrame) -> DataFrame:
    """Per calling number and month: counts per service, seconds and total cost."""
    st = F.col("service_type")
    return (_dated(cdr).where(F.col("caller_prefix_full").isNotNull())
            .groupBy("caller_prefix_full", "report_month")
            .agg(*_service_counts(),
                 F.coalesce(F.sum(F.when(st == "Call", F.col("duration"))), F.lit(0))
                 .cast("bigint").alias("call_seconds"),
                 F.coalesce(F.sum(F.when(st == "Data", F.col("duration"))), F.lit(0))
                 .cast("bigint").alias("data_seconds"),
                 F.sum("cost").alias("total_cost"))
            .select("caller_prefix_full", "report_month", "n_call", "n_sms", "n_data",
                    "n_other", "call_seconds", "data_seconds", "total_cost"))


def service_mix_by_station(cdr: DataFrame) -> DataFrame:
    """Per station: records of voice, messaging, data and anything else."""
    return cdr.groupBy("station_id").agg(*_service_counts())


def top_callers_by_station(cdr: DataFrame, k: int = 3) -> DataFrame:
    """Each station's K callers with the most records."""
    pairs = (cdr.where(F.col("station_id").isNotNull()
                       & F.col("caller_prefix_full").isNotNull())
             .groupBy("station_id", "caller_prefix_full").agg(F.count(F.lit(1)).alias("n_records")))
    ranked = top_k_per_group(pairs, ["station_id"], ["n_records"], ["caller_prefix_full"], k)
    return ranked.select("station_id", F.col("rank").cast("int"), "caller_prefix_full",
                         "n_records")


def station_month_revenue(cdr: DataFrame) -> DataFrame:
    return (_dated(cdr).groupBy("report_month", "station_id")
            .agg(F.sum("cost").alias("total_revenue")))


def top_stations_by_month(cdr: DataFrame, k: int = 5) -> DataFrame:
    """Each month's K stations with the highest revenue."""
    ranked = top_k_per_group(station_month_revenue(cdr), ["report_month"],
                             ["total_revenue"], ["station_id"], k)
    return ranked.select("report_month", F.col("rank").cast("int"), "station_id",
                         "total_revenue")


def station_revenue_share(cdr: DataFrame) -> DataFrame:
    """Each station's monthly revenue and its share of the month's revenue."""
    per_month = Window.partitionBy("report_month")
    rev = station_month_revenue(cdr).withColumn(
        "month_revenue", F.sum("total_revenue").over(per_month))
    share = F.when(F.col("month_revenue") != 0,
                   F.col("total_revenue") / F.col("month_revenue"))
    return rev.withColumn("share", share)


def monthly_revenue_trend(cdr: DataFrame) -> DataFrame:
    """Revenue per month with the previous calendar month's revenue and the change."""
    monthly = (_dated(cdr).groupBy("report_month")
               .agg(F.count(F.lit(1)).alias("n_records"), F.sum("cost").alias("total_revenue")))
    previous = monthly.select(
        F.date_format(F.add_months(F.to_date(F.concat("report_month", F.lit("-01"))), 1),
                      "yyyy-MM").alias("report_month"),
        F.col("total_revenue").alias("prev_revenue"),
    )
    return (monthly.join(previous, "report_month", "left")
            .withColumn("change", F.col("total_revenue") - F.col("prev_revenue"))
            .orderBy("report_month"))


def year_to_date_revenue(cdr: DataFrame) -> DataFrame:
    """Each station's monthly revenue and its running total within the year."""
    monthly = (cdr.where(F.col("file_date").isNotNull())
               .groupBy("station_id", "year", "month")
               .agg(F.coalesce(F.sum("cost"), F.lit(0.0)).alias("month_revenue")))
    ytd = (Window.partitionBy("station_id", "year").orderBy("month")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("ytd_revenue", F.sum("month_revenue").over(ytd))


def busiest_hour_per_station(cdr: DataFrame) -> DataFrame:
    """Per station, the hour of day with the most records (ties to the earlier hour).

    Solved with two aggregations (max over a (count, -hour) struct) rather than
    a window, so no station's rows are ever gathered in one task.
    """
    counts = (cdr.where(F.col("file_hour").isNotNull() & F.col("station_id").isNotNull())
              .groupBy("station_id", "file_hour").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("station_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("file_hour")).alias("neg_hour"))).alias("b"))
    return best.select("station_id", (-F.col("b.neg_hour")).cast("int").alias("busiest_hour"),
                       F.col("b.n").alias("n_records"))


def call_duration_histogram(cdr: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Records per service and one-minute duration bucket (floored, so -1 goes to -60)."""
    bucket = (F.floor(F.col("duration") / bucket_seconds) * bucket_seconds).cast("int")
    return (cdr.where(F.col("duration").isNotNull())
            .groupBy("service_type", bucket.alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .orderBy(F.col("service_type").asc_nulls_last(), "bucket_start"))


def top_receivers(cdr: DataFrame, k: int = 10) -> DataFrame:
    """K most-contacted called numbers with their distinct callers."""
    agg = (cdr.where(F.col("receiver_prefix_full").isNotNull())
           .groupBy("receiver_prefix_full")
           .agg(F.count(F.lit(1)).alias("n_records"),
                F.count_distinct("caller_prefix_full").alias("n_callers")))
    return top_k(agg, ["n_records"], ["receiver_prefix_full"], k)


def monthly_active_callers(cdr: DataFrame) -> DataFrame:
    """Records and distinct calling numbers per month."""
    return (_dated(cdr).groupBy("report_month")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct("caller_prefix_full").alias("n_callers"))
            .orderBy("report_month"))


def distinct_callers_by_station_month(cdr: DataFrame) -> DataFrame:
    """Records and distinct calling numbers per station and month."""
    return (_dated(cdr).groupBy("report_month", "station_id")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct("caller_prefix_full").alias("n_callers")))


def service_rate_estimate(cdr: DataFrame, year: str = "2025") -> DataFrame:
    """Effective price per service learnt from billed records.

    Calls and data: least squares through the origin, cost = b * seconds, over
    records with positive seconds (calls reported per minute). SMS: mean cost.
    """
    st, d, c = F.col("service_type"), F.col("duration"), F.col("cost")
    usable = (cdr.where((F.col("year") == year) & st.isin("Call", "SMS", "Data")
                        & d.isNotNull() & c.isNotNull())
              .where((st == "SMS") | (d > 0)))
    fit = usable.groupBy("service_type").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(d.cast("double") * c).alias("sxy"),
        F.sum(d.cast("double") * d.cast("double")).alias("sxx"),
        F.avg(c).alias("mean_cost"))
    b = F.col("sxy") / F.col("sxx")
    rate = (F.when(st == "Call", b * 60).when(st == "Data", b)
            .otherwise(F.col("mean_cost")))
    return fit.select("service_type", "n_records", rate.alias("rate"))


def caller_churn(cdr: DataFrame) -> DataFrame:
    """Per month: active callers, those silent in the next calendar month, and their revenue.

    Only months whose next month has records are reported, so the last
    month is not read as everyone leaving. The anti-join is keyed by caller;
    each caller brings at most one row per month, so the hot caller is no
    heavier than any other.
    """
    monthly = (_dated(cdr).where(F.col("caller_prefix_full").isNotNull())
               .groupBy("caller_prefix_full", "report_month")
               .agg(F.coalesce(F.sum("cost"), F.lit(0.0)).alias("revenue")))
    months = _dated(cdr).select("report_month").distinct()
    following = F.date_format(F.add_months(F.to_date(F.concat("report_month", F.lit("-01"))), 1),
                              "yyyy-MM")
    seen_next = monthly.select("caller_prefix_full", F.col("report_month").alias("next_month"))
    churned = (monthly.withColumn("next_month", following)
               .join(seen_next, ["caller_prefix_full", "next_month"], "left_anti"))
    active = monthly.groupBy("report_month").agg(
        F.count(F.lit(1)).alias("n_active"), F.sum("revenue").alias("active_revenue"))
    lost = churned.groupBy("report_month").agg(
        F.count(F.lit(1)).alias("n_churned"), F.sum("revenue").alias("churned_revenue"))
    has_next = months.select(F.date_format(
        F.add_months(F.to_date(F.concat("report_month", F.lit("-01"))), -1),
        "yyyy-MM").alias("report_month"))
    return (active.join(has_next, "report_month", "left_semi")
            .join(lost, "report_month", "left")
            .select("report_month", "n_active",
                    F.coalesce("n_churned", F.lit(0)).cast("bigint").alias("n_churned"),
                    "active_revenue",
                    F.coalesce("churned_revenue", F.lit(0.0)).alias("churned_revenue"))
            .orderBy("report_month"))
