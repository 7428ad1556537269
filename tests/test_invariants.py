"""Invariants across jobs on the sf0.01 tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cdrlake.operators import reports
from cdrlake.operators.reconcile import long_form, reconcile
from cdrlake.plans import warehouse as WH
from cdrlake.sources import warehouse as W
from cdrlake.sources.landing_log import records_from_dir


def totals(df, keys):
    return {tuple(r[:-2]): (r[-2], r[-1]) for r in df.groupBy(*keys).agg(
        F.count(F.lit(1)), F.coalesce(F.sum("cost"), F.lit(0.0))).collect()}


def test_partitioned_load_conserves_rows_and_revenue(spark, sf001):
    cdr = records_from_dir(spark, sf001)
    path = WH.load_all(spark, sf001, tempfile.mkdtemp(prefix="wh-"))
    assert totals(W.read_partitioned(spark, path), ["year", "month"]) == totals(
        cdr, ["year", "month"])


def test_compaction_conserves_each_day(spark, sf001):
    cdr = records_from_dir(spark, sf001).where(F.col("file_hour").isNotNull())
    daily = WH.daily_compaction(spark, sf001, tempfile.mkdtemp(prefix="daily-"))
    parsed = daily.select("file_date", F.get(F.split("line", ",", -1), 5).alias("c")).select(
        "file_date", F.when(F.col("c").rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"),
                            F.col("c").cast("double")).alias("cost"))
    assert totals(parsed, ["file_date"]) == totals(cdr, ["file_date"])


def test_station_months_add_up_to_the_year(spark, sf001):
    cdr = records_from_dir(spark, sf001).cache()
    year_total = sum(r.total_revenue or 0 for r in reports.revenue_by_service(cdr, "2025").collect())
    month_total = sum(r.total_revenue or 0 for m in range(1, 13)
                      for r in reports.revenue_by_station(cdr, f"2025-{m:02d}").collect())
    assert abs(year_total - month_total) < 1e-6 * abs(year_total)


def test_cross_check_matches_and_flags_a_planted_difference(spark, sf001):
    rows = WH.warehouse_cross_check(spark, sf001).collect()
    assert rows and all(r.status == "match" for r in rows)
    assert {r.check_name for r in rows} == {"top_stations", "top_callers", "service_revenue"}
    left = spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 3.0)], "k string, v double")
    right = spark.createDataFrame([("a", 1.0), ("b", 2.5), (None, 3.0), ("c", 1.0)],
                                  "k string, v double")
    got = {(r.key, r.status) for r in reconcile(long_form(left, "t", "k", {"v": "v"}),
                                                long_form(right, "t", "k", {"v": "v"})).collect()}
    assert got == {("a", "match"), ("b", "mismatch"), (None, "match"), ("c", "right_only")}


def test_daily_csv_files_hold_every_hourly_line(spark, sf001):
    import os

    csv_dst = tempfile.mkdtemp(prefix="daily-csv-")
    daily = WH.daily_compaction(spark, sf001, tempfile.mkdtemp(prefix="daily-"), csv_dst=csv_dst)
    per_day = {r.file_date.strftime("%Y%m%d"): r.n for r in
               daily.groupBy("file_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    names = sorted(n for n in os.listdir(csv_dst) if not n.startswith("."))
    assert names == [f"Telecom-ALL-{d}.csv" for d in sorted(per_day)]
    for day, n in per_day.items():
        with open(os.path.join(csv_dst, f"Telecom-ALL-{day}.csv"), "rb") as f:
            assert f.read().count(b"\r\n") == n
