"""Side effects of the jobs: saved reports, pruned SQL reruns and the quarantine split."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cdrlake.plans import quality as QU
from cdrlake.plans import reports as RP
from cdrlake.plans import warehouse as WH
from cdrlake.sources import warehouse as W


def csv_rows(folder):
    rows = []
    for name in sorted(os.listdir(folder)):
        if name.endswith(".csv"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                rows.extend(f.read().splitlines())
    return rows


def test_reports_are_saved_by_name_and_period(spark, sf001):
    root = tempfile.mkdtemp(prefix="reports-")
    RP.top_callers_report(spark, sf001, k=3, report_root=root)
    RP.top_callers_report(spark, sf001, k=2, report_root=root)
    lines = csv_rows(os.path.join(root, "top_callers"))
    assert lines[0] == "caller_prefix_full,total_transactions,total_calls"
    assert len(lines) == 3
    RP.top_stations_report(spark, sf001, report_root=root)
    RP.monthly_traffic_report(spark, sf001, "2025-06", report_root=root)
    RP.yearly_service_revenue_report(spark, sf001, "2025", report_root=root)
    RP.monthly_station_revenue_report(spark, sf001, "2025-06", report_root=root)
    assert sorted(os.listdir(root)) == ["revenue_by_service_2025", "revenue_by_station_202506",
                                        "top_callers", "top_stations", "traffic_202506"]
    assert csv_rows(os.path.join(root, "traffic_202506"))[0] == (
        "service_type,total_records,total_call_seconds,total_call_minutes")


@pytest.mark.parametrize("call", [
    lambda s, d: RP.top_callers_report(s, d, k=0),
    lambda s, d: RP.top_stations_report(s, d, k=-1),
    lambda s, d: RP.monthly_traffic_report(s, d, "2025-6"),
    lambda s, d: RP.yearly_service_revenue_report(s, d, "25"),
    lambda s, d: RP.monthly_station_revenue_report(s, d, "2025/06"),
])
def test_bad_arguments_are_rejected(spark, sf001, call):
    with pytest.raises(ValueError):
        call(spark, sf001)


def test_sql_rerun_reads_only_the_year(spark, sf001):
    df = WH.sql_service_revenue(spark, sf001, "2025")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "(year#" in plan and "= 2025)" in plan


def test_quarantine_splits_every_line(spark, sf001):
    curated, quarantine = tempfile.mkdtemp(prefix="cur-"), tempfile.mkdtemp(prefix="qua-")
    checked = QU.record_validation_quarantine(spark, sf001, curated, quarantine)
    n_valid = checked.where("is_valid").count()
    n_bad = checked.where("NOT is_valid").count()
    assert W.read_partitioned(spark, curated).count() == n_valid
    bad = spark.read.parquet(quarantine)
    assert bad.count() == n_bad > 0
    assert set(bad.columns) == {"src_file", "line_no", "reason", "line"}
    assert bad.where(F.col("reason").isNull()).count() == 0
