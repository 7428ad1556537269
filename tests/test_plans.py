"""Physical plans: top-K without a full sort, group limits before the shuffle,
month filters that skip whole files."""

from __future__ import annotations

import os
import re
import tempfile

from cdrlake.operators import reports
from cdrlake.plans import analytics as AN
from cdrlake.plans import reports as RP
from cdrlake.sources.csv_files import read_cdr
from cdrlake.sources.landing_log import records_from_dir
from tests.builders import EDGE_FILES


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_take_ordered(spark, sf001):
    plan = plan_text(reports.top_callers(records_from_dir(spark, sf001)))
    assert "TakeOrderedAndProject" in plan


def test_a_report_is_computed_once(spark, sf001):
    plan = plan_text(RP.top_callers_report(spark, sf001))
    assert "cdr_lines" not in plan and "Scan csv" in plan


def test_per_station_limit_runs_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(AN.top_callers_by_station(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Top-down text: final limit, then the exchange by station, then the
    # partial limit that runs in the map tasks before it.
    final = re.search(r"WindowGroupLimit .*Final", plan).start()
    exchange = re.search(r"Exchange hashpartitioning\(station_id#\d+, \d+\)", plan).start()
    partial = re.search(r"WindowGroupLimit .*Partial", plan).start()
    assert final < exchange < partial


def test_month_filter_reads_only_that_months_files(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    for _, name, _, _, lines in EDGE_FILES:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))
    df = reports.revenue_by_station(read_cdr(spark, folder), "2025-02")
    assert [tuple(r) for r in df.collect()] == [("BTS-002", 900.0, 1), ("BTS-003", 90.0, 1)]
    scans = []
    plan = df._jdf.queryExecution().executedPlan()

    def walk(node):
        if "FileSourceScanExec" in node.getClass().getName():
            scans.append(node)
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))
        if "AdaptiveSparkPlanExec" in node.getClass().getName():
            walk(node.executedPlan())
        if "QueryStageExec" in node.getClass().getName():
            walk(node.plan())

    walk(plan)
    assert scans
    files_read = scans[0].metrics().apply("numFiles").value()
    assert files_read == 1
