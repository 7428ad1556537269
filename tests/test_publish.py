"""Publishing jobs: exact round trip through saved CSV reports, fixed run dates."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import types as T

from cdrlake.operators import reports
from cdrlake.plans import publish as PU
from cdrlake.plans.reports import TOP_CALLERS_REPORT_SQL
from cdrlake.sources.landing_log import records_from_dir
from cdrlake.sources.report_files import read_report
from tests.conftest import duck_for
from tests.oracle import assert_same_rows


def test_export_reads_back_exactly_what_was_saved(spark, sf001):
    root = tempfile.mkdtemp(prefix="export-")
    counts = {r.table_name: r.n_rows for r in PU.report_database_export(
        spark, sf001, report_root=root).collect()}
    cdr = records_from_dir(spark, sf001)
    assert counts == {
        "top_callers": 10, "top_stations": 10,
        "traffic_by_date": reports.traffic_by_month(cdr, "2025-06").count(),
        "revenue_by_service": reports.revenue_by_service(cdr, "2025").count(),
        "revenue_by_station": reports.revenue_by_station(cdr, "2025-06").count(),
    }
    schema = T.StructType([T.StructField("station_id", T.StringType()),
                           T.StructField("total_revenue", T.DoubleType()),
                           T.StructField("total_records", T.LongType())])
    back = read_report(spark, os.path.join(root, "revenue_by_station_202506"), schema)
    assert_same_rows(back.collect(), reports.revenue_by_station(cdr, "2025-06").collect(),
                     ordered=False)


def test_top_callers_rows_carry_the_run_date(spark, sf001):
    day = dt.date(2026, 1, 31)
    rows = PU.top_callers_table_rows(spark, sf001, run_date=day).collect()
    want = [tuple(r) + (day,) for r in duck_for(sf001).execute(TOP_CALLERS_REPORT_SQL).fetchall()]
    assert_same_rows(rows, want, ordered=True)
    today = PU.top_callers_table_rows(spark, sf001).first().run_date
    assert abs((today - dt.date.today()).days) <= 1
