"""Format validation, upserts and the traffic models on rows built here."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from cdrlake.operators import quality as Q
from cdrlake.sources import report_db

GOOD = "001000000000000001,0900000001,0320000001,60,Call,300,BTS-001"

# Made-up lines, each breaking one delivery rule (or none).
LINES = {
    GOOD: None,
    "001000000000000001,0900000001,0320000001": "field_count",
    GOOD + ",note": "field_count",
    "call_id,caller,receiver,duration,service_type,cost,station_id": "call_id",
    "01000000000000001,0900000001,0320000001,60,Call,300,BTS-001": "call_id",
    "001000000000000001,900000001,0320000001,60,Call,300,BTS-001": "caller",
    "001000000000000001,0900000001,03200000012,60,Call,300,BTS-001": "receiver",
    "001000000000000001,0900000001,0320000001,12.5,Call,300,BTS-001": "duration",
    "001000000000000001,0900000001,0320000001,-1,Call,300,BTS-001": "duration",
    "001000000000000001,0900000001,0320000001,60,SMS ,300,BTS-001": "service_type",
    "001000000000000001,0900000001,0320000001,60,Call,n/a,BTS-001": "cost",
    "001000000000000001,0900000001,0320000001,60,Call,300, BTS-001": "station_id",
    "001000000000000001,0900000001,0320000001,60,Call,300,bts-001": "station_id",
    "001000000000000001,0900000001,0320000001,60,Call,300,BTS-1": "station_id",
}


def test_first_broken_rule(spark):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(LINES)] + [("f.csv", 99, "")]
    df = spark.createDataFrame(rows, "src_file string, line_no int, line string")
    got = {r.line_no: (r.reason, r.is_valid) for r in Q.validate_lines(df).collect()}
    assert 99 not in got
    for i, (line, reason) in enumerate(LINES.items()):
        assert got[i + 1] == (reason, reason is None), line


def test_upsert_replaces_by_key_and_keeps_others(spark):
    target = tempfile.mkdtemp(prefix="keyed-")
    schema = "report_month string, station_id string, total_revenue double, total_records bigint"
    first = spark.createDataFrame([("2025-01", "BTS-001", 10.0, 1), ("2025-01", None, 5.0, 1),
                                   ("2025-02", "BTS-001", 7.0, 1)], schema)
    report_db.upsert_partitioned(spark, first, target, ["report_month", "station_id"],
                                 "report_month")
    report_db.upsert_partitioned(spark, first, target, ["report_month", "station_id"],
                                 "report_month")
    late = spark.createDataFrame([("2025-01", "BTS-001", 12.0, 2), ("2025-01", None, 6.0, 2)],
                                 schema)
    report_db.upsert_partitioned(spark, late, target, ["report_month", "station_id"],
                                 "report_month")
    got = sorted((r.report_month, r.station_id or "", r.total_revenue, r.total_records)
                 for r in report_db.read_keyed(spark, target, first.columns).collect())
    assert got == [("2025-01", "", 6.0, 2), ("2025-01", "BTS-001", 12.0, 2),
                   ("2025-02", "BTS-001", 7.0, 1)]


def test_report_table_shape(spark):
    report = spark.createDataFrame([("Call", 2, 125, 2.08)],
                                   "service_type string, total_records bigint, "
                                   "total_call_seconds bigint, total_call_minutes double")
    rows = report_db.to_report_table(report, "traffic_by_date", period="2025-01")
    assert rows.columns == ["report_month", "service_type", "total_records", "total_call_minutes"]
    assert tuple(rows.first()) == ("2025-01", "Call", 2, 2.08)
    with pytest.raises(ValueError):
        report_db.to_report_table(report, "traffic_by_date", period="2025-1")
    callers = spark.createDataFrame([("0900000001", 3, 2)], "caller_prefix_full string, "
                                    "total_transactions bigint, total_calls bigint")
    dated = report_db.to_report_table(callers, "top_callers", run_date=dt.date(2026, 1, 31))
    assert tuple(dated.first()) == ("0900000001", 3, 2, dt.date(2026, 1, 31))


def _hour_records(spark, counts):
    rows = [("BTS-001", 1, dt.date(2025, 1, 1) + dt.timedelta(days=d), 9)
            for d, n in enumerate(counts) for _ in range(n)]
    return spark.createDataFrame(rows, "station_id string, file_station int, file_date date, "
                                       "file_hour int")
