"""Partitioned table, raw CSV table, compaction and report files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cdrlake.operators import reports
from cdrlake.schema import REPORT_TABLES
from cdrlake.sources import warehouse as W
from cdrlake.sources.csv_files import read_cdr
from cdrlake.sources.landing_log import cdr_records
from cdrlake.sources.report_files import read_report, write_report
from pyspark.sql import types as T
from tests.builders import EDGE_FILES, log_frames


@pytest.fixture(scope="module")
def edge(spark):
    return cdr_records(*log_frames(spark, EDGE_FILES)).cache()


def counts(df):
    return {(r.year, r.month): r.n for r in
            df.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")).collect()}


def test_load_keeps_undated_and_replaces_only_present_partitions(spark, edge):
    target = tempfile.mkdtemp(prefix="wh-")
    W.load_partitioned(edge, target)
    assert counts(W.read_partitioned(spark, target)) == {
        ("2024", "12"): 2, ("2025", "01"): 4, ("2025", "02"): 2, (None, None): 1}
    W.load_partitioned(edge, target)
    assert W.read_partitioned(spark, target).count() == 9
    january = edge.where("month = '01'").limit(1)
    W.load_partitioned(january, target)
    assert counts(W.read_partitioned(spark, target)) == {
        ("2024", "12"): 2, ("2025", "01"): 1, ("2025", "02"): 2, (None, None): 1}


def test_month_scan_prunes_partitions(spark, edge):
    target = tempfile.mkdtemp(prefix="wh-")
    W.load_partitioned(edge, target)
    scan = W.read_partitioned(spark, target, month="2025-01")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2025" in plan
    assert {(r.year, r.month) for r in scan.collect()} == {("2025", "01")}
    assert scan.schema["month"].dataType == T.StringType()


def test_sql_rerun_over_registered_table(spark, edge):
    target = tempfile.mkdtemp(prefix="wh-")
    W.load_partitioned(edge, target)
    W.register_partitioned(spark, "edge_cdr", target)
    from cdrlake.plans.warehouse import SERVICE_REVENUE_STATEMENT
    got = [tuple(r) for r in spark.sql(SERVICE_REVENUE_STATEMENT,
                                       args={"table": "edge_cdr", "year": "2025"}).collect()]
    assert got == [("Data", 1300.0, 2), ("Call", 690.0, 3), ("SMS", 350.0, 1)]


def test_compaction_keeps_every_line_and_refuses_inside_input(spark):
    src = tempfile.mkdtemp(prefix="raw-")
    lines = spark.createDataFrame(
        [(None, 1, 1, "a"), (None, 1, 1, "a"), (None, 2, 1, "b")],
        "file_date date, file_hour int, file_station int, line string").withColumn(
        "file_date", F.lit("2025-01-01").cast("date"))
    with pytest.raises(ValueError):
        W.compact_daily(lines, os.path.join(src, "daily"), [src])
    dst = tempfile.mkdtemp(prefix="daily-")
    W.compact_daily(lines, dst, [src])
    back = W.read_compacted(spark, dst)
    assert sorted(tuple(r)[1:] for r in back.collect()) == [(1, 1, "a"), (1, 1, "a"), (2, 1, "b")]
    assert os.listdir(dst) and any(d.startswith("file_date=2025-01-01") for d in os.listdir(dst))


def _write_csv(folder, name, lines, end):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + end for line in lines))


def test_csv_folder_scan_and_raw_table(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    for _, name, _, end, lines in EDGE_FILES:
        _write_csv(folder, name, lines, "\r\n" if end == "CRLF" else "\n")
    # Made-up junk: a 3-field line and an 8-field line with free text.
    _write_csv(folder, "Telecom-3-20250301-10.csv",
               ["003000000000000009,0900000005,0320000001",
                "003000000000000010,0900000006,0320000001,7,Call,35,BTS-003,spare text"], "\n")
    _write_csv(folder, "notes.txt", ["not,a,record"], "\n")
    os.makedirs(os.path.join(folder, "_archived"))
    _write_csv(os.path.join(folder, "_archived"), "Telecom-1-20250101-01.csv", ["x"], "\n")
    open(os.path.join(folder, "Telecom-4-20250301-10.csv"), "w").close()
    cdr = read_cdr(spark, folder, glob="Telecom-*.csv")
    assert cdr.count() == 11
    assert [tuple(r) for r in reports.revenue_by_service(cdr, "2025").collect()] == [
        ("Data", 1300.0, 2), ("Call", 725.0, 4), ("SMS", 350.0, 1), (None, None, 1)]
    short = cdr.where("call_id = '003000000000000009'").first()
    assert (short.duration, short.service_type, short.cost, short.station_id) == (None,) * 4
    assert cdr.where("call_id = '003000000000000010'").first().station_id == "BTS-003"
    name = W.register_raw(spark, "rawdb", "cdr_raw", folder)
    assert W.register_raw(spark, "rawdb", "cdr_raw", "/nowhere") == name
    raw = spark.table(name)
    assert raw.columns[:3] == ["call_id", "caller_prefix", "receiver_prefix"]
    assert raw.where("caller_prefix = '0900000001'").count() == 3
    inv = W.directory_inventory(spark, folder, "Telecom-*.csv").first()
    assert inv.n_files == 6


def test_report_round_trip(spark, edge):
    root = tempfile.mkdtemp(prefix="reports-")
    report = reports.revenue_by_station(edge, "2025-01")
    path = write_report(report.repartition(3), root, "revenue_by_station", "202501")
    write_report(report, root, "revenue_by_station", "202501")
    schema = T.StructType([T.StructField(n, t) for n, t in REPORT_TABLES["revenue_by_station"]
                           if n != "report_month"])
    back = read_report(spark, path, schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in report.collect())


def test_registration_never_repoints_or_drops(spark, edge):
    first, second = tempfile.mkdtemp(prefix="wh-"), tempfile.mkdtemp(prefix="wh-")
    W.load_partitioned(edge, first)
    W.load_partitioned(edge, second)
    assert W.register_partitioned(spark, "kept_cdr", first) == "kept_cdr"
    assert W.register_partitioned(spark, "kept_cdr", first) == "kept_cdr"
    with pytest.raises(ValueError):
        W.register_partitioned(spark, "kept_cdr", second)
    assert spark.table("kept_cdr").count() == 9


def test_reports_from_the_partitioned_table_read_one_month(spark, sf001):
    from cdrlake.plans import reports as RP
    from cdrlake.plans.warehouse import load_all

    path = load_all(spark, sf001, tempfile.mkdtemp(prefix="wh-"))
    from_log = RP.monthly_station_revenue_report(spark, sf001, "2025-06").collect()
    assert RP.monthly_station_revenue_report(spark, sf001, "2025-06", table=path).collect() == from_log
    assert RP.yearly_service_revenue_report(spark, sf001, "2025", table=path).collect() == \
        RP.yearly_service_revenue_report(spark, sf001, "2025").collect()
    with open(f"{path}/year=2025/month=07/part-broken.parquet", "w") as f:  # made up: fails every read of July
        f.write("not a table")
    assert RP.monthly_station_revenue_report(spark, sf001, "2025-06", table=path).collect() == from_log
    with pytest.raises(Exception, match="part-broken"):
        RP.monthly_station_revenue_report(spark, sf001, "2025-07", table=path)


def test_sized_conf_scales_with_input():
    from cdrlake.session import sized_conf

    big = sized_conf(100 * (1 << 40), executors=1000, cores_per_executor=4)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    small = sized_conf(1 << 30, executors=2, cores_per_executor=4)
    assert int(small["spark.sql.shuffle.partitions"]) == 16


def test_daily_csv_files_keep_file_order(spark):
    import datetime as dt

    rows = [(dt.date(2025, 1, 1), "Telecom-2-20250101-00.csv", 1, "b1"),
            (dt.date(2025, 1, 1), "Telecom-10-20250101-00.csv", 2, "a2"),
            (dt.date(2025, 1, 1), "Telecom-10-20250101-00.csv", 1, "a1"),
            (dt.date(2025, 1, 2), "Telecom-1-20250102-05.csv", 1, "c1"),
            (dt.date(2025, 1, 2), "Telecom-1-20250102-05.csv", 2, "c1")]
    lines = spark.createDataFrame(rows, "file_date date, src_file string, line_no int, line string")
    src = tempfile.mkdtemp(prefix="raw-")
    with pytest.raises(ValueError):
        W.compact_daily_csv(lines, os.path.join(src, "out"), [src])
    dst = tempfile.mkdtemp(prefix="daily-csv-")
    written = W.compact_daily_csv(lines, dst, [src], n_ranges=1)
    visible = sorted(n for n in os.listdir(dst) if not n.startswith("."))
    assert visible == ["Telecom-ALL-20250101.csv", "Telecom-ALL-20250102.csv"]
    assert len(written) == 2
    with open(os.path.join(dst, "Telecom-ALL-20250101.csv"), "rb") as f:
        assert f.read() == b"a1\r\na2\r\nb1\r\n"
    with open(os.path.join(dst, "Telecom-ALL-20250102.csv"), "rb") as f:
        assert f.read() == b"c1\r\nc1\r\n"
    many = tempfile.mkdtemp(prefix="daily-csv-")
    W.compact_daily_csv(lines, many, [src], n_ranges=4)
    text = b""
    for name in sorted(os.listdir(many)):
        if name.startswith("Telecom-ALL-20250101"):
            with open(os.path.join(many, name), "rb") as f:
                text += f.read()
    assert text == b"a1\r\na2\r\nb1\r\n"
