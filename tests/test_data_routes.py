"""The same records by every route: delivery log, CSV folder, raw table, ingest store and loaded table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cdrlake import jobs
from cdrlake.operators.graph import pagerank
from cdrlake.operators.reconcile import long_form, reconcile
from cdrlake.plans import warehouse as WH
from cdrlake.sources import warehouse as W
from cdrlake.sources.csv_files import read_cdr
from cdrlake.sources.landing_log import cdr_records, records_from_dir
from cdrlake.streaming.feed import FEED_SCHEMA
from cdrlake.streaming.jobs import run_to_end
from tests.builders import log_frames

FIELDS = ["call_id", "caller_prefix_full", "receiver_prefix_full", "duration", "service_type", "cost", "station_id"]
NAME = "Telecom-1-20250601-05.csv"
# Made up for the test: numbers and lines that parsers read differently.
ODD_LINES = [
    "1,090,032,60,Call,300.25,BTS-001", "2,090,032,7d,Call,NaN,BTS-001", "3,090,032,1e3,SMS ,1e3,BTS-001",
    "4,090,032,5,Data,7d, BTS-018", "   ", '5,"090,032",9,Call', "", "6,090\r,032,1,Call,.5,BTS-001"]


def save_log(spark, deliveries):
    folder = tempfile.mkdtemp(prefix="log-")
    for name, df in zip(("landed_files", "cdr_lines"), log_frames(spark, deliveries)):
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def save_files(deliveries):
    folder = tempfile.mkdtemp(prefix="files-")
    for _, name, _, end, lines in deliveries:
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("".join(line + ("\r\n" if end == "CRLF" else "\n") for line in lines))
    return folder


def rows(df, *columns):
    return sorted(map(repr, df.select(*(columns or df.columns)).collect()))


def test_odd_fields_parse_alike_by_every_route(spark):
    for n, end in enumerate(("LF", "CRLF")):
        deliveries = [(1, NAME, dt.datetime(2025, 6, 1), end, ODD_LINES)]
        expected = rows(cdr_records(*log_frames(spark, deliveries)), *FIELDS)
        assert len(expected) == 7
        folder = save_files(deliveries)
        assert rows(read_cdr(spark, folder), *FIELDS) == expected
        raw = spark.table(W.register_raw(spark, f"routes_{n}", "cdr_raw", folder))
        assert rows(raw.toDF(*FIELDS)) == expected
        assert raw.schema["duration"].dataType.simpleString() == "int"


def test_reports_agree_over_log_files_store_and_table(spark):
    day = dt.datetime(2025, 6, 1)
    deliveries = [(1, NAME, day, "LF", ODD_LINES), (2, "Telecom-2-20250701-05.csv", day, "CRLF", ODD_LINES[:2])]
    log, files = save_log(spark, deliveries), save_files(deliveries)
    work = tempfile.mkdtemp(prefix="ingest-")
    assert jobs.run(spark, "load_station_files", files, work_dir=work).count() == 2
    table = WH.load_all(spark, log, tempfile.mkdtemp(prefix="table-"))
    for job in ("monthly_station_revenue_report", "top_callers_report", "monthly_traffic_report"):
        expected = rows(jobs.run(spark, job, log))
        for source in (files, f"{work}/store", table):
            assert rows(jobs.run(spark, job, source)) == expected, (job, source)


def test_the_newest_delivery_wins_in_any_order_of_arrival(spark):
    work = tempfile.mkdtemp(prefix="order-")
    for delivery, hour, lines in ((2, 9, ODD_LINES[:1]), (1, 8, ODD_LINES[:3])):
        spark.createDataFrame([(delivery, NAME, dt.datetime(2025, 6, 1, hour), "LF", i + 1, line)
                               for i, line in enumerate(lines)], FEED_SCHEMA).write.mode("append").parquet(f"{work}/in")
        done = run_to_end(spark, f"{work}/in", f"{work}/job", ["station_totals"])
        assert [tuple(r) for r in done.views["station_totals"].read(spark).collect()] == [("BTS-001", 1, 60)]
        assert done.store.current_files(spark).count() == 1


def test_a_month_without_records_is_emptied(spark):
    log = save_log(spark, [(1, NAME, dt.datetime(2025, 6, 1), "LF", ODD_LINES),
                           (2, "Telecom-1-20250701-05.csv", dt.datetime(2025, 6, 1), "LF", ODD_LINES[:1]),
                           (3, NAME, dt.datetime(2025, 7, 2), "LF", [])])
    left = WH.month_reload_after_late_files(spark, log, "2025-06")
    assert [(r.year, r.month) for r in left.collect()] == [("2025", "07")]


def test_a_loaded_table_is_read_again_until_the_log_changes(spark):
    log = save_log(spark, [(1, NAME, dt.datetime(2025, 6, 1), "LF", ODD_LINES)])
    table = WH.registered_table(spark, log)
    assert WH.registered_table(spark, log) == table
    assert WH.pruned_month_scan(spark, log).count() == 7
    landed, lines = log_frames(spark, [(2, "Telecom-2-20250601-05.csv", dt.datetime(2025, 6, 2), "LF", ODD_LINES[:2])])
    landed.write.mode("append").parquet(f"{log}/landed_files.parquet")
    lines.write.mode("append").parquet(f"{log}/cdr_lines.parquet")
    assert WH.registered_table(spark, log) != table
    assert WH.pruned_month_scan(spark, log).count() == 9
    folder = WH.load_all(spark, log, tempfile.mkdtemp(prefix="table-"))
    before = sorted(os.walk(folder))
    WH.sql_top_stations(spark, log, target=folder).collect()
    assert sorted(os.walk(folder)) == before


def test_cross_check_forgives_the_order_of_a_sum_and_nothing_else(spark):
    costs = [f"{i},090,032,60,Call,{i}.{i % 100:02d},BTS-001" for i in range(1, 500)]
    log = save_log(spark, [(d, f"Telecom-{d}-20250601-05.csv", dt.datetime(2025, 6, 1), "LF", costs[d::7])
                           for d in range(1, 7)])
    assert {r.status for r in WH.warehouse_cross_check(spark, log).collect()} == {"match"}
    sides = [long_form(spark.createDataFrame([("Call", v, 3)], "k string, total double, n int"), "c", "k",
                       {"total": "total", "n": "n"}) for v in (1e6, 1e6 + 0.01)]
    status = {r.measure: r.status for r in reconcile(*sides, sums=["total"]).collect()}
    assert status == {"total": "mismatch", "n": "match"}


def test_a_split_hub_leaves_the_ranks_unchanged(spark):
    pairs = spark.createDataFrame([(0, i) for i in range(1, 60)] + [(i, 0) for i in range(1, 60, 2)] + [(3, 4)] * 3,
                                  "a int, b int")
    whole, split = ({r.vertex: r["rank"] for r in pagerank(pairs, "a", "b", max_edges_per_task=m).collect()}
                    for m in (1000, 7))
    assert whole.keys() == split.keys() and len(whole) == 60
    assert all(abs(whole[v] - split[v]) < 1e-9 for v in whole)
    assert abs(sum(whole.values()) - 1) < 1e-6


def test_csv_folder_without_station_files_has_no_records(spark):
    folder = tempfile.mkdtemp(prefix="none-")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("x\n")
    assert records_from_dir(spark, folder).where(F.col("year").isNull()).count() == 0


def test_only_days_over_the_limit_are_cut_and_no_line_is_doubled(spark):
    lines = spark.createDataFrame(
        [(dt.date(2025, 6, d), f"Telecom-{f}-2025060{d}-05.csv", i, f"{d}{f}{i}") for d, n in ((1, 2), (2, 6), (3, 2))
         for f in range(n) for i in range(5)], "file_date date, src_file string, line_no int, line string")
    dst = tempfile.mkdtemp(prefix="days-")
    for _ in range(2):
        W.compact_daily_csv(lines, dst, [], max_lines_per_file=15)
        assert sorted(n for n in os.listdir(dst) if not n.startswith(".")) == [
            "Telecom-ALL-20250601.csv", "Telecom-ALL-20250602-1.csv", "Telecom-ALL-20250602-2.csv",
            "Telecom-ALL-20250603.csv"]
        assert read_cdr(spark, dst, parts=True).groupBy("file_date").count().orderBy("file_date").collect() == [
            (dt.date(2025, 6, 1), 10), (dt.date(2025, 6, 2), 30), (dt.date(2025, 6, 3), 10)]
    with pytest.raises(FileExistsError, match="20250602-1"):
        W.compact_daily_csv(lines, dst, [])
    assert read_cdr(spark, dst).count() == 50
