"""Landing to saved reports, archiving by name, and cloned-number alerts. All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from cdrlake.functions.periods import parse_month
from cdrlake.operators import reports
from cdrlake.plans.reports import read_saved_reports
from cdrlake.sources.landing_log import cdr_records
from cdrlake.streaming import jobs
from cdrlake.streaming.cloned_numbers import ClonedNumberAlerts
from tests.builders import log_frames
from tests.test_streaming import feed_rows, land

D = dt.datetime


def line(i, caller, station, service="Call", cost="100", seconds="60"):
    return f"{i:018},{caller},0320000001,{seconds},{service},{cost},{station}"


@pytest.fixture(scope="module")
def deliveries():
    """Two months, a merged day, an undated name, an empty re-send, and re-sends that change or empty a month."""
    draw = random.Random(3)

    def lines(n, station):
        return [line(i, f"09{draw.randrange(6)}", station, draw.choice(["Call", "SMS", "Data"]),
                     draw.choice(["100", "250", "n/a"]), draw.choice(["0", "33", ""])) for i in range(n)]

    first = [
        (1, "Telecom-1-20250530-05.csv", D(2025, 5, 30, 6), "LF", lines(9, "BTS-001")),
        (2, "Telecom-2-20250530-05.csv", D(2025, 5, 30, 6), "CRLF", lines(7, "BTS-002")),
        (3, "Telecom-1-20250601-05.csv", D(2025, 6, 1, 6), "LF", lines(8, "BTS-001")),
        (4, "Telecom-ALL-20240229.csv", D(2025, 6, 1, 7), "LF", lines(5, "BTS-003")),
        (5, "Telecom-ALL-20250230.csv", D(2025, 6, 1, 8), "LF", lines(4, "BTS-003")),
        (6, "telecom-1-20250601-06.csv", D(2025, 6, 1, 8), "LF", lines(3, "BTS-001"))]
    second = [
        (7, "Telecom-2-20250530-05.csv", D(2025, 7, 2, 6), "LF", lines(6, "BTS-002")),
        (8, "Telecom-1-20250601-05.csv", D(2025, 7, 2, 6), "LF", []),
        (9, "Telecom-1-20250701-05.csv", D(2025, 7, 2, 6), "LF", lines(6, "BTS-001")),
        (10, "Telecom-1-20250530-05.csv", D(2025, 5, 30, 5), "LF", lines(2, "BTS-009"))]  # older than what is there
    return [first, second]


def in_one_go(spark, deliveries):
    cdr = cdr_records(*log_frames(spark, deliveries)).persist()
    periods = {r[0] for r in cdr.where("year IS NOT NULL").selectExpr("concat(year, '-', month)").distinct().collect()}
    found = [("top_callers_report", None, reports.top_callers(cdr, 3)),
             ("top_stations_report", None, reports.top_stations(cdr, 3))]
    for m in periods:
        found += [("monthly_traffic_report", m, reports.traffic_by_month(cdr, m)),
                  ("monthly_station_revenue_report", m, reports.revenue_by_station(cdr, m))]
    for y in {parse_month(m)[0] for m in periods}:
        found.append(("yearly_service_revenue_report", y, reports.revenue_by_service(cdr, y)))
    return sorted(((name, period, row[0], c, row[c] if row[c] is None else float(row[c]))
                   for name, period, df in found for row in df.collect() for c in df.columns[1:]), key=repr)


def test_two_waves_give_the_reports_of_one_run(spark, deliveries):
    work = tempfile.mkdtemp(prefix="scheduled-")

    def run():
        df = jobs.landing_to_reports(spark, f"{work}/landing", f"{work}/job", f"{work}/reports", k=3,
                                     station_files=False)
        return sorted(map(tuple, df.collect()), key=repr)

    for n in (0, 1):
        land(spark, f"{work}/landing", [r for d in deliveries[n] for r in feed_rows(*d[:3], d[4], d[3])])
        assert run() == in_one_go(spark, sum(deliveries[: n + 1], []))
    files = sorted((p, os.path.getmtime(os.path.join(p, f))) for p, _, fs in os.walk(f"{work}/reports") for f in fs)
    assert len(run()) > 20
    assert files == sorted((p, os.path.getmtime(os.path.join(p, f))) for p, _, fs in os.walk(f"{work}/reports")
                           for f in fs)


def test_station_files_are_archived_by_name_and_numbered(spark):
    """Small splits make Spark read each file in several parts."""
    work = tempfile.mkdtemp(prefix="archived-")
    lines = [line(i, "0901", "BTS-001") for i in range(3000)]
    names = {"Telecom-1-20250601-05.csv": "\r\n", "Telecom-2-20250601-05.csv": "\n"}
    os.makedirs(f"{work}/landing")
    for name, end in [*names.items(), ("telecom-3-20250601-05.csv", "\n"), ("Telecom-4-20250601-05.csv.tmp", "\n")]:
        with open(f"{work}/landing/{name}", "w", newline="") as f:
            f.write("".join(text + end for text in lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        for _ in range(2):
            jobs.landing_to_reports(spark, f"{work}/landing", f"{work}/job", f"{work}/reports", f"{work}/archive")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(os.listdir(f"{work}/landing")) == ["Telecom-4-20250601-05.csv.tmp", "telecom-3-20250601-05.csv"]
    assert sorted(f for _, _, fs in os.walk(f"{work}/archive") for f in fs if f.endswith(".csv")) == sorted(names)
    stored = jobs.RawStore(f"{work}/job/store").current_files(spark).collect()
    assert sorted((r.file_name, r.line_no, r.line, r.line_end) for r in stored) == sorted(
        (name, i + 1, text, "CRLF" if end == "\r\n" else "LF") for name, end in names.items()
        for i, text in enumerate(lines))


def test_no_saved_reports(spark):
    assert read_saved_reports(spark, tempfile.mkdtemp(prefix="none-")).count() == 0


def test_cloned_numbers_in_any_order(spark):
    sites = spark.createDataFrame(
        [("BTS-001", 0, 0), ("BTS-002", 120_000, 90_000), ("BTS-003", 0, 151_000), ("BTS-004", None, 5)],
        "station_id string, easting_m int, northing_m int")
    files = [
        (1, "Telecom-1-20250601-05.csv", D(2025, 6, 1, 6), [line(1, "0901", "BTS-001"), line(2, "0902", "BTS-001")]),
        (2, "Telecom-2-20250601-05.csv", D(2025, 6, 9, 6), [line(1, "0901", "BTS-002"), line(2, "0902", "BTS-004")]),
        (3, "Telecom-3-20250601-05.csv", D(2025, 6, 4, 6), [line(1, "0901", "BTS-003"), line(2, "0903", "BTS-003")]),
        (4, "Telecom-3-20250601-06.csv", D(2025, 6, 2, 6), [line(1, "0901", "BTS-003")]),
        (5, "Telecom-3-20250601-05.csv", D(2025, 6, 20, 6), [line(1, "0902", "BTS-003")])]  # 0901 wasn't there

    def alerts(batches):
        work = tempfile.mkdtemp(prefix="clones-")
        for batch in batches:  # every batch is a run of its own, as after a stop
            land(spark, f"{work}/landing", [r for d in batch for r in feed_rows(*d)])
            view = ClonedNumberAlerts(f"{work}/alerts", sites)
            jobs.run_to_end(spark, f"{work}/landing", f"{work}/job", {"clones": view})
        return sorted(map(tuple, view.read(spark).collect()))

    day = dt.date(2025, 6, 1)
    assert alerts([files[:1], files[1:4]]) == [("0901", day, 5, 151.0, ["BTS-001", "BTS-002", "BTS-003"])]
    expected = [("0902", day, 5, 151.0, ["BTS-001", "BTS-003"])]
    assert alerts([files]) == alerts([[f] for f in files]) == alerts([[f] for f in files[::-1]]) == expected
