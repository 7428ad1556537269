"""Reports, time columns and parsing on small delivery logs built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from cdrlake.operators import analytics as A
from cdrlake.operators import rating, reports
from cdrlake.sources.landing_log import cdr_records
from tests.builders import EDGE_FILES, T0, log_frames


@pytest.fixture(scope="module")
def edge(spark):
    return cdr_records(*log_frames(spark, EDGE_FILES)).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_callers_tie_break(edge):
    assert rows(reports.top_callers(edge, 2)) == [("0900000001", 3, 2), ("0900000002", 3, 1)]
    assert rows(reports.top_callers(edge, 1)) == [("0900000001", 3, 2)]
    with pytest.raises(ValueError):
        reports.top_callers(edge, 0)


def test_top_stations(edge):
    assert rows(reports.top_stations(edge, 10)) == [
        ("BTS-001", 4, 170), ("BTS-002", 3, 55), ("BTS-003", 2, 18)]


def test_traffic_month(edge):
    got = sorted(rows(reports.traffic_by_month(edge, "2025-01")))
    assert got == [("Call", 2, 125, 2.08), ("Data", 1, 0, 0.0), ("SMS", 1, 0, 0.0)]
    assert reports.traffic_by_month(edge, "2025-06").count() == 0


def test_revenue_reports(edge):
    assert rows(reports.revenue_by_service(edge, "2025")) == [
        ("Data", 1300.0, 2), ("Call", 690.0, 3), ("SMS", 350.0, 1)]
    assert rows(reports.revenue_by_station(edge, "2025-01")) == [
        ("BTS-001", 900.0, 2), ("BTS-002", 450.0, 2)]
    assert reports.revenue_by_station(edge, "2025-06").count() == 0


@pytest.mark.parametrize("bad", ["2025-6", "2025-06-01", "25-06", "2025-13", None])
def test_bad_month_rejected(edge, bad):
    with pytest.raises(ValueError):
        reports.revenue_by_station(edge, bad)


def test_days_and_arrivals(edge):
    assert [r.file_date for r in reports.available_days(edge).collect()] == [
        dt.date(2024, 12, 31), dt.date(2025, 1, 1), dt.date(2025, 2, 1)]
    assert rows(reports.hourly_arrivals(edge, 2)) == [
        (dt.date(2024, 12, 31), 23, 1, 2, False), (dt.date(2025, 1, 1), 0, 2, 2, True)]


def test_impossible_date_leaves_time_null(edge):
    r = edge.where("src_file = 'Telecom-ALL-20250230.csv'").first()
    assert (r.file_station, r.file_date, r.file_hour, r.year, r.month) == (None,) * 5
    h = edge.where("src_file = 'Telecom-1-20241231-23.csv'").first()
    assert (h.file_station, h.file_date, h.file_hour, h.year, h.month) == (
        1, dt.date(2024, 12, 31), 23, "2024", "12")
    d = edge.where("src_file = 'Telecom-ALL-20250201.csv'").first()
    assert (d.file_station, d.file_date, d.file_hour) == (None, dt.date(2025, 2, 1), None)


def test_rating_half_even_and_zero_seconds(spark):
    tariff = spark.createDataFrame(
        [("Call", 275.0, 60), ("SMS", 350.0, None), ("Data", 40.0, 1)],
        "service_type string, rate double, unit_seconds int")
    cdr = spark.createDataFrame(
        [("Call", 60), ("Call", 6), ("Call", 18), ("Call", 0), ("SMS", None), ("Data", 10),
         ("VoLTE", 10), (None, 5), ("Call", None)], "service_type string, duration int")
    got = [r.rated_cost for r in rating.rate_usage(cdr, tariff).collect()]
    assert got == [275.0, 28.0, 82.0, 5.0, 350.0, 400.0, None, None, None]


# Made-up odd deliveries: a re-send, a partial upload, a lower-case name, an
# unpadded hour, junk lines and an empty file.
ODD_FILES = [
    (10, "Telecom-7-20250301-05.csv", T0, "CRLF", [
        "call_id,caller,receiver,duration,service_type,cost,station_id",
        "007000000000000001,0900000001,0320000001,12.5,call,n/a,bts-007",
        "",
        "007000000000000002,0900000002,0320000002",
        "007000000000000003,,0320000003,-1,SMS ,+250,BTS-007,extra text, with commas",
        "007000000000000003,,0320000003,-1,SMS ,+250,BTS-007,extra text, with commas"]),
    (11, "Telecom-7-20250301-05.csv", T0 + dt.timedelta(days=3), "LF", [
        "007000000000000001,0900000001,0320000001,40,Call,200,BTS-007"]),
    (12, "Telecom-8-20250301-05.csv.tmp", T0, "LF", ["x"]),
    (13, "telecom-8-20250301-05.csv", T0, "LF", ["x"]),
    (14, "Telecom-8-20250301-5.csv", T0, "LF", ["008000000000000001,0900000009,0320000001,5,Data,50,BTS-008"]),
    (15, "Telecom-9-20250301-06.csv", T0, "LF", []),
]


def test_odd_deliveries(spark):
    landed, lines = log_frames(spark, ODD_FILES)
    recs = cdr_records(landed, lines)
    got = sorted(rows(recs.select("src_file", "line_no", "duration", "service_type", "cost",
                                  "station_id", "file_hour")), key=lambda r: (r[0], r[1]))
    # The re-send replaces the first delivery; the unpadded hour is loaded but undated.
    assert got == [
        ("Telecom-7-20250301-05.csv", 1, 40, "Call", 200.0, "BTS-007", 5),
        ("Telecom-8-20250301-5.csv", 1, 5, "Data", 50.0, "BTS-008", None),
    ]
    first = cdr_records(landed.where("delivery_id <> 11"), lines, complete=False)
    parsed = {r.line_no: r for r in first.where("src_file = 'Telecom-7-20250301-05.csv'").collect()}
    assert sorted(parsed) == [1, 2, 4, 5, 6]
    assert parsed[1].call_id == "call_id" and parsed[1].duration is None
    assert (parsed[2].duration, parsed[2].service_type, parsed[2].cost, parsed[2].station_id) == (
        None, "call", None, "bts-007")
    assert (parsed[4].duration, parsed[4].cost, parsed[4].station_id) == (None, None, None)
    assert (parsed[5].caller_prefix_full, parsed[5].duration, parsed[5].service_type,
            parsed[5].cost, parsed[5].station_id) == (None, -1, "SMS ", 250.0, "BTS-007")
    assert A.service_mix_by_station(first).where("station_id = 'BTS-007'").first() == Row(
        station_id="BTS-007", n_call=0, n_sms=0, n_data=0, n_other=2)


@pytest.mark.parametrize("complete", [True, False])
def test_loading_as_of_a_moment(spark, complete):
    landed, lines = log_frames(spark, ODD_FILES)
    before = cdr_records(landed, lines, landed_before=T0 + dt.timedelta(days=1),
                         complete=complete)
    assert before.where("src_file = 'Telecom-7-20250301-05.csv'").count() == 5
