"""Risk, tokens, places, calendars and loaded tables on small logs. All numbers and lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from cdrlake.operators.churn import churn_risk
from cdrlake.operators.movements import roaming_paths
from cdrlake.operators.pseudonyms import Tokens
from cdrlake.operators.quality import undelivered_hours
from cdrlake.plans import publish, warehouse
from cdrlake.plans.reports import station_folder_reports
from cdrlake.sources import warehouse as W
from cdrlake.sources.landing_log import cdr_records
from tests.builders import EDGE_FILES, log_frames
from tests.test_data_routes import save_files, save_log
from tests.test_scheduled_run import line

D = dt.datetime
SITES = "station_id string, easting_m int, northing_m int, in_service_from date, in_service_to date"


def activity(spark, months, silent_after=None):
    """Regular callers and one-off callers over some months of 2025."""
    draw = random.Random(6)
    made = []
    for m in range(1, months + 1):
        made += [(f"r{i}", m) for i in range(60) for _ in range(5)]
        made += [(f"o{m}-{i}", m) for i in range(40)]
        made += [(f"s{i}", m) for i in range(30) if draw.random() < 0.5]
    made = [(c, dt.date(2025, m, 3)) for c, m in made if not silent_after or m <= silent_after]
    return spark.createDataFrame([*made, (None, dt.date(2025, 1, 1)), ("x", None)],
                                 "caller_prefix_full string, file_date date")


def test_risk_is_learned_from_earlier_months_only(spark):
    found = {r.caller_prefix_full: r for r in churn_risk(activity(spark, 9), "2025-08").collect()}
    assert found["r1"].churn_risk < 0.1 < 0.8 < found["o8-1"].churn_risk
    assert found["r1"].n_records == 5 and not found["r1"].went_silent and found["o8-1"].went_silent
    assert "o7-1" not in found and None not in found and "x" not in found
    cut = {r.caller_prefix_full: r for r in churn_risk(activity(spark, 9, silent_after=8), "2025-08").collect()}
    assert cut.keys() == found.keys() and all(r.went_silent for r in cut.values())
    assert all(abs(cut[c].churn_risk - found[c].churn_risk) < 1e-6 for c in cut)


def test_risk_without_anything_to_learn_from(spark):
    assert {r.churn_risk for r in churn_risk(activity(spark, 2), "2025-01").collect()} == {0.5}
    steady = activity(spark, 3).where("caller_prefix_full LIKE 'r%'")
    assert {r.churn_risk for r in churn_risk(steady, "2025-03").collect()} == {0.0}
    assert churn_risk(steady, "2026-03").count() == 0


def test_tokens_are_keyed_and_the_key_stays_out(spark):
    lines = [line(1, "0901", "BTS-001"), line(2, "0320000001", "BTS-001"), line(3, "", "BTS-001"),
             line(4, "0901", "BTS-001") + ",free text"]
    log = save_log(spark, [(1, "Telecom-1-20250601-05.csv", D(2025, 6, 1), "LF", lines)])
    copies = []
    for secret in (b"made-up key", b"made-up key", b"k" * 90):
        folder = tempfile.mkdtemp(prefix="shared-")
        with open(f"{folder}/key", "wb") as f:
            f.write(secret)
        df = publish.pseudonymised_record_export(spark, log, f"{folder}/key", f"{folder}/copy")
        copies.append([tuple(r) for r in df.orderBy("line_no").collect()])
        expected = [hmac.new(secret, n.encode(), hashlib.sha256).hexdigest() for n in ("0901", "0320000001")]
        assert [r[2] for r in copies[-1]] == [*expected, None, expected[0]]
        assert {r[3] for r in copies[-1]} == {expected[1]}
    assert copies[0] == copies[1] and not {r[3] for r in copies[0]} & {r[3] for r in copies[2]}
    token = Tokens(spark, b"made-up key").of
    plan = spark.range(1).selectExpr("string(id) AS n").select(token(F.col("n")))._jdf.queryExecution().toString()
    pad = bytes(b ^ 0x36 for b in b"made-up key")
    assert all(text not in plan for text in ("made-up", pad.hex(), pad.hex().upper(), pad.decode("latin1")))


def test_paths_skip_repeats_and_unplaced_stations(spark):
    files = [(1, "Telecom-1-20250601-05.csv", D(2025, 6, 1), "LF", [line(1, "0901", s) for s in ("B", "A", "A")]),
             (2, "Telecom-1-20250601-06.csv", D(2025, 6, 1), "LF", [line(1, "0901", "B"), line(1, "0902", "C")]),
             (3, "Telecom-1-20250601-07.csv", D(2025, 6, 1), "LF", [line(1, "0901", "A"), line(1, "0903", "A")]),
             (4, "Telecom-ALL-20250601.csv", D(2025, 6, 1), "LF", [line(1, "0904", "A")])]
    sites = spark.createDataFrame([("A", 0, 0, None, None), ("B", 3000, 4000, None, None), ("C", 1, None, None, None)],
                                  SITES)
    found = {r.caller_prefix_full: (r.path, r.n_stations, r.span_km)
             for r in roaming_paths(cdr_records(*log_frames(spark, files)), sites).collect()}
    assert found == {"0901": (["A", "B", "A"], 2, 5.0), "0902": (["C"], 1, None), "0903": (["A"], 1, 0.0)}


def test_hours_of_service_without_delivery(spark):
    files = [(1, "Telecom-1-20250601-05.csv", D(2025, 6, 1), "LF", []),
             (2, "Telecom-1-20250601-05.csv", D(2025, 6, 2), "LF", []),
             (3, "Telecom-ALL-20250602.csv", D(2025, 6, 3), "LF", [line(1, "0901", "BTS-001")]),
             (4, "Telecom-2-20250601-7.csv", D(2025, 6, 3), "LF", [])]
    day = dt.date
    sites = spark.createDataFrame(
        [("BTS-001", 0, 0, day(2025, 6, 1), day(2025, 6, 2)), ("BTS-002", 0, 0, day(2025, 12, 31), None),
         ("BTS-003", 0, 0, None, day(2024, 12, 31)), ("BTS-004", 0, 0, None, None)], SITES)
    landed, lines = log_frames(spark, files)
    found = {(r.station_id, r.report_month): r for r in
             undelivered_hours(landed, cdr_records(landed, lines), sites, "2025").collect()}
    first = found.pop(("BTS-001", "2025-06"))
    assert (first.hours_expected, first.hours_missing) == (48, 23)
    assert first.missing_hours == [f"2025-06-01 {h:02}" for h in range(24) if h != 5]
    assert found.pop(("BTS-002", "2025-12")).missing_hours == [f"2025-12-31 {h:02}" for h in range(24)]
    assert {k[0] for k in found} == {"BTS-004"} and sum(r.hours_missing for r in found.values()) == 8760


def test_one_copy_of_each_record(spark):
    a, b, c = (line(i, "0901", "BTS-001") for i in (1, 2, 3))
    files = [(1, "Telecom-2-20250601-05.csv", D(2025, 6, 1), "LF", [a, a, b]),
             (2, "Telecom-1-20250601-06.csv", D(2025, 6, 1), "LF", [b]),
             (3, "Telecom-ALL-20250601.csv", D(2025, 6, 2), "LF", [a, b, c, ""]),
             (4, "Telecom-1-20250602-06.csv", D(2025, 6, 2), "LF", [a]),
             (5, "Telecom-x.csv", D(2025, 6, 2), "LF", [a, a])]
    log, target = save_log(spark, files), tempfile.mkdtemp(prefix="curated-")
    for _ in range(2):
        df = warehouse.deduplicated_record_load(spark, log, target)
        assert sorted((r.src_file, r.line_no, r.n_copies) for r in df.collect()) == [
            ("Telecom-1-20250601-06.csv", 1, 3), ("Telecom-1-20250602-06.csv", 1, 1),
            ("Telecom-2-20250601-05.csv", 1, 3), ("Telecom-ALL-20250601.csv", 3, 1), ("Telecom-x.csv", 1, 2)]


def test_questions_to_a_loaded_table(spark):
    folder = tempfile.mkdtemp(prefix="loaded-")
    with pytest.raises(FileNotFoundError):
        warehouse.sql_over_loaded_table(spark, folder, "SELECT 1")
    W.load_partitioned(cdr_records(*log_frames(spark, EDGE_FILES)), folder)
    name = W.register_partitioned(spark, "cdr_loaded_earlier", folder)
    before = sorted(os.walk(folder))
    later = spark.newSession()
    for location in (folder, name):
        query = "SELECT month, count(*) AS n FROM cdr WHERE year = '2025' GROUP BY month ORDER BY month"
        assert [tuple(r) for r in warehouse.sql_over_loaded_table(later, location, query).collect()] == [("01", 4), ("02", 2)]
        with pytest.raises(Exception, match="(?i)syntax"):
            warehouse.sql_over_loaded_table(later, location, f"DROP TABLE {name}")
        assert warehouse.loaded_table_answers(later, location).count() == 3 + 4 + 2 * 3
    assert sorted(os.walk(folder)) == before


def test_reports_from_a_folder_of_station_files(spark):
    folder, root = save_files([*EDGE_FILES, (9, "telecom-1-20250201-01.csv", None, "LF", ["x"])]), tempfile.mkdtemp()
    found = station_folder_reports(spark, folder, k=1, month="2025-02", report_root=root)
    assert sorted(map(tuple, found.where("report LIKE 'top%' OR report LIKE '%station_rev%'").collect())) == [
        ("monthly_station_revenue_report", "2025-02", "BTS-002", "total_records", 1.0),
        ("monthly_station_revenue_report", "2025-02", "BTS-002", "total_revenue", 900.0),
        ("monthly_station_revenue_report", "2025-02", "BTS-003", "total_records", 1.0),
        ("monthly_station_revenue_report", "2025-02", "BTS-003", "total_revenue", 90.0),
        ("top_callers_report", None, "0900000001", "total_calls", 2.0),
        ("top_callers_report", None, "0900000001", "total_transactions", 3.0),
        ("top_stations_report", None, "BTS-001", "total_duration_sec", 170.0),
        ("top_stations_report", None, "BTS-001", "total_records", 4.0)]
    assert sorted(os.listdir(root)) == ["revenue_by_service_2025", "revenue_by_station_202502", "top_callers",
                                        "top_stations", "traffic_202502"]
