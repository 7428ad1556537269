"""Bills, histories, settlement and invented files on small logs. All numbers and lines are made up for the tests."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime as D

import pytest

from cdrlake.operators.billing import bill_changes, range_settlement
from cdrlake.plans import subscribers, synthetic
from cdrlake.sources.csv_files import read_cdr
from cdrlake.sources.landing_log import read_cdr_lines, records_from_dir
from cdrlake.sources.number_history import number_history
from cdrlake.sources.station_files import write_station_files
from tests.builders import log_frames
from cdrlake.sources.warehouse import load_partitioned, read_partitioned
from cdrlake.streaming import jobs as streaming
from tests.test_data_routes import save_files, save_log


def text(call, caller="0900000001", receiver="0320000009", seconds=60, service="Call", cost=300):
    return f"{call:018d},{caller},{receiver},{seconds},{service},{cost},BTS-001"


FILES = [
    (1, "Telecom-1-20250110-08.csv", D(2025, 1, 10, 9), "LF", [text(1), text(1), text(2, cost=50), "broken", ""]),
    (2, "Telecom-ALL-20250110.csv", D(2025, 2, 3), "LF", [text(1), text(3, cost=7)]),  # merged, late
    (3, "Telecom-1-20250110-08.csv", D(2025, 3, 5), "LF", [text(2, cost=40)]),  # corrected
    (4, "Telecom-2-20250301-00.csv", D(2025, 3, 1, 1), "LF", [text(4, caller="0900000002", cost=9)]),
]


def test_bills_charge_once_and_credit_corrections(spark):
    landed, lines = log_frames(spark, FILES)
    bills = {m: {tuple(r) for r in bill_changes(landed, lines, m).collect()}
             for m in ("2025-01", "2025-02", "2025-03", "2025-04")}
    one = "0900000001"
    assert bills == {"2025-01": {(one, "2025-01", 350)}, "2025-02": {(one, "2025-01", 7)},
                     "2025-03": {(one, "2025-01", -10), ("0900000002", "2025-03", 9)}, "2025-04": set()}


def test_issued_bills_stay(spark):
    folder = tempfile.mkdtemp(prefix="cdrlake-bills-")
    first = save_log(spark, FILES[:2])
    later = save_log(spark, [*FILES, (5, "Telecom-3-20250111-00.csv", D(2025, 1, 12), "LF", [text(9)])])
    before = subscribers.caller_bills_with_adjustments(spark, first, f"{folder}/bills").collect()
    assert len(before) == 2
    for _ in range(2):
        after = subscribers.caller_bills_with_adjustments(spark, later, f"{folder}/bills").collect()
        assert {r for r in after if r.bill_month < "2025-03"} == set(before) and len(after) == 4


def test_bills_of_several_months_read_the_log_once(spark, monkeypatch):
    log, reads = save_log(spark, FILES), []

    def read(*args):
        reads.append(args)
        return read_cdr_lines(*args)

    monkeypatch.setattr(subscribers, "read_cdr_lines", read)
    assert subscribers.caller_bills_with_adjustments(spark, log).count() == 4
    assert len(reads) == 1


def test_station_files_keep_names_and_bytes(spark):
    folder = tempfile.mkdtemp(prefix="cdrlake-files-")
    rows = [("50%.csv", 2, "b\r"), ("50%.csv", 1, "\u00e4"), ("50%.csv", 3, ""), ("a.csv", 1, "x")]
    lines = spark.createDataFrame(rows, "src_file string, line_no int, line string")
    assert write_station_files(lines, folder) == 2
    found = {name: open(f"{folder}/{name}", "rb").read() for name in os.listdir(folder) if not name.startswith(".")}
    assert found == {"50%.csv": "\u00e4\nb\r\n\n".encode(), "a.csv": b"x\n"}
    with pytest.raises(FileExistsError, match="a.csv"):
        write_station_files(lines.where("src_file = 'a.csv'"), folder)
    assert len([name for name in os.listdir(folder) if not name.startswith(".")]) == 2


def test_history_reads_only_the_folders_of_its_numbers(spark):
    folder = tempfile.mkdtemp(prefix="cdrlake-history-")
    lines = [text(1), text(2, caller="900000001"), text(3, caller="0320000009"), text(4, receiver="00900000001"),
             text(5, caller="0900000003", receiver="0900000004"), "x,0900000001"]
    log = save_log(spark, [(1, "Telecom-1-20250110-08.csv", D(2025, 1, 10), "LF", lines)])
    first = subscribers.number_history_lookup(spark, log, "0900000004,0900000003", 0, f"{folder}/copy")
    assert {(r.number, r.role) for r in first.collect()} == {("0900000004", "receiver"), ("0900000003", "caller")}
    nowhere = f"{folder}/none"  # later lookups don't need the log
    assert subscribers.number_history_lookup(spark, nowhere, ["0900000004"], 0, f"{folder}/copy").count() == 1
    found = number_history(spark, f"{folder}/copy", ["0900000001", "0900000001", "0320000009", "0111111111", "0"])
    rows = {(r.number, r.role, r.line_no) for r in found.collect()}
    assert rows == {("0900000001", "caller", i) for i in (1, 2, 4, 6)} | {
        ("0320000009", "receiver", i) for i in (1, 2, 3)} | {("0320000009", "caller", 3)}
    assert found.count() == len(rows)
    files = number_history(spark, f"{folder}/copy", ["0900000004"])
    assert [r.line_no for r in files.collect()] == [5]
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert "folder#" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert number_history(spark, f"{folder}/copy", []).count() == 0


def test_numbers_are_erased_everywhere(spark):
    folder = tempfile.mkdtemp(prefix="cdrlake-erasure-")
    gone = [text(1), text(2, caller="900000001"), text(3, receiver="0900000001")]
    kept = [text(4, caller="0900000002"), "", "x", text(5, caller="00900000001"), "0900000001,a,b"]
    landing = save_files([(1, "Telecom-1-20250110-08.csv", D(2025, 1, 10), "CRLF", [gone[0], kept[0], gone[1], *kept[1:], gone[2]]),
                          (2, "Telecom-2-20250211-00.csv", D(2025, 2, 11), "LF", [gone[0]]),
                          (3, "Telecom-2-20250312-00.csv", D(2025, 3, 12), "LF", kept)])
    streaming.load_station_files(spark, landing, f"{folder}/work", f"{folder}/archive")
    store, table = f"{folder}/work/store", f"{folder}/table"
    load_partitioned(records_from_dir(spark, store), table)

    def files():
        return {f"{d}/{n}": os.stat(f"{d}/{n}").st_mtime_ns for root in (f"{store}/cdr_lines", f"{folder}/archive", table)
                for d, _, names in os.walk(root) for n in names if n[0] not in "._"}

    before = files()
    left = subscribers.caller_data_erasure(spark, store, ["0900000001", "0900000001", "0777777777"], f"{folder}/archive", table)
    assert {tuple(r) for r in left.collect()} == {
        *(("Telecom-1-20250110-08.csv", i, t) for i, t in zip((2, 4, 5, 6, 7), kept, strict=True)),
        *(("Telecom-2-20250312-00.csv", i, t) for i, t in enumerate(kept, 1))}
    assert sorted(r.call_id for r in read_partitioned(spark, table).collect()) == sorted(
        r.call_id for r in records_from_dir(spark, store).collect())
    after = files()
    archived = {os.path.basename(n): open(n, newline="").read() for n in after if n.endswith(".csv")}
    assert archived["Telecom-1-20250110-08.csv"] == "\r\n".join(["", kept[0], "", *kept[1:], "", ""])
    assert archived["Telecom-2-20250211-00.csv"] == "\n" and len(archived) == 3
    assert {n for n in before if "20250312" in n or "2025-03" in n or "month=03" in n} <= {n for n in after if before.get(n) == after[n]}
    subscribers.caller_data_erasure(spark, store, "0900000001", f"{folder}/archive", table)
    assert files() == after


def test_exchanged_callers_exchange_the_directions(spark):
    rows = [("0900000001", "0320000009", 60, "Call"), ("0320000009", "0900000001", 5, "SMS"),
            ("0900000001", "0900000002", 9, "Call"), ("900000001", "0320000009", 9, "Call")]
    for swap, expected in ((False, (0, 60, 1, 0)), (True, (60, 0, 0, 1))):
        lines = [text(i, b if swap else a, a if swap else b, s, k) for i, (a, b, s, k) in enumerate(rows)]
        _, log = log_frames(spark, [(1, "Telecom-1-20250110-08.csv", D(2025, 1, 10), "LF", lines * 2)])
        assert [tuple(r) for r in range_settlement(log).collect()] == [("2025-01", "032", "090", *expected)]


def test_invented_files_load_like_real_ones(spark, sf001):
    folder = tempfile.mkdtemp(prefix="cdrlake-invented-")
    made = synthetic.synthetic_station_files(spark, sf001, 5, f"{folder}/a")
    real = records_from_dir(spark, sf001).where("file_hour IS NOT NULL")
    counts = {tuple(r) for r in real.groupBy("src_file").count().collect()}
    assert {tuple(r) for r in made.groupBy("src_file").count().collect()} == counts
    assert set(os.listdir(f"{folder}/a")) - {n for n in os.listdir(f"{folder}/a") if n[0] == "."} == {n for n, _ in counts}
    columns = [c for c in made.columns if c not in ("src_file", "line_no")]
    loaded = read_cdr(spark, f"{folder}/a", glob="Telecom-*.csv").select(columns)
    assert loaded.exceptAll(made.select(columns)).count() == 0 == made.select(columns).exceptAll(loaded).count()
    used = real.selectExpr("explode(array(caller_prefix_full, receiver_prefix_full)) AS n")
    assert made.selectExpr("explode(array(caller_prefix_full, receiver_prefix_full)) AS n").join(used, "n", "left_semi").isEmpty()
    n = made.count()
    for kind, share in (("Call", 0.55), ("SMS", 0.20), ("Data", 0.25)):
        assert abs(made.where(f"service_type = '{kind}'").count() / n - share) < 3 / n**0.5
    assert made.where("NOT (call_id RLIKE '^[0-9]{18}$' AND caller_prefix_full RLIKE '^0[0-9]{9}$') OR cost % 1 != 0 "
                      "OR IF(service_type = 'SMS', duration != 0, duration NOT BETWEEN 5 AND 1800)").isEmpty()
    again = synthetic.synthetic_station_files(spark, sf001, 5)
    assert again.exceptAll(made).isEmpty()
    assert not synthetic.synthetic_station_files(spark, sf001, 6).exceptAll(made).isEmpty()
    with pytest.raises(FileExistsError):
        synthetic.synthetic_station_files(spark, sf001, 5, f"{folder}/a")
