"""Streaming jobs on a small landing feed built here, arriving in three drops."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from cdrlake.streaming.feed import FEED_SCHEMA
from cdrlake.streaming.feed import numbered_lines, station_file_stream
from cdrlake.streaming.jobs import run_to_end

D = dt.datetime


def feed_rows(delivery_id, name, landed_at, lines, end="LF"):
    if not lines:
        return [(delivery_id, name, landed_at, end, None, None)]
    return [(delivery_id, name, landed_at, end, i + 1, line) for i, line in enumerate(lines)]


A = "Telecom-1-20250131-23.csv"
L1 = "001000000000000001,0900000001,0320000001,60,Call,300,BTS-001"
L2 = "001000000000000002,0900000002,0320000001,0,SMS,250,BTS-001"
L3 = "002000000000000001,0900000001,0320000002,10,Data,400,BTS-002"

DROPS = [
    # First drop: file A and a partial upload that must not load.
    feed_rows(1, A, D(2025, 2, 1, 0, 5), [L1, L2, ""])
    + feed_rows(2, "Telecom-2-20250131-23.csv.tmp", D(2025, 2, 1, 0, 6), ["junk"]),
    # Second drop: station 2's hour, an empty delivery, an undated name.
    feed_rows(3, "Telecom-2-20250131-23.csv", D(2025, 2, 1, 0, 9), [L3])
    + feed_rows(4, "Telecom-3-20250131-23.csv", D(2025, 2, 1, 0, 9), [])
    + feed_rows(5, "undated.csv", D(2025, 2, 1, 0, 30), [L3]),
    # Third drop, weeks later: A re-sent with a changed cost (late for January).
    feed_rows(6, A, D(2025, 2, 20, 8, 0), [L1.replace(",300,", ",330,")]),
]


def land(spark, feed_dir, rows):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(feed_dir)


def test_feed_views_follow_resends_and_restarts(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    feed, job, archive = f"{work}/landing", f"{work}/job", f"{work}/archive"
    views = ["station_totals", "hourly_arrivals", "monthly_revenue", "top_callers",
             "late_file_alerts", "landed_volume"]
    land(spark, feed, DROPS[0])
    p = run_to_end(spark, feed, job, views, archive_dir=archive)
    assert [tuple(r) for r in p.views["station_totals"].read(spark).collect()] == [
        ("BTS-001", 2, 60)]
    for rows in DROPS[1:]:
        land(spark, feed, rows)
        p = run_to_end(spark, feed, job, views, archive_dir=archive)
    final = {r.station_id: (r.n_records, r.total_duration_sec)
             for r in p.views["station_totals"].read(spark).collect()}
    assert final == {"BTS-001": (1, 60), "BTS-002": (1, 10)}
    arrivals = [tuple(r) for r in p.views["hourly_arrivals"].read(spark).collect()]
    assert arrivals == [(dt.date(2025, 1, 31), 23, 2, 150, False)]
    revenue = {(r.report_month, r.service_type): (r.n_records, r.total_revenue)
               for r in p.views["monthly_revenue"].read(spark).collect()}
    assert revenue == {("2025-01", "Call"): (1, 330.0), ("2025-01", "Data"): (1, 400.0)}
    alerts = [(r.delivery_id, r.report_month) for r in
              p.views["late_file_alerts"].read(spark).collect()]
    assert sorted(alerts) == [(1, "2025-01"), (3, "2025-01"), (4, "2025-01"), (6, "2025-01")]
    volume = {r.window_start: (r.n_deliveries, r.n_lines)
              for r in p.views["landed_volume"].read(spark).collect()}
    assert volume == {D(2025, 2, 1, 0, 0): (5, 5), D(2025, 2, 20, 8, 0): (1, 1)}
    store = sorted((r.file_name, r.line_no, r.line, r.line_end)
                   for r in p.store.current_files(spark).collect())
    assert store == [(A, 1, L1.replace(",300,", ",330,"), "LF"),
                     ("Telecom-2-20250131-23.csv", 1, L3, "LF")]
    # Nothing new: a further run changes nothing.
    again = run_to_end(spark, feed, job, views, archive_dir=archive)
    assert sorted(tuple(r) for r in again.views["station_totals"].read(spark).collect()) == [
        ("BTS-001", 1, 60), ("BTS-002", 1, 10)]
    assert os.path.isdir(archive)


def test_station_csv_folder_feeds_the_same_rows(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    with open(os.path.join(landing, A), "w", newline="") as f:
        f.write(L1 + "\r\n" + "\r\n" + L2 + "\r\n")
    with open(os.path.join(landing, "telecom-9-20250131-23.csv"), "w") as f:
        f.write(L3 + "\n")
    rows = []
    q = (station_file_stream(spark, landing).writeStream
         .foreachBatch(lambda df, _: rows.extend(numbered_lines(df.persist()).collect()))
         .option("checkpointLocation", tempfile.mkdtemp(prefix="ckpt-"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted((r.file_name, r.line_no, r.line, r.line_end) for r in rows) == [
        (A, 1, L1, "CRLF"), (A, 2, "", "CRLF"), (A, 3, L2, "CRLF")]


def test_delta_log_folds_snapshots_and_replays_idempotently(spark):
    from cdrlake.streaming.state import DeltaLogTable

    table = DeltaLogTable(tempfile.mkdtemp(prefix="state-"), ["k"], ["n", "s"], "n",
                          snapshot_every=2)
    deltas = [[("a", 1, 5), ("b", 2, 1)], [("a", 1, 1)], [("b", -2, -1), (None, 1, 1)],
              [("a", -1, 0)]]
    for batch_id, rows in enumerate(deltas):
        table.apply(spark, batch_id, spark.createDataFrame(rows, "k string, n int, s int"))
        if batch_id == 2:  # the same batch once more, as after a failure
            table.apply(spark, batch_id, spark.createDataFrame(rows, "k string, n int, s int"))
    got = sorted((r.k or "", r.n, r.s) for r in table.current(spark).collect())
    assert got == [("", 1, 1), ("a", 1, 6)]


def test_station_csv_drops_load_and_archive(spark):
    from cdrlake.streaming.jobs import ingest_station_files

    work = tempfile.mkdtemp(prefix="csvstream-")
    landing, archive = os.path.join(work, "landing"), os.path.join(work, "archive")
    os.makedirs(os.path.join(landing, "upload-1"))

    def drop(upload, name, lines):
        folder = os.path.join(landing, upload)
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("".join(line + "\r\n" for line in lines))

    def run():
        p, q = ingest_station_files(spark, f"{landing}/*", f"{work}/job",
                                    ["station_totals"], archive_dir=archive)
        q.awaitTermination()
        return p

    drop("upload-1", A, [L1, L2])
    drop("upload-1", "notes.txt", ["not a station file"])
    p = run()
    assert [tuple(r) for r in p.views["station_totals"].read(spark).collect()] == [
        ("BTS-001", 2, 60)]
    drop("upload-2", A, [L1])  # a re-send in a later upload replaces the first content
    drop("upload-2", "Telecom-2-20250131-23.csv", [L3])
    p = run()
    final = {r.station_id: (r.n_records, r.total_duration_sec)
             for r in p.views["station_totals"].read(spark).collect()}
    assert final == {"BTS-001": (1, 60), "BTS-002": (1, 10)}
    assert os.path.exists(os.path.join(landing, "upload-1", "notes.txt"))
