"""Small delivery logs built inside tests."""

from __future__ import annotations

import datetime as dt

from cdrlake.schema import CDR_LINES_SCHEMA, LANDED_FILES_SCHEMA


def log_frames(spark, deliveries):
    """``deliveries``: (delivery_id, file_name, landed_at, line_end, [lines]) tuples."""
    landed = spark.createDataFrame(
        [(d, n, t, e) for d, n, t, e, _ in deliveries], LANDED_FILES_SCHEMA)
    lines = spark.createDataFrame(
        [(d, n, i + 1, text) for d, n, _, _, ls in deliveries for i, text in enumerate(ls)],
        CDR_LINES_SCHEMA)
    return landed, lines


T0 = dt.datetime(2025, 1, 1, 0, 30)

# The nine-row edge set: five files, one of them with an impossible date.
EDGE_FILES = [
    (1, "Telecom-1-20241231-23.csv", T0, "CRLF", [
        "001000000000000001,0900000001,0320000009,60,Call,300,BTS-001",
        "001000000000000002,0900000002,0320000009,0,SMS,250,BTS-001"]),
    (2, "Telecom-1-20250101-00.csv", T0 + dt.timedelta(hours=1), "LF", [
        "001000000000000001,0900000001,0320000008,100,Call,500,BTS-001",
        "001000000000000002,0900000003,0320000008,10,Data,400,BTS-001"]),
    (3, "Telecom-2-20250101-00.csv", T0 + dt.timedelta(hours=1), "LF", [
        "002000000000000001,0900000002,0320000007,25,Call,100,BTS-002",
        "002000000000000002,0900000002,0320000007,0,SMS,350,BTS-002"]),
    (4, "Telecom-ALL-20250201.csv", T0 + dt.timedelta(days=32), "LF", [
        "002000000000000003,0900000001,0320000006,30,Data,900,BTS-002",
        "003000000000000001,0900000003,0320000006,18,Call,90,BTS-003"]),
    (5, "Telecom-ALL-20250230.csv", T0 + dt.timedelta(days=60), "LF", [
        "003000000000000002,0900000004,0320000005,0,SMS,500,BTS-003"]),
]
