"""The job registry and the command line."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

from cdrlake import jobs
from cdrlake.__main__ import _value, main


def test_registry_names_match_functions():
    for name, job in jobs.JOBS.items():
        assert job.__name__ == name


def test_telephone_numbers_stay_text():
    assert [_value(t) for t in ("0", "10", "-3", "0900000001", "0900000001,12", "2025-06")] == [
        0, 10, -3, "0900000001", "0900000001,12", "2025-06"]


def test_command_line_writes_a_job_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "stations")
    assert main(["top_stations_report", sf001, "--param", "k=3", "--out", out,
                 "--format", "csv"]) == 0
    rows = []
    for part in sorted(glob.glob(os.path.join(out, "*.csv"))):
        with open(part, encoding="utf-8") as f:
            rows.extend(csv.DictReader(f))
    expected = [tuple(map(str, r)) for r in jobs.run(spark, "top_stations_report", sf001, k=3)
                .collect()]
    assert [(r["station_id"], r["total_records"], r["total_duration_sec"]) for r in rows] == expected
