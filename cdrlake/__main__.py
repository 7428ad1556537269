"""Command line: run one job and show or save its result.

    python -m cdrlake monthly_station_revenue_report /data/cdr \
        --param month=2025-06 --out /reports/station_revenue_202506 --format csv

The session takes its master and settings from the environment (for
example ``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``).

``--param`` values are passed as strings, except whole numbers, which become
ints unless they begin with a 0. Without ``--out`` the first rows are shown untruncated.
"""

from __future__ import annotations

import argparse
import re
import sys

from cdrlake.jobs import JOBS, run
from cdrlake.session import build_session


def _value(text: str):
    return int(text) if re.fullmatch("0|-?[1-9][0-9]*", text) else text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cdrlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder with landed_files, cdr_lines and tariff")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(app_name=f"cdrlake-{args.job}")
    df = run(spark, args.job, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
