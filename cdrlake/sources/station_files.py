"""Writing station CSV files under their own names."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlake.session import hadoop_path

NO_NAME = "__HIVE_DEFAULT_PARTITION__"  # what Spark calls it, too


def _write_mounted(lines: DataFrame, staging: str) -> None:
    """Write the files from the tasks; ``staging`` is a mounted folder.

    Hadoop starts a process for every file and folder that it makes on a mounted file
    system, which takes longer than writing the lines.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt, out, last = uuid.uuid4().hex, None, None
        for batch in batches:
            for name, rows in groupby(zip(*(c.to_pylist() for c in batch.columns), strict=True), itemgetter(0)):
                if out is None or name != last:
                    if out is not None:
                        out.close()
                        os.replace(out.name, f"{staging}/{last or NO_NAME}")
                    out, last = open(f"{staging}/_{attempt}", "wb"), name
                out.writelines((line or b"") + b"\n" for _, line in rows)
        if out is not None:
            out.close()
            os.replace(out.name, f"{staging}/{last or NO_NAME}")
        yield from ()

    lines.select("src_file", F.col("line").cast("binary")).mapInArrow(write, "done int").collect()


def write_station_files(lines: DataFrame, folder: str) -> int:
    """Write src_file, line_no and line as one CSV file per src_file; return the number of files.

    The files are written next to their place and renamed at the end. A name that
    is already in the folder is an error, and no file is moved.
    """
    spark, root = lines.sparkSession, folder.rstrip("/")
    staging = f"{root}/_staging-{uuid.uuid4().hex[:12]}"
    # The cost lies in the number of files, so the number of tasks doesn't follow their few bytes.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    lines = (lines.select("src_file", "line_no", "line").repartition(tasks, "src_file")
             .sortWithinPartitions("src_file", "line_no"))
    fs, made = hadoop_path(spark, staging)
    if fs.getUri().getScheme() == "file":
        fs.mkdirs(made)
        place = made.toUri().getPath()
        _write_mounted(lines, place)
        names = os.listdir(place)
        there = set(names) & set(os.listdir(os.path.dirname(place)))
        for name in [] if there else names:
            os.rename(f"{place}/{name}", f"{os.path.dirname(place)}/{name}")
    else:
        lines.select("src_file", "line").write.option("lineSep", "\n").partitionBy("src_file").text(staging)
        parts = [s.getPath() for s in fs.globStatus(hadoop_path(spark, f"{staging}/src_file=*/part-*")[1])]
        names = [p.getParent().getName().removeprefix("src_file=") for p in parts]
        targets = [hadoop_path(spark, f"{root}/{name}")[1] for name in names]
        there = {target.getName() for target in targets if fs.exists(target)}
        for part, target in [] if there else zip(parts, targets, strict=True):
            fs.rename(part, target)
    fs.delete(made, True)
    if there:
        raise FileExistsError(f"{folder} already has {', '.join(sorted(there)[:10])}")
    return len(names)
