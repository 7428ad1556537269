"""The curated warehouse: a Parquet table of call records partitioned by
string ``year`` and ``month``, plus raw-table registration and compaction.

Writes use a REBALANCE hint on the partition columns: adaptive execution then
cuts each month into tasks of the advisory size, so a month is never written
by one task and no task writes a file for every month (the small-file
problem the hourly feed otherwise causes).
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdrlake.functions.fields import DECIMAL_NUMBER, WHOLE_NUMBER
from cdrlake.functions.periods import parse_month, parse_year
from cdrlake.schema import PARTITIONED_SCHEMA, RECORD_COLUMNS
from cdrlake.session import hadoop_path

PARTITION_COLUMNS = ["year", "month"]


def load_partitioned(cdr: DataFrame, target: str) -> None:
    """Write records into the year/month table, replacing only the partitions present.

    Undated records go to the NULL/NULL partition and are kept. Loading the
    same input twice leaves the same table.
    """
    rows = cdr.select(*RECORD_COLUMNS, *PARTITION_COLUMNS)
    (rows.hint("rebalance", *PARTITION_COLUMNS)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS)
     .parquet(target))


def replace_month(cdr: DataFrame, target: str, month: str) -> None:
    """Put the records that ``cdr`` has of a month in place of the table's.

    Without any, the month's partition is emptied.
    """
    y, m = parse_month(month)
    rows = cdr.where((F.col("year") == y) & (F.col("month") == m))
    if rows.isEmpty():
        (rows.select(*RECORD_COLUMNS).write.mode("overwrite")
         .parquet(f"{target.rstrip('/')}/year={y}/month={m}"))
    else:
        load_partitioned(rows, target)


def read_partitioned(spark: SparkSession, target: str, year: str | None = None,
                     month: str | None = None) -> DataFrame:
    """Scan the table; a year or month filter prunes to those partition folders.

    The declared schema keeps partition values as zero-padded strings.
    """
    df = spark.read.schema(PARTITIONED_SCHEMA).parquet(target)
    if month is not None:
        y, m = parse_month(month)
        return df.where((F.col("year") == y) & (F.col("month") == m))
    if year is not None:
        return df.where(F.col("year") == parse_year(year))
    return df


def is_loaded(spark: SparkSession, target: str) -> bool:
    """True if the folder has partitions of the table."""
    fs, found = hadoop_path(spark, f"{target.rstrip('/')}/year=*")
    return bool(fs.globStatus(found))


def register_partitioned(spark: SparkSession, table: str, target: str) -> str:
    """Register a catalog table over the partitioned folder, if absent.

    The table reads the folder in place; partitions are discovered from it.
    An existing table of that name must already point at ``target``;
    nothing is ever dropped.
    """
    if spark.catalog.tableExists(table):
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
        location = next((r.data_type for r in rows if r.col_name == "Location"), None)
        if location is None or location.rstrip("/") != _qualified(spark, target).rstrip("/"):
            raise ValueError(f"table {table} exists at {location}, not at {target}")
    else:
        cols = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}"
                         for f in PARTITIONED_SCHEMA.fields)
        spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet "
                  f"PARTITIONED BY (year, month) LOCATION '{target}'")
    refresh_partitions(spark, table)
    return table


def _qualified(spark: SparkSession, path: str) -> str:
    fs, found = hadoop_path(spark, path)
    return fs.makeQualified(found).toString()


def refresh_partitions(spark: SparkSession, table: str) -> None:
    """Make the catalog see partition folders written since the table was registered."""
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)


RAW_RECORDS_VIEW = r"""
CREATE VIEW IF NOT EXISTS {name} AS
SELECT nullif(get(part, 0), '') AS call_id, nullif(get(part, 1), '') AS caller_prefix,
       nullif(get(part, 2), '') AS receiver_prefix,
       CASE WHEN get(part, 3) RLIKE r'{whole}' THEN try_cast(get(part, 3) AS INT) END AS duration,
       nullif(get(part, 4), '') AS service_type,
       CASE WHEN get(part, 5) RLIKE r'{decimal}' THEN try_cast(get(part, 5) AS DOUBLE) END AS cost,
       nullif(get(part, 6), '') AS station_id
FROM (SELECT split(line, ',', -1) AS part
      FROM (SELECT regexp_replace(value, r'\r\z', '') AS line FROM {name}_lines) WHERE line <> '')
"""


def register_raw(spark: SparkSession, database: str, table: str, path: str) -> str:
    """Create the database and a table of call records over the raw store, if absent.

    The lines are an external table, ``<table>_lines``, that reads the files in
    place. ``table`` is a view that parses them like the delivery log: a field
    that does not parse becomes NULL while its row stays.
    """
    name = f"{database}.{table}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name}_lines (value STRING) USING text "
              f"OPTIONS (lineSep '\\n') LOCATION '{path}'")
    spark.sql(RAW_RECORDS_VIEW.format(name=name, whole=WHOLE_NUMBER, decimal=DECIMAL_NUMBER))
    return name


def _local_path(path: str) -> str:
    parsed = urlparse(path)
    raw = parsed.path if parsed.scheme in ("", "file") else path
    return os.path.normpath(os.path.abspath(raw)) if parsed.scheme in ("", "file") else raw


def check_outside(dst: str, inputs: list[str]) -> None:
    """Raise ValueError when ``dst`` equals or lies inside one of ``inputs``."""
    d = _local_path(dst).rstrip("/") + "/"
    for src in inputs:
        s = _local_path(src).rstrip("/") + "/"
        if d.startswith(s):
            raise ValueError(f"destination {dst} lies inside input {src}")


def compact_daily(hourly_lines: DataFrame, dst: str, inputs: list[str]) -> None:
    """Write hourly station lines as one partition per day, keeping every line.

    ``hourly_lines`` has file_date, file_hour, file_station and line. Rows of
    one day land under ``file_date=<day>``; the hour and station stay columns,
    so nothing the file name said is lost.
    """
    check_outside(dst, inputs)
    (hourly_lines.select("file_date", "file_hour", "file_station", "line")
     .hint("rebalance", "file_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_date").parquet(dst))


COMPACTED_SCHEMA = T.StructType([
    T.StructField("file_hour", T.IntegerType()),
    T.StructField("file_station", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("file_date", T.DateType()),
])


def read_compacted(spark: SparkSession, dst: str) -> DataFrame:
    return (spark.read.schema(COMPACTED_SCHEMA).parquet(dst)
            .select("file_date", "file_hour", "file_station", "line"))


def directory_inventory(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files and bytes under a folder (top level), without reading file contents."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select("path", "length")
    return files.agg(F.count(F.lit(1)).alias("n_files"),
                     F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("n_bytes"))


def compact_daily_csv(hourly_lines: DataFrame, dst: str, inputs: list[str],
                      n_ranges: int | None = None,
                      max_lines_per_file: int = 2_000_000) -> list[str]:
    """Write each day's hourly lines as ``Telecom-ALL-<YYYYMMDD>.csv`` files under ``dst``.

    ``hourly_lines`` has file_date, src_file, line_no and line. Within a day,
    lines follow file-name order, then line order, as a plain concatenation
    of the hourly files would. A day of more than ``max_lines_per_file`` lines
    is cut between hourly files into parts with ``-<k>`` suffixes in order, each
    written by its own task; ``n_ranges`` sets the limit to that share of all
    lines. Lines end with CRLF. Returns the written file paths.

    Running again replaces the files. If ``dst`` has parts of a day that would
    stay beside the new ones, a FileExistsError says so and nothing is replaced.
    """
    check_outside(dst, inputs)
    spark = hourly_lines.sparkSession
    if n_ranges:
        max_lines_per_file = max(1, -(-hourly_lines.count() // n_ranges))
    lines = hourly_lines.select(F.date_format("file_date", "yyyyMMdd").alias("day"), "src_file", "line_no", "line")
    earlier = Window.partitionBy("day").orderBy("src_file").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    files = (lines.groupBy("day", "src_file").agg(F.count(F.lit(1)).alias("n"))
             .select("day", "src_file", F.floor(before / max_lines_per_file).alias("part")))
    staging = f"{dst.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    # The writer needs rows grouped by day and part. This sort satisfies that, so
    # Spark adds no sort of its own that could reorder the lines of a day.
    (lines.join(files, ["day", "src_file"])
     .repartition("day", "part").sortWithinPartitions("day", "part", "src_file", "line_no")
     .select("day", "part", "line")
     .write.option("lineSep", "\r\n").partitionBy("day", "part").text(staging))
    fs, root = hadoop_path(spark, staging)
    parts = {}
    for status in fs.globStatus(hadoop_path(spark, f"{staging}/day=*/part=*/part-*")[1]):
        path = status.getPath()
        day, part = (folder.getName().split("=")[1] for folder in (path.getParent().getParent(), path.getParent()))
        parts.setdefault(day, []).append((int(part), path))
    moves = {}
    for day, found in sorted(parts.items()):
        for k, (_, path) in enumerate(sorted(found, key=lambda x: x[0]), start=1):
            suffix = "" if len(found) == 1 else f"-{k}"
            moves[f"Telecom-ALL-{day}{suffix}.csv"] = path
    there = [s.getPath().getName() for s in fs.globStatus(hadoop_path(spark, f"{dst.rstrip('/')}/Telecom-ALL-*.csv")[1])]
    stale = sorted(n for n in there if n not in moves and n[len("Telecom-ALL-"):][:8] in parts)
    if stale:
        fs.delete(root, True)
        raise FileExistsError(f"{dst} holds other parts of the same days: {', '.join(stale[:10])}")
    jvm = spark.sparkContext._jvm
    files_at = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    replace = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 1)
    replace[0] = getattr(jvm.org.apache.hadoop.fs, "Options$Rename").OVERWRITE
    written = []
    for name, path in moves.items():
        target = hadoop_path(spark, f"{dst.rstrip('/')}/{name}")[1]
        files_at.rename(path, target, replace)
        written.append(target.toString())
    fs.delete(root, True)
    return written
