"""The delivery log: what landed (``landed_files``) and its lines (``cdr_lines``).

A name can be delivered more than once; the latest delivery (latest
``landed_at``, then largest ``delivery_id``) is the file's content. Only
names ``Telecom-*.csv`` (case-sensitive) are loaded into the raw store.

Scale notes. ``cdr_lines`` is the big table; ``landed_files`` is about 1/200
of it. Loaded lines are found by removing the *superseded* deliveries (only
re-sends, a few percent of files) with an anti-join, so the side that must
be shuffled or broadcast is the small one; adaptive execution broadcasts it
when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrlake.functions.fields import fields_from_parts, split_line
from cdrlake.functions.names import file_time_columns, is_station_file
from cdrlake.schema import CDR_LINES_SCHEMA, LANDED_FILES_SCHEMA, STATION_SITES_SCHEMA, TARIFF_SCHEMA
from cdrlake.session import hadoop_path
from cdrlake.sources.csv_files import read_cdr
from cdrlake.sources.warehouse import read_partitioned


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, or ``<data_dir>/<name>`` as ingest stores it.

    With a declared schema, other columns are left out.
    """
    path = f"{data_dir.rstrip('/')}/{name}"
    if not _holds(spark, path):
        path += ".parquet"
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _holds(spark: SparkSession, path: str) -> bool:
    """True if a file or folder matches ``path``, which may be a pattern."""
    fs, found = hadoop_path(spark, path)
    return bool(fs.globStatus(found))


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files", LANDED_FILES_SCHEMA)


def read_cdr_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cdr_lines", CDR_LINES_SCHEMA)


def read_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tariff", TARIFF_SCHEMA)


def read_station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_sites", STATION_SITES_SCHEMA)


def _newest_first() -> list[Column]:
    return [F.col("landed_at").desc(), F.col("delivery_id").desc()]


def delivery_order(landed: DataFrame) -> DataFrame:
    """Deliveries with ``n_deliveries`` and ``recency`` (1 = latest) per file name."""
    per_name = Window.partitionBy("file_name")
    return landed.select(
        "*",
        F.row_number().over(per_name.orderBy(*_newest_first())).alias("recency"),
        F.count(F.lit(1)).over(per_name).alias("n_deliveries"),
    )


def loaded_deliveries(landed: DataFrame) -> DataFrame:
    """The latest delivery of each ``Telecom-*.csv`` name (the raw store's files)."""
    station = landed.where(is_station_file(F.col("file_name")))
    latest = station.groupBy("file_name").agg(
        F.max(F.struct("landed_at", "delivery_id", "line_end")).alias("d"))
    return latest.select(
        F.col("d.delivery_id").alias("delivery_id"), "file_name",
        F.col("d.landed_at").alias("landed_at"), F.col("d.line_end").alias("line_end"))


def superseded_deliveries(landed: DataFrame) -> DataFrame:
    """Deliveries of a station file name for which a later delivery exists."""
    station = landed.where(is_station_file(F.col("file_name")))
    return (delivery_order(station).where(F.col("recency") > 1)
            .select("delivery_id"))


def loaded_lines(landed: DataFrame, lines: DataFrame,
                 landed_before: dt.datetime | None = None, complete: bool = True) -> DataFrame:
    """Lines (empty ones included) of the loaded deliveries.

    With ``landed_before``, the raw store is taken as it stood at that moment:
    only deliveries that had landed count, and the latest of those wins.

    ``complete`` states that ``landed`` lists every delivery present in
    ``lines`` (true for the log as stored). Then only the superseded
    deliveries are removed, an anti-join against the small side. Pass
    ``complete=False`` for a filtered delivery list: lines are then kept by a
    semi-join with the loaded deliveries themselves.
    """
    if not complete:
        source = landed if landed_before is None else landed.where(
            F.col("landed_at") < F.lit(landed_before))
        return lines.join(loaded_deliveries(source).select("delivery_id"), "delivery_id",
                          "left_semi")
    excluded = superseded_deliveries(
        landed if landed_before is None
        else landed.where(F.col("landed_at") < F.lit(landed_before)))
    if landed_before is not None:
        excluded = excluded.unionByName(
            landed.where(F.col("landed_at") >= F.lit(landed_before)).select("delivery_id"))
    station_lines = lines.where(is_station_file(F.col("src_file")))
    return station_lines.join(excluded, "delivery_id", "left_anti")


def parse_records(lines: DataFrame, *further: str) -> DataFrame:
    """Typed call records from raw lines: one row per non-empty line.

    Keeps malformed lines as rows with NULL in the fields that do not parse;
    header lines and repeated lines are ordinary records. Columns named in
    ``further`` are kept.
    """
    name = F.col("src_file")
    # Splitting in its own projection makes Spark split each line once; the
    # optimizer keeps the two projections apart rather than repeat the split.
    split = (lines.where(F.col("line") != "")
             .select("src_file", "line_no", *further, split_line(F.col("line")).alias("_parts")))
    return (split.select("src_file", "line_no", *further, *fields_from_parts(F.col("_parts")))
            .withColumns(file_time_columns(name)))


def cdr_records(landed: DataFrame, lines: DataFrame,
                landed_before: dt.datetime | None = None, complete: bool = True) -> DataFrame:
    """The canonical record frame of the raw store (see ``schema.RECORD_SCHEMA``)."""
    return parse_records(loaded_lines(landed, lines, landed_before, complete))


def records_from_dir(spark: SparkSession, data_dir: str,
                     landed_before: dt.datetime | None = None) -> DataFrame:
    """Records of what ``data_dir`` holds.

    That is the delivery log, an ingest store, a table loaded by year and
    month, or station CSV files. Only the first two know when a file landed.
    """
    root = data_dir.rstrip("/")
    if landed_before is None and not _holds(spark, f"{root}/cdr_lines*"):
        if _holds(spark, f"{root}/year=*"):
            return read_partitioned(spark, root)
        return read_cdr(spark, root, glob="Telecom-*.csv")
    return cdr_records(read_landed_files(spark, data_dir), read_cdr_lines(spark, data_dir),
                       landed_before)
