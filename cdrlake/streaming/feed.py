"""Sources of the landing feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("line_end", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Spark skips files older than the newest one by more than this; a thousand years leaves none out.
NO_AGE_LIMIT = "365000d"


def feed_stream(spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landing feed (Parquet files, taken oldest first), each row with its file's path.

    Files are never ignored for age, so a replay of old deliveries is still read.
    """
    reader = (spark.readStream.schema(FEED_SCHEMA).option("maxFileAge", NO_AGE_LIMIT)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(feed_dir).select("*", F.col("_metadata.file_path").alias("path"))


def station_file_stream(spark: SparkSession, landing_dir: str, glob: str = "Telecom-*.csv",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of station CSV files dropped in ``landing_dir``, for ``numbered_lines``.

    Files of any size are split over tasks. Spark's file sources skip zero-byte
    files, so an empty upload is not seen on this path; the Parquet feed carries it.
    """
    reader = (spark.readStream.format("text").option("lineSep", "\n")
              .option("pathGlobFilter", glob).option("maxFileAge", NO_AGE_LIMIT))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(landing_dir).select(
        "value", *(F.col(f"_metadata.{c}").alias(c) for c in (
            "file_path", "file_name", "file_modification_time", "file_block_start")))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Landing-feed rows from a batch of ``station_file_stream``.

    Each file becomes a delivery: its id is a hash of path and modification
    time, ``landed_at`` the modification time, and its terminator CRLF if every
    line has one. A line's number comes from its place in its part of the file
    and the number of lines in the parts before, so no file is sorted. The batch
    must be persisted, since both steps need the same parts.
    """
    lines = lines.withColumn("place", F.monotonically_increasing_id())  # counts up within a part
    file, part = ["file_path", "file_modification_time"], "file_block_start"
    parts = lines.groupBy(*file, part).agg(
        F.min("place").alias("first"), F.count("*").alias("n"), F.bool_and(F.col("value").endswith("\r")).alias("crlf"))
    whole = Window.partitionBy(*file)
    before = F.sum("n").over(whole.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(*file, part, (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"),
                         F.bool_and("crlf").over(whole).alias("crlf"))
    return lines.join(parts, [*file, part]).select(
        F.xxhash64(*file).alias("delivery_id"), "file_name",
        F.col("file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.when(F.col("crlf"), "CRLF").otherwise("LF").alias("line_end"),
        (F.col("place") + F.col("shift")).cast("int").alias("line_no"),
        F.when(F.col("crlf"), F.substring("value", F.lit(1), F.length("value") - 1)).otherwise(F.col("value")).alias("line"),
        F.col("file_path").alias("path"))
