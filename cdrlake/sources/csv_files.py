"""Headerless CDR CSV files in a folder: the format stations deliver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.functions.fields import fields_from_parts, split_line
from cdrlake.functions.names import file_time_columns


def read_cdr(spark: SparkSession, path: str | list[str], glob: str | None = None,
             parts: bool = False) -> DataFrame:
    """Typed records from CSV files, each with its source file and file-name time.

    One scan covers a list of folders (duplicates kept). ``glob`` selects files
    by name at the top level. Lines end with LF or CRLF and are parsed like
    those of the delivery log. Time comes from ``_metadata.file_name``, which
    lets a month filter skip whole files before they are read. ``parts`` dates the
    numbered parts of a day that compaction wrote.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    line = F.regexp_replace("value", r"\r\z", "")
    lines = reader.text(path).select(line.alias("line"), F.col("_metadata.file_name").alias("src_file"))
    split = lines.where(F.col("line") != "").select(split_line(F.col("line")).alias("_parts"), "src_file")
    return (split.select(*fields_from_parts(F.col("_parts")), "src_file")
            .withColumns(file_time_columns(F.col("src_file"), parts)))
