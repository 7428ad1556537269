"""Erasing all records of given telephone numbers from what has been loaded.

Each place is searched first; only partitions and files with such a record are written again.
A second run finds nothing and changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdrlake.functions.fields import split_line
from cdrlake.functions.numbers import written_as
from cdrlake.schema import CDR_LINES_SCHEMA, PARTITIONED_SCHEMA
from cdrlake.session import checkpoint_dir, hadoop_path

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
STORE_SCHEMA = T.StructType([*CDR_LINES_SCHEMA.fields, T.StructField("file_date", T.DateType()),
                             T.StructField("batch_id", T.IntegerType())])


def _about(caller: Column, receiver: Column, texts: list[str]) -> Column:
    return F.coalesce(caller.isin(*texts), F.lit(False)) | F.coalesce(receiver.isin(*texts), F.lit(False))


def _line_about(line: Column, texts: list[str]) -> Column:
    return _about(F.get(split_line(line), F.lit(1)), F.get(split_line(line), F.lit(2)), texts)


def erase_rows(table: DataFrame, path: str, found: Column, *partition: str) -> int:
    """Write the partitions of ``table`` again that have rows meeting ``found``, without these rows.

    ``table`` is the Parquet folder at ``path``. Returns the number of partitions written.
    """
    touched = table.where(found).select(*partition).distinct().collect()
    if not touched:
        return 0
    spark, first = table.sparkSession, partition[0]
    values = {r[first] for r in touched}
    near = F.col(first).isin(*(values - {None})) | (F.col(first).isNull() if None in values else F.lit(False))
    which = F.broadcast(spark.createDataFrame(touched, table.select(*partition).schema).alias("which"))  # a row a partition
    same = reduce(Column.__and__, (F.col(f"rows.{c}").eqNullSafe(F.col(f"which.{c}")) for c in partition))
    checkpoint_dir(spark)
    kept = table.where(near & ~found).alias("rows").join(which, same, "left_semi").checkpoint()
    (kept.hint("rebalance", *partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition).parquet(path))
    for row in set(touched) - set(kept.select(*partition).distinct().collect()):  # nothing is left of these
        folder = "/".join(f"{c}={NO_VALUE if row[c] is None else row[c]}" for c in partition)
        kept.drop(*partition).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")
    return len(touched)


def blank_lines(spark: SparkSession, archive: str, texts: list[str]) -> int:
    """Empty the lines about the numbers in archived files, and return the number of files changed.

    An archive holds station CSV files and Parquet files of a landing feed, at any depth. Lines
    keep their numbers, and each changed file replaces the old one under its name in one step.
    """
    changed = 0
    for kind, pattern, line in (("parquet", "*.parquet", "line"), ("text", "*.csv", "value")):
        reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
        if kind == "text":
            files = reader.option("lineSep", "\n").text(archive)
        elif reader.format("binaryFile").load(archive).select("path").isEmpty():
            continue
        else:
            files = reader.parquet(archive)
        columns, end = files.columns, F.when(F.col(line).endswith("\r"), "\r").otherwise("")
        about = _line_about(F.regexp_replace(line, r"\r\z", ""), texts)
        files = files.select("*", F.col("_metadata.file_path").alias("__path"), F.col("_metadata.file_block_start").alias("__block"))
        hits = files.where(about).select("__path", F.sha1("__path").alias("key")).distinct()
        paths = {r.key: r[0] for r in hits.collect()}
        if not paths:
            continue
        staging = f"{archive.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
        (files.withColumn("__place", F.monotonically_increasing_id())
         .join(F.broadcast(hits), "__path")  # a row a file
         .withColumn(line, F.when(about, end).otherwise(F.col(line)))
         .repartition("key").sortWithinPartitions("key", "__block", "__place").select(*columns, "key")
         .write.option("lineSep", "\n").partitionBy("key").format(kind).save(staging))
        fs, made = hadoop_path(spark, staging)
        jvm = spark.sparkContext._jvm
        rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
        replace = spark.sparkContext._gateway.new_array(rename, 1)
        replace[0] = rename.OVERWRITE
        at = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
        for status in fs.globStatus(hadoop_path(spark, f"{staging}/key=*/part-*")[1]):
            old = paths[status.getPath().getParent().getName().removeprefix("key=")]
            at.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(old)), replace)
        fs.delete(made, True)
        changed += len(paths)
    return changed


def erase_numbers(spark: SparkSession, numbers: Iterable[str], store: str, archive: str | None = None,
                  table: str | None = None) -> dict[str, int]:
    """Erase every record from or to the numbers; return how many partitions and files changed.

    ``store`` is an ingest store, ``archive`` the folder of its loaded files and ``table`` a
    table loaded by year and month. Superseded deliveries are searched too. A number is also
    found without its leading 0.
    """
    texts = sorted({t for n in numbers for t in written_as(n)})
    if not texts:
        return {}
    path = f"{store.rstrip('/')}/cdr_lines"
    changed = {"store": erase_rows(spark.read.schema(STORE_SCHEMA).parquet(path), path,
                                   _line_about(F.col("line"), texts), "file_date", "batch_id")}
    if archive:
        changed["archive"] = blank_lines(spark, archive, texts)
    if table:
        about = _about(F.col("caller_prefix_full"), F.col("receiver_prefix_full"), texts)
        changed["table"] = erase_rows(spark.read.schema(PARTITIONED_SCHEMA).parquet(table), table, about, "year", "month")
    return changed
