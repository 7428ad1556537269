"""The relational reporting database and keyed report tables.

``to_report_table`` shapes a report to its target table; ``export_jdbc``
appends (or truncates and overwrites) through Spark's JDBC writer, matching
columns by name. ``upsert_partitioned`` keeps a keyed report table in Parquet
where a published row replaces the stored row of the same key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cdrlake.functions.periods import parse_month, parse_year
from cdrlake.schema import REPORT_TABLES
from cdrlake.session import checkpoint_dir

PERIOD_COLUMNS = {"report_month": parse_month, "report_year": parse_year}


def to_report_table(df: DataFrame, table: str, period: str | None = None,
                    run_date: dt.date | None = None) -> DataFrame:
    """Select and cast the report's columns for ``table``; fill period and run date.

    Columns the table lacks (such as ``total_call_seconds``) are dropped.
    ``run_date`` defaults to the day of the run.
    """
    cols = []
    for name, dtype in REPORT_TABLES[table]:
        if name == "run_date":
            value = F.lit(run_date) if run_date is not None else F.current_date()
            cols.append(value.cast(dtype).alias(name))
        elif name in PERIOD_COLUMNS:
            PERIOD_COLUMNS[name](period)
            cols.append(F.lit(period).cast(dtype).alias(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    return df.select(*cols)


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                mode: str = "append", batch_size: int = 1000,
                num_partitions: int | None = None) -> None:
    """Write ``df`` to a relational table through JDBC.

    ``append`` adds rows (the keyless report tables then hold re-runs twice);
    ``overwrite`` truncates the table and keeps its definition. Spark commits
    per partition; pass ``num_partitions=1`` when the load must be one commit.
    """
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def upsert_partitioned(spark: SparkSession, rows: DataFrame, target: str, keys: list[str],
                       partition_column: str) -> None:
    """Insert or replace ``rows`` by ``keys`` (NULL is a key value) in a Parquet table.

    Only partitions that ``rows`` touch are rewritten: their stored rows
    whose keys are not republished are kept, republished keys take the new
    values. The merged rows are checkpointed before the write, since the
    write replaces the files they were read from.
    """
    try:
        stored = spark.read.parquet(target)
    except AnalysisException:
        stored = None
    merged = rows
    if stored is not None:
        touched = rows.select(partition_column).distinct()
        kept = (stored.join(touched, partition_column, "left_semi")
                .join(rows.select(*keys), [stored[k].eqNullSafe(rows[k]) for k in keys],
                      "left_anti"))
        checkpoint_dir(spark)
        merged = rows.unionByName(kept.select(*rows.columns)).checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_column).parquet(target))


def read_keyed(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(target).select(*columns)
