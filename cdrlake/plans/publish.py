"""Publishing jobs: shape reports to the reporting tables and deliver them."""

from __future__ import annotations

import datetime as dt
import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdrlake.functions.periods import month_label, parse_month
from cdrlake.operators import reports
from cdrlake.operators.pseudonyms import Tokens
from cdrlake.operators.topk import ranking_order
from cdrlake.plans.records import with_records
from cdrlake.schema import REPORT_TABLES
from cdrlake.session import checkpoint_dir, scratch_path
from cdrlake.sources import report_db
from cdrlake.sources.landing_log import records_from_dir
from cdrlake.sources.report_files import read_report, write_report


def traffic_table_rows(spark: SparkSession, data_dir: str, month: str = "2025-06",
                       jdbc_url: str | None = None, jdbc_properties: dict | None = None
                       ) -> DataFrame:
    """One month's traffic report shaped to ``traffic_by_date``; appended when a URL is given."""
    report = reports.traffic_by_month(records_from_dir(spark, data_dir), month)
    rows = report_db.to_report_table(report, "traffic_by_date", period=month)
    if jdbc_url:
        report_db.export_jdbc(rows, jdbc_url, "traffic_by_date", jdbc_properties)
    return rows


TRAFFIC_TABLE_ROWS_SQL = with_records("""
SELECT '2025-06' AS report_month, service_type, count(*) AS total_records,
  round(sum(CASE WHEN service_type = 'Call' THEN duration ELSE 0 END) / 60.0, 2) AS total_call_minutes
FROM records WHERE year = '2025' AND month = '06' GROUP BY service_type
""")


def top_callers_table_rows(spark: SparkSession, data_dir: str, k: int = 10,
                           run_date: dt.date | None = None, jdbc_url: str | None = None,
                           jdbc_properties: dict | None = None) -> DataFrame:
    """The top-callers report with its run date, shaped to ``top_callers``."""
    report = reports.top_callers(records_from_dir(spark, data_dir), k)
    rows = report_db.to_report_table(report, "top_callers", run_date=run_date)
    if jdbc_url:
        report_db.export_jdbc(rows, jdbc_url, "top_callers", jdbc_properties)
    return rows


def _schema(table: str, drop: tuple[str, ...] = ()) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in REPORT_TABLES[table] if n not in drop])


def report_database_export(spark: SparkSession, data_dir: str, report_root: str | None = None,
                           month: str = "2025-06", year: str = "2025",
                           jdbc_url: str | None = None, jdbc_properties: dict | None = None
                           ) -> DataFrame:
    """Save the five reports, read each back from its CSV parts, shape and deliver it.

    Returns the rows per target table as read back from the saved files,
    which is what is appended to the reporting database.
    """
    root = report_root or scratch_path(spark, "reports")
    cdr = records_from_dir(spark, data_dir)
    y, m = parse_month(month)
    saved = {
        "top_callers": (write_report(reports.top_callers(cdr), root, "top_callers"), None),
        "top_stations": (write_report(reports.top_stations(cdr), root, "top_stations"), None),
        "traffic_by_date": (write_report(reports.traffic_by_month(cdr, month), root,
                                         "traffic", y + m), month),
        "revenue_by_service": (write_report(reports.revenue_by_service(cdr, year), root,
                                            "revenue_by_service", year), year),
        "revenue_by_station": (write_report(reports.revenue_by_station(cdr, month), root,
                                            "revenue_by_station", y + m), month),
    }
    file_schemas = {
        "top_callers": _schema("top_callers", ("run_date",)),
        "top_stations": _schema("top_stations", ("run_date",)),
        "traffic_by_date": T.StructType([
            T.StructField("service_type", T.StringType()),
            T.StructField("total_records", T.LongType()),
            T.StructField("total_call_seconds", T.LongType()),
            T.StructField("total_call_minutes", T.DoubleType())]),
        "revenue_by_service": _schema("revenue_by_service", ("report_year",)),
        "revenue_by_station": _schema("revenue_by_station", ("report_month",)),
    }
    parts = []
    for table, (path, period) in saved.items():
        back = read_report(spark, path, file_schemas[table])
        shaped = report_db.to_report_table(back, table, period=period)
        if jdbc_url:
            report_db.export_jdbc(shaped, jdbc_url, table, jdbc_properties)
        parts.append(shaped.agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(table).alias("table_name"), F.lit(path).alias("source"),
                             "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def revenue_by_station_upsert(spark: SparkSession, data_dir: str, target: str | None = None,
                              runs: int = 2) -> DataFrame:
    """Publish every month's revenue-by-station report to a keyed table, ``runs`` times.

    All months are computed in one aggregation; each publication upserts by
    (report_month, station_id), so a re-run leaves one row per key.
    """
    path = target or scratch_path(spark, "revenue_by_station")
    cdr = records_from_dir(spark, data_dir).where(F.col("file_date").isNotNull())
    report = (cdr.groupBy(month_label(F.col("file_date")).alias("report_month"), "station_id")
              .agg(F.sum("cost").alias("total_revenue"),
                   F.count(F.lit(1)).alias("total_records")))
    checkpoint_dir(spark)
    report = report.checkpoint()  # one row per month and station; each publication reads it twice
    for _ in range(runs):
        report_db.upsert_partitioned(spark, report, path, ["report_month", "station_id"],
                                     "report_month")
    return (report_db.read_keyed(spark, path, ["report_month", "station_id", "total_revenue",
                                               "total_records"])
            .orderBy("report_month", *ranking_order(["total_revenue"], ["station_id"])))


REVENUE_BY_STATION_UPSERT_SQL = with_records("""
SELECT strftime(file_date, '%Y-%m') AS report_month, station_id, sum(cost) AS total_revenue,
       count(*) AS total_records
FROM records WHERE file_date IS NOT NULL GROUP BY 1, 2
ORDER BY 1, 3 DESC NULLS LAST, 2 ASC NULLS LAST
""")


def pseudonymised_record_export(spark: SparkSession, data_dir: str, key_file: str | None = None,
                                target: str | None = None) -> DataFrame:
    """Write a shareable copy of all records, with a token in place of each telephone number.

    The secret key is the content of ``key_file``, a file on the machine that starts
    the job. The same key gives the same tokens in every run. Without one, a new
    key is made and forgotten, so nobody can link the copy to another. The key is
    neither stored nor part of any plan. Returns the copy as read back.
    """
    if key_file is None:
        key = secrets.token_bytes(32)
    else:
        with open(key_file, "rb") as f:
            key = f.read()
    tokens, path = Tokens(spark, key), target or scratch_path(spark, "shared_records")
    (records_from_dir(spark, data_dir).select(
        "src_file", "line_no", tokens.of(F.col("caller_prefix_full")).alias("caller_token"),
        tokens.of(F.col("receiver_prefix_full")).alias("receiver_token"),
        "duration", "service_type", "cost", "station_id", "file_date", "file_hour")
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)
