"""The standard reports, saved as CSV under a report root.

Saved reports are folders ``<root>/<report>[_<period>]`` of CSV parts with a
header; saving again replaces the same report and period only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cdrlake.functions.periods import parse_month, parse_year
from cdrlake.operators import reports
from cdrlake.operators.topk import check_k, ranking_order
from cdrlake.plans.records import with_records
from cdrlake.session import hadoop_path, scratch_path
from cdrlake.sources.csv_files import read_cdr
from cdrlake.sources.landing_log import records_from_dir
from cdrlake.sources.report_files import read_report, report_path, show_whole, write_report
from cdrlake.sources.warehouse import read_partitioned


def _source(spark: SparkSession, data_dir: str, table: str | None, year: str | None = None,
            month: str | None = None) -> DataFrame:
    """Records from the raw log, or from the partitioned table when ``table`` is given.

    The table route reads only the partitions of the requested period, so a
    month's report touches a twelfth of a year's data; use it for repeated
    reporting once the data is loaded.
    """
    if table is None:
        return records_from_dir(spark, data_dir)
    return read_partitioned(spark, table, year=year, month=month)


def _save(df: DataFrame, report_root: str | None, name: str, period: str | None = None,
          ranked_by: str | None = None) -> DataFrame:
    """Save the report, under the session's warehouse if no folder is given, and return what was saved.

    Reading the few saved rows back spares a second pass over the records.
    """
    root = report_root or df.sparkSession.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/reports"
    saved = read_report(df.sparkSession, write_report(df, root, name, period), df.schema)
    return saved.orderBy(*ranking_order([ranked_by], df.columns[:1])) if ranked_by else saved


# Saved report -> folder name, group column with its measures, and the digits of its period.
SAVED_REPORTS = {
    "top_callers_report": (
        "top_callers", "caller_prefix_full string, total_transactions bigint, total_calls bigint", 0),
    "top_stations_report": (
        "top_stations", "station_id string, total_records bigint, total_duration_sec bigint", 0),
    "monthly_traffic_report": (
        "traffic", "service_type string, total_records bigint, total_call_seconds bigint, "
        "total_call_minutes double", 6),
    "yearly_service_revenue_report": (
        "revenue_by_service", "service_type string, total_revenue double, total_records bigint", 4),
    "monthly_station_revenue_report": (
        "revenue_by_station", "station_id string, total_revenue double, total_records bigint", 6),
}


def read_saved_reports(spark: SparkSession, report_root: str) -> DataFrame:
    """All saved reports in one table of report, period ('YYYY', 'YYYY-MM' or NULL), key, measure and value."""
    parts = []
    for report, (folder, columns, digits) in SAVED_REPORTS.items():
        path = report_path(report_root, folder, "[0-9]" * digits)
        fs, found = hadoop_path(spark, path)
        if not fs.globStatus(found):
            continue
        saved = read_report(spark, path, StructType.fromDDL(columns))
        period = F.regexp_extract(F.col("_metadata.file_path"), r"_([0-9]+)/[^/]*\z", 1)
        period = {0: F.lit(None).cast("string"), 4: period,
                  6: F.concat(F.left(period, F.lit(4)), F.lit("-"), F.right(period, F.lit(2)))}[digits]
        parts.append(reports.measure_rows(saved.withColumn("period", period), columns.split()[0], report=report,
                                          period=F.col("period")))
    if not parts:
        return spark.createDataFrame([], "report string, period string, key string, measure string, value double")
    return reduce(DataFrame.unionByName, parts)


def top_callers_report(spark: SparkSession, data_dir: str, k: int = 10,
                       report_root: str | None = None, table: str | None = None) -> DataFrame:
    """K callers with the most records of any service, with their voice-call count."""
    check_k(k)
    df = reports.top_callers(_source(spark, data_dir, table), k)
    return _save(df, report_root, "top_callers", ranked_by="total_transactions")


TOP_CALLERS_REPORT_SQL = with_records("""
SELECT caller_prefix_full, count(*) AS total_transactions,
       count(*) FILTER (WHERE service_type = 'Call') AS total_calls
FROM records GROUP BY caller_prefix_full
ORDER BY total_transactions DESC, caller_prefix_full ASC NULLS LAST LIMIT 10
""")


def top_stations_report(spark: SparkSession, data_dir: str, k: int = 10,
                        report_root: str | None = None, table: str | None = None) -> DataFrame:
    """K stations with the most records, with the seconds of all their services."""
    check_k(k)
    df = reports.top_stations(_source(spark, data_dir, table), k)
    return _save(df, report_root, "top_stations", ranked_by="total_records")


TOP_STATIONS_REPORT_SQL = with_records("""
SELECT station_id, count(*) AS total_records, CAST(sum(duration) AS BIGINT) AS total_duration_sec
FROM records GROUP BY station_id
ORDER BY total_records DESC, station_id ASC NULLS LAST LIMIT 10
""")


def monthly_traffic_report(spark: SparkSession, data_dir: str, month: str = "2025-06",
                           report_root: str | None = None, table: str | None = None) -> DataFrame:
    """One month's records per service with voice-call seconds and minutes."""
    y, m = parse_month(month)
    df = reports.traffic_by_month(_source(spark, data_dir, table, month=month), month)
    return _save(df, report_root, "traffic", y + m)


MONTHLY_TRAFFIC_REPORT_SQL = with_records("""
SELECT service_type, count(*) AS total_records,
  CAST(sum(CASE WHEN service_type = 'Call' THEN duration ELSE 0 END) AS BIGINT) AS total_call_seconds,
  round(sum(CASE WHEN service_type = 'Call' THEN duration ELSE 0 END) / 60.0, 2) AS total_call_minutes
FROM records WHERE year = '2025' AND month = '06'
GROUP BY service_type
""")


def yearly_service_revenue_report(spark: SparkSession, data_dir: str, year: str = "2025",
                                  report_root: str | None = None,
                                  table: str | None = None) -> DataFrame:
    """One year's revenue and record count per service, highest revenue first."""
    parse_year(year)
    df = reports.revenue_by_service(_source(spark, data_dir, table, year=year), year)
    return _save(df, report_root, "revenue_by_service", year, "total_revenue")


YEARLY_SERVICE_REVENUE_REPORT_SQL = with_records("""
SELECT service_type, sum(cost) AS total_revenue, count(*) AS total_records
FROM records WHERE year = '2025'
GROUP BY service_type ORDER BY total_revenue DESC NULLS LAST, service_type ASC NULLS LAST
""")


def monthly_station_revenue_report(spark: SparkSession, data_dir: str, month: str = "2025-06",
                                   report_root: str | None = None,
                                   table: str | None = None) -> DataFrame:
    """One month's revenue and record count per station, highest first, no limit."""
    y, m = parse_month(month)
    df = reports.revenue_by_station(_source(spark, data_dir, table, month=month), month)
    return _save(df, report_root, "revenue_by_station", y + m, "total_revenue")


MONTHLY_STATION_REVENUE_REPORT_SQL = with_records("""
SELECT station_id, sum(cost) AS total_revenue, count(*) AS total_records
FROM records WHERE year = '2025' AND month = '06'
GROUP BY station_id ORDER BY total_revenue DESC NULLS LAST, station_id ASC NULLS LAST
""")


def station_folder_reports(spark: SparkSession, folder: str, k: int = 10, month: str = "2025-06",
                           year: str = "2025", report_root: str | None = None) -> DataFrame:
    """Save all five reports from a folder of station CSV files; one row per report, group and measure.

    Only files directly in the folder are read whose names are ``Telecom-*.csv``. There may be
    very many, so each is opened once: the reports are made from a columnar copy of the records.
    """
    copy = scratch_path(spark, "station_records")
    read_cdr(spark, folder, glob="Telecom-*.csv").write.parquet(copy)
    cdr = spark.read.parquet(copy)
    made = {
        "top_callers_report": (reports.top_callers(cdr, k), None),
        "top_stations_report": (reports.top_stations(cdr, k), None),
        "monthly_traffic_report": (reports.traffic_by_month(cdr, month), month),
        "yearly_service_revenue_report": (reports.revenue_by_service(cdr, year), year),
        "monthly_station_revenue_report": (reports.revenue_by_station(cdr, month), month),
    }
    return reduce(DataFrame.unionByName, (
        reports.measure_rows(_save(df, report_root, SAVED_REPORTS[name][0], period and period.replace("-", "")),
                             df.columns[0], report=name, period=period) for name, (df, period) in made.items()))


def report_preview(spark: SparkSession, data_dir: str, month: str = "2025-06",
                   n: int = 20, show: bool = True) -> DataFrame:
    """Print the first ``n`` rows of one month's revenue-by-station report untruncated.

    Returns the same rows as a DataFrame.
    """
    head = monthly_station_revenue_report(spark, data_dir, month).limit(n)
    if show:
        show_whole(head, n)
    return head


REPORT_PREVIEW_SQL = with_records("""
SELECT station_id, sum(cost) AS total_revenue, count(*) AS total_records
FROM records WHERE year = '2025' AND month = '06'
GROUP BY station_id ORDER BY total_revenue DESC NULLS LAST, station_id ASC NULLS LAST LIMIT 20
""")


def traffic_dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-by-month records and voice minutes per service for the traffic chart."""
    return reports.traffic_series(records_from_dir(spark, data_dir))


TRAFFIC_DASHBOARD_SERIES_SQL = with_records("""
SELECT strftime(file_date, '%Y-%m') AS report_month, service_type, count(*) AS total_records,
  round(sum(CASE WHEN service_type = 'Call' THEN duration ELSE 0 END) / 60.0, 2) AS total_call_minutes
FROM records WHERE file_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2 ASC NULLS LAST
""")
