"""Warehouse jobs: the partitioned load, pruned scans, SQL reruns and storage checks.

Jobs that need a table write it under ``target``; without one they take a
new folder under the session's warehouse (shared storage on a cluster).
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.functions.periods import next_month_start, parse_month, parse_year
from cdrlake.operators.quality import one_per_record
from cdrlake.operators.reconcile import long_form, reconcile
from cdrlake.operators.reports import measure_rows
from cdrlake.operators.topk import check_k
from cdrlake.plans import reports
from cdrlake.plans.records import records_sql, with_records
from cdrlake.session import hadoop_path, scratch_path
from cdrlake.sources import warehouse as W
from cdrlake.sources.landing_log import (
    loaded_deliveries, loaded_lines, parse_records, read_cdr_lines, read_landed_files, records_from_dir,
)
from cdrlake.sources.report_files import read_report, report_path
from cdrlake.functions.names import file_time_columns

TABLE_COLUMNS = ("call_id, caller_prefix_full, receiver_prefix_full, duration, service_type, "
                 "cost, station_id, year, month")


def _target(spark: SparkSession, target: str | None, name: str) -> str:
    return target or scratch_path(spark, name)


def load_all(spark: SparkSession, data_dir: str, target: str | None = None) -> str:
    """Load every record of the raw store into the partitioned table; return its folder."""
    path = _target(spark, target, "cdr_monthly")
    W.load_partitioned(records_from_dir(spark, data_dir), path)
    return path


def monthly_partition_load(spark: SparkSession, data_dir: str,
                           target: str | None = None) -> DataFrame:
    """Load all records into the year/month table and read the whole table back."""
    return W.read_partitioned(spark, load_all(spark, data_dir, target))


MONTHLY_PARTITION_LOAD_SQL = with_records(f"SELECT {TABLE_COLUMNS} FROM records")


def pruned_month_scan(spark: SparkSession, data_dir: str, year: str = "2025",
                      month: str = "06", target: str | None = None) -> DataFrame:
    """One month of records from the partitioned table, reading only its partition."""
    y, m = parse_month(f"{parse_year(year)}-{month}")
    table = spark.table(registered_table(spark, data_dir, target))
    return table.where((F.col("year") == y) & (F.col("month") == m))


PRUNED_MONTH_SCAN_SQL = with_records(
    f"SELECT {TABLE_COLUMNS} FROM records WHERE year = '2025' AND month = '06'")


def partition_row_counts(spark: SparkSession, data_dir: str,
                         target: str | None = None) -> DataFrame:
    """Rows and revenue per year/month partition, the undated one included."""
    table = spark.table(registered_table(spark, data_dir, target))
    return (table.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("n_records"), F.sum("cost").alias("total_revenue"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()))


PARTITION_ROW_COUNTS_SQL = with_records("""
SELECT year, month, count(*) AS n_records, sum(cost) AS total_revenue
FROM records GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST
""")

# Spark SQL reruns of the reports over the registered table.
TOP_STATIONS_STATEMENT = """
SELECT station_id, count(*) AS total_records
FROM IDENTIFIER(:table)
GROUP BY station_id
ORDER BY total_records DESC, station_id ASC NULLS LAST
LIMIT {k}
"""

TOP_CALLERS_STATEMENT = """
SELECT caller_prefix_full AS caller_prefix, count(*) AS total_transactions
FROM IDENTIFIER(:table)
GROUP BY caller_prefix_full
ORDER BY total_transactions DESC, caller_prefix ASC NULLS LAST
LIMIT {k}
"""

SERVICE_REVENUE_STATEMENT = """
SELECT service_type, sum(cost) AS total_revenue, count(*) AS total_records
FROM IDENTIFIER(:table)
WHERE year = :year
GROUP BY service_type
ORDER BY total_revenue DESC NULLS LAST, service_type ASC NULLS LAST
"""


def registered_table(spark: SparkSession, data_dir: str, target: str | None = None,
                     table: str | None = None) -> str:
    """The catalog table with all records; loaded only if there is none.

    With ``target``, that folder is the table, whatever it holds. Otherwise the
    table is named after the log and its last change, so new deliveries lead to
    a new load.
    """
    name = table or "cdr_monthly_" + hashlib.sha1(
        (target or _log_version(spark, data_dir)).encode()).hexdigest()[:12]
    if target is not None:
        if not W.is_loaded(spark, target):
            load_all(spark, data_dir, target)
        return W.register_partitioned(spark, name, target)
    if not spark.catalog.tableExists(name):
        W.register_partitioned(spark, name, load_all(spark, data_dir))
    return name


def _log_version(spark: SparkSession, data_dir: str) -> str:
    """The folder, with name and change time of the files in it and one level below."""
    fs, root = hadoop_path(spark, data_dir)
    found = [s for top in fs.listStatus(root)
             for s in ([top, *fs.listStatus(top.getPath())] if top.isDirectory() else [top])]
    return data_dir + "".join(sorted(f"{s.getPath()} {s.getModificationTime()} {s.getLen()}\n" for s in found))


def sql_top_stations(spark: SparkSession, data_dir: str, k: int = 10,
                     target: str | None = None) -> DataFrame:
    """SQL rerun: the K stations with the most records, count only."""
    table = registered_table(spark, data_dir, target)
    return spark.sql(TOP_STATIONS_STATEMENT.format(k=check_k(k)), args={"table": table})


SQL_TOP_STATIONS_SQL = with_records("""
SELECT station_id, count(*) AS total_records FROM records
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10
""")


def sql_top_callers(spark: SparkSession, data_dir: str, k: int = 10,
                    target: str | None = None) -> DataFrame:
    """SQL rerun: the K callers with the most records, count only."""
    table = registered_table(spark, data_dir, target)
    return spark.sql(TOP_CALLERS_STATEMENT.format(k=check_k(k)), args={"table": table})


SQL_TOP_CALLERS_SQL = with_records("""
SELECT caller_prefix_full AS caller_prefix, count(*) AS total_transactions FROM records
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10
""")


def sql_service_revenue(spark: SparkSession, data_dir: str, year: str = "2025",
                        target: str | None = None) -> DataFrame:
    """SQL rerun: one year's revenue and records per service, reading that year only."""
    table = registered_table(spark, data_dir, target)
    return spark.sql(SERVICE_REVENUE_STATEMENT, args={"table": table, "year": parse_year(year)})


SQL_SERVICE_REVENUE_SQL = with_records("""
SELECT service_type, sum(cost) AS total_revenue, count(*) AS total_records FROM records
WHERE year = '2025' GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS LAST
""")

# The ad hoc question asked of the ``cdr`` view.
ADHOC_REVENUE_STATEMENT = """
SELECT service_type, SUM(cost) AS total_revenue
FROM cdr
WHERE year = '2025'
GROUP BY service_type
ORDER BY total_revenue DESC NULLS LAST, service_type ASC NULLS LAST
"""


def register_view(cdr: DataFrame, name: str = "cdr") -> str:
    """Expose records as a temporary view for ad hoc SQL (replacing one of that name)."""
    cdr.createOrReplaceTempView(name)
    return name


def adhoc_sql_revenue_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the records as view ``cdr`` and answer: revenue per service in 2025."""
    register_view(records_from_dir(spark, data_dir), "cdr")
    return spark.sql(ADHOC_REVENUE_STATEMENT)


ADHOC_SQL_REVENUE_VIEW_SQL = with_records("""
SELECT service_type, sum(cost) AS total_revenue FROM records WHERE year = '2025'
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS LAST
""")


def month_reload_after_late_files(spark: SparkSession, data_dir: str, month: str = "2025-06",
                                  target: str | None = None) -> DataFrame:
    """Load the store as it stood when the month closed, then reload that month only.

    Partitions other than the month keep the rows of the first load, even
    where later files would change them.
    """
    cutoff = next_month_start(month)
    path = _target(spark, target, "cdr_monthly")
    W.load_partitioned(records_from_dir(spark, data_dir, landed_before=cutoff), path)
    W.replace_month(records_from_dir(spark, data_dir), path, month)
    return W.read_partitioned(spark, path)


MONTH_RELOAD_AFTER_LATE_FILES_SQL = f"""
WITH first_load AS ({records_sql("landed_at < TIMESTAMP '2025-07-01 00:00:00'")}),
current_load AS ({records_sql()})
SELECT {TABLE_COLUMNS} FROM first_load
WHERE year IS NULL OR NOT (year = '2025' AND month = '06')
UNION ALL
SELECT {TABLE_COLUMNS} FROM current_load WHERE year = '2025' AND month = '06'
"""


def hourly_station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty lines of loaded hourly files with a valid date, with their name's time."""
    lines = loaded_lines(read_landed_files(spark, data_dir), read_cdr_lines(spark, data_dir))
    t = file_time_columns(F.col("src_file"))
    return (lines.where(F.col("line") != "")
            .select(t["file_date"].alias("file_date"), t["file_hour"].alias("file_hour"),
                    t["file_station"].alias("file_station"), "src_file", "line_no", "line")
            .where(F.col("file_hour").isNotNull()))


def daily_compaction(spark: SparkSession, data_dir: str, dst: str | None = None,
                     csv_dst: str | None = None) -> DataFrame:
    """Compact hourly station files into one partition per day and read it back.

    With ``csv_dst``, each day is also written as ``Telecom-ALL-<YYYYMMDD>.csv``
    there, its lines in file-name order (the hour is then only implied).
    """
    path = _target(spark, dst, "daily")
    lines = hourly_station_lines(spark, data_dir)
    W.compact_daily(lines, path, [data_dir])
    if csv_dst is not None:
        W.compact_daily_csv(lines, csv_dst, [data_dir])
    return W.read_compacted(spark, path)


DAILY_COMPACTION_SQL = r"""
SELECT CAST(strptime(regexp_extract(l.src_file, '-([0-9]{8})-[0-9]{2}\.csv$', 1), '%Y%m%d') AS DATE) AS file_date,
       CAST(regexp_extract(l.src_file, '-([0-9]{2})\.csv$', 1) AS INTEGER) AS file_hour,
       CAST(regexp_extract(l.src_file, '^Telecom-([0-9]+)-', 1) AS INTEGER) AS file_station,
       l.line
FROM cdr_lines l
WHERE l.line <> ''
  AND regexp_full_match(l.src_file, 'Telecom-[0-9]+-[0-9]{8}-([01][0-9]|2[0-3])\.csv')
  AND try_strptime(regexp_extract(l.src_file, '-([0-9]{8})-[0-9]{2}\.csv$', 1), '%Y%m%d') IS NOT NULL
  AND l.delivery_id IN (
    SELECT delivery_id FROM (
      SELECT delivery_id, row_number() OVER (
        PARTITION BY file_name ORDER BY landed_at DESC, delivery_id DESC) AS rn
      FROM landed_files) WHERE rn = 1)
"""


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes held in the raw store (loaded files with at least one line).

    Lines are first summed per delivery, so the join with the delivery list
    happens at file granularity, not line granularity.
    """
    landed = read_landed_files(spark, data_dir)
    per_delivery = (loaded_lines(landed, read_cdr_lines(spark, data_dir))
                    .groupBy("delivery_id")
                    .agg(F.count(F.lit(1)).alias("n_lines"),
                         F.sum(F.octet_length("line")).alias("text_bytes")))
    files = loaded_deliveries(landed).select("delivery_id", "line_end")
    term = F.when(F.col("line_end") == "CRLF", 2).otherwise(1)
    sized = per_delivery.join(files, "delivery_id").select(
        (F.col("text_bytes") + F.col("n_lines") * term).alias("bytes"))
    return sized.agg(F.count(F.lit(1)).alias("n_files"),
                     F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("n_bytes"))


FILE_INVENTORY_SQL = """
WITH latest AS (
  SELECT delivery_id, line_end FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, delivery_id DESC) AS rn
    FROM landed_files WHERE starts_with(file_name, 'Telecom-') AND ends_with(file_name, '.csv'))
  WHERE rn = 1),
sized AS (
  SELECT l.delivery_id,
         sum(octet_length(encode(c.line)) + CASE WHEN l.line_end = 'CRLF' THEN 2 ELSE 1 END) AS bytes
  FROM cdr_lines c JOIN latest l USING (delivery_id) GROUP BY 1)
SELECT count(*) AS n_files, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS n_bytes FROM sized
"""


def warehouse_cross_check(spark: SparkSession, data_dir: str, k: int = 10, year: str = "2025",
                          target: str | None = None) -> DataFrame:
    """Compare the saved reports with SQL reruns over the partitioned table.

    One row per check, key and measure with both values and a status. The
    reports are saved anew and read back from their files.
    """
    table = registered_table(spark, data_dir, target)
    root = scratch_path(spark, "reports")

    def saved(report: DataFrame, name: str, period: str | None = None) -> DataFrame:
        return read_report(spark, report_path(root, name, period), report.schema)

    stations = saved(reports.top_stations_report(spark, data_dir, k, root), "top_stations")
    callers = saved(reports.top_callers_report(spark, data_dir, k, root), "top_callers")
    revenue = saved(reports.yearly_service_revenue_report(spark, data_dir, year, root),
                    "revenue_by_service", year)
    left = (long_form(stations, "top_stations", "station_id", {"total_records": "total_records"})
            .unionByName(long_form(callers, "top_callers", "caller_prefix_full",
                                   {"total_transactions": "total_transactions"}))
            .unionByName(long_form(revenue, "service_revenue",
                                   "service_type", {"total_revenue": "total_revenue",
                                                    "total_records": "total_records"})))
    stations = spark.sql(TOP_STATIONS_STATEMENT.format(k=check_k(k)), args={"table": table})
    callers = spark.sql(TOP_CALLERS_STATEMENT.format(k=k), args={"table": table})
    revenue = spark.sql(SERVICE_REVENUE_STATEMENT, args={"table": table, "year": year})
    right = (long_form(stations, "top_stations", "station_id", {"total_records": "total_records"})
             .unionByName(long_form(callers, "top_callers", "caller_prefix",
                                    {"total_transactions": "total_transactions"}))
             .unionByName(long_form(revenue, "service_revenue", "service_type",
                                    {"total_revenue": "total_revenue",
                                     "total_records": "total_records"})))
    return reconcile(left, right, sums=["total_revenue"])


WAREHOUSE_CROSS_CHECK_SQL = with_records("""
, ts AS (SELECT station_id AS key, count(*) AS v FROM records GROUP BY 1
         ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10),
tc AS (SELECT caller_prefix_full AS key, count(*) AS v FROM records GROUP BY 1
       ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10),
sr AS (SELECT service_type AS key, sum(cost) AS rev, count(*) AS n FROM records
       WHERE year = '2025' GROUP BY 1),
lf AS (
  SELECT 'top_stations' AS check_name, key, 'total_records' AS measure, CAST(v AS DOUBLE) AS value FROM ts
  UNION ALL SELECT 'top_callers', key, 'total_transactions', CAST(v AS DOUBLE) FROM tc
  UNION ALL SELECT 'service_revenue', key, 'total_revenue', rev FROM sr
  UNION ALL SELECT 'service_revenue', key, 'total_records', CAST(n AS DOUBLE) FROM sr)
SELECT check_name, key, measure, value AS report_value, value AS sql_value, 'match' AS status FROM lf
""")


CURATED_COLUMNS = ("src_file, line_no, call_id, caller_prefix_full, receiver_prefix_full, duration, service_type, "
                   "cost, station_id, file_date, file_hour, year, month, n_copies")
CURATED_SCHEMA = (
    "src_file string, line_no int, call_id string, caller_prefix_full string, receiver_prefix_full string, "
    "duration int, service_type string, cost double, station_id string, file_date date, file_hour int, "
    "n_copies bigint, year string, month string")


def deduplicated_record_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load a year/month table in which every record counts once, and read it back.

    ``n_copies`` says how often the record was delivered. Loading again replaces the
    months present and gives the same table.
    """
    path = _target(spark, target, "curated")
    lines = loaded_lines(read_landed_files(spark, data_dir), read_cdr_lines(spark, data_dir))
    rows = parse_records(one_per_record(lines.where(F.col("line") != "")), "n_copies")
    (rows.select(*CURATED_COLUMNS.split(", ")).hint("rebalance", "year", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(path))
    return spark.read.schema(CURATED_SCHEMA).parquet(path).select(*CURATED_COLUMNS.split(", "))


DEDUPLICATED_RECORD_LOAD_SQL = with_records(f"""
, latest AS (SELECT delivery_id FROM landed_files
  WHERE starts_with(file_name, 'Telecom-') AND ends_with(file_name, '.csv')
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, delivery_id DESC) = 1),
texts AS (SELECT r.*, c.line, count(*) OVER (PARTITION BY file_date, c.line) AS n_copies
  FROM records r JOIN cdr_lines c ON c.src_file = r.src_file AND c.line_no = r.line_no
  WHERE c.delivery_id IN (SELECT delivery_id FROM latest))
SELECT {CURATED_COLUMNS} FROM texts
QUALIFY row_number() OVER (PARTITION BY file_date, line ORDER BY file_hour IS NULL, src_file, line_no) = 1
""")


def open_table(spark: SparkSession, location: str, view: str = "cdr") -> str:
    """Expose a table that was loaded earlier as a temporary view, as it is.

    ``location`` is its name in the catalog or its folder. Nothing is loaded or
    written; a table that isn't there is an error.
    """
    if "/" not in location and spark.catalog.tableExists(location):
        spark.table(location).createOrReplaceTempView(view)
    elif W.is_loaded(spark, location):
        W.read_partitioned(spark, location).createOrReplaceTempView(view)
    else:
        raise FileNotFoundError(f"no loaded table at {location}")
    return view


def sql_over_loaded_table(spark: SparkSession, location: str, statement: str) -> DataFrame:
    """Answer one SQL query over a table loaded earlier, which it sees as ``cdr``.

    As part of a query of its own, the statement can't be a command, so it changes nothing.
    """
    open_table(spark, location)
    return spark.sql(f"SELECT * FROM (\n{statement}\n)")


def loaded_table_answers(spark: SparkSession, location: str, k: int = 10, year: str = "2025") -> DataFrame:
    """The SQL reruns over a table loaded earlier: one row per query, group and measure."""
    statements = {
        "sql_top_stations": TOP_STATIONS_STATEMENT.format(k=check_k(k)),
        "sql_top_callers": TOP_CALLERS_STATEMENT.format(k=k),
        "sql_service_revenue": SERVICE_REVENUE_STATEMENT.replace(":year", f"'{parse_year(year)}'")}
    answers = {name: sql_over_loaded_table(spark, location, text.replace("IDENTIFIER(:table)", "cdr"))
               for name, text in statements.items()}
    return reduce(DataFrame.unionByName, (
        measure_rows(df, df.columns[0], query_name=name) for name, df in answers.items()))
