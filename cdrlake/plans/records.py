"""Jobs over the typed call records: the scan itself, rating and day lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdrlake.operators import rating, reports
from cdrlake.sources.landing_log import read_tariff, records_from_dir

# DuckDB statement of the record frame: latest delivery per station file name,
# one row per non-empty line, fields split at commas, time from the file name.
RECORDS_TEMPLATE = r"""
SELECT
  src_file, line_no,
  nullif(f[1], '') AS call_id,
  nullif(f[2], '') AS caller_prefix_full,
  nullif(f[3], '') AS receiver_prefix_full,
  CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS duration,
  nullif(f[5], '') AS service_type,
  CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       THEN TRY_CAST(f[6] AS DOUBLE) END AS cost,
  nullif(f[7], '') AS station_id,
  CASE WHEN hourly_date IS NOT NULL
       THEN TRY_CAST(regexp_extract(src_file, '^Telecom-([0-9]+)-', 1) AS INTEGER) END AS file_station,
  coalesce(hourly_date, daily_date) AS file_date,
  CASE WHEN hourly_date IS NOT NULL
       THEN CAST(regexp_extract(src_file, '-([0-9]{2})\.csv$', 1) AS INTEGER) END AS file_hour,
  strftime(coalesce(hourly_date, daily_date), '%Y') AS year,
  strftime(coalesce(hourly_date, daily_date), '%m') AS month
FROM (
  SELECT l.src_file, l.line_no, string_split(l.line, ',') AS f,
    CASE WHEN regexp_full_match(l.src_file, 'Telecom-[0-9]+-[0-9]{8}-([01][0-9]|2[0-3])\.csv')
         THEN CAST(try_strptime(regexp_extract(l.src_file, '-([0-9]{8})-[0-9]{2}\.csv$', 1), '%Y%m%d') AS DATE)
    END AS hourly_date,
    CASE WHEN regexp_full_match(l.src_file, 'Telecom-ALL-[0-9]{8}\.csv')
         THEN CAST(try_strptime(regexp_extract(l.src_file, '([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE)
    END AS daily_date
  FROM cdr_lines l
  WHERE l.line <> '' AND l.delivery_id IN (
    SELECT delivery_id FROM (
      SELECT delivery_id, row_number() OVER (
        PARTITION BY file_name ORDER BY landed_at DESC, delivery_id DESC) AS rn
      FROM landed_files
      WHERE starts_with(file_name, 'Telecom-') AND ends_with(file_name, '.csv')
        AND {landed_filter}
    ) WHERE rn = 1)
)
"""


def records_sql(landed_filter: str = "TRUE") -> str:
    """The record frame in DuckDB, over deliveries passing ``landed_filter``."""
    return RECORDS_TEMPLATE.replace("{landed_filter}", landed_filter)


RECORDS_SQL = records_sql()


def with_records(query: str) -> str:
    """Prefix a DuckDB query with the ``records`` CTE."""
    return f"WITH records AS ({RECORDS_SQL})\n{query}"


def cdr_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed call records of the raw store, with source file and file-name time."""
    return records_from_dir(spark, data_dir)


CDR_SCAN_SQL = with_records("SELECT * FROM records")


def usage_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record priced from the tariff, next to the cost the station billed."""
    rated = rating.rate_usage(records_from_dir(spark, data_dir), read_tariff(spark, data_dir))
    return rated.select("src_file", "line_no", "service_type", "duration", "cost",
                        "rated_cost")


RATED_SQL = r"""
SELECT r.*,
  CASE WHEN t.service_type IS NULL THEN NULL
       WHEN t.unit_seconds IS NULL THEN t.rate
       WHEN r.duration IS NULL THEN NULL
       ELSE round_even(CASE WHEN r.duration = 0 THEN 1 ELSE r.duration END * t.rate
                       / t.unit_seconds, 0) END AS rated_cost
FROM records r LEFT JOIN tariff t ON r.service_type = t.service_type
"""

USAGE_RATING_SQL = with_records(
    f"SELECT src_file, line_no, service_type, duration, cost, rated_cost FROM ({RATED_SQL})")


def rated_revenue_by_service(spark: SparkSession, data_dir: str, year: str = "2025") -> DataFrame:
    """One year's billed revenue per service next to the tariff revenue."""
    rated = rating.rate_usage(reports.in_year(records_from_dir(spark, data_dir), year),
                              read_tariff(spark, data_dir))
    return (rating.billed_vs_rated(rated, ["service_type"])
            .orderBy(rated["service_type"].asc_nulls_last()))


RATED_REVENUE_BY_SERVICE_SQL = with_records(f"""
SELECT service_type, count(*) AS n_records, sum(cost) AS billed_revenue,
       sum(rated_cost) AS rated_revenue
FROM ({RATED_SQL}) WHERE year = '2025'
GROUP BY service_type ORDER BY service_type ASC NULLS LAST
""")


def billing_variance_by_station_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month, billed against tariff revenue over records priced both ways."""
    from pyspark.sql import functions as F

    from cdrlake.functions.periods import month_label

    rated = rating.rate_usage(records_from_dir(spark, data_dir), read_tariff(spark, data_dir))
    priced = (rated.where(F.col("file_date").isNotNull() & F.col("cost").isNotNull()
                          & F.col("rated_cost").isNotNull())
              .withColumn("report_month", month_label(F.col("file_date"))))
    out = (rating.billed_vs_rated(priced, ["report_month", "station_id"])
           .withColumnRenamed("n_records", "n_priced"))
    return out.withColumn("variance", F.col("billed_revenue") - F.col("rated_revenue"))


BILLING_VARIANCE_BY_STATION_MONTH_SQL = with_records(f"""
SELECT strftime(file_date, '%Y-%m') AS report_month, station_id, count(*) AS n_priced,
       sum(cost) AS billed_revenue, sum(rated_cost) AS rated_revenue,
       sum(cost) - sum(rated_cost) AS variance
FROM ({RATED_SQL})
WHERE file_date IS NOT NULL AND cost IS NOT NULL AND rated_cost IS NOT NULL
GROUP BY 1, 2
""")


def available_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct days present in the records, ascending."""
    return reports.available_days(records_from_dir(spark, data_dir))


AVAILABLE_DAYS_SQL = with_records(
    "SELECT DISTINCT file_date FROM records WHERE file_date IS NOT NULL ORDER BY file_date")


def hourly_arrivals(spark: SparkSession, data_dir: str, expected: int = 150) -> DataFrame:
    """Station files per date and hour against the stations expected."""
    return reports.hourly_arrivals(records_from_dir(spark, data_dir), expected)


HOURLY_ARRIVALS_SQL = with_records("""
SELECT file_date, file_hour, count(DISTINCT src_file) AS n_files, 150 AS expected,
       count(DISTINCT src_file) >= 150 AS is_complete
FROM records WHERE file_hour IS NOT NULL
GROUP BY file_date, file_hour ORDER BY file_date, file_hour
""")
