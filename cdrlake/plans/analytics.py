"""Breakdowns of traffic, revenue and usage over the call records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdrlake.operators import analytics as A
from cdrlake.operators import movements
from cdrlake.plans.records import with_records
from cdrlake.sources.landing_log import read_station_sites, records_from_dir


def _records(spark, data_dir):
    return records_from_dir(spark, data_dir)


def station_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, seconds and revenue per station for every delivered hour."""
    return A.station_hourly_load(_records(spark, data_dir))


STATION_HOURLY_LOAD_SQL = with_records("""
SELECT station_id, file_date, file_hour, count(*) AS n_records,
       CAST(sum(duration) AS BIGINT) AS total_duration_sec, sum(cost) AS total_revenue
FROM records WHERE file_hour IS NOT NULL GROUP BY 1, 2, 3
""")


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and seconds per hour of the day and service."""
    return A.hour_of_day_profile(_records(spark, data_dir))


HOUR_OF_DAY_PROFILE_SQL = with_records("""
SELECT file_hour, service_type, count(*) AS n_records,
       CAST(sum(duration) AS BIGINT) AS total_duration_sec
FROM records WHERE file_hour IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2 ASC NULLS LAST
""")


def caller_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly usage statement per calling number."""
    return A.caller_monthly_statement(_records(spark, data_dir))


CALLER_MONTHLY_STATEMENT_SQL = with_records("""
SELECT caller_prefix_full, strftime(file_date, '%Y-%m') AS report_month,
  count(*) FILTER (WHERE service_type = 'Call') AS n_call,
  count(*) FILTER (WHERE service_type = 'SMS') AS n_sms,
  count(*) FILTER (WHERE service_type = 'Data') AS n_data,
  count(*) FILTER (WHERE service_type IS NULL OR service_type NOT IN ('Call', 'SMS', 'Data')) AS n_other,
  CAST(coalesce(sum(duration) FILTER (WHERE service_type = 'Call'), 0) AS BIGINT) AS call_seconds,
  CAST(coalesce(sum(duration) FILTER (WHERE service_type = 'Data'), 0) AS BIGINT) AS data_seconds,
  sum(cost) AS total_cost
FROM records WHERE file_date IS NOT NULL AND caller_prefix_full IS NOT NULL
GROUP BY 1, 2
""")


def top_callers_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every station, its three callers with the most records."""
    return A.top_callers_by_station(_records(spark, data_dir), 3)


TOP_CALLERS_BY_STATION_SQL = with_records("""
SELECT station_id, rank, caller_prefix_full, n_records FROM (
  SELECT station_id, caller_prefix_full, n_records,
    CAST(row_number() OVER (PARTITION BY station_id
                            ORDER BY n_records DESC, caller_prefix_full) AS INTEGER) AS rank
  FROM (SELECT station_id, caller_prefix_full, count(*) AS n_records FROM records
        WHERE station_id IS NOT NULL AND caller_prefix_full IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
""")


def top_stations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every month, its five stations with the highest revenue."""
    return A.top_stations_by_month(_records(spark, data_dir), 5)


TOP_STATIONS_BY_MONTH_SQL = with_records("""
SELECT report_month, rank, station_id, total_revenue FROM (
  SELECT report_month, station_id, total_revenue,
    CAST(row_number() OVER (PARTITION BY report_month
         ORDER BY total_revenue DESC NULLS LAST, station_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT strftime(file_date, '%Y-%m') AS report_month, station_id,
               sum(cost) AS total_revenue
        FROM records WHERE file_date IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5
""")


def station_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's monthly revenue and its share of the month's total."""
    return A.station_revenue_share(_records(spark, data_dir))


STATION_REVENUE_SHARE_SQL = with_records("""
SELECT report_month, station_id, total_revenue, month_revenue,
  CASE WHEN month_revenue <> 0 THEN total_revenue / month_revenue END AS share
FROM (SELECT *, sum(total_revenue) OVER (PARTITION BY report_month) AS month_revenue
      FROM (SELECT strftime(file_date, '%Y-%m') AS report_month, station_id,
                   sum(cost) AS total_revenue
            FROM records WHERE file_date IS NOT NULL GROUP BY 1, 2))
""")


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month with the previous calendar month's revenue and the change."""
    return A.monthly_revenue_trend(_records(spark, data_dir))


MONTHLY_REVENUE_TREND_SQL = with_records("""
, m AS (SELECT strftime(file_date, '%Y-%m') AS report_month, count(*) AS n_records,
                  sum(cost) AS total_revenue
           FROM records WHERE file_date IS NOT NULL GROUP BY 1)
SELECT m.report_month, m.n_records, m.total_revenue, p.total_revenue AS prev_revenue,
       m.total_revenue - p.total_revenue AS change
FROM m LEFT JOIN m p
  ON p.report_month = strftime(CAST(m.report_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
ORDER BY m.report_month
""")


def year_to_date_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's monthly revenue and running total from January."""
    return A.year_to_date_revenue(_records(spark, data_dir))


YEAR_TO_DATE_REVENUE_SQL = with_records("""
SELECT station_id, year, month, month_revenue,
  sum(month_revenue) OVER (PARTITION BY station_id, year ORDER BY month
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_revenue
FROM (SELECT station_id, year, month, coalesce(sum(cost), 0.0) AS month_revenue
      FROM records WHERE file_date IS NOT NULL GROUP BY 1, 2, 3)
""")


def service_mix_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, records of voice, messaging, data and anything else."""
    return A.service_mix_by_station(_records(spark, data_dir))


SERVICE_MIX_BY_STATION_SQL = with_records("""
SELECT station_id,
  count(*) FILTER (WHERE service_type = 'Call') AS n_call,
  count(*) FILTER (WHERE service_type = 'SMS') AS n_sms,
  count(*) FILTER (WHERE service_type = 'Data') AS n_data,
  count(*) FILTER (WHERE service_type IS NULL OR service_type NOT IN ('Call', 'SMS', 'Data')) AS n_other
FROM records GROUP BY 1
""")


def busiest_hour_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every station, the hour of the day with the most records."""
    return A.busiest_hour_per_station(_records(spark, data_dir))


BUSIEST_HOUR_PER_STATION_SQL = with_records("""
SELECT station_id, busiest_hour, n_records FROM (
  SELECT station_id, file_hour AS busiest_hour, n_records,
    row_number() OVER (PARTITION BY station_id ORDER BY n_records DESC, file_hour) AS rn
  FROM (SELECT station_id, file_hour, count(*) AS n_records FROM records
        WHERE file_hour IS NOT NULL AND station_id IS NOT NULL GROUP BY 1, 2))
WHERE rn = 1
""")


def call_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per service and one-minute duration bucket."""
    return A.call_duration_histogram(_records(spark, data_dir))


CALL_DURATION_HISTOGRAM_SQL = with_records("""
SELECT service_type, CAST(floor(duration / 60) * 60 AS INTEGER) AS bucket_start,
       count(*) AS n_records
FROM records WHERE duration IS NOT NULL GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2
""")


def top_receivers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """K most-contacted called numbers with their distinct callers."""
    return A.top_receivers(_records(spark, data_dir), k)


TOP_RECEIVERS_SQL = with_records("""
SELECT receiver_prefix_full, count(*) AS n_records,
       count(DISTINCT caller_prefix_full) AS n_callers
FROM records WHERE receiver_prefix_full IS NOT NULL
GROUP BY 1 ORDER BY n_records DESC, receiver_prefix_full LIMIT 10
""")


def monthly_active_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calling numbers active in each month."""
    return A.monthly_active_callers(_records(spark, data_dir))


MONTHLY_ACTIVE_CALLERS_SQL = with_records("""
SELECT strftime(file_date, '%Y-%m') AS report_month, count(*) AS n_records,
       count(DISTINCT caller_prefix_full) AS n_callers
FROM records WHERE file_date IS NOT NULL GROUP BY 1 ORDER BY 1
""")


def distinct_callers_by_station_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calling numbers served by each station in each month."""
    return A.distinct_callers_by_station_month(_records(spark, data_dir))


DISTINCT_CALLERS_BY_STATION_MONTH_SQL = with_records("""
SELECT strftime(file_date, '%Y-%m') AS report_month, station_id, count(*) AS n_records,
       count(DISTINCT caller_prefix_full) AS n_callers
FROM records WHERE file_date IS NOT NULL GROUP BY 1, 2
""")


def service_rate_estimate(spark: SparkSession, data_dir: str, year: str = "2025") -> DataFrame:
    """Effective per-minute, per-second and per-message prices learnt from billed records."""
    return A.service_rate_estimate(_records(spark, data_dir), year)


SERVICE_RATE_ESTIMATE_SQL = with_records("""
SELECT service_type, count(*) AS n_records,
  CASE service_type
    WHEN 'Call' THEN 60 * sum(CAST(duration AS DOUBLE) * cost) / sum(CAST(duration AS BIGINT) * duration)
    WHEN 'Data' THEN sum(CAST(duration AS DOUBLE) * cost) / sum(CAST(duration AS BIGINT) * duration)
    ELSE avg(cost) END AS rate
FROM records
WHERE year = '2025' AND service_type IN ('Call', 'SMS', 'Data') AND duration IS NOT NULL
  AND cost IS NOT NULL AND (service_type = 'SMS' OR duration > 0)
GROUP BY 1
""")


def caller_churn_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Callers active in a month and silent in the next, with the revenue they carried."""
    return A.caller_churn(_records(spark, data_dir))


CALLER_CHURN_BY_MONTH_SQL = with_records("""
, m AS (SELECT caller_prefix_full, strftime(file_date, '%Y-%m') AS report_month,
               coalesce(sum(cost), 0.0) AS revenue
        FROM records WHERE file_date IS NOT NULL AND caller_prefix_full IS NOT NULL GROUP BY 1, 2),
months AS (SELECT DISTINCT strftime(file_date, '%Y-%m') AS report_month FROM records
           WHERE file_date IS NOT NULL),
c AS (SELECT * FROM m WHERE NOT EXISTS (
        SELECT 1 FROM m n WHERE n.caller_prefix_full = m.caller_prefix_full
          AND n.report_month = strftime(CAST(m.report_month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m')))
SELECT a.report_month, a.n_active, coalesce(l.n_churned, 0) AS n_churned, a.active_revenue,
       coalesce(l.churned_revenue, 0.0) AS churned_revenue
FROM (SELECT report_month, count(*) AS n_active, sum(revenue) AS active_revenue FROM m GROUP BY 1) a
LEFT JOIN (SELECT report_month, count(*) AS n_churned, sum(revenue) AS churned_revenue FROM c GROUP BY 1) l
  USING (report_month)
WHERE strftime(CAST(a.report_month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') IN (SELECT report_month FROM months)
ORDER BY a.report_month
""")


def caller_roaming_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calling number and day, the stations it used in order and how far apart they lie."""
    return movements.roaming_paths(records_from_dir(spark, data_dir), read_station_sites(spark, data_dir))


USES_SQL = """
, uses AS (SELECT DISTINCT caller_prefix_full, file_date, file_hour, r.station_id, easting_m, northing_m
  FROM records r LEFT JOIN station_sites s ON s.station_id = r.station_id
  WHERE caller_prefix_full IS NOT NULL AND r.station_id IS NOT NULL AND file_hour IS NOT NULL)
"""

CALLER_ROAMING_PATHS_SQL = with_records(USES_SQL + """
, moves AS (SELECT *, lag(station_id) OVER (
    PARTITION BY caller_prefix_full, file_date ORDER BY file_hour, station_id) AS before FROM uses),
spans AS (SELECT a.caller_prefix_full, a.file_date,
    max(sqrt(power(a.easting_m - b.easting_m, 2) + power(a.northing_m - b.northing_m, 2))) / 1000 AS span_km
  FROM uses a JOIN uses b ON a.caller_prefix_full = b.caller_prefix_full AND a.file_date = b.file_date GROUP BY 1, 2)
SELECT caller_prefix_full, file_date,
       list(station_id ORDER BY file_hour, station_id) FILTER (WHERE before IS DISTINCT FROM station_id) AS path,
       count(DISTINCT station_id) AS n_stations, any_value(span_km) AS span_km
FROM moves JOIN spans USING (caller_prefix_full, file_date) GROUP BY 1, 2
""")


def commuter_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many numbers commute between each pair of home and work station."""
    return movements.commuter_flows(records_from_dir(spark, data_dir), read_station_sites(spark, data_dir))


COMMUTER_FLOWS_SQL = with_records("""
, placed AS (SELECT *, file_hour >= 20 OR file_hour < 6 AS night,
                    file_hour BETWEEN 9 AND 16 AND isodow(file_date) < 6 AS working
  FROM records WHERE caller_prefix_full IS NOT NULL AND station_id IS NOT NULL AND file_hour IS NOT NULL),
home AS (SELECT caller_prefix_full, station_id AS home_station FROM placed WHERE night GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY caller_prefix_full ORDER BY count(*) DESC, station_id) = 1),
work AS (SELECT caller_prefix_full, station_id AS work_station FROM placed WHERE working GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY caller_prefix_full ORDER BY count(*) DESC, station_id) = 1),
flows AS (SELECT home_station, work_station, count(*) AS n_callers
  FROM home JOIN work USING (caller_prefix_full) GROUP BY 1, 2)
SELECT f.*, sqrt(power(h.easting_m - w.easting_m, 2) + power(h.northing_m - w.northing_m, 2)) / 1000 AS distance_km
FROM flows f LEFT JOIN station_sites h ON h.station_id = home_station
LEFT JOIN station_sites w ON w.station_id = work_station
""")
