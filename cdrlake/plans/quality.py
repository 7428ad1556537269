"""Quality jobs: format validation, rejected deliveries, duplicates and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.functions.periods import parse_year
from cdrlake.operators import quality as Q
from cdrlake.plans.records import with_records
from cdrlake.session import scratch_path
from cdrlake.sources import warehouse as W
from cdrlake.sources.landing_log import (
    loaded_deliveries, loaded_lines, parse_records, read_cdr_lines, read_landed_files,
    read_station_sites, records_from_dir,
)

LATEST_SQL = """
SELECT delivery_id, file_name, landed_at, line_end FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, delivery_id DESC) AS rn
  FROM landed_files WHERE starts_with(file_name, 'Telecom-') AND ends_with(file_name, '.csv'))
WHERE rn = 1
"""

LOADED_LINES_SQL = f"SELECT * FROM cdr_lines WHERE delivery_id IN (SELECT delivery_id FROM ({LATEST_SQL}))"


def record_validation_quarantine(spark: SparkSession, data_dir: str,
                                 curated: str | None = None,
                                 quarantine: str | None = None) -> DataFrame:
    """Check every raw record against the delivery format.

    Valid records are loaded into the partitioned table ``curated``, and invalid
    lines are written to ``quarantine`` with their reason, file and line number;
    together they hold every non-empty line. Without these folders, new ones
    under the session's warehouse are used.
    """
    curated = curated or scratch_path(spark, "curated")
    quarantine = quarantine or scratch_path(spark, "quarantine")
    lines = loaded_lines(read_landed_files(spark, data_dir), read_cdr_lines(spark, data_dir))
    checked = Q.validate_lines(lines)
    W.load_partitioned(parse_records(checked.where("is_valid")), curated)
    (checked.where(~F.col("is_valid"))
     .select("src_file", "line_no", "reason", "line")
     .write.mode("overwrite").partitionBy("reason").parquet(quarantine))
    return checked.select("src_file", "line_no", "is_valid", "reason")


RECORD_VALIDATION_QUARANTINE_SQL = f"""
SELECT src_file, line_no, reason IS NULL AS is_valid, reason FROM (
  SELECT src_file, line_no,
    CASE WHEN len(f) <> 7 THEN 'field_count'
         WHEN NOT regexp_full_match(f[1], '[0-9]{{18}}') THEN 'call_id'
         WHEN NOT regexp_full_match(f[2], '0[0-9]{{9}}') THEN 'caller'
         WHEN NOT regexp_full_match(f[3], '0[0-9]{{9}}') THEN 'receiver'
         WHEN NOT regexp_full_match(f[4], '[0-9]+') THEN 'duration'
         WHEN f[5] NOT IN ('Call', 'SMS', 'Data') THEN 'service_type'
         WHEN NOT regexp_full_match(f[6], '[0-9]+') THEN 'cost'
         WHEN NOT regexp_full_match(f[7], 'BTS-[0-9]{{3}}') THEN 'station_id'
    END AS reason
  FROM (SELECT src_file, line_no, string_split(line, ',') AS f
        FROM ({LOADED_LINES_SQL}) WHERE line <> ''))
"""


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that yield no dated records, with the reason."""
    return Q.rejected_deliveries(read_landed_files(spark, data_dir), read_cdr_lines(spark, data_dir))


LANDING_REJECTS_SQL = r"""
SELECT delivery_id, file_name, landed_at, reason FROM (
  SELECT d.delivery_id, d.file_name, d.landed_at,
    CASE WHEN NOT (starts_with(d.file_name, 'Telecom-') AND ends_with(d.file_name, '.csv')) THEN 'name'
         WHEN row_number() OVER (PARTITION BY d.file_name ORDER BY d.landed_at DESC, d.delivery_id DESC) > 1
           THEN 'superseded'
         WHEN d.delivery_id NOT IN (SELECT delivery_id FROM cdr_lines WHERE line <> '') THEN 'empty'
         WHEN NOT (
           (regexp_full_match(d.file_name, 'Telecom-[0-9]+-[0-9]{8}-([01][0-9]|2[0-3])\.csv')
            AND try_strptime(regexp_extract(d.file_name, '-([0-9]{8})-[0-9]{2}\.csv$', 1), '%Y%m%d') IS NOT NULL)
           OR (regexp_full_match(d.file_name, 'Telecom-ALL-[0-9]{8}\.csv')
            AND try_strptime(regexp_extract(d.file_name, '([0-9]{8})\.csv$', 1), '%Y%m%d') IS NOT NULL))
           THEN 'undated'
    END AS reason
  FROM landed_files d)
WHERE reason IS NOT NULL
"""


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts stored more than once in the raw store."""
    lines = loaded_lines(read_landed_files(spark, data_dir), read_cdr_lines(spark, data_dir))
    return Q.duplicate_lines(lines)


DUPLICATE_LINE_AUDIT_SQL = f"""
SELECT line, count(*) AS n_copies, count(DISTINCT src_file) AS n_files
FROM ({LOADED_LINES_SQL}) WHERE line <> '' GROUP BY line HAVING count(*) >= 2
"""


def station_id_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose station field disagrees with their hourly file's station."""
    return Q.station_mismatches(records_from_dir(spark, data_dir))


STATION_ID_MISMATCH_SQL = with_records("""
SELECT src_file, line_no, station_id, file_station FROM records
WHERE file_station IS NOT NULL
  AND (station_id IS NULL OR station_id <> printf('BTS-%03d', file_station))
""")


def record_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, records and how many lack each field after parsing."""
    return Q.null_profile(records_from_dir(spark, data_dir))


RECORD_NULL_PROFILE_SQL = with_records("""
SELECT strftime(file_date, '%Y-%m') AS report_month, count(*) AS n_records,
  count(*) FILTER (WHERE call_id IS NULL) AS null_call_id,
  count(*) FILTER (WHERE caller_prefix_full IS NULL) AS null_caller,
  count(*) FILTER (WHERE receiver_prefix_full IS NULL) AS null_receiver,
  count(*) FILTER (WHERE duration IS NULL) AS null_duration,
  count(*) FILTER (WHERE service_type IS NULL) AS null_service_type,
  count(*) FILTER (WHERE cost IS NULL) AS null_cost,
  count(*) FILTER (WHERE station_id IS NULL) AS null_station_id
FROM records GROUP BY 1
""")


def station_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, hours in which others delivered but it did not."""
    return Q.missing_hours(spark, records_from_dir(spark, data_dir))


STATION_MISSING_HOURS_SQL = with_records("""
, p AS (SELECT DISTINCT file_station, file_date, file_hour FROM records WHERE file_hour IS NOT NULL),
a AS (SELECT count(*) AS n FROM (SELECT DISTINCT file_date, file_hour FROM p))
SELECT file_station, count(*) AS hours_present, (SELECT n FROM a) - count(*) AS hours_missing
FROM p GROUP BY 1
""")


def late_month_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded station files that arrived after their month had ended."""
    landed = read_landed_files(spark, data_dir)
    return Q.late_files(loaded_deliveries(landed), read_cdr_lines(spark, data_dir))


LATE_MONTH_FILES_SQL = with_records(f"""
, d AS (SELECT DISTINCT src_file, file_date FROM records),
n AS (SELECT src_file, count(*) AS n FROM records GROUP BY 1),
ld AS (
  SELECT l.file_name, l.landed_at,
    coalesce(
      CASE WHEN regexp_full_match(l.file_name, 'Telecom-[0-9]+-[0-9]{{8}}-([01][0-9]|2[0-3])\\.csv')
           THEN CAST(try_strptime(regexp_extract(l.file_name, '-([0-9]{{8}})-[0-9]{{2}}\\.csv$', 1), '%Y%m%d') AS DATE) END,
      CASE WHEN regexp_full_match(l.file_name, 'Telecom-ALL-[0-9]{{8}}\\.csv')
           THEN CAST(try_strptime(regexp_extract(l.file_name, '([0-9]{{8}})\\.csv$', 1), '%Y%m%d') AS DATE) END
    ) AS file_date
  FROM ({LATEST_SQL}) l)
SELECT ld.file_name AS src_file, ld.file_date, ld.landed_at,
       strftime(ld.file_date, '%Y-%m') AS report_month, coalesce(n.n, 0) AS n_records
FROM ld LEFT JOIN n ON n.src_file = ld.file_name
WHERE ld.file_date IS NOT NULL
  AND ld.landed_at >= CAST(date_trunc('month', ld.file_date) + INTERVAL 1 MONTH AS TIMESTAMP)
""")


def resend_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """First against latest delivery of every station file delivered more than once."""
    return Q.resend_comparison(read_landed_files(spark, data_dir), read_cdr_lines(spark, data_dir))


RESEND_CORRECTIONS_SQL = r"""
WITH names AS (
  SELECT file_name, count(*) AS n_deliveries,
    arg_min(delivery_id, (landed_at, delivery_id)) AS first_id,
    arg_max(delivery_id, (landed_at, delivery_id)) AS latest_id
  FROM landed_files WHERE starts_with(file_name, 'Telecom-') AND ends_with(file_name, '.csv')
  GROUP BY 1 HAVING count(*) >= 2),
rec AS (
  SELECT delivery_id, line,
    CASE WHEN regexp_full_match(string_split(line, ',')[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(string_split(line, ',')[6] AS DOUBLE) END AS cost
  FROM cdr_lines WHERE line <> ''),
st AS (SELECT delivery_id, count(*) AS n, sum(cost) AS rev FROM rec GROUP BY 1)
SELECT nm.file_name, nm.n_deliveries,
  coalesce(f.n, 0) AS first_records, coalesce(l.n, 0) AS latest_records,
  f.rev AS first_revenue, l.rev AS latest_revenue,
  (SELECT count(*) FROM rec r WHERE r.delivery_id = nm.latest_id
     AND r.line NOT IN (SELECT line FROM rec r2 WHERE r2.delivery_id = nm.first_id)) AS changed_lines
FROM names nm LEFT JOIN st f ON f.delivery_id = nm.first_id LEFT JOIN st l ON l.delivery_id = nm.latest_id
"""


def station_outage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, each run of consecutive hours it did not deliver between two that it did."""
    return Q.outage_spans(records_from_dir(spark, data_dir))


STATION_OUTAGE_SPANS_SQL = with_records("""
, p AS (SELECT DISTINCT file_station, date_diff('day', DATE '1970-01-01', file_date) * 24 + file_hour AS h
        FROM records WHERE file_hour IS NOT NULL),
g AS (SELECT file_station, h, lag(h) OVER (PARTITION BY file_station ORDER BY h) AS prev FROM p)
SELECT file_station,
  CAST(DATE '1970-01-01' + CAST(floor((prev + 1) / 24) AS INTEGER) AS DATE) AS start_date,
  CAST((prev + 1) % 24 AS INTEGER) AS start_hour,
  CAST(DATE '1970-01-01' + CAST(floor((h - 1) / 24) AS INTEGER) AS DATE) AS end_date,
  CAST((h - 1) % 24 AS INTEGER) AS end_hour,
  CAST(h - prev - 1 AS BIGINT) AS n_hours
FROM g WHERE h - prev > 1
""")


def duplicate_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the extra records and revenue that repeated lines add to the reports."""
    lines = loaded_lines(read_landed_files(spark, data_dir), read_cdr_lines(spark, data_dir))
    return Q.duplicate_revenue(lines)


DUPLICATE_REVENUE_BY_MONTH_SQL = with_records("""
, t AS (SELECT l.line, r.file_date, r.cost FROM records r
        JOIN cdr_lines l ON l.src_file = r.src_file AND l.line_no = r.line_no
        JOIN (SELECT delivery_id FROM (SELECT delivery_id, row_number() OVER (
                PARTITION BY file_name ORDER BY landed_at DESC, delivery_id DESC) AS rn
              FROM landed_files) WHERE rn = 1) d ON d.delivery_id = l.delivery_id
        WHERE r.file_date IS NOT NULL),
g AS (SELECT strftime(file_date, '%Y-%m') AS report_month, line, count(*) AS n, first(cost) AS cost
      FROM t GROUP BY 1, 2)
SELECT report_month, CAST(sum(n) AS BIGINT) AS n_records, CAST(sum(n - 1) AS BIGINT) AS n_extra_records,
       sum(n * cost) AS total_revenue, sum((n - 1) * cost) AS extra_revenue,
       CASE WHEN sum(n * cost) <> 0 THEN sum((n - 1) * cost) / sum(n * cost) END AS extra_share
FROM g GROUP BY 1
""")


def station_sla_report(spark: SparkSession, data_dir: str, on_time_minutes: int = 60) -> DataFrame:
    """Per station and month, delivered hours on time (first delivery within the limit) or late."""
    return Q.delivery_timeliness(read_landed_files(spark, data_dir), on_time_minutes)


STATION_SLA_REPORT_SQL = r"""
WITH h AS (
  SELECT file_name,
    CAST(regexp_extract(file_name, '^Telecom-([0-9]+)-', 1) AS INTEGER) AS file_station,
    CAST(try_strptime(regexp_extract(file_name, '-([0-9]{8})-[0-9]{2}\.csv$', 1), '%Y%m%d') AS DATE) AS file_date,
    CAST(regexp_extract(file_name, '-([0-9]{2})\.csv$', 1) AS INTEGER) AS file_hour,
    min(landed_at) AS first_landed
  FROM landed_files
  WHERE regexp_full_match(file_name, 'Telecom-[0-9]+-[0-9]{8}-([01][0-9]|2[0-3])\.csv')
  GROUP BY ALL),
d AS (SELECT *, date_diff('second', file_date + INTERVAL (file_hour + 1) HOUR, first_landed) / 60.0 AS late
      FROM h WHERE file_date IS NOT NULL)
SELECT strftime(file_date, '%Y-%m') AS report_month, file_station, count(*) AS n_hours,
       count(*) FILTER (WHERE late <= 60) AS n_on_time, count(*) FILTER (WHERE late > 60) AS n_late,
       max(late) AS max_late_minutes,
       (count(*) FILTER (WHERE late <= 60)) / count(*) AS on_time_share
FROM d GROUP BY 1, 2
"""


def station_hours_never_delivered(spark: SparkSession, data_dir: str, year: str = "2025") -> DataFrame:
    """Per station site and month in service, the hours for which nothing was ever delivered."""
    return Q.undelivered_hours(read_landed_files(spark, data_dir), records_from_dir(spark, data_dir),
                               read_station_sites(spark, data_dir), parse_year(year))


STATION_HOURS_NEVER_DELIVERED_SQL = with_records(r"""
, expected AS (
  SELECT s.station_id, t.ts FROM station_sites s,
    (SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-31 23:00:00', INTERVAL 1 HOUR)) AS ts) t
  WHERE CAST(t.ts AS DATE) BETWEEN coalesce(in_service_from, DATE '2025-01-01') AND coalesce(in_service_to, DATE '2025-12-31')),
hourly AS (
  SELECT DISTINCT 'BTS-' || CASE WHEN n < 1000 THEN lpad(CAST(n AS VARCHAR), 3, '0') ELSE CAST(n AS VARCHAR) END AS station_id, ts
  FROM (SELECT TRY_CAST(regexp_extract(file_name, '^Telecom-([0-9]+)-', 1) AS INTEGER) AS n,
               try_strptime(regexp_extract(file_name, '-([0-9]{8}-[0-9]{2})\.csv$', 1), '%Y%m%d-%H') AS ts
        FROM landed_files
        WHERE regexp_full_match(file_name, 'Telecom-[0-9]+-[0-9]{8}-([01][0-9]|2[0-3])\.csv'))),
daily AS (SELECT DISTINCT station_id, file_date FROM records WHERE file_hour IS NULL AND file_date IS NOT NULL),
seen AS (
  SELECT e.station_id, e.ts, h.ts IS NOT NULL OR d.file_date IS NOT NULL AS delivered FROM expected e
  LEFT JOIN hourly h ON h.station_id = e.station_id AND h.ts = e.ts
  LEFT JOIN daily d ON d.station_id = e.station_id AND d.file_date = CAST(e.ts AS DATE))
SELECT station_id, strftime(ts, '%Y-%m') AS report_month, count(*) AS hours_expected,
       count(*) FILTER (WHERE NOT delivered) AS hours_missing,
       coalesce(list(strftime(ts, '%Y-%m-%d %H') ORDER BY ts) FILTER (WHERE NOT delivered), []) AS missing_hours
FROM seen GROUP BY 1, 2
""")
