"""Jobs about single numbers and number ranges: bills, histories and settlement."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.functions.names import file_time_columns
from cdrlake.functions.periods import month_label
from cdrlake.operators.analytics import top_receivers
from cdrlake.operators.billing import bill_changes, range_settlement
from cdrlake.operators.quality import violation
from cdrlake.plans.records import with_records
from cdrlake.session import hadoop_path, scratch_path
from cdrlake.sources.erasure import erase_numbers
from cdrlake.sources.landing_log import loaded_lines, read_cdr_lines, read_landed_files, records_from_dir
from cdrlake.sources.number_history import arrange_by_number, number_history


def issue_bill(spark: SparkSession, data_dir: str, ledger: str, month: str, lines: DataFrame | None = None) -> bool:
    """Write one month's bill to the ledger; False if it was issued before, which leaves it as it is.

    ``lines`` can give the lines of the days touched, where they have been set apart.
    """
    folder = f"{ledger.rstrip('/')}/bill_month={month}"
    if _issued(spark, ledger, month):
        return False
    lines = read_cdr_lines(spark, data_dir) if lines is None else lines
    bill_changes(read_landed_files(spark, data_dir), lines, month).write.mode("overwrite").parquet(folder)
    return True


def _issued(spark: SparkSession, ledger: str, month: str) -> bool:
    fs, done = hadoop_path(spark, f"{ledger.rstrip('/')}/bill_month={month}/_SUCCESS")
    return fs.exists(done)


def _lines_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of all valid lines, in one folder per month of their file's date."""
    copy = scratch_path(spark, "lines_by_month")
    month = month_label(file_time_columns(F.col("src_file"))["file_date"])
    (read_cdr_lines(spark, data_dir).where(violation(F.col("line")).isNull())
     .select("delivery_id", "line", month.alias("file_month")).write.partitionBy("file_month").parquet(copy))
    return spark.read.schema("delivery_id bigint, line string, file_month string").parquet(copy)


def caller_bills_with_adjustments(spark: SparkSession, data_dir: str, ledger: str | None = None,
                                  through: str | None = None) -> DataFrame:
    """Issue the bills that are due, month by month, and return all bills of the ledger.

    A bill charges the records that have landed by the end of its month. Records of earlier
    months that came late, or were corrected, appear as adjustments of their usage month,
    negative for a credit. ``through`` is the last month to bill; without it, all months in which
    something landed are billed.
    """
    path = ledger or scratch_path(spark, "bills")
    landed, file_date = F.col("landed_at"), file_time_columns(F.col("file_name"))["file_date"]
    touched = read_landed_files(spark, data_dir).select(
        month_label(landed).alias("landed"), month_label(file_date).alias("file")).distinct().collect()
    due = [m for m in sorted({r.landed for r in touched} - {None})
           if (through is None or m <= through) and not _issued(spark, path, m)]
    lines = _lines_by_month(spark, data_dir) if len(due) > 1 else None  # the log is read once for all bills
    for month in due:
        near = [r.file for r in touched if r.landed == month and r.file]
        issue_bill(spark, data_dir, path, month, lines if lines is None else lines.where(
            F.col("file_month").isin(near) | F.col("file_month").isNull()).drop("file_month"))
    bills = "caller_prefix_full string, usage_month string, amount bigint, bill_month string"
    return spark.read.schema(bills).parquet(path).select("bill_month", "caller_prefix_full", "usage_month", "amount")


CALLER_BILLS_WITH_ADJUSTMENTS_SQL = r"""
WITH files AS (
  SELECT delivery_id, strftime(landed_at, '%Y-%m') AS since,
    lead(strftime(landed_at, '%Y-%m')) OVER (PARTITION BY file_name ORDER BY landed_at, delivery_id) AS until,
    CAST(try_strptime(regexp_extract(file_name, '-([0-9]{8})(-[0-9]{2})?\.csv$', 1), '%Y%m%d') AS DATE) AS file_date
  FROM landed_files
  WHERE regexp_full_match(file_name, 'Telecom-([0-9]+-[0-9]{8}-([01][0-9]|2[0-3])|ALL-[0-9]{8})\.csv')),
runs AS (SELECT m, row_number() OVER (ORDER BY m) AS run
         FROM (SELECT DISTINCT strftime(landed_at, '%Y-%m') AS m FROM landed_files)),
charged AS (
  SELECT DISTINCT run, file_date, line FROM files JOIN cdr_lines USING (delivery_id)
  JOIN runs ON since <= m AND (until IS NULL OR until > m)
  WHERE file_date IS NOT NULL AND regexp_full_match(line,
    '[0-9]{18},0[0-9]{9},0[0-9]{9},[0-9]+,(Call|SMS|Data),[0-9]+,BTS-[0-9]{3}')),
charges AS (
  SELECT run, string_split(line, ',')[2] AS caller, strftime(file_date, '%Y-%m') AS usage_month,
         sum(CAST(string_split(line, ',')[6] AS BIGINT)) AS amount
  FROM charged GROUP BY ALL),
changes AS (SELECT * FROM charges UNION ALL SELECT run + 1, caller, usage_month, -amount FROM charges)
SELECT m AS bill_month, caller AS caller_prefix_full, usage_month, CAST(sum(amount) AS BIGINT) AS amount
FROM changes JOIN runs USING (run) GROUP BY ALL HAVING sum(amount) <> 0
"""


def _listed(numbers: Iterable[str]) -> list[str]:
    return numbers.split(",") if isinstance(numbers, str) else list(numbers)


def busy_numbers(cdr: DataFrame, k: int = 10) -> list[str]:
    """Those of the K most-contacted numbers that are whole telephone numbers."""
    return [r[0] for r in top_receivers(cdr, k).collect() if re.fullmatch("[0-9]{10}", r[0])]


def number_history_lookup(spark: SparkSession, data_dir: str, numbers: Iterable[str] = ("0400000400", "0000000000"),
                          busiest: int = 10, location: str | None = None) -> DataFrame:
    """The whole history of the given numbers (a list, or text with commas) and of the ``busiest`` receivers.

    Answers from the copy of the records that is arranged by number at ``location``, which
    is written first if there is none. With ``busiest`` 0, later lookups read nothing but
    that copy's folders of the numbers.
    """
    path, numbers = location or scratch_path(spark, "by_number"), _listed(numbers)
    fs, done = hadoop_path(spark, f"{path.rstrip('/')}/_SUCCESS")
    if not fs.exists(done):
        arrange_by_number(records_from_dir(spark, data_dir), path)
    if busiest:
        numbers += busy_numbers(records_from_dir(spark, data_dir), busiest)
    return number_history(spark, path, numbers)


# The numbers looked up by default, in all ways they are written.
LISTED_SQL = """
busiest AS (SELECT receiver_prefix_full AS number FROM records WHERE receiver_prefix_full IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10),
listed AS (SELECT number FROM busiest WHERE regexp_full_match(number, '[0-9]{10}')
  UNION SELECT '0400000400' UNION SELECT '0000000000'),
texts AS (SELECT number, number AS party FROM listed
  UNION SELECT number, substr(number, 2) FROM listed WHERE number[1] = '0')
"""

NUMBER_HISTORY_LOOKUP_SQL = with_records(f""", {LISTED_SQL},
sides AS (SELECT 'caller' AS role, caller_prefix_full AS party, receiver_prefix_full AS other_number, * FROM records
  UNION ALL SELECT 'receiver', receiver_prefix_full, caller_prefix_full, * FROM records)
SELECT number, role, other_number, src_file, line_no, file_date, file_hour, service_type, duration, cost, station_id
FROM sides JOIN texts USING (party)
""")


def caller_data_erasure(spark: SparkSession, data_dir: str, numbers: Iterable[str], archive_dir: str | None = None,
                        table: str | None = None) -> DataFrame:
    """Erase every record from or to the numbers (a list, or text with commas), and return what is left of the store.

    ``data_dir`` is an ingest store. The archive of its loaded files and the table loaded from it are
    erased from as well, where given. Copies made by other jobs have to be made again.
    """
    erase_numbers(spark, _listed(numbers), data_dir, archive_dir, table)
    return (loaded_lines(read_landed_files(spark, data_dir), read_cdr_lines(spark, data_dir))
            .select(F.col("src_file").alias("file_name"), "line_no", "line"))


def number_range_settlement(spark: SparkSession, data_dir: str, digits: int = 3) -> DataFrame:
    """Per month, what every two number ranges owe each other for: call seconds and messages each way."""
    return range_settlement(loaded_lines(read_landed_files(spark, data_dir), read_cdr_lines(spark, data_dir)), digits)


NUMBER_RANGE_SETTLEMENT_SQL = with_records(r"""
, latest AS (SELECT delivery_id FROM landed_files
  WHERE starts_with(file_name, 'Telecom-') AND ends_with(file_name, '.csv')
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, delivery_id DESC) = 1),
once AS (SELECT DISTINCT r.file_date, c.line, r.duration, r.service_type, left(r.caller_prefix_full, 3) AS f,
    left(r.receiver_prefix_full, 3) AS t
  FROM records r JOIN cdr_lines c ON c.src_file = r.src_file AND c.line_no = r.line_no
  WHERE c.delivery_id IN (SELECT delivery_id FROM latest) AND r.file_date IS NOT NULL
    AND r.service_type IN ('Call', 'SMS') AND regexp_full_match(r.caller_prefix_full, '0[0-9]{9}')
    AND regexp_full_match(r.receiver_prefix_full, '0[0-9]{9}'))
SELECT strftime(file_date, '%Y-%m') AS report_month, least(f, t) AS range_a, greatest(f, t) AS range_b,
  CAST(coalesce(sum(duration) FILTER (service_type = 'Call' AND f < t), 0) AS BIGINT) AS call_seconds_a_to_b,
  CAST(coalesce(sum(duration) FILTER (service_type = 'Call' AND f > t), 0) AS BIGINT) AS call_seconds_b_to_a,
  count(*) FILTER (service_type = 'SMS' AND f < t) AS sms_a_to_b,
  count(*) FILTER (service_type = 'SMS' AND f > t) AS sms_b_to_a
FROM once WHERE f <> t GROUP BY ALL
""")
