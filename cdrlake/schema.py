"""Declared schemas: the delivery log, the call record and report tables.

Nothing is inferred. Phone numbers and ids stay strings so that leading
zeros survive; counts are BIGINT and money is DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields of a delivered line, in file order.
RECORD_FIELDS = [
    ("call_id", T.StringType()),
    ("caller_prefix_full", T.StringType()),
    ("receiver_prefix_full", T.StringType()),
    ("duration", T.IntegerType()),
    ("service_type", T.StringType()),
    ("cost", T.DoubleType()),
    ("station_id", T.StringType()),
]
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]

# Time columns derived from a file name.
TIME_COLUMNS = ["file_station", "file_date", "file_hour", "year", "month"]

# The call record as the reports see it.
RECORD_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(n, t) for n, t in RECORD_FIELDS]
    + [
        T.StructField("file_station", T.IntegerType()),
        T.StructField("file_date", T.DateType()),
        T.StructField("file_hour", T.IntegerType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)

# One row per file delivered to the landing directory.
LANDED_FILES_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("line_end", T.StringType()),
])

# One row per text line of a delivered file.
CDR_LINES_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Price list: flat price when unit_seconds is NULL, else per unit of seconds.
TARIFF_SCHEMA = T.StructType([
    T.StructField("service_type", T.StringType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("unit_seconds", T.IntegerType()),
])

# Register of station sites: place on a flat metric grid, and time in service.
STATION_SITES_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("easting_m", T.IntegerType()),
    T.StructField("northing_m", T.IntegerType()),
    T.StructField("in_service_from", T.DateType()),
    T.StructField("in_service_to", T.DateType()),
])

# Curated table: the seven fields plus string partition columns.
PARTITIONED_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in RECORD_FIELDS]
    + [T.StructField("year", T.StringType()), T.StructField("month", T.StringType())]
)

# Relational reporting tables: name -> ordered (column, Spark type) list.
REPORT_TABLES: dict[str, list[tuple[str, T.DataType]]] = {
    "top_callers": [
        ("caller_prefix_full", T.StringType()), ("total_transactions", T.LongType()),
        ("total_calls", T.LongType()), ("run_date", T.DateType())],
    "top_stations": [
        ("station_id", T.StringType()), ("total_records", T.LongType()),
        ("total_duration_sec", T.LongType()), ("run_date", T.DateType())],
    "traffic_by_date": [
        ("report_month", T.StringType()), ("service_type", T.StringType()),
        ("total_records", T.LongType()), ("total_call_minutes", T.DoubleType())],
    "revenue_by_service": [
        ("report_year", T.StringType()), ("service_type", T.StringType()),
        ("total_revenue", T.DoubleType()), ("total_records", T.LongType())],
    "revenue_by_station": [
        ("report_month", T.StringType()), ("station_id", T.StringType()),
        ("total_revenue", T.DoubleType()), ("total_records", T.LongType())],
}

# Column sizes of the text columns of the reporting tables.
REPORT_VARCHAR = {
    "caller_prefix_full": 20, "station_id": 20, "report_month": 7,
    "service_type": 10, "report_year": 4,
}
