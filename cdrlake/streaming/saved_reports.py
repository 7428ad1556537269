"""The five standard reports as saved files, brought up to date by every batch of deliveries.

A batch names the months it touches. Their records are read from the raw store
and summarised per month; all other months keep their summaries. Monthly and
yearly reports are saved again for the periods touched, the two rankings always.
What a late or re-sent file costs thus follows its month, not the history.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.functions.periods import month_label, parse_month
from cdrlake.operators.reports import call_seconds, is_call, to_minutes
from cdrlake.operators.topk import check_k, ranking_order, top_k
from cdrlake.sources.report_files import write_report
from cdrlake.streaming.state import replace_partitions

if TYPE_CHECKING:
    from cdrlake.streaming.jobs import Batch, RawStore

UNDATED = "undated"
CALLERS = "caller_prefix_full string, n_records bigint, n_calls bigint, report_month string"
STATIONS = ("station_id string, service_type string, n_records bigint, duration_sec bigint, call_sec bigint, "
            "revenue double, report_month string")


def days_of(months: list[str]) -> list[dt.date | None]:
    """All days of the given months; None stands for files without a date."""
    days: list[dt.date | None] = [None] if UNDATED in months else []
    for year, month in (map(int, parse_month(m)) for m in months if m != UNDATED):
        days += [dt.date(year, month, d + 1) for d in range(calendar.monthrange(year, month)[1])]
    return days


@dataclass
class SavedReports:
    """Reports under ``root``, with their monthly summaries under ``summaries``."""
    store: RawStore
    summaries: str
    root: str
    k: int = 10

    def apply(self, batch: Batch) -> None:
        months = sorted({d.strftime("%Y-%m") if d else UNDATED for d in batch.dates})
        if months:
            self._summarise(batch, months)
            self._save(batch.spark, months)

    def _summarise(self, batch: Batch, months: list[str]) -> None:
        records = self.store.records(batch.spark, before=batch.batch_id + 1, dates=days_of(months)).withColumn(
            "report_month", F.coalesce(month_label(F.col("file_date")), F.lit(UNDATED)))
        count = F.count(F.lit(1)).alias("n_records")
        found = {
            "callers": records.groupBy("report_month", "caller_prefix_full").agg(
                count, F.count_if(is_call()).alias("n_calls")),
            "stations": records.groupBy("report_month", "station_id", "service_type").agg(
                count, F.sum("duration").alias("duration_sec"), call_seconds().alias("call_sec"),
                F.sum("cost").alias("revenue"))}
        touched = batch.spark.createDataFrame([(m,) for m in months], "report_month string")
        for name, summary in found.items():
            replace_partitions(summary, touched, f"{self.summaries}/{name}")

    def _read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{self.summaries}/{name}").where("n_records IS NOT NULL")

    def _save(self, spark: SparkSession, months: list[str]) -> None:
        callers, stations = self._read(spark, "callers", CALLERS), self._read(spark, "stations", STATIONS)
        records, revenue = F.sum("n_records").alias("total_records"), F.sum("revenue").alias("total_revenue")
        check_k(self.k)
        write_report(top_k(callers.groupBy("caller_prefix_full").agg(
            F.sum("n_records").alias("total_transactions"), F.sum("n_calls").alias("total_calls")),
            ["total_transactions"], ["caller_prefix_full"], self.k), self.root, "top_callers")
        write_report(top_k(stations.groupBy("station_id").agg(
            records, F.sum("duration_sec").alias("total_duration_sec")),
            ["total_records"], ["station_id"], self.k), self.root, "top_stations")
        dated = [m for m in months if m != UNDATED]
        for month in dated:
            rows, period = stations.where(F.col("report_month") == month), month.replace("-", "")
            write_report(rows.groupBy("service_type").agg(records, F.sum("call_sec").alias("total_call_seconds"))
                         .withColumn("total_call_minutes", to_minutes(F.col("total_call_seconds"))),
                         self.root, "traffic", period)
            write_report(rows.groupBy("station_id").agg(revenue, records)
                         .orderBy(*ranking_order(["total_revenue"], ["station_id"])),
                         self.root, "revenue_by_station", period)
        for year in sorted({m[:4] for m in dated}):
            write_report(stations.where(F.col("report_month").startswith(year)).groupBy("service_type")
                         .agg(revenue, records).orderBy(*ranking_order(["total_revenue"], ["service_type"])),
                         self.root, "revenue_by_service", year)
