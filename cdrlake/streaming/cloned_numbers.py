"""Alerts on cloned numbers: one calling number in use at distant sites within the same hour.

A greatest distance can't be updated by adding and subtracting, so a batch
recomputes the hours that its files touch, from all that the store has of these
hours by then. The alerts of an hour are replaced as a whole. Files may land in
any order and days apart, and a replayed batch writes the same alerts again.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.functions.geo import span_km
from cdrlake.functions.names import file_time_columns
from cdrlake.operators.joins import broadcast_if_small
from cdrlake.session import hadoop_path
from cdrlake.streaming.state import replace_partitions

if TYPE_CHECKING:
    from cdrlake.streaming.jobs import Batch

ALERTS = "caller_prefix_full string, span_km double, stations array<string>, file_date date, file_hour int"


def distant_uses(records: DataFrame, sites: DataFrame, max_km: float) -> DataFrame:
    """Numbers used within one hour at located stations more than ``max_km`` apart.

    Each number, hour and station counts once before anything is collected, so a
    group holds as many values as there are stations at most.
    """
    hour = ["file_date", "file_hour"]
    uses = records.where("caller_prefix_full IS NOT NULL AND station_id IS NOT NULL AND file_hour IS NOT NULL").select(
        "caller_prefix_full", *hour, "station_id").distinct()
    located = broadcast_if_small(sites.where("easting_m IS NOT NULL AND northing_m IS NOT NULL"))
    groups = uses.join(located, "station_id").groupBy("caller_prefix_full", *hour).agg(
        F.sort_array(F.collect_list(F.struct("station_id", "easting_m", "northing_m"))).alias("sites"))
    return (groups.where(F.size("sites") > 1).select(
        "caller_prefix_full", *hour, span_km(F.col("sites")).alias("span_km"), F.col("sites.station_id").alias("stations"))
        .where(F.col("span_km") > max_km))


@dataclass
class ClonedNumberAlerts:
    """The alerts of every hour, kept under ``root``."""
    root: str
    sites: DataFrame  # station_id, easting_m and northing_m
    max_km: float = 150

    def apply(self, batch: Batch) -> None:
        time = file_time_columns(F.col("file_name"))
        hours = batch.new_deliveries.select(
            time["file_date"].alias("file_date"), time["file_hour"].alias("file_hour")).where("file_hour IS NOT NULL")
        touched = batch.spark.createDataFrame(hours.distinct().toArrow())  # at most one row per file of the batch
        if touched.isEmpty():
            return
        records = batch.store.records(batch.spark, before=batch.batch_id + 1, dates=batch.dates)
        records = records.join(F.broadcast(touched), ["file_date", "file_hour"], "left_semi")
        replace_partitions(distant_uses(records, self.sites, self.max_km), touched, self.root)

    def read(self, spark: SparkSession) -> DataFrame:
        fs, path = hadoop_path(spark, self.root)
        found = spark.read.schema(ALERTS).parquet(self.root) if fs.exists(path) else spark.createDataFrame([], ALERTS)
        return found.where("caller_prefix_full IS NOT NULL").select(
            "caller_prefix_full", "file_date", "file_hour", "span_km", "stations")
