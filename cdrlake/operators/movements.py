"""Where numbers are used: paths over a day, and flows between home and work.

Each caller, hour and station is counted before anything is collected, so
repeated lines cost nothing and no group holds more than the stations of a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlake.functions.geo import distance_km, span_km
from cdrlake.operators.joins import broadcast_if_small

PLACED = "caller_prefix_full IS NOT NULL AND station_id IS NOT NULL AND file_hour IS NOT NULL"


def roaming_paths(cdr: DataFrame, sites: DataFrame) -> DataFrame:
    """Per caller and day, the stations in order of use and the greatest distance between two of them.

    A station counts once per hour; one that follows itself is listed once.
    ``span_km`` counts located stations only: 0 for one, NULL for none.
    """
    uses = cdr.where(PLACED).select("caller_prefix_full", "file_date", "file_hour", "station_id").distinct()
    where = F.when(F.col("easting_m").isNotNull() & F.col("northing_m").isNotNull(), F.struct("easting_m", "northing_m"))
    sites = broadcast_if_small(sites.select("station_id", where.alias("site")))
    days = uses.join(sites, "station_id", "left").groupBy("caller_prefix_full", "file_date").agg(
        F.sort_array(F.collect_list(F.struct("file_hour", "station_id"))).alias("uses"),
        F.collect_set("site").alias("sites"))
    stations = F.col("uses.station_id")
    moved = F.filter(F.arrays_zip(stations.alias("at"), F.concat(F.array(F.lit("")), stations).alias("before")),
                     lambda s: s["at"] != s["before"])  # no station has an empty name
    return days.select("caller_prefix_full", "file_date", moved["at"].alias("path"),
                       F.size(F.array_distinct(stations)).cast("bigint").alias("n_stations"),
                       span_km(F.col("sites")).alias("span_km"))


def commuter_flows(cdr: DataFrame, sites: DataFrame) -> DataFrame:
    """Callers per pair of home and work station, and the distance between the two.

    Home is the station with most of a caller's records from 20 to 6 o'clock, work
    the one with most from 9 to 17 on weekdays; ties go to the smallest name.
    """
    hour = F.col("file_hour")
    night = (hour >= 20) | (hour < 6)
    working = hour.between(9, 16) & (F.weekday("file_date") < 5)
    counts = cdr.where(PLACED).groupBy("caller_prefix_full", "station_id").agg(
        F.count_if(night).alias("night"), F.count_if(working).alias("working"))

    def most(count: str) -> F.Column:
        return F.min(F.when(F.col(count) > 0, F.struct(-F.col(count), F.col("station_id"))))["station_id"]

    pairs = (counts.groupBy("caller_prefix_full").agg(most("night").alias("home_station"),
                                                      most("working").alias("work_station"))
             .where("home_station IS NOT NULL AND work_station IS NOT NULL")
             .groupBy("home_station", "work_station").agg(F.count(F.lit(1)).alias("n_callers")))
    sites = broadcast_if_small(sites)
    for end in ("home", "work"):
        pairs = pairs.join(sites.select(F.col("station_id").alias(f"{end}_station"),
                                        F.struct("easting_m", "northing_m").alias(end)), f"{end}_station", "left")
    return pairs.select("home_station", "work_station", "n_callers",
                        distance_km(F.col("home"), F.col("work")).alias("distance_km"))
