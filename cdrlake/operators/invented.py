"""Invented call records with the file names and volumes of real ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 10_000  # rows that one row of the plan expands to


def free_numbers(cdr: DataFrame, seed: int, most: int) -> DataFrame:
    """Up to ``most`` ten-digit numbers that no record has, as (place, number) with places from 0."""
    drawn = F.concat(F.lit("0"), F.lpad(F.pmod(F.xxhash64(F.lit(seed), F.lit("number"), "id"), F.lit(10**9)).cast("string"), 9, "0"))
    used = cdr.select(F.explode(F.array("caller_prefix_full", "receiver_prefix_full")).alias("number")).distinct()
    drawn = cdr.sparkSession.range(4 * most).select(drawn.alias("number")).distinct()
    free = drawn.join(used, "number", "left_anti").orderBy("number").limit(most)
    return free.select((F.row_number().over(Window.orderBy("number")) - 1).cast("bigint").alias("place"), "number")


def invented_records(cdr: DataFrame, seed: int, subscribers: int = 100_000) -> DataFrame:
    """As many invented records per hourly file as ``cdr`` has, drawn from a hash of seed, file and line.

    The same seed gives the same records. The numbers belong to at most ``subscribers``
    invented callers, none of which occurs in ``cdr``.
    """
    numbers = free_numbers(cdr, seed, subscribers).checkpoint()
    size = numbers.count()
    if size < 2:
        raise ValueError("the records leave no telephone numbers to invent")

    def draw(what: str, n: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(what), "src_file", "line_no"), F.lit(n))

    files = cdr.where("file_hour IS NOT NULL").groupBy("src_file", "file_station").agg(F.count("*").alias("n"))
    chunks = files.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / CHUNK))).alias("chunk"))
    rows = chunks.select("src_file", "file_station", F.explode(F.sequence(
        F.col("chunk") * CHUNK + 1, F.least("n", (F.col("chunk") + 1) * CHUNK))).alias("line_no"))
    rows = rows.withColumn("line_no", F.col("line_no").cast("int"))
    kind, caller = draw("service", 100), draw("caller", size)
    rows = rows.select("*", F.when(kind < 55, "Call").when(kind < 75, "SMS").otherwise("Data").alias("service_type"),
                       caller.alias("caller"), F.pmod(caller + 1 + draw("receiver", size - 1), F.lit(size)).alias("receiver"))
    rows = rows.withColumn("duration", F.when(F.col("service_type") == "SMS", 0).otherwise(5 + draw("duration", 1796)).cast("int"))
    cost = (F.when(F.col("service_type") == "Call", F.round(F.col("duration") * (150 + draw("rate", 251)) / 60))
            .when(F.col("service_type") == "Data", F.col("duration") * (20 + draw("rate", 41)))
            .otherwise(F.element_at(F.array(F.lit(250), F.lit(350), F.lit(500)), (draw("rate", 3) + 1).cast("int"))))
    for role in ("caller", "receiver"):  # a bounded table
        rows = rows.join(F.broadcast(numbers.select(F.col("place").alias(role), F.col("number").alias(f"{role}_prefix_full"))), role)
    return rows.select(
        "src_file", "line_no", F.lpad(draw("call", 10**18).cast("string"), 18, "0").alias("call_id"), "caller_prefix_full",
        "receiver_prefix_full", "duration", "service_type", cost.cast("double").alias("cost"),
        F.format_string("BTS-%03d", "file_station").alias("station_id"))


def as_lines(records: DataFrame) -> DataFrame:
    """src_file, line_no and the record as a line of the delivery format; costs are whole numbers."""
    return records.select("src_file", "line_no", F.concat_ws(
        ",", "call_id", "caller_prefix_full", "receiver_prefix_full", "duration", "service_type",
        F.col("cost").cast("bigint"), "station_id").alias("line"))
