"""A copy of the call records arranged by telephone number, for lookups of single numbers.

Every record is stored once for its caller and once for its receiver. The number
decides the folder, and rows are sorted by number within their files. A lookup
opens the folders of its numbers only, and there Parquet's statistics skip what lies
between them. A very busy number's folder is written by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.functions.numbers import written_as

RECORD = ["src_file", "line_no", "file_date", "file_hour", "service_type", "duration", "cost", "station_id"]
SCHEMA = ("party string, role string, other_number string, src_file string, line_no int, file_date date, file_hour int, "
          "service_type string, duration int, cost double, station_id string, folders bigint, folder bigint")


def arrange_by_number(cdr: DataFrame, target: str, rows_per_folder: int = 50_000_000) -> None:
    """Write the arranged copy of ``cdr``, replacing the one at ``target``."""
    folders = 64 + 2 * cdr.count() // rows_per_folder
    ways = F.array(*(F.struct(F.lit(role).alias("role"), F.col(party).alias("party"), F.col(other).alias("other_number"))
                     for role, party, other in (("caller", "caller_prefix_full", "receiver_prefix_full"),
                                                ("receiver", "receiver_prefix_full", "caller_prefix_full"))))
    (cdr.select(F.explode(ways).alias("way"), *RECORD).select("way.party", "way.role", "way.other_number", *RECORD)
     .where("party IS NOT NULL").withColumn("folders", F.lit(folders).cast("bigint"))
     .withColumn("folder", F.pmod(F.xxhash64("party"), "folders"))
     .hint("rebalance", "folder").sortWithinPartitions("folder", "party")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("folders", "folder").parquet(target))


def number_history(spark: SparkSession, location: str, numbers: Iterable[str]) -> DataFrame:
    """All records of the given numbers from the arranged copy, one row per number, role and record.

    A number is found with or without its leading 0, which some stations drop. Other
    text is compared exactly. Numbers without records give no row.
    """
    texts = sorted({(n, t) for n in numbers for t in written_as(n)})
    wanted = spark.createDataFrame(texts, "number string, party string")
    written = sorted({t for _, t in texts})
    folders = [F.pmod(F.xxhash64(F.lit(t)), F.col("folders")) for t in written]
    found = spark.read.schema(SCHEMA).parquet(location)
    if written:
        found = found.where(F.col("folder").isin(*folders) & F.col("party").isin(*written))
    return found.join(F.broadcast(wanted), "party").select(
        "number", "role", "other_number", "src_file", "line_no", "file_date", "file_hour", "service_type", "duration",
        "cost", "station_id")
