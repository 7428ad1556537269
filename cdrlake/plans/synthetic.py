"""Invented station files for developing and load-testing the other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdrlake.operators.invented import as_lines, invented_records
from cdrlake.session import checkpoint_dir, scratch_path
from cdrlake.sources.landing_log import records_from_dir
from cdrlake.sources.station_files import write_station_files


def synthetic_station_files(spark: SparkSession, data_dir: str, seed: int = 1, folder: str | None = None) -> DataFrame:
    """Write an invented file for every hourly station file, and return the invented records.

    Names and numbers of lines are those of the real files; everything else is drawn from
    the seed. The files can be loaded like delivered ones.
    """
    checkpoint_dir(spark)
    records = invented_records(records_from_dir(spark, data_dir), seed).checkpoint()
    write_station_files(as_lines(records), folder or scratch_path(spark, "invented_files"))
    return records
