"""Report files: CSV folders with a header, one folder per report and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def report_path(root: str, name: str, period: str | None = None) -> str:
    """``<root>/<name>`` or ``<root>/<name>_<period>``."""
    return f"{root.rstrip('/')}/{name}" + (f"_{period}" if period else "")


# Spark trims text when it writes CSV unless told not to; keys may begin or end with spaces.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_report(df: DataFrame, root: str, name: str, period: str | None = None) -> str:
    """Save ``df`` as CSV with a header, replacing the same report and period.

    Reports are small (top-K lists, one row per station or service), so the
    write keeps Spark's parts; ``read_report`` reads them back as one table.
    """
    path = report_path(root, name, period)
    df.write.mode("overwrite").options(header=True, **KEEP_SPACES).csv(path)
    return path


def read_report(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read a report saved by ``write_report`` (every part's header is skipped)."""
    return spark.read.schema(schema).options(header=True, **KEEP_SPACES).csv(path)


def show_whole(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows without shortening long values."""
    df.show(n, truncate=False)
