"""Additive state kept as a log of per-batch deltas plus periodic snapshots.

``<root>/deltas/batch_id=<k>`` holds what batch ``k`` adds (signed), and
``<root>/snapshots/v=<k>`` the folded state up to batch ``k``. A batch writes
only its own delta, so its cost follows the batch, not the history; every
``snapshot_every`` batches the deltas since the last snapshot are folded in.
Re-running a batch overwrites its own delta (and snapshot), so replays after
a failure are idempotent. Reading sums the newest snapshot with the later
deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def numbered_children(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Ids of child folders named ``<prefix><id>`` (sorted), empty when root is absent."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            try:
                ids.append(int(name[len(prefix):]))
            except ValueError:
                continue
    return sorted(ids)


def last_commit(spark: SparkSession, checkpoint: str) -> int:
    """Number of the last batch that a streaming query has finished; -1 before the first."""
    fs, path = _fs(spark, f"{checkpoint.rstrip('/')}/commits")
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return max((int(n) for n in names if n.isdigit()), default=-1)


def replace_partitions(rows: DataFrame, touched: DataFrame, path: str) -> None:
    """Replace the partitions listed in ``touched``, a small frame of partition values, by ``rows``.

    A partition without rows gets one of NULLs, which takes the place of what was there.
    """
    keys = touched.columns
    (rows.join(F.broadcast(touched), keys, "right").hint("rebalance", *keys)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path))


class DeltaLogTable:
    """A keyed aggregate advanced by additive, signed per-batch deltas."""

    def __init__(self, root: str, keys: list[str], measures: list[str], count_column: str,
                 snapshot_every: int = 20):
        self.root = root.rstrip("/")
        self.keys = keys
        self.measures = measures
        self.count_column = count_column
        self.snapshot_every = snapshot_every

    @property
    def _deltas(self) -> str:
        return f"{self.root}/deltas"

    @property
    def _snapshots(self) -> str:
        return f"{self.root}/snapshots"

    def _fold(self, parts: list[DataFrame]) -> DataFrame | None:
        if not parts:
            return None
        merged = parts[0]
        for p in parts[1:]:
            merged = merged.unionByName(p)
        return (merged.groupBy(*self.keys)
                .agg(*[F.sum(m).alias(m) for m in self.measures])
                .where(F.col(self.count_column) != 0))

    def _state_upto(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        cols = self.keys + self.measures
        snaps = [v for v in numbered_children(spark, self._snapshots, "v=") if v <= batch_id]
        base = snaps[-1] if snaps else -1
        parts = [spark.read.parquet(f"{self._snapshots}/v={base}").select(*cols)] if snaps else []
        later = [b for b in numbered_children(spark, self._deltas, "batch_id=")
                 if base < b <= batch_id]
        if later:
            parts.append(spark.read.parquet(
                *[f"{self._deltas}/batch_id={b}" for b in later]).select(*cols))
        return self._fold(parts)

    def apply(self, spark: SparkSession, batch_id: int, delta: DataFrame) -> None:
        cols = self.keys + self.measures
        (delta.select(*cols).groupBy(*self.keys)
         .agg(*[F.sum(m).alias(m) for m in self.measures])
         .write.mode("overwrite").parquet(f"{self._deltas}/batch_id={batch_id}"))
        if (batch_id + 1) % self.snapshot_every == 0:
            state = self._state_upto(spark, batch_id)
            if state is not None:
                state.write.mode("overwrite").parquet(f"{self._snapshots}/v={batch_id}")

    def current(self, spark: SparkSession) -> DataFrame | None:
        batches = numbered_children(spark, self._deltas, "batch_id=")
        return self._state_upto(spark, batches[-1]) if batches else None
