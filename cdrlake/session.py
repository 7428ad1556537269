"""Session helpers: recommended settings and shared work folders.

Work folders (checkpoints, scratch tables) always come from the session so
that on a cluster they live on storage every executor can reach:
``spark.checkpoint.dir`` for lineage cuts and ``spark.sql.warehouse.dir``
for tables a job writes for itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around. Adaptive execution re-plans joins
# from runtime sizes (broadcasting only what turned out small), coalesces
# small shuffle partitions and splits skewed ones; the hot caller and the
# busiest stations make skew handling necessary.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def sized_conf(input_bytes: int, executors: int, cores_per_executor: int,
               partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan settings for an input of ``input_bytes`` on a given cluster.

    Shuffle partitions start at about one per ``partition_bytes`` of input
    (at least two waves of tasks) and adaptive execution coalesces them when
    a stage turns out smaller; skewed partitions are split at the same size.
    """
    slots = max(1, executors * cores_per_executor)
    partitions = max(2 * slots, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(16 << 20),
    }


def build_session(app_name: str = "cdrlake", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``.
    Only a local-mode session without either gets a fresh folder under the
    system temp directory, since there the driver's disk is the cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cdrlake-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder on shared storage; iterative "
        "jobs cut their lineage there")


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that file system takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the session's warehouse for a job's own tables."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/cdrlake_work/{name}-{uuid.uuid4().hex[:12]}"


def partitioned_checkpoint(df: DataFrame, n_parts: int | None, *keys: str) -> DataFrame:
    """Checkpoint ``df`` keeping its hash partitioning by ``keys``.

    With ``n_parts``, ``df`` is first hash-partitioned by ``keys``; without,
    it must already be (for example the output of a join on ``keys``). A
    checkpoint remembers its output partitioning only when the plan is fixed
    before it runs, so adaptive execution is paused for this one action.
    Later joins on ``keys`` with another frame partitioned the same way then
    need no shuffle. Other threads sharing the session see the setting
    change for the duration of the call.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        if n_parts:
            df = df.repartition(n_parts, *keys)
        return df.checkpoint()
    finally:
        spark.conf.set(key, before)
