"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into cells. A key belongs to the cell that its hash names, and
a cell to the next virtual node clockwise. A shard takes no more rows than its
bound; what a full shard can't take goes on clockwise to the next one with
room. So row counts differ by one at most, and most keys stay with their first
node when a shard is added.

Only the number of rows of each cell reaches the driver, which is bounded by
``cells``. Rows find their shard by their rank in their cell, so that no task
holds a shard or a hot key's neighbours alone.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUNS = "array<struct<cell: int, low: bigint, high: bigint, shard: int, slot_base: bigint>>"


def ring(spark: SparkSession, shards: int, cells: int, replicas: int) -> list[tuple[int, int]]:
    """(cell, shard) of each virtual node, clockwise; ties go to the lower shard."""
    shard = F.floor(F.col("id") / replicas).cast("int")  # so a shard's nodes stay when another is added
    nodes = spark.range(shards * replicas).select(
        shard.alias("shard"), F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(cells)).alias("cell"))
    return [(r.cell, r.shard) for r in sorted(nodes.collect(), key=lambda r: (r.cell, r.shard))]


def walk(counts: dict[int, int], nodes: list[tuple[int, int]], shards: int) -> list[dict]:
    """Deal out the rows of each cell: runs of ranks, each with its shard and first slot."""
    low, spare = divmod(sum(counts.values()), shards)
    held, runs = [0] * shards, []
    for cell in sorted(counts):
        at = next((i for i, (place, _) in enumerate(nodes) if place >= cell), 0)
        done = 0
        while done < counts[cell]:
            shard = nodes[at % len(nodes)][1]
            take = min(counts[cell] - done, max(0, low - held[shard]))
            if done + take < counts[cell] and spare and held[shard] + take == low:
                take, spare = take + 1, spare - 1
            if take:
                runs.append({"cell": cell, "low": done, "high": done + take, "shard": shard,
                             "slot_base": held[shard]})
                held[shard], done = held[shard] + take, done + take
            at += 1
    return runs


def assign_shards(rows: DataFrame, key: str, shards: int, cells: int = 4096,
                  replicas: int = 128) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to every row.

    Rows whose keys are equal or NULL share a cell and are told apart by their
    other columns, as far as those can be ordered. An empty table stays empty.
    Columns that are called ``shard`` or ``slot`` already are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop(*({"shard", "slot"} - {key}))
    cell = F.pmod(F.xxhash64(F.lit("key"), F.col(key)), F.lit(cells)).cast("int")
    counts = {r[0]: r[1] for r in rows.groupBy(cell).count().collect()}
    runs = json.dumps(walk(counts, ring(spark, shards, cells, replicas), shards))
    table = spark.range(1).select(F.inline(F.from_json(F.lit(runs), RUNS)))
    order = [F.xxhash64(F.col(key)), *(F.col(c) for c in rows.columns)]
    rank = F.row_number().over(Window.partitionBy(cell).orderBy(*order)) - 1
    ranked = rows.select(F.struct(*rows.columns).alias("row"), cell.alias("cell"), rank.alias("rank"))
    found = ranked.join(F.broadcast(table), "cell").where("rank >= low AND rank < high")
    return found.select("row.*", "shard", (F.col("slot_base") + F.col("rank") - F.col("low")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to eight shards of equal row counts, for parallel training readers."""
    text = F.coalesce("text", F.lit(""))
    rows = (spark.read.parquet(f"{data_dir}/documents.parquet")
            .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32")))
    return (assign_shards(rows, "doc_id", 8)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
