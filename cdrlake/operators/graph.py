"""Graph algorithms on the call graph, as iterated DataFrame joins.

Connected components hook every vertex to its smallest neighbour, follow these
parents to their roots by pointer jumping, and contract the edges to the roots,
until no edge is left. PageRank is plain power iteration with dangling mass
spread evenly. Every round checkpoints its edge or rank table to the
session's checkpoint folder, so lineage stays one round deep and a lost
executor costs at most one round.

The hot caller has a very high degree; joins keyed on it are the skewed
ones, which adaptive execution splits (skew-join handling). No vertex's
neighbour list is ever collected into one row.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlake.session import checkpoint_dir, partitioned_checkpoint

log = logging.getLogger(__name__)


def _to_roots(parent: DataFrame) -> DataFrame:
    """Follow (vertex, parent) up to the vertices that are their own parents."""
    while True:
        above = parent.select(F.col("vertex").alias("parent"), F.col("parent").alias("above"))
        step = parent.join(above, "parent").select(
            "vertex", F.col("above").alias("parent"), (F.col("above") != F.col("parent")).alias("moved")).checkpoint()
        parent = step.drop("moved")
        if step.where("moved").isEmpty():
            return parent


def connected_components(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """Component of every vertex: (vertex, component_id = smallest vertex in it).

    ``pairs`` holds one undirected link per row; a row linking a vertex to
    itself adds the vertex without a link. Repeated pairs are dropped before
    anything is stored.
    """
    checkpoint_dir(pairs.sparkSession)
    edges = (pairs.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
             .distinct().checkpoint())
    labels = edges.select(F.explode(F.array("a", "b")).alias("vertex")).distinct()
    labels = labels.withColumn("component_id", F.col("vertex"))
    edges, rounds = edges.where("a != b"), 0
    while not edges.isEmpty():
        rounds += 1
        ends = edges.select(F.explode(F.array(
            F.struct(F.col("a").alias("vertex"), F.col("a").alias("near")),
            F.struct(F.col("b").alias("vertex"), F.col("a").alias("near")))).alias("e")).select("e.*")
        root = _to_roots(ends.groupBy("vertex").agg(F.min("near").alias("parent")).checkpoint())
        labels = (labels.join(root.withColumnRenamed("vertex", "component_id"), "component_id", "left")
                  .select("vertex", F.coalesce("parent", "component_id").alias("component_id"))).checkpoint()
        for end in ("a", "b"):
            edges = edges.join(root.withColumnRenamed("vertex", end), end).drop(end).withColumnRenamed("parent", end)
        edges = (edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                 .distinct().checkpoint())
    log.info("components settled after %d rounds", rounds)
    return labels


def with_component_size(labels: DataFrame) -> DataFrame:
    """Add the number of vertices sharing each component_id."""
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("vertex", "component_id", "component_size")


def pagerank(pairs: DataFrame, src: str, dst: str, damping: float = 0.85,
             tol: float = 1e-5, max_iter: int = 500,
             max_edges_per_task: int = 1_000_000) -> DataFrame:
    """PageRank of a weighted directed graph given one row per (src, dst) event.

    Weights count events per ordered pair (self-links dropped). Vertices with
    no out-links spread their rank evenly over all vertices. Iterates until
    the largest relative change of any rank is below ``tol``; the remaining
    error is then about ``tol * damping / (1 - damping)``.

    Layout: transitions are keyed by (source, salt) and checkpointed once,
    hash-partitioned on that key. A source with more than
    ``max_edges_per_task`` targets (the bulk-SMS gateway) has its edges
    split over ``ceil(out_degree / max_edges_per_task)`` salts by target
    hash, and its rank row is sent to each salt, so no task carries a hot
    source alone. Per iteration only the ranks of sources and the
    contributions (combined map-side per target) are shuffled; the edges
    never move again, and the rank table stays partitioned by vertex.
    """
    spark = pairs.sparkSession
    checkpoint_dir(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = (pairs.groupBy(F.col(src).alias("s"), F.col(dst).alias("d"))
             .agg(F.count(F.lit(1)).alias("w")).checkpoint())
    vertices = (pairs.select(F.col("s").alias("vertex"))
                .unionByName(pairs.select(F.col("d").alias("vertex"))).distinct())
    weights = pairs.where(F.col("s") != F.col("d")).select(F.col("s").alias("u"), F.col("d").alias("v"), "w")
    out = weights.groupBy("u").agg(
        F.sum("w").alias("wu"),
        F.ceil(F.count(F.lit(1)) / F.lit(float(max_edges_per_task))).cast("int").alias("salts"))
    sources = partitioned_checkpoint(
        out.withColumnRenamed("u", "vertex"), n_parts, "vertex")
    totals = sources.select(F.col("vertex").alias("u"), "wu", F.explode(
        F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"))
    # Each of these has over max_edges_per_task edges, so they are few.
    hubs = F.broadcast(sources.where("salts > 1").select(F.col("vertex").alias("u"), "salts"))
    salted = weights.join(hubs, "u", "left").select("u", "v", "w", F.pmod(
        F.xxhash64("v"), F.coalesce("salts", F.lit(1))).cast("int").alias("salt"))
    transitions = partitioned_checkpoint(
        salted.join(totals, ["u", "salt"]).select("u", "salt", "v", (F.col("w") / F.col("wu")).alias("p")),
        n_parts, "u", "salt")
    sources = sources.drop("wu")
    rank = (vertices.join(sources.select("vertex", F.lit(False).alias("x")), "vertex", "left")
            .select("vertex", F.col("x").isNull().alias("dangling")))
    rank = partitioned_checkpoint(rank, n_parts, "vertex")
    n = rank.count()
    if n == 0:
        return rank.select("vertex", F.lit(0.0).alias("rank"))
    rank = rank.withColumn("rank", F.lit(1.0 / n))
    dangling_mass = rank.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).first()[0] or 0.0
    base = (1.0 - damping) / n
    change = float("inf")
    for it in range(1, max_iter + 1):
        sent = (rank.join(sources, "vertex")
                .select(F.col("vertex").alias("u"),
                        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
                        "rank"))
        contrib = (transitions.join(sent, ["u", "salt"])
                   .groupBy(F.col("v").alias("vertex"))
                   .agg(F.sum(F.col("p") * F.col("rank")).alias("c")))
        new_rank = F.lit(base) + F.lit(damping) * (
            F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(dangling_mass / n))
        step = partitioned_checkpoint(
            rank.join(contrib, "vertex", "left")
            .select("vertex", "dangling", new_rank.alias("rank"),
                    (F.abs(new_rank - F.col("rank")) / F.col("rank")).alias("change")),
            None, "vertex")
        stats = step.agg(F.sum(F.when(F.col("dangling"), F.col("rank"))),
                         F.max("change")).first()
        dangling_mass, change = stats[0] or 0.0, stats[1] or 0.0
        rank = step.drop("change")
        log.debug("pagerank iteration %d: largest relative change %.3g", it, change)
        if change < tol:
            log.info("pagerank converged after %d iterations", it)
            break
    else:
        raise RuntimeError(f"ranks still change by {change:.3g} after {max_iter} iterations")
    return rank.select("vertex", "rank")
