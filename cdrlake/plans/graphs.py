"""Jobs on the call graph: communities of numbers and their influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.operators import graph as G
from cdrlake.sources.landing_log import records_from_dir


def contact_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(caller, receiver) of every voice or message record with both numbers known."""
    cdr = records_from_dir(spark, data_dir)
    return (cdr.where(F.col("service_type").isin("Call", "SMS")
                      & F.col("caller_prefix_full").isNotNull()
                      & F.col("receiver_prefix_full").isNotNull())
            .select(F.col("caller_prefix_full").alias("caller"),
                    F.col("receiver_prefix_full").alias("receiver")))


def call_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each number's community (smallest connected number) and the community's size."""
    labels = G.connected_components(contact_pairs(spark, data_dir), "caller", "receiver")
    return G.with_component_size(labels).withColumnRenamed("vertex", "number")


def caller_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of numbers in the directed call and message graph."""
    ranks = G.pagerank(contact_pairs(spark, data_dir), "caller", "receiver")
    return ranks.withColumnRenamed("vertex", "number")
