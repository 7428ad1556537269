"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

Each bit of a fingerprint is the majority of that bit over the hashes of all
word shingles, repeats included. Fingerprints that differ in few bits link.

Equal fingerprints are merged first. A vantage-point tree grown on a bounded
sample deals the different ones to shards by Hamming distance; those near a
border also visit the shards behind it, so every link is found in exactly one
shard. A shard returns one link per fingerprint, to the first of its group,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.llm.vantage_tree import deal, grow, linked
from cdrlake.llm.words import LOWER, SPACE, bounded_sample, small_batches, utf8, word_spans
from cdrlake.operators.graph import connected_components
from cdrlake.session import checkpoint_dir

SEED = 42
SAMPLE = 1 << 17  # fingerprints that the shards are laid out by


def fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    """The 64-bit SimHash of each text (A-Z in lower case); zero without words."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    starts, ends, before = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(len(texts), np.uint64)
    # All words in a row, one space after each: every shingle is then one stretch of bytes.
    size = ends - starts + 1
    stop = np.cumsum(size) - 1
    joined = np.full(stop[-1] + 1, 32, np.uint8)
    word = np.ones(len(joined), bool)
    word[stop] = False
    joined[word] = data[~SPACE[data]]
    joined = joined.tobytes()

    counts = np.diff(before)
    last = np.repeat(before[1:], counts) - 1
    begins = last - np.arange(len(last)) + 1 >= width
    filled = counts > 0
    begins[before[:-1][filled]] = True  # a text with fewer words is one shingle
    first = np.flatnonzero(begins)
    last = np.minimum(first + width - 1, last[first])
    spans = zip((stop - size + 1)[first].tolist(), stop[last].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(first))

    edges = np.searchsorted(first, before)
    shingles, found = np.diff(edges)[filled], np.zeros(filled.sum(), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        ones = np.add.reduceat(hashes >> bit & np.uint64(1), edges[:-1][filled])
        found |= (2 * ones > shingles).astype(np.uint64) << bit
    out = np.zeros(len(texts), np.uint64)
    out[filled] = found
    return out


def _labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Join rows with the label of their fingerprint.

    A fingerprint on more than a thousandth of the rows has its label broadcast:
    there are fewer than a thousand of these, and their rows need no shuffle.
    """
    limit = rows.count() // 1000 + 1
    common = F.broadcast(labels.where(F.col("n") > limit).select("fingerprint", F.col("component_id").alias("known")))
    rows = rows.join(common, "fingerprint", "left")
    rest = rows.where("known IS NULL").drop("known").join(
        labels.where(F.col("n") <= limit).select("fingerprint", "component_id"), "fingerprint", "left")
    return rows.where("known IS NOT NULL").withColumnRenamed("known", "component_id").unionByName(rest)


def simhash_components(docs: DataFrame, width: int = 5, reach: int = 2, shard_size: int = 32768) -> DataFrame:
    """Groups of doc_id (integer) and text whose fingerprints are connected by links.

    Two texts link when their fingerprints differ in ``reach`` bits at most. Returns
    doc_id, fingerprint (a long) and component_id, the smallest doc_id that can be
    reached. Texts without words (or NULL) have fingerprint zero and link like any
    other. Repeated rows stay and share a component; rows without an id are kept, and
    their component is NULL if no row with an id has their fingerprint. Other
    columns are left out. ``shard_size`` is the number of different fingerprints
    that one task holds, about, besides its guests.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(fingerprints(batch["text"], width).view(np.int64))],
                names=["doc_id", "fingerprint"])

    checkpoint_dir(docs.sparkSession)
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(sketch, "doc_id long, fingerprint long").checkpoint())
    firsts = (rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
              .where("first_id IS NOT NULL").checkpoint())
    sample = bounded_sample(firsts.select("fingerprint"), SAMPLE, "fingerprint")["fingerprint"].to_numpy()
    share = len(sample) / max(1, firsts.count())
    tree, shards = grow(sample.view(np.uint64), max(16, share * shard_size), reach)

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            for leaf, home, guest in deal(tree, points, np.arange(len(points)), np.zeros(0, np.int64), reach):
                at = pa.array(np.concatenate([home, guest]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), leaf, np.int32)), batch["fingerprint"].take(at),
                     batch["first_id"].take(at), pa.array(np.arange(len(at)) >= len(home))],
                    names=["shard", "fingerprint", "first_id", "guest"])

    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by("first_id")
        ids = table["first_id"].to_numpy()
        root = linked(table["fingerprint"].to_numpy().view(np.uint64), table["guest"].to_numpy(), reach)
        moved = root != np.arange(len(root))
        return pa.table({"a": ids[root[moved]], "b": ids[moved]})

    dealt = firsts.mapInArrow(to_shards, "shard int, fingerprint long, first_id long, guest boolean")
    pairs = dealt.repartition(shards, "shard").groupBy("shard").applyInArrow(links, "a long, b long")
    groups = connected_components(pairs, "a", "b").withColumnRenamed("vertex", "first_id")
    labels = firsts.join(groups, "first_id", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"), "n")
    return _labelled(rows, labels).select("doc_id", "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles, and its group of near copies."""
    found = simhash_components(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
