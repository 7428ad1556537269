"""Hard negatives from exact scores, by matrix products in a residue number system.

Entries become integers. Their matrices are multiplied modulo a few primes, so
small that float32 products and sums stay exact, and the signed scores come back
by Chinese remaindering: the same on every machine and in any order.

Anchors and all rows are packed into blocks, and every block of rows meets every
block of anchors once. A first round finds each anchor's positives, a second the
best rows of other labels whose score lies in a window below the positive's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdrlake.llm.vectors import scaled_vectors
from cdrlake.session import checkpoint_dir

LARGEST = 1 << 22        # a hundred times a score of such entries fits 64 bits
BLOCK = 4096             # rows of a block
SLICE = 1024             # entries that are summed before the next reduction
BROADCAST = 16 << 20     # bytes of anchors that every machine may hold
BLOCK_SCHEMA = "ids array<long>, labels array<long>, entries array<int>"


def primes(width: int) -> Iterator[int]:
    """From the largest down, primes for which float32 adds up ``width`` products of residues exactly."""
    top = 2 * int((2**24 / width) ** 0.5) - 1
    yield from (p for p in range(top, 2, -1) if all(p % q for q in range(2, int(p**0.5) + 1)))


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The integer inner product of every row of ``a`` with every row of ``b``."""
    longest = [int((x.astype(np.int64) ** 2).sum(1).max(initial=0)) for x in (a, b)]
    bound = 2 * max(longest) + 1  # no product is beyond either square
    width = a.shape[1]
    score, modulus = np.zeros((len(a), len(b)), np.int64), 1
    for p in primes(min(width, SLICE)):
        if modulus > bound:
            break
        left, right = (((x + p // 2) % p - p // 2).astype(np.float32) for x in (a, b))
        rest = -score
        for start in range(0, width, SLICE):
            rest += (left[:, start: start + SLICE] @ right[:, start: start + SLICE].T).astype(np.int64)
        score += rest % p * pow(modulus, -1, p) % p * modulus
        modulus *= p
    return np.where(score > modulus // 2, score - modulus, score)


def best_positives(anchors: tuple, others: tuple, most: int) -> Iterator[tuple]:
    """(anchor, other, score) of each anchor's highest scores among rows of its label."""
    (ids, labels, entries), (other_ids, other_labels, other_entries) = anchors[:3], others
    for label in np.intersect1d(labels, other_labels):
        a, b = np.flatnonzero(labels == label), np.flatnonzero(other_labels == label)
        score = exact_products(entries[a], other_entries[b])
        order = np.argsort(-score, axis=1, kind="stable")[:, :most + 1]  # one of them may be the anchor
        row = np.repeat(a, order.shape[1])
        other, found = other_ids[b[order.ravel()]], np.take_along_axis(score, order, 1).ravel()
        kept = ids[row] != other
        yield ids[row[kept]], other[kept], found[kept]


def best_negatives(anchors: tuple, others: tuple, most: int, low: int, high: int) -> Iterator[tuple]:
    """(anchor, positive, its score, other, score) of the highest scores in the window below each positive."""
    (ids, labels, entries, positives, limits), (other_ids, other_labels, other_entries) = anchors, others
    score = exact_products(entries, other_entries)
    for i, row in enumerate(score):
        apart = np.flatnonzero((other_labels != labels[i]) & (other_ids != ids[i]))
        wanted = np.array(limits[i], np.int64)
        # Scores run down, so the window of a positive is one stretch.
        apart = apart[(100 * row[apart] <= high * wanted.max(initial=0)) & (100 * row[apart] >= low * wanted.min())]
        apart = apart[np.argsort(-row[apart], kind="stable")]
        down = -100 * row[apart]
        first, last = np.searchsorted(down, -high * wanted, "left"), np.searchsorted(down, -low * wanted, "right")
        for positive, limit, a, b in zip(positives[i], wanted, first, np.minimum(last, first + most), strict=True):
            if a < b:
                yield (np.full(b - a, ids[i]), np.full(b - a, positive), np.full(b - a, limit),
                       other_ids[apart[a:b]], row[apart[a:b]])


def _packed(rows: DataFrame, scale: int, lists: tuple[str, ...] = ()) -> DataFrame:
    """Blocks of (id, label, vector), each in the order of its ids; of rows with one id, one stays in a block."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(start, BLOCK)
                at, entries = scaled_vectors(batch[2], scale, LARGEST)
                ids, first = np.unique(batch[0].to_numpy()[at], return_index=True)
                if len(ids):
                    at = pa.array(at[first])
                    columns = [pa.array(ids), batch[1].take(at), pa.array(entries[first].astype(np.int32).ravel()),
                               *(batch[name].take(at) for name in lists)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.ListArray.from_arrays(np.array([0, len(c)], np.int32), c) for c in columns],
                        names=["ids", "labels", "entries", *lists])

    return rows.mapInArrow(pack, BLOCK_SCHEMA + "".join(f", {name} array<array<long>>" for name in lists))


def _every_pair(anchors: DataFrame, others: DataFrame, compare: Callable[[tuple, tuple], Iterator[tuple]],
                names: tuple[str, ...]) -> DataFrame:
    """The results of ``compare`` for every block of anchors with every block of rows.

    Few anchors are broadcast. Otherwise blocks of rows are dealt out over as many
    parts as there are shuffle partitions, and the anchors go to each of them.
    """
    entries = anchors.agg(F.coalesce(F.sum(F.size("entries")), F.lit(0))).first()[0]
    parts = 1 if 4 * entries <= BROADCAST else int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = anchors.select(*(F.col(c).alias(f"anchor_{c}") for c in anchors.columns),
                          F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    dealt = others.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)).cast("int"))
    both = dealt.join(F.broadcast(sent) if parts == 1 else sent, "part").drop("part")

    sides = [f"anchor_{c}" for c in anchors.columns], ["ids", "labels", "entries"]

    def block(batch: pa.RecordBatch, k: int, columns: list[str]) -> tuple:
        ids, labels, entries = (batch[c][k].values.to_numpy() for c in columns[:3])
        return ids, labels, entries.reshape(len(ids), -1), *(batch[c][k].as_py() for c in columns[3:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                found = list(compare(*(block(batch, k, columns) for columns in sides)))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=list(names))

    return both.mapInArrow(run, ", ".join(f"{name} long" for name in names))


def _leading(found: DataFrame, group: list[str], score: str, other: str, most: int) -> DataFrame:
    """The first ``most`` others of each group by score, then id; repeated rows count once."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= most).distinct()


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """Rows of other labels that score just below an anchor's positives.

    Takes vec_id (integer), label (integer) and embedding; other columns are left out.
    Each entry becomes floor(scale * entry), and a score is the inner product of two
    rows; equal scores rank by vec_id. An anchor's positives are its best
    ``positives`` other rows of the same label. For each, the best ``negatives``
    rows of another label come back whose score lies between ``low`` and ``high``
    hundredths of the positive's: anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows without an id, a label or a whole finite vector take no part. Rows with
    one vec_id are taken for copies and count once. Anchors without a positive,
    or with nothing in the window, have no rows.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          "embedding").where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0")
    chosen = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    chosen = chosen.select("vec_id", "row.*").checkpoint()
    blocks = -(-chosen.count() // BLOCK) or 1

    def anchor_blocks(rows: DataFrame, lists: tuple[str, ...] = ()) -> DataFrame:
        return _packed(rows.repartition(blocks), scale, lists).checkpoint()

    found = _every_pair(anchor_blocks(chosen), _packed(rows, scale), partial(best_positives, most=positives),
                        ("anchor_id", "positive_id", "positive_score"))
    found = _leading(found, ["anchor_id"], "positive_score", "positive_id", positives)
    limits = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("p"))
    limits = limits.select("vec_id", F.col("p.positive_id").alias("positives"), F.col("p.positive_score").alias("limits"))

    found = _every_pair(anchor_blocks(chosen.join(limits, "vec_id"), ("positives", "limits")), _packed(rows, scale),
                        partial(best_negatives, most=negatives, low=low, high=high),
                        ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))
    return _leading(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
