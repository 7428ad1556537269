"""Whitening of embeddings with an exact covariance from bit planes.

Entries become integers. Each dimension's integers are shifted to be positive
and cut into bit planes, packed across rows into 64-bit words. The product sum
of two dimensions is then the sum of popcount(plane AND plane), weighted by both
planes' powers of two: whole numbers, the same in any order of the rows. They
are centred as whole numbers too, so nothing is lost before the eigenvectors.

What reaches the driver grows with the square of the vectors' length only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.llm.vectors import scaled_vectors

LARGEST = 1 << 44  # with larger entries, sums of products could leave 38 digits


def cross_products(values: np.ndarray) -> np.ndarray:
    """Sums over the rows of the products of every two columns, as Python integers."""
    low = values.min(0)
    shifted = (values - low).T
    dims, bits = len(shifted), max(1, int(shifted.max()).bit_length())
    planes = np.packbits((shifted[:, None] >> np.arange(bits)[:, None] & 1).astype(bool), axis=-1)
    planes = np.pad(planes.reshape(dims * bits, -1), ((0, 0), (0, -planes.shape[-1] % 8)))
    planes = np.ascontiguousarray(planes).view(np.uint64)
    counts = np.zeros((dims * bits, dims * bits), np.int64)
    for i, plane in enumerate(planes):
        counts[i, i:] = np.bitwise_count(planes[i:] & plane).sum(1)
    counts = counts + np.triu(counts, 1).T
    exact = np.int64 if 2 * bits + len(values).bit_length() < 63 else object
    powers = np.array([1 << b for b in range(bits)], exact)
    sums = (counts.reshape(dims, bits, dims, bits).astype(exact) * powers).sum(3)
    sums = (sums * powers[:, None]).sum(1).astype(object)
    low, total = low.astype(object), shifted.sum(1).astype(object)
    return sums + np.outer(low, total) + np.outer(total, low) + len(values) * np.outer(low, low)


@dataclass
class Whitening:
    """Directions of most variance, each scaled to variance one."""
    scale: int
    n: int                  # vectors behind it
    sums: list[int]         # of each dimension
    axes: np.ndarray        # one column per component, divided by the root of its variance
    explained: list[float]  # share of each component in all variance


def fit_whitening(vectors: DataFrame, column: str = "embedding", scale: int = 1024,
                  components: int = 8) -> Whitening:
    """Learn from all vectors of the table. Components without variance are left out."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, 0, 0
        for batch in batches:
            _, values = scaled_vectors(batch[0], scale, LARGEST)
            if len(values):
                n, sums = n + len(values), sums + values.sum(0).astype(object)
                products = products + cross_products(values)
        if n:
            i, j = np.triu_indices(len(sums))
            dims = np.arange(len(sums))
            total = [n, *sums, *products[i, j]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([[-1], np.full(len(dims), -1), i]), pa.int32()),
                 pa.array(np.concatenate([[len(dims)], dims, j]), pa.int32()),
                 pa.array(total, pa.decimal128(38, 0))], names=["i", "j", "total"])

    found = (vectors.select(column).mapInArrow(moments, "i int, j int, total decimal(38,0)")
             .groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow())
    i, j = found["i"].to_numpy(), found["j"].to_numpy()
    total = np.array([int(x) for x in found["total"].to_pylist()], object)
    dims = int(i.max(initial=-1)) + 1
    if not dims:
        return Whitening(scale, 0, [], np.zeros((0, 0)), [])
    if ((i < 0) & (j >= dims)).sum() != 1:
        raise ValueError("vectors differ in length")
    n = total[(i < 0) & (j == dims)][0]
    sums = np.zeros(dims, object)
    sums[j[(i < 0) & (j < dims)]] = total[(i < 0) & (j < dims)]
    covariance = np.zeros((dims, dims))
    pair = i >= 0
    covariance[i[pair], j[pair]] = covariance[j[pair], i[pair]] = (
        (n * total[pair] - sums[i[pair]] * sums[j[pair]]) / n**2).astype(float)
    variance, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variance)[:components]
    order = order[variance[order] > dims * np.finfo(float).eps * max(variance[-1], 0)]
    return Whitening(scale, n, sums.tolist(), axes[:, order] / np.sqrt(variance[order]),
                     (variance[order] / np.trace(covariance)).tolist())


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Rows ``key``, deviation and whitened (array of one value per component).

    ``deviation`` is the sum over all dimensions of (n * x - sum)^2, exact, and NULL
    where a BIGINT can't hold it. Vectors that are NULL, empty, or have a NULL or
    non-finite entry are left out; repeated rows stay, and so do rows without a
    key. Other columns are left out. Vectors of different length raise an error.
    """
    n, axes, scale = model.n, model.axes, model.scale
    mean = np.array([s / n for s in model.sums])
    wrapped = np.array([s % 2**64 for s in model.sums], np.uint64).view(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = scaled_vectors(batch[1], scale, LARGEST)
            if not len(rows):
                continue
            centred = values - mean
            # Integers wrap around, which leaves every sum right that fits at the end.
            deviation = ((values * np.int64(n) - wrapped) ** 2).sum(1)
            fits = ((centred * n) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            white = centred @ axes
            yield pa.RecordBatch.from_arrays(
                [batch[0].take(pa.array(rows)), pa.array(deviation, mask=~fits),
                 pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * axes.shape[1], white.ravel())],
                names=["key", "deviation", "whitened"])

    return (vectors.select(F.col(key).cast("long"), column)
            .mapInArrow(project, "key long, deviation long, whitened array<double>").withColumnRenamed("key", key))


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of whitened vectors is from the identity: the largest entry of the difference."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            white = pc.list_flatten(batch[0]).to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            white = np.pad(white, ((0, 0), (1, 0)), constant_values=1)
            total = total + white.T @ white
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())],
                names=["i", "j", "total"])

    found = (whitened.select("whitened").mapInArrow(moments, "i int, j int, total double")
             .groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow())
    size = int(found["i"].to_numpy().max(initial=0)) + 1
    if size < 2:
        return 0.0
    total = np.zeros((size, size))
    total[found["i"].to_numpy(), found["j"].to_numpy()] = found["total"].to_numpy()
    mean = total[0] / total[0, 0]
    return float(np.abs(total / total[0, 0] - np.outer(mean, mean) - np.eye(size))[1:, 1:].max())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along its eight directions of most variance, one row per component."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    model = fit_whitening(vectors)
    white = whiten(vectors, model)
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, "place").alias("explained"),
        F.lit(identity_error(white)).alias("identity_error"))
