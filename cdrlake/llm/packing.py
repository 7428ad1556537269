"""Packing token sequences of a fixed length as a cutting-stock problem.

Documents are cut only where a sequence is full. The lengths of the pieces form
a histogram, for which column generation finds patterns: a linear program picks
how often to use each pattern, and knapsack dynamic programming over its prices
finds the next pattern worth adding. Whole uses are kept, and what rounding
leaves is filled largest first. Only the histogram reaches the driver; its size
is bounded by the sequence length.

Pieces then take their places by rank: the pieces of each length class are
ranked, and ranges of ranks belong to patterns.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrlake.llm.words import small_batches
from cdrlake.session import checkpoint_dir

DOUBLE_SPACE = re.compile(r"\s\s")
PLACES = "array<struct<size: int, low: bigint, high: bigint, each: int, first_sequence: bigint>>"


# The split pattern of byte-level BPE. Its second form is much faster without
# the look-ahead, and splits texts the same that have no longer white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SINGLE_SPACED = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""
# The characters that stand for bytes in the vocabulary.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(b): b for b in PRINTED} | {
    chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(PRINTED))}


class ByteLevelTokenizer:
    """The byte-level BPE model of a ``tokenizers`` file, run by ``tiktoken``.

    The ids are the same and take a tenth of the time. Special tokens in a text
    are ordinary text.
    """

    def __init__(self, path: str):
        import tiktoken

        model = json.loads(Path(path).read_text(encoding="utf-8"))
        before = model["pre_tokenizer"] or {}
        if model["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(BYTE_OF[c] for c in token): i for token, i in model["model"]["vocab"].items()
                 if token not in special}
        self.any_spaces, self.single_spaced = (
            tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for pattern in (PATTERN, SINGLE_SPACED))

    def encode(self, text: str) -> np.ndarray:
        """Ids as little-endian unsigned 32-bit numbers."""
        return np.array((self.any_spaces if DOUBLE_SPACE.search(text) else self.single_spaced)(text), "<u4")


def cut_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of at most ``length`` ids of doc_id and text, each document closed by ``end_id``.

    Returns doc_id, start, length, ids (binary, little-endian unsigned 32-bit)
    and doc_tokens. NULL text is empty, so its document is the end id alone.
    Repeated rows are documents of their own. Other columns are left out. ``tokenizer`` is the path of a ``tokenizers``
    file on every machine.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, end = ByteLevelTokenizer(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in small_batches(batches, "text"):
            ids = [model.encode(t or "").tobytes() + end for t in batch["text"].to_pylist()]
            sizes = np.array([len(x) // 4 for x in ids])
            counts = -(-sizes // length)
            row = np.repeat(np.arange(len(ids)), counts)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * length
            size = np.minimum(length, sizes[row] - start)
            cut = [ids[r][4 * a: 4 * (a + n)] for r, a, n in zip(row, start, size, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), *map(pa.array, (start, size)), pa.array(cut, pa.binary()),
                 pa.array(sizes[row])], names=["doc_id", "start", "length", "ids", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long")


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits ``room``: unbounded knapsack."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fits = np.searchsorted(sizes, space, "right")
        value[space] = value[space - 1]
        if fits:
            worth = value[space - sizes[:fits]] + prices[:fits]
            best = int(worth.argmax())
            if worth[best] > value[space]:
                value[space], last[space] = worth[best], best
    pattern, space = np.zeros(len(sizes)), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            pattern[last[space]] += 1
            space -= sizes[last[space]]
    return float(value[room]), pattern


def cutting_patterns(demand: dict[int, int], room: int, gap: float = 1e-3) -> list[tuple[int, dict[int, int]]]:
    """(uses, pieces by size) that hold exactly ``demand`` pieces of each size in few rooms.

    The linear program stops when it is proven to be within ``gap`` of its
    optimum; rounding adds fewer than one room per size.
    """
    sizes = np.array(sorted(demand))
    need = np.array([demand[s] for s in sizes], float)
    patterns = np.diag(room // sizes).astype(float)
    inverse, uses = np.diag(1 / patterns.diagonal()), need / patterns.diagonal()
    while len(sizes):
        prices = inverse.sum(0)
        value, pattern = _best_pattern(prices, sizes, room)
        if value <= 1 + gap:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        uses = np.maximum(uses - ratio[out] * change, 0)
        uses[out], patterns[:, out] = ratio[out], pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    whole = np.floor(uses + 1e-6)
    left = need - patterns @ whole
    for i in np.flatnonzero(left < 0):  # numeric slack: give back a use
        while left[i] < 0:
            p = int(np.flatnonzero((patterns[i] > 0) & (whole > 0))[0])
            whole[p] -= 1
            left += patterns[:, p]
    found = [(int(n), patterns[:, p]) for p, n in enumerate(whole) if n]
    while left.any():
        pattern, space = np.zeros(len(sizes)), room
        for i in reversed(range(len(sizes))):
            pattern[i] = min(left[i], space // sizes[i])
            space -= pattern[i] * sizes[i]
        found.append((1, pattern))
        left -= pattern
    return [(n, {int(sizes[i]): int(p[i]) for i in np.flatnonzero(p)}) for n, p in found]


def pack(pieces: DataFrame, length: int = 2048, unit: int = 8, salts: int = 256) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` from 1 to the given one.

    ``pieces`` is read several times, so it should be stored. Sizes are rounded
    up to ``unit`` ids for the patterns only; pieces lie in their sequence
    without gaps. Ranks are taken within ``salts`` parts of each size, so that
    a very common length is not one task's work.
    """
    spark = pieces.sparkSession
    size = F.ceil(F.col("length") / unit).cast("int")
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.lit(salts)).cast("int")
    pieces = pieces.withColumn("__size", size).withColumn("__salt", salt)
    counts = pieces.groupBy("__size", "__salt").count()
    before = Window.partitionBy("__size").orderBy("__salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("__size", "__salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__base"))
    demand = {r[0]: r[1] for r in counts.groupBy("__size").agg(F.sum("count")).collect()}

    places, sequence, ranked = [], 0, dict.fromkeys(demand, 0)
    for uses, pattern in cutting_patterns(demand, length // unit):
        for s, each in pattern.items():
            places.append({"size": s, "low": ranked[s], "high": ranked[s] + uses * each, "each": each,
                           "first_sequence": sequence})
            ranked[s] += uses * each
        sequence += uses
    table = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(places)), PLACES)))

    order = Window.partitionBy("__size", "__salt").orderBy("doc_id", "start")
    rows = (pieces.withColumn("__nth", F.row_number().over(order) - 1).join(bases, ["__size", "__salt"])
            .withColumn("__rank", F.col("__base") + F.col("__nth")))
    rows = rows.join(F.broadcast(table), (F.col("__size") == table["size"]) & (F.col("__rank") >= table["low"])
                     & (F.col("__rank") < table["high"]))
    rows = rows.withColumn("sequence_id", table["first_sequence"] + F.floor(
        (F.col("__rank") - table["low"]) / table["each"]))
    filled = (Window.partitionBy("sequence_id").orderBy(F.desc("__size"), "__rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("offset", F.coalesce(F.sum("length").over(filled), F.lit(0)))
    return rows.select(*(c for c in pieces.columns if not c.startswith("__")), "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids in place of them."""
    checkpoint_dir(docs.sparkSession)
    pieces = cut_documents(docs, tokenizer, length).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens").checkpoint()
    return pack(pieces, length)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
