"""Near-duplicate texts by an N-gram Jaccard join on parity sketches.

A text is the set of its word shingles. Each shingle is XORed into one of D + 1
blocks of a sketch, where D is the largest symmetric difference that a linked
pair of that size band can have. Every shingle outside both sets touches one
block, so the number of blocks that differ is a lower bound of the symmetric
difference, and a linked pair has at least one equal block (pigeonhole). Texts
that share a block are candidates; their full sets decide.

Equal sets are merged first. Candidates are compared within groups that are
connected through shared blocks. Large groups are cut into parts, and each pair
of parts is a task of its own, so that no task holds more than a set number of
shingles and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrlake.llm.words import LOWER, RangeHash, distinct, mixed, small_batches, utf8, windows, word_spans
from cdrlake.operators.graph import connected_components
from cdrlake.session import checkpoint_dir

# At most so many blocks of a sketch become join keys. By chance, a linked pair
# leaves each block equal with probability 0.36 or more, so all of these differ
# with one below 1e-12: less than what hashing costs anyway.
MAX_KEYS = 64
# A block with few shingles says little, and unrelated texts would meet there, so
# it is no key. Sketches with fewer blocks are drawn again with other hash seeds,
# until they have had as many blocks.


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text (A-Z in lower case), and where each text's begin."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    starts, ends, before = word_spans(data, offsets)
    return distinct(*windows(RangeHash(data)(starts, ends), before, width))


def size_bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """First set size of each band, and its number of blocks."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, edges[-1] * 3 // 2))
    first = np.array(edges)
    return first, 1 + 2 * (100 - percent) * (np.append(first[1:], edges[-1] * 3 // 2 + 1) - 1) // (100 + percent)


def block_keys(sets: np.ndarray, edges: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) of the blocks of all sketches.

    Each text has a sketch for its own size band, and one for the next band if
    a larger partner can be there.
    """
    sizes = np.diff(edges)
    first, blocks = size_bands(percent, int(sizes.max(initial=1)) * 100 // percent + 1)
    own = np.searchsorted(first, sizes, "right") - 1
    text = np.flatnonzero(sizes > 0)
    reach = text[first[own[text] + 1] * percent <= 100 * sizes[text]]
    text, band = np.concatenate([text, reach]), np.concatenate([own[text], own[reach] + 1])
    text, band = text[blocks[band] > 1], band[blocks[band] > 1]  # one block: only equal sets link
    found = []
    for seed in range(MAX_KEYS):
        again = seed * blocks[band] < MAX_KEYS
        text, band = text[again], band[again]
        if seed and not len(text):
            break
        n = blocks[band]
        held = np.minimum(n, MAX_KEYS)
        base = np.concatenate([[0], np.cumsum(held)])
        sketch = np.repeat(np.arange(len(text)), sizes[text])
        within = np.arange(len(sketch)) - np.repeat(np.cumsum(sizes[text]) - sizes[text], sizes[text])
        shingle = sets[edges[text][sketch] + within]
        if seed:
            shingle = mixed(shingle + np.uint64(seed))
        block = (shingle % n[sketch].astype(np.uint64)).astype(np.int64)
        kept = block < held[sketch]
        slot = base[sketch[kept]] + block[kept]
        parity, count = np.zeros(base[-1], np.uint64), np.bincount(slot, minlength=base[-1])
        np.bitwise_xor.at(parity, slot, shingle[kept])
        owner = np.repeat(np.arange(len(text)), held)
        place = (band[owner] << 16 | np.arange(base[-1]) - base[owner]) * MAX_KEYS + seed
        telling = count >= (100 + percent) / (100 - percent) / 6
        found.append((text[owner[telling]], mixed(parity[telling] ^ mixed(place[telling].astype(np.uint64)))))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


class Postings:
    """The texts of each shingle, for texts that are still to be reached."""

    def __init__(self, names: np.ndarray, owner: np.ndarray, waiting: np.ndarray):
        live = waiting[owner]
        names, owner = names[live], owner[live]
        self.texts, self.owner = int(waiting.sum()), owner[np.argsort(names, kind="stable")]
        self.ends = np.cumsum(np.bincount(names, minlength=1))

    def shared(self, own: np.ndarray, texts: int) -> np.ndarray:
        """How many of these shingles each text has."""
        own = own[own < len(self.ends)]
        start = np.where(own > 0, self.ends[own - 1], 0)
        counts = self.ends[own] - start
        at = np.repeat(start - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.bincount(self.owner[at], minlength=texts)


def linked(sets: np.ndarray, edges: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first of those that it is connected to by links."""
    sizes, root = np.diff(edges), np.arange(len(edges) - 1)
    _, names = np.unique(sets, return_inverse=True)
    owner, waiting = np.repeat(root, sizes), np.ones(len(sizes), bool)
    postings = Postings(names, owner, waiting)
    for start in range(len(sizes)):
        reached = [start] if waiting[start] else []
        waiting[start] = False
        while reached:
            at = reached.pop()
            if 2 * waiting.sum() < postings.texts:
                postings = Postings(names, owner, waiting)
            both = postings.shared(names[edges[at]: edges[at + 1]], len(sizes))
            near = np.flatnonzero(waiting & (100 * both >= percent * (sizes + sizes[at] - both)) & (both > 0))
            waiting[near], root[near] = False, start
            reached.extend(near.tolist())
    return root


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80,
                       max_shingles: int = 500_000) -> DataFrame:
    """Groups of doc_id (integer) and text whose shingle sets are connected by links.

    Two texts link when their sets' Jaccard similarity is at least ``percent``
    hundredths. Returns doc_id, n_shingles and component_id, the smallest
    doc_id that can be reached. Texts without words (or NULL) link with nothing,
    nor do rows without an id, whose component is NULL. Repeated rows stay, and rows
    that share an id share a component. Other columns are left out. A task compares texts of about twice ``max_shingles`` shingles at most.
    """
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets, edges = shingle_sets(batch["text"], width)
            text, keys = block_keys(sets, edges, percent)
            order = np.argsort(text, kind="stable")
            ends = np.searchsorted(text[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sets)])
            odd = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(mixed(sets))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(edges)),
                 pa.array((sums[edges[1:]] - sums[edges[:-1]]).view(np.int64)),
                 pa.array((odd[edges[1:]] ^ odd[edges[:-1]]).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[order].view(np.int64)))],
                names=["doc_id", "n_shingles", "set_sum", "set_xor", "keys"])

    def compare(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        rows = table.select(["text"]).take(pa.array(order)).combine_chunks().to_batches()
        parts = [shingle_sets(b["text"], width) for b in small_batches(iter(rows), "text")]
        counts = np.concatenate([np.diff(edges) for _, edges in parts])
        root = linked(np.concatenate([sets for sets, _ in parts]), np.concatenate([[0], np.cumsum(counts)]), percent)
        return pa.table({"a": ids[order], "b": ids[order][root]})

    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = docs.mapInArrow(sketches, "doc_id long, n_shingles long, set_sum long, set_xor long, keys array<long>")
    rows = rows.checkpoint()
    same = ["n_shingles", "set_sum", "set_xor"]
    firsts = rows.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first_id"))
    firsts = firsts.where("first_id IS NOT NULL")

    keys = (rows.join(firsts, F.col("doc_id") == F.col("first_id"), "left_semi")
            .select("doc_id", F.explode("keys").alias("key")))
    in_order = Window.partitionBy("key").orderBy("doc_id")
    met = (keys.select("doc_id", F.first("doc_id").over(in_order).alias("met"))
           .where("doc_id != met").distinct())
    groups = connected_components(met, "doc_id", "met")
    sized = groups.join(rows.select(F.col("doc_id").alias("vertex"), "n_shingles"), "vertex")
    parts = (sized.groupBy("component_id").agg(
        F.ceil(F.sum("n_shingles") / max_shingles).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("vertex"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    members = (groups.join(parts, "component_id").select("vertex", "component_id", "parts", part.alias("part"))
               .select("*", other.alias("other")).where("parts = 1 OR part != other")
               .select("vertex", "component_id", F.least("part", "other").alias("i"),
                       F.greatest("part", "other").alias("j")))
    links = (docs.join(members, F.col("doc_id") == F.col("vertex"))
             .groupBy("component_id", "i", "j").applyInArrow(compare, "a long, b long"))
    found = connected_components(links.where("a != b"), "a", "b")

    rows = rows.select("doc_id", *same).join(firsts, same, "left").join(
        found.withColumnRenamed("vertex", "first_id"), "first_id", "left")
    return rows.select("doc_id", "n_shingles", F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component_id", "first_id", "doc_id")).alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, percent=90)
