"""Removal of long repeated passages, exact to the byte, with a run-length index.

Wanted is every string of ``length`` bytes that also starts in a document with
a smaller doc_id. Strings that are equal have the same smallest byte gram, so
this gram deals them out: neighbouring strings with one smallest gram form a
segment, and equal strings lie in segments of the same bucket. Grams that occur
in one document only are left out before any text moves. Grams that occur very
often, such as those of a licence line, count as larger than all others: what
stands around the line then decides, not the line, and one bucket doesn't get
the segments of all its copies.

For each bucket, run-length indexes of its different segments are built, and the
segments are streamed against them. Where the longest match reaches ``length``,
the smallest document of that match decides. An index holds whole groups of
segments with one gram, and ``BLOCK`` segments at most: those of a gram that is
more common are dealt out anew by longer grams.

Numbers go between tasks as arrays, one row per batch and bucket, which costs a
tenth of a row for each number. What a batch can settle alone isn't sent to the
bucket of its gram: of a passage that half of all documents share, each batch
sends two grams and one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cdrlake.llm.run_index import END, RunLengthIndex
from cdrlake.llm.words import RangeHash, mixed, small_batches, utf8
from cdrlake.session import checkpoint_dir

GRAM = 20
BLOCK = 1 << 14  # segments in one index, which takes some 10 kB for each
BUCKET_BYTES = 16 << 20  # text whose grams meet in one bucket
SAMPLE_BYTES = 32 << 20  # text in which common grams are counted, in parts of a quarter
COMMON = np.uint64(1) << np.uint64(63)
SPAN = "i8,i8"
SENT = "bucket int, doc binary, value binary"


def _ordered(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Hashes of grams as numbers to compare, the common ones after all others."""
    grams = grams >> np.uint64(1)
    if len(common):
        low = np.uint64((1 << 20) - 1)
        maybe = np.zeros(1 << 20, bool)  # spares most grams the search
        maybe[common & low] = True
        at = np.flatnonzero(maybe[grams & low])
        grams[at[np.isin(grams[at], common)]] |= COMMON
    return grams


def segments(data: np.ndarray, offsets: np.ndarray, length: int, width: int = GRAM,
             common: np.ndarray = np.zeros(0, np.uint64)) -> tuple[np.ndarray, ...]:
    """Text number, first byte, number of strings and gram of each segment.

    A gram is a number of 48 bits for ``width`` bytes; one of ``common`` is taken only where a
    string has no other. A segment has at most ``length - width + 1`` strings, one starting at each byte.
    """
    most = length - width + 1
    sizes = np.diff(offsets)
    if not (sizes >= length).any():
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + (np.zeros(0, np.uint64),)
    least, span = _ordered(RangeHash(data).every(width), common), 1
    while span < most:
        step = min(span, most - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    edge = np.zeros(len(data) + 1, np.int8)
    long = sizes >= length
    edge[offsets[:-1][long]] += 1
    edge[offsets[1:][long] - length + 1] -= 1
    valid = np.cumsum(edge[: len(least)], dtype=np.int8).view(bool)
    change = np.ones(len(least) + 1, bool)
    change[1:-1] = (least[1:] != least[:-1]) | ~valid[1:] | ~valid[:-1]
    change[offsets[:-1][long]] = True
    start = np.flatnonzero(valid & change[:-1])
    last = np.flatnonzero(valid & change[1:])
    parts = -(-(last - start + 1) // most)
    row = np.repeat(np.arange(len(start)), parts)
    begin = start[row] + (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * most
    text = np.repeat(np.arange(len(sizes)), np.diff(np.searchsorted(begin, offsets)))
    return text, begin, np.minimum(most, last[row] + 1 - begin), mixed(least[start] + np.uint64(1))[row] >> np.uint64(16)


def common_grams(texts: DataFrame, text_bytes: int) -> np.ndarray:
    """Grams that occur some ``BLOCK`` times or more, counted in a part of the texts.

    They only settle which bucket a segment goes to: a gram that is missed makes a larger bucket, and
    the same result.
    """
    if text_bytes <= BUCKET_BYTES:
        return np.zeros(0, np.uint64)
    share, tasks = min(1, SAMPLE_BYTES / text_bytes), 4
    enough = BLOCK * share / 2  # half, as the part may hold fewer than its share
    least = max(2, int(enough / (2 * tasks)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [RangeHash(utf8(batch["text"])[0]).every(GRAM) >> np.uint64(1)
                 for batch in small_batches(batches, "text")]
        gram = np.sort(np.concatenate([np.zeros(0, np.uint64), *found]))
        often = np.unique(gram[least - 1:][gram[least - 1:] == gram[: max(0, len(gram) - least + 1)]])
        n = np.searchsorted(gram, often, "right") - np.searchsorted(gram, often)
        yield pa.RecordBatch.from_arrays([pa.array(often.astype(np.int64)), pa.array(n)], names=["gram", "n"])

    part = texts.where(F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    found = (part.select("text").repartition(tasks).mapInArrow(count, "gram long, n long")
             .groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= enough).toArrow())
    return np.sort(found["gram"].to_numpy()).astype(np.uint64)


def dealt(bucket: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket that has values, with each column's values for it as bytes."""
    order = np.argsort(bucket.astype(np.int32), kind="stable")
    counts = np.bincount(bucket, minlength=buckets)
    filled = np.flatnonzero(counts)
    ends = np.concatenate([[0], np.cumsum(counts[filled])])
    return pa.RecordBatch.from_arrays(
        [pa.array(filled.astype(np.int32)), *(_blobs(v[order], ends) for v in columns.values())],
        names=["bucket", *columns])


def _first_last(group: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the smallest and the largest document among the rows of its group."""
    order = np.argsort(group)
    first = np.flatnonzero(np.diff(group[order], prepend=~group[order[:1]]))
    if not len(first):
        return doc, doc
    counts = np.diff(np.append(first, len(order)))
    found = np.empty((2, len(doc)), np.int64)
    found[0, order] = np.repeat(np.minimum.reduceat(doc[order], first), counts)
    found[1, order] = np.repeat(np.maximum.reduceat(doc[order], first), counts)
    return found[0], found[1]


def _by_id(doc: np.ndarray, buckets: int) -> np.ndarray:
    return (mixed(doc.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _blobs(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
        None, pa.py_buffer((ends * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _gathered(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), kind)


def by_document(docs: np.ndarray, values: np.ndarray, buckets: int) -> pa.Table:
    """Values on their way to their documents."""
    return pa.Table.from_batches([dealt(_by_id(docs, buckets), buckets, doc=docs, value=values)])


def gathered_by_document(sent: DataFrame, kind: str) -> DataFrame:
    """One row per document with all its values as bytes, from the rows of by_document()."""
    def gather(table: pa.Table) -> pa.Table:
        doc, value = _gathered(table["doc"], np.int64), _gathered(table["value"], np.dtype(kind))
        order = np.argsort(doc, kind="stable")
        doc = doc[order]
        first = np.flatnonzero(np.diff(doc, prepend=~doc[:1]))
        return pa.table({"doc_id": doc[first], "found": _blobs(value[order], np.append(first, len(doc)))})

    return sent.groupBy("bucket").applyInArrow(gather, "doc_id long, found binary")


def send_grams(gram: np.ndarray, doc: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Grams to their buckets; those of documents between the first and last that have one are settled."""
    low, high = _first_last(gram, doc)
    open_ = (doc == low) | (doc == high)
    for known, part in ((0, open_), (1, ~open_)):
        bucket = _by_id(doc[part], buckets) if known else (gram[part] % np.uint64(buckets)).astype(np.int64)
        yield dealt(bucket, buckets, low=gram[part].astype(np.uint32), high=(gram[part] >> np.uint64(32)).astype(
            np.uint16), doc=doc[part], known=np.full(part.sum(), known, np.uint8))


def shared_grams(table: pa.Table, buckets: int) -> pa.Table:
    """Of one bucket's grams, those in two documents or more, for these documents."""
    gram = _gathered(table["high"], np.uint16).astype(np.uint64) << np.uint64(32) | _gathered(table["low"], np.uint32)
    doc = _gathered(table["doc"], np.int64)
    low, high = _first_last(gram, doc)
    keep = (low != high) | (_gathered(table["known"], np.uint8) > 0)
    return by_document(doc[keep], gram[keep], buckets)


def _each(start: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` numbers from each ``start`` on, one after another."""
    return np.repeat(start - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def smallest_owners(data: np.ndarray, begin: np.ndarray, size: np.ndarray, doc: np.ndarray, length: int,
                    width: int = GRAM) -> np.ndarray:
    """For every string of every segment in turn, the smallest document that has it in any of the segments."""
    pieces, ends, start = [], np.cumsum(size), 0
    while start < len(size):  # hashes take many times the memory of their bytes
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - size[start] + (2 << 20), "right")))
        part = slice(start, stop)
        text, offsets = data[_each(begin[part], size[part])], np.append(0, np.cumsum(size[part]))
        row, at, strings, gram = segments(text, offsets, length, width)
        pieces.append((row + start, begin[part][row] + at - offsets[row], strings, gram,
                       RangeHash(text)(at, at + strings + length - 1)))
        start = stop
    if not pieces:
        return np.zeros(0, np.int64)
    row, at, strings, gram, hashes = map(np.concatenate, zip(*pieces, strict=True))
    _, chosen, same = np.unique(hashes, return_index=True, return_inverse=True)
    smallest = np.full(len(chosen), np.iinfo(np.int64).max)
    np.minimum.at(smallest, same, doc[row])
    at, gram, sizes = at[chosen], gram[chosen], strings[chosen] + length - 1
    found = np.repeat(smallest[:, None], length - width + 1, 1)

    # Only segments that have their gram in common can have strings in common. What a smaller
    # document may have is streamed, against all segments of such grams.
    low, high = _first_last(gram, smallest)
    shared = np.flatnonzero(low < high)
    shared = shared[np.argsort(gram[shared], kind="stable")]
    ends, start = np.append(np.flatnonzero(np.diff(gram[shared])) + 1, len(shared)), 0
    while start < len(shared):
        stop = ends[max(np.searchsorted(ends, start + BLOCK, "right") - 1, np.searchsorted(ends, start, "right"))]
        block, start = shared[start:stop], stop
        if len(block) > BLOCK and width < length:
            row, position = np.nonzero(np.arange(length - width + 1) <= (sizes[block] - length)[:, None])
            found[block[row], position] = smallest_owners(
                data, at[block], sizes[block], smallest[block], length, min(length, width + 10))
            continue
        rows = np.full((len(block), 2 * length - width + 1), END, np.uint8)
        rows[np.arange(rows.shape[1]) < sizes[block][:, None]] = data[_each(at[block], sizes[block])]
        index = RunLengthIndex(rows, sizes[block], length)
        groups = np.flatnonzero(np.diff(index.group, prepend=-1))
        group_doc = np.minimum.reduceat(smallest[block][index.row_of], groups)
        later = np.flatnonzero((low < smallest)[block])
        for row, position, rank, matched in index.matches(rows[later], sizes[block][later]):
            far = matched >= length
            if far.any():
                found[block[later[row[far]]], position] = group_doc[index.group[rank[far]]]
    return found[same][np.arange(length - width + 1) < strings[:, None]]


def repeats_in_bucket(table: pa.Table, length: int, buckets: int) -> pa.Table:
    """For each document, the (start, end) of runs of strings that a smaller document has too."""
    doc, start = _gathered(table["doc"], np.int64), _gathered(table["start"], np.int64)
    size, data = _gathered(table["size"], np.uint8).astype(np.int64), _gathered(table["bytes"], np.uint8)
    known = _gathered(table["known"], np.uint8) > 0
    strings = size - length + 1
    sent = size[~known]
    owners = smallest_owners(data, np.cumsum(sent) - sent, sent, doc[~known], length)
    doc, at, repeated = np.repeat(doc, strings), _each(start, strings), np.repeat(known, strings)
    repeated[~repeated] = owners < doc[~repeated]
    doc, at = doc[repeated], at[repeated]
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order]
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)
    spans = np.stack([at[new[:-1]], at[new[1:]] + length], 1)
    return by_document(doc[new[:-1]], spans.view(SPAN).ravel(), buckets)


def _cut(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Take the spans out of each text; a copy of a whole text loses everything."""
    data, offsets = utf8(batch["text"])
    sizes, copy = np.diff(offsets), batch["copy"].to_numpy(zero_copy_only=False)
    depth = np.zeros(len(data) + 1, np.int32)
    for i, spans in enumerate(batch["spans"].to_pylist()):
        if spans and not copy[i]:
            pairs = np.frombuffer(spans, np.int64).reshape(-1, 2) + offsets[i]
            np.add.at(depth, pairs[:, 0], 1)
            np.add.at(depth, pairs[:, 1], -1)
    whole = copy & (sizes > 0)
    np.add.at(depth, offsets[:-1][whole], 1)
    np.add.at(depth, offsets[1:][whole], -1)
    gone = np.cumsum(depth[:-1]) > 0
    rises = gone.copy()
    rises[1:] &= ~gone[:-1]
    begins = offsets[:-1][sizes > 0]
    rises[begins] = gone[begins]
    removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (gone, rises))
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], *map(pa.array, (sizes, removed, spans)),
         _blobs(data[~gone], np.concatenate([[0], np.cumsum(sizes - removed)]))],
        names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def buckets_for(text_bytes: int, least: int) -> int:
    """Number of buckets for the grams of a text of this size: a bucket is held in memory, so it must not grow."""
    return max(least, -(-text_bytes // BUCKET_BYTES))


def remove_repeats(docs: DataFrame, length: int = 50, carried: Column | None = None) -> DataFrame:
    """Remove from each text all bytes of ``length``-byte strings that start in a smaller doc_id too.

    Takes doc_id (integer) and text; other columns are left out, but for what
    ``carried`` says, which comes back in a column of that name. Returns doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs) and kept, the bytes that
    remain, which can begin or end inside a character. NULL text is empty. Rows
    without an id are kept whole, and rows that share an id don't affect one
    another.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    extra = [] if carried is None else [carried.alias("carried")]
    if docs.schema["doc_id"].dataType.simpleString() != "bigint":
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    docs = docs.select("doc_id", "text", *extra)
    # Both joins below read this frame with the same columns, so its texts are shuffled once.
    named = docs.where("doc_id IS NOT NULL")

    hashed = named.where(F.octet_length("text") >= length).select(
        "doc_id", F.sha2("text", 256).alias("digest"), F.octet_length("text").alias("size")).checkpoint()
    text_bytes = hashed.agg(F.sum("size")).first()[0] or 0
    buckets = buckets_for(text_bytes, int(spark.conf.get("spark.sql.shuffle.partitions")))
    parts = 4 * buckets  # segments are several times as long as their grams
    common = common_grams(named, text_bytes)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            text, _, _, gram = segments(*utf8(batch["text"]), length, common=common)
            yield from send_grams(gram, batch["doc_id"].to_numpy()[text], buckets)

    def shared_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            data, offsets = utf8(batch["text"])
            text, begin, strings, gram = segments(data, offsets, length, common=common)
            wanted = [np.frombuffer(x, np.uint64) for x in batch["found"].to_pylist()]
            owner = np.repeat(np.arange(len(wanted)), [len(x) for x in wanted]).astype(np.uint64)
            keep = np.isin(mixed(gram ^ mixed(text.astype(np.uint64))), mixed(np.concatenate(wanted) ^ mixed(owner)))
            begin, size, gram = begin[keep], strings[keep] + length - 1, gram[keep]
            doc, start = batch["doc_id"].to_numpy()[text[keep]], begin - offsets[text[keep]]
            low, _ = _first_last(RangeHash(data)(begin, begin + size), doc)
            known = (low < doc).astype(np.uint8)  # an equal segment of a smaller document is in this batch
            bucket = np.where(known, _by_id(doc, parts), (gram % np.uint64(parts)).astype(np.int64))
            order = np.argsort(bucket, kind="stable")
            order, sent = order[known[order] == 0], np.where(known, 0, size)
            first = np.repeat(begin[order] - np.cumsum(size[order]) + size[order], size[order])
            out = dealt(bucket, parts, doc=doc, start=start, size=size.astype(np.uint8), known=known)
            ends = np.cumsum(np.bincount(bucket, sent, parts))[out["bucket"].to_numpy()]
            ends = np.concatenate([[0], ends]).astype(np.int64)
            yield out.append_column("bytes", _blobs(data[first + np.arange(len(first))], ends))

    firsts = hashed.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    copies = hashed.join(firsts, "digest").where("doc_id > first_id").select("doc_id").distinct()

    sent = (named.select("doc_id", "text").mapInArrow(grams, "bucket int, low binary, high binary, doc binary, known binary")
            .groupBy("bucket").applyInArrow(lambda t: shared_grams(t, buckets), SENT))
    wanted = gathered_by_document(sent, "u8").join(copies, "doc_id", "left_anti")
    sent = (named.join(wanted, "doc_id")
            .mapInArrow(shared_segments, "bucket int, doc binary, start binary, size binary, known binary, bytes binary")
            .groupBy("bucket").applyInArrow(lambda t: repeats_in_bucket(t, length, buckets), SENT))
    spans = gathered_by_document(sent, SPAN).withColumnRenamed("found", "spans")
    marks = spans.join(copies.withColumn("copy", F.lit(True)), "doc_id", "full")
    rows = named.join(marks, "doc_id", "left").withColumn("copy", F.coalesce("copy", F.lit(False)))
    nameless = docs.where("doc_id IS NULL").withColumns(
        {"spans": F.lit(None).cast("binary"), "copy": F.lit(False)})
    schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    if extra:
        schema = schema.add("carried", docs.schema["carried"].dataType)

    with_carried = bool(extra)  # a column can't travel to a task

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            left = _cut(batch)
            yield left.append_column("carried", batch["carried"]) if with_carried else left

    return rows.unionByName(nameless).mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier document has."""
    return (remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
