"""Whole columns of text as flat byte arrays: words, lines and their hashes without a Python loop.

A word is a run of bytes other than space and the control characters 9 to 13.
Hashes are 64-bit and depend on the bytes alone, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mixed(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if len(_POWERS["up"]) < n:
        size = max(n, 1 << 20)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _POWERS[name] = np.multiply.accumulate(row)
    return _POWERS["up"], _POWERS["down"]


class RangeHash:
    """Hashes of any byte range of ``data`` in constant time each."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def every(self, width: int) -> np.ndarray:
        """Hashes of all ranges of ``width`` bytes, by where they start."""
        n = max(0, len(self.sums) - width)
        return mixed((self.sums[width:] - self.sums[:n]) * self.down[:n])


def bounded_sample(rows: DataFrame, most: int, *keys: str) -> pa.Table:
    """About ``most`` rows, never more, chosen by a hash of ``keys`` where the rows lie.

    Rows with equal keys are chosen together, so the keys should tell rows apart.
    """
    share = 1.1 * most / max(1, rows.count())
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64(F.lit("sample"), *keys), F.lit(1 << 30)) < int(share * (1 << 30)))
    return rows.orderBy(F.xxhash64(*keys), *keys).limit(most).toArrow()


def small_batches(batches: Iterator[pa.RecordBatch], column: str,
                  max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or a single longer one."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins and ends; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text."""
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACE[data], out=solid[1:-1])
    begins = solid[1:-1] & ~solid[:-2]
    ends = solid[1:-1] & ~solid[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = solid[edges + 1]
    ends[edges - 1] = solid[edges]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``width`` words inside one text, and where each text's begin.

    A text with fewer words, but at least one, has a single window: all of them.
    """
    counts = np.diff(before)
    left = np.repeat(before[1:], counts) - np.arange(len(hashes))  # words from here to the text's end
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for i in range(width):
        total = mixed(total * np.uint64(3) + padded[i: i + len(hashes)])
    short = np.flatnonzero((counts > 0) & (counts < width))
    rest = np.full(len(short), width, np.uint64)
    for i in range(width - 1):
        more = counts[short] > i
        rest[more] = mixed(rest[more] * np.uint64(5) + hashes[before[short][more] + i])
    inside = left >= width
    total[before[short]], inside[before[short]] = rest, True
    return total[inside], np.concatenate([[0], np.cumsum(np.where(counts < width, counts > 0, counts - width + 1))])


def distinct(hashes: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes of each text, in order, and where each text's begin."""
    hashes = hashes.copy()
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[edges[:-1][np.diff(edges) > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[edges]
