"""Benchmark decontamination: find training passages that give away a test item.

The test items form a BM25 inverted index whose postings are kept by blocks of
items, each with the largest impact of a term in the block. Every passage of
every text is a query. As all items above a fixed share of their own full score
are wanted, a block is skipped when the block maxima of the passage's terms
can't add up to that share (the pivot test of block-max WAND); the others are
scored exactly. A retrieved item counts when some stretch of text, twice as long
as the item, reaches that share and holds enough of its question and of its
answer, taken apart. Of a short item, the whole question and the whole answer
must stand there word by word; from there, what is asked for falls gradually with length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.llm.words import SPACE, RangeHash, mixed, small_batches, utf8, word_spans

# For matching, punctuation separates words like white space does.
BREAK = SPACE.copy()
BREAK[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
BLOCK = 8
# Items of up to so many words are wanted whole; from ``LOOSE`` words on, the given shares hold.
WHOLE, LOOSE = 7, 15
# A full score, less what rounding may take.
ENOUGH = 1 - 1e-5
# Each character of a script without spaces is a word, and signs beyond ASCII separate words too.
UNSPACED = (r"([[^\x00-\x7F]&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\u30FC\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
            r"\p{IsTibetan}]])|[[^\x00-\x7F]&&[\p{P}\p{S}\p{Z}]]")


def spaced(text: str) -> Column:
    """The column ``text`` without case and with white space between all its words, whatever the script.

    In capitals, ß is SS.
    """
    return F.regexp_replace(F.replace(F.lower(text), F.lit("ß"), F.lit("ss")), UNSPACED, " $1 ").alias(text)


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, without punctuation, and how many come before each text."""
    data, offsets = utf8(texts)
    data = np.where(BREAK[data], np.uint8(32), data)
    starts, ends, before = word_spans(data, offsets)
    return RangeHash(data)(starts, ends), before


def runs(terms: np.ndarray, width: int) -> np.ndarray:
    """Hashes of each run of ``width`` words."""
    count = max(0, len(terms) - width + 1)
    total = terms[:count]
    for i in range(1, width):
        total = mixed(total * np.uint64(3) + terms[i: i + count])
    return total


def covered(found: np.ndarray, weights: np.ndarray, width: int, window: int, places: int) -> np.ndarray:
    """For each of ``places`` words, the weight of the different runs within the ``window`` words that end there.

    ``found`` has the runs of ``width`` words by where they start.
    """
    at = np.flatnonzero(weights)
    at = at[np.argsort(found[at], kind="stable")]
    until = at + window
    again = np.flatnonzero(found[at[1:]] == found[at[:-1]])
    until[again] = np.minimum(until[again], at[again + 1] + width - 1)
    size = places + window + 1
    return np.cumsum(np.bincount(at + width - 1, weights[at], size) - np.bincount(until, weights[at], size))[:places]


def passage_sums(alone: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Sums over each segment and the next two of its text, from those of single segments.

    ``text`` is the text of each segment.
    """
    sums = alone.copy()
    for step in (1, 2):
        same = np.flatnonzero(text[step:] == text[:-step])
        sums[same] += alone[same + step]
    return sums


def item_terms(questions: pa.Array, answers: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The words of each question and of its answer."""
    return list(zip(*([terms[x:y] for x, y in zip(before[:-1], before[1:], strict=True)]
                      for terms, before in (term_hashes(questions), term_hashes(answers))), strict=True))


class ItemStatistics:
    """Number and total length of all items with a word, and how many of them hold each word."""

    def __init__(self):
        self.items, self.words = 0, 0
        self.terms, self.holders = np.zeros(0, np.uint64), np.zeros(0)

    def add(self, questions: pa.Array, answers: pa.Array) -> None:
        items = [np.concatenate(x) for x in item_terms(questions, answers)]
        self.items += sum(len(x) > 0 for x in items)
        self.words += sum(map(len, items))
        new = np.concatenate([np.zeros(0, np.uint64), *map(np.unique, items)])
        self.terms, place = np.unique(np.concatenate([self.terms, new]), return_inverse=True)
        self.holders = np.bincount(place, np.concatenate([self.holders, np.ones(len(new))]), len(self.terms))

    def rarity(self, terms: np.ndarray) -> np.ndarray:
        """BM25 weights of words that some item has."""
        df = self.holders[np.searchsorted(self.terms, terms)]
        return np.log1p((self.items - df + 0.5) / (df + 0.5))


class ItemIndex:
    """BM25 postings of test items by blocks, and the word pairs of each question and answer.

    Items of up to ``WHOLE`` words have one run of words for the question and one for the
    answer instead of pairs. Memory grows with the number of postings: one for each
    different word of an item.
    """

    def __init__(self, ids: list, questions: pa.Array, answers: pa.Array, share: float, overlap: float,
                 known: ItemStatistics, k1: float = 1.2, b: float = 0.75):
        rows = [(i, q, a) for i, (q, a) in zip(ids, item_terms(questions, answers), strict=True) if len(q) + len(a)]
        self.ids = [r[0] for r in rows]
        items = [np.concatenate(r[1:]) for r in rows]
        self.sizes = sizes = np.array([len(x) for x in items], np.int64)
        #: By item, the run length and the runs of its question and of its answer.
        self.parts = []
        for item, row in zip(items, rows, strict=True):
            widths = [(len(x) if len(item) <= WHOLE else min(2, len(x)), x) for x in row[1:] if len(x)]
            self.parts.append([(width, np.unique(runs(x, width))) for width, x in widths])
        self.longest = int(sizes.max(initial=1))
        loose = np.clip((sizes - WHOLE) / (LOOSE - WHOLE), 0, 1)
        #: The shares that are wanted of an item's score against itself, and of its word pairs.
        self.wanted, self.overlap = 1 - (1 - share) * loose, 1 - (1 - overlap) * loose

        self.terms = np.unique(np.concatenate([*items, np.zeros(1, np.uint64)]))
        owner = np.repeat(np.arange(len(items)), sizes)
        posting, count = np.unique(owner * len(self.terms) + np.searchsorted(
            self.terms, np.concatenate([np.zeros(0, np.uint64), *items])), return_counts=True)
        self.item, self.term = np.divmod(posting, len(self.terms))
        norm = k1 * (1 - b + b * sizes / max(1.0, known.words / max(1, known.items)))
        impact = known.rarity(self.terms[self.term]) * count * (k1 + 1) / (count + norm[self.item])
        full = np.bincount(self.item, impact, len(items)) * self.wanted
        #: By posting, as a share of the item's score against itself, over the share that is wanted.
        self.impact = impact / full[self.item]
        self.blocks = -(-len(items) // BLOCK)
        self.block_ends = np.searchsorted(self.item, np.arange(self.blocks + 1) * BLOCK)

        # Block maxima, by term.
        pair = self.term * self.blocks + self.item // BLOCK
        order = np.lexsort((-self.impact, pair))
        first = order[np.flatnonzero(np.diff(pair[order], prepend=-1))]
        self.max_block, self.max_impact = self.item[first] // BLOCK, self.impact[first]
        self.max_ends = np.searchsorted(self.term[first], np.arange(len(self.terms) + 1))

        short = (self.terms >> np.uint64(44)).astype(np.int64)
        self.slots = np.zeros(1 << 20, np.int32)
        self.slots[short] = np.arange(len(self.terms))
        self.crowded = np.bincount(short, minlength=1 << 20) > 1

    def block_maxima(self, owner: np.ndarray, term: np.ndarray, segments: int) -> np.ndarray:
        """By segment and block, the summed block maxima of the segment's terms."""
        start, count = self.max_ends[term], self.max_ends[term + 1] - self.max_ends[term]
        at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        cell = np.repeat(owner, count) * self.blocks + self.max_block[at]
        return np.bincount(cell, self.max_impact[at], segments * self.blocks).reshape(segments, self.blocks)

    def block_impact(self, block: int) -> np.ndarray:
        """The postings of one block, by term and item."""
        held = slice(self.block_ends[block], self.block_ends[block + 1])
        found = np.zeros((len(self.terms), BLOCK))
        found[self.term[held], self.item[held] % BLOCK] = self.impact[held]
        return found

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Term numbers, -1 for words that no item has."""
        short = (hashes >> np.uint64(44)).astype(np.int64)
        at = self.slots[short]
        at = np.where(self.terms[at] == hashes, at, -1)
        rest = np.flatnonzero((at < 0) & self.crowded[short])
        near = np.minimum(np.searchsorted(self.terms, hashes[rest]), len(self.terms) - 1)
        at[rest] = np.where(self.terms[near] == hashes[rest], near, -1)
        return at

    def best_stretch(self, item: int, impact: np.ndarray, terms: np.ndarray, hashes: np.ndarray) -> float:
        """The best score of a stretch twice the item's length with enough of question and answer, or 0."""
        window, places = 2 * int(self.sizes[item]), len(hashes)
        scores = covered(terms, impact[terms] * (terms >= 0), 1, window, places)
        good = scores >= ENOUGH
        for width, part in self.parts[item]:
            if not good.any():
                return 0.0
            here = runs(hashes, width)
            held = covered(here, np.isin(here, part) / len(part), width, window, places)
            good &= held >= self.overlap[item] - 1e-9
        return float(scores[good].max(initial=0) * self.wanted[item])

    def search(self, hashes: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(text, item, score) of every item that a text gives away.

        A passage is three neighbouring segments, each as long as the longest
        item, so that every stretch of twice an item's length lies in some passage.
        """
        counts = -(-np.diff(before) // self.longest)
        text = np.repeat(np.arange(len(counts)), counts)
        start = before[text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * self.longest
        segment = np.searchsorted(start, np.arange(len(hashes)), "right") - 1
        terms = self.lookup(hashes)
        known = np.flatnonzero(terms >= 0)
        seen = np.unique(segment[known] * len(self.terms) + terms[known])
        if not len(seen):
            return
        owner, term = np.divmod(seen, len(self.terms))
        stop = np.minimum(start + 3 * self.longest, before[text + 1])
        likely = passage_sums(self.block_maxima(owner, term, len(text)), text) >= ENOUGH
        for block in np.flatnonzero(likely.any(0)).tolist():
            near = likely[:, block].copy()
            for step in (1, 2):
                near[step:] |= likely[:-step, block]
            impact, held = self.block_impact(block), near[owner]
            alone, first = np.zeros((len(text), BLOCK)), np.flatnonzero(np.diff(owner[held], prepend=-1))
            alone[owner[held][first]] = np.add.reduceat(impact[term[held]], first)
            sums = passage_sums(alone, text)
            for at, place in zip(*np.nonzero((sums >= ENOUGH) & likely[:, block, None]), strict=True):
                here, item = slice(start[at], stop[at]), block * BLOCK + int(place)
                score = self.best_stretch(item, impact[:, place], terms[here], hashes[here])
                if score:
                    yield int(text[at]), item, score


def find_leaks(docs: DataFrame, items: DataFrame, share: float = 0.6, overlap: float = 0.6,
               bytes_per_pass: int = 1 << 20) -> DataFrame:
    """(doc_id, item_id, score) for each test item that a text gives away.

    ``docs`` has doc_id and text; ``items`` has item_id, question and answer.
    Other columns are left out. ``score`` is the share of the item's own BM25
    score that the best stretch of twice its length reaches, at least ``share``;
    ``overlap`` is the share of word pairs that the stretch must have of the
    question and of the answer. Of items of up to seven words, question and answer must
    be there whole, and both shares fall from 1 to the given ones up to 15 words. Only items and
    texts without a word are left out. Repeated rows change nothing. Items are searched in
    passes of about ``bytes_per_pass`` of their text, whose index is sent to every task; each
    pass reads all texts. Word statistics are those of all items, so the passes
    don't change what is found.
    """
    spark = docs.sparkSession
    kinds = {c: f.schema[c].dataType.simpleString() for f, c in ((docs, "doc_id"), (items, "item_id"))}
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, score double"
    items = items.select("item_id", spaced("question"), spaced("answer")).distinct()
    size = items.agg(F.sum(F.coalesce(F.octet_length("question"), F.lit(0))
                           + F.coalesce(F.octet_length("answer"), F.lit(0)) + 1)).first()[0] or 0
    passes = -(-size // bytes_per_pass)
    found = spark.createDataFrame([], schema)

    def items_of(nth: int) -> tuple[list, pa.Array, pa.Array]:
        part = items.where(F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(passes)) == nth).toArrow()
        return part["item_id"].to_pylist(), part["question"].combine_chunks(), part["answer"].combine_chunks()

    known = ItemStatistics()
    for nth in range(passes):
        known.add(*items_of(nth)[1:])
    for nth in range(passes):
        index = spark.sparkContext.broadcast(ItemIndex(*items_of(nth), share, overlap, known))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text"):
                rows = list(index.value.search(*term_hashes(batch["text"])))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array([r[0] for r in rows], pa.int64())),
                     pa.array([index.value.ids[r[1]] for r in rows], batch_type(kinds["item_id"])),
                     pa.array([r[2] for r in rows], pa.float64())], names=["doc_id", "item_id", "score"])

        found = found.unionByName(docs.select("doc_id", spaced("text")).mapInArrow(run, schema))
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def batch_type(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())


def split_items(items: DataFrame) -> DataFrame:
    """Items of item_id and text: the last sentence is the answer, all before it the question.

    A single sentence is all question.
    """
    text = F.coalesce("text", F.lit(""))
    answer = F.regexp_extract(text, r"[.!?]\s+([^.!?]*[.!?]*\s*)$", 1)
    return items.select("item_id", F.substring(text, F.lit(1), F.length(text) - F.length(answer)).alias("question"),
                        answer.alias("answer"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document gives away."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      split_items(spark.read.parquet(f"{data_dir}/benchmark.parquet")))
