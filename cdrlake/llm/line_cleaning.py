"""Line-first cleaning: judge each line, drop those that fail, reject texts that lose too much.

Rules for a line: it must not be navigation (half of it or more link separators
or words ending in symbols), nor boilerplate (a known phrase, a repeat of an earlier
line of the text, or a line that stands between ever different lines all over the
corpus), nor lack punctuation (a line of words without any mark that ends or joins
a sentence, unless it is a short heading). Empty lines stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.llm.words import RangeHash, mixed, small_batches, utf8, word_spans

# Phrases that mark a line as boilerplate, in the languages of the corpus.
BOILERPLATE = (r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|"
               r"accept (all )?cookies|enable javascript|subscribe to our newsletter|"
               r"tous droits réservés|alle rechte vorbehalten|todos los derechos reservados)\b")


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SYMBOL = _table(b"#*$%&|<>")
ENDING = _table(b".,;:!?\")'")
MARK = SYMBOL | _table(b"!~^=_/\\")
# Punctuation beyond ASCII: any that isn't part of a word or set between the entries of a list, and
# quotes or brackets that close after a word. Guillemets may stand apart from the words, but only in pairs.
PART_OR_LIST = "¡§¶·¿՚׳״॰་፡†‡•‣‧‰‱′″‴‵‶‷※⁂⁃⁎⁑⁕・･＃％＆＊／＠＼"
OTHER_ENDING = (rf"[^\P{{Po}}\x00-\x7F{PART_OR_LIST}]|\S(?:[\p{{Pi}}\p{{Pf}}]|[^\P{{Pe}}\x00-\x7F])(?:\s|$)|"
                r"«[^»]+»")


def _sums(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many flags are set between each edge and the next."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[edges])


def _repeated(group: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows equal an earlier row of their group, and which equal any other."""
    order = np.lexsort((np.arange(len(group)), hashes, group))
    same = (group[order][1:] == group[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    later, any_other = np.zeros(len(group), bool), np.zeros(len(group), bool)
    later[order[1:][same]] = True
    any_other[order[1:][same]] = True
    any_other[order[:-1][same]] = True
    return later, any_other


def _line_cuts(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where lines begin, their ends without the line feed, their texts and numbers of words."""
    cuts = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, offsets]))
    return (cuts, cuts[1:] - (data[cuts[1:] - 1] == 10), np.searchsorted(offsets, cuts[:-1], "right") - 1,
            np.diff(np.searchsorted(starts, cuts)))


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each line with words, its hash and one of the lines with words before and after it."""
    for batch in small_batches(batches, "text"):
        data, offsets = utf8(batch["text"])
        starts, _, _ = word_spans(data, offsets)
        cuts, stops, text, words = _line_cuts(data, offsets, starts)
        full = words > 0
        text, line = text[full], RangeHash(data)(cuts[:-1][full], stops[full])
        follows, near = text[1:] == text[:-1], np.zeros((2, len(line)), np.uint64)
        near[0, 1:][follows], near[1, :-1][follows] = line[:-1][follows], line[1:][follows]
        beside = mixed(near[0]) ^ mixed(near[1] * np.uint64(3) + np.uint64(1))
        yield pa.RecordBatch.from_arrays([pa.array(line.view(np.int64)), pa.array(beside.view(np.int64))], names=["line", "beside"])


def widespread_lines(docs: DataFrame, share: float, least: int) -> np.ndarray:
    """Sorted hashes of the lines with at least ``share`` times as many surroundings as there are texts.

    Surroundings are the lines next to it, so copies of one text count once. There are
    fewer of these lines than a text has lines on average, divided by ``share``.
    """
    wanted = max(least, share * docs.count())
    found = (docs.select("text").mapInArrow(_surroundings, "line long, beside long").distinct()
             .groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= wanted).select("line").toArrow())
    return np.sort(found["line"].to_numpy().view(np.uint64))


def _clean(batch: pa.RecordBatch, max_lost: float, widespread: np.ndarray) -> pa.RecordBatch:
    data, offsets = utf8(batch["text"])
    texts = len(offsets) - 1
    starts, ends, before = word_spans(data, offsets)
    hashed = RangeHash(data)
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    sizes = letters[ends] - letters[starts]
    edges = np.concatenate([[0], np.cumsum(sizes)])
    counts = np.diff(before)

    # Words that lie in a three-word window found twice or more in their text.
    n, word_text = max(0, len(starts) - 2), np.repeat(np.arange(texts), counts)
    words = hashed(starts, ends)
    triple = words[:n] * np.uint64(3) ^ np.roll(words, -1)[:n] * np.uint64(0x9E3779B97F4A7C15)
    triple ^= np.roll(words, -2)[:n] * np.uint64(0xC2B2AE3D27D4EB4F)
    inside = np.flatnonzero(word_text[:n] == word_text[2:2 + n])
    _, often = _repeated(word_text[inside], triple[inside])
    covered = np.zeros(len(starts), bool)
    for i in range(3):
        covered[inside[often] + i] = True

    # Lines: cut after every line end and at every text's edges.
    cuts, stops, line_text, line_words = _line_cuts(data, offsets, starts)
    full = line_words > 0
    repeats, common = np.zeros((2, len(full)), bool)
    line = hashed(cuts[:-1][full], stops[full])
    repeats[full], _ = _repeated(line_text[full], line)
    common[full] = np.isin(line, widespread)
    first_word = np.searchsorted(starts, cuts)
    symbolic = _sums(MARK[data[ends - 1]], first_word)
    closed = _sums(ENDING[data[ends - 1]], first_word)
    lines = pa.LargeStringArray.from_buffers(len(full), pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data))
    phrase = pc.match_substring_regex(lines, BOILERPLATE).to_numpy(zero_copy_only=False) if len(full) else full
    bare = (closed == 0) & (line_words > 12)
    if bare.any():
        bare[bare] = ~pc.match_substring_regex(lines.filter(pa.array(bare)), OTHER_ENDING).to_numpy(zero_copy_only=False)
    failed = full & (repeats | common | phrase | ((symbolic > 0) & (2 * symbolic >= line_words)) | bare)

    keep = np.repeat(~failed, np.diff(cuts))
    kept_bytes = np.concatenate([[0], np.cumsum(_sums(keep, offsets))])
    clean = pa.LargeStringArray.from_buffers(texts, pa.py_buffer(kept_bytes), pa.py_buffer(data[keep]))
    lost = np.bincount(line_text[failed], np.diff(edges[first_word])[failed], texts)
    chars = np.diff(edges[before])
    repeat_words = _sums(covered, before)
    base_failed = (counts < 50) | (100 * repeat_words > 50 * counts)
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], clean, *map(pa.array, (
            counts, chars, _sums(SYMBOL[data], offsets), np.bincount(line_text[repeats], minlength=texts),
            repeat_words, base_failed, ~base_failed & (lost <= max_lost * chars)))],
        names=["doc_id", "clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
               "base_failed", "kept"])


def clean_lines(docs: DataFrame, max_lost: float = 0.5, share: float = 0.001, least: int = 20) -> DataFrame:
    """Clean every whole text of doc_id and text; other columns are left out.

    A line is boilerplate of the corpus if it has ``least`` or more different surroundings,
    and at least ``share`` times as many as there are texts. Repeated rows are judged
    one by one, each like any other text.

    ``kept`` is false for texts under 50 words, with more than half their words
    in repeated three-word windows, or that lose more than ``max_lost`` of their
    word characters with the failed lines. NULL counts as an empty text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.col("text").cast("string"))
    widespread = widespread_lines(docs, share, least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            yield _clean(batch, max_lost, widespread)

    return docs.mapInArrow(
        run, f"doc_id {kind}, clean_text string, n_words long, word_chars long, n_symbols long, "
             "n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of line-first cleaning for every document."""
    return clean_lines(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("clean_text")
