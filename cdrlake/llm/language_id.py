"""Language identification with a small convolutional network over bytes.

Byte embeddings pass filters of several widths, max pooling over a window of
fixed length, and a softmax. The network is trained in numpy on a bounded
sample of labelled texts. A text's prediction is the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.llm.words import bounded_sample, small_batches, utf8

WINDOW = 256
WIDTHS = {2: 8, 3: 8, 4: 8}
DEPTH = 8
REACH = max(WIDTHS)


class ByteNetwork:
    """Embedding, filters (narrow ones have zeros beyond their width), dense layer."""

    def __init__(self, languages: list[str], seed: int = 7):
        draw = np.random.default_rng(seed)
        filters = sum(WIDTHS.values())
        self.languages = languages
        self.mask = np.concatenate([
            np.repeat((np.arange(REACH) < width).astype(np.float32), DEPTH)[:, None].repeat(n, 1)
            for width, n in WIDTHS.items()], axis=1)
        self.parts = {
            "embed": draw.normal(0, 0.5, (256, DEPTH)), "filters": draw.normal(0, 0.25, self.mask.shape) * self.mask,
            "shift": np.zeros(filters), "dense": draw.normal(0, 0.2, (filters, len(languages))),
            "bias": np.zeros(len(languages))}
        self.parts = {k: v.astype(np.float32) for k, v in self.parts.items()}

    def _views(self, windows: np.ndarray) -> np.ndarray:
        """Embeddings of each run of REACH bytes, side by side."""
        seen = self.parts["embed"][windows]
        rows, length, depth = seen.shape
        views = np.lib.stride_tricks.as_strided(
            seen, (rows, length - REACH + 1, REACH * depth), (seen.strides[0], seen.strides[1], seen.strides[2]))
        return views.reshape(-1, REACH * depth)

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        views = self._views(windows)
        out = (views @ self.parts["filters"]).reshape(len(windows), -1, self.mask.shape[1])
        return np.maximum(out.max(1) + self.parts["shift"], 0), out, views

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        score = self.pooled(windows)[0] @ self.parts["dense"] + self.parts["bias"]
        score = np.exp(score - score.max(1, keepdims=True))
        return score / score.sum(1, keepdims=True)

    def gradients(self, windows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        top, out, views = self.pooled(windows)
        score = top @ self.parts["dense"] + self.parts["bias"]
        score = np.exp(score - score.max(1, keepdims=True))
        error = score / score.sum(1, keepdims=True)
        error[np.arange(len(target)), target] -= 1
        error /= len(target)
        back = (error @ self.parts["dense"].T) * (top > 0)
        at = out.argmax(1)
        chosen = views.reshape(len(windows), -1, views.shape[1])[np.arange(len(windows))[:, None], at]
        embed = np.zeros((256, DEPTH), np.float32)
        spread = (back[:, :, None] * self.parts["filters"].T).reshape(*at.shape, REACH, DEPTH)
        for i in range(REACH):
            np.add.at(embed, windows[np.arange(len(windows))[:, None], at + i], spread[:, :, i])
        return {"embed": embed, "filters": np.einsum("wf,wfd->df", back, chosen) * self.mask,
                "shift": back.sum(0), "dense": top.T @ error, "bias": error.sum(0)}

    def train(self, windows: np.ndarray, target: np.ndarray, epochs: int, rate: float = 0.01, seed: int = 7) -> None:
        """Adam with falling rate."""
        draw, step = np.random.default_rng(seed), 0
        first = {k: np.zeros_like(v) for k, v in self.parts.items()}
        second = {k: np.zeros_like(v) for k, v in self.parts.items()}
        for epoch in range(epochs):
            for rows in np.array_split(draw.permutation(len(windows)), max(1, len(windows) // 64)):
                step += 1
                for k, g in self.gradients(windows[rows], target[rows]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    scaled = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
                    self.parts[k] = (self.parts[k] - rate * (1 - epoch / epochs) * scaled).astype(np.float32)


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover every byte of every text, the last of each text padded with zeros."""
    counts = -(-np.diff(offsets) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (offsets[text] + nth * WINDOW)[:, None] + np.arange(WINDOW)
    padded = np.concatenate([data, np.zeros(1, np.uint8)])
    return padded[np.where(at < offsets[text + 1][:, None], at, len(data))], text


def has_letter(text: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)


def fit_languages(labelled: DataFrame, max_texts: int = 4000, max_windows: int = 16_000,
                  epochs: int = 6) -> ByteNetwork:
    """Train on at most ``max_texts`` rows of doc_id, text and lang, chosen by hash, with a language each.

    Of all windows of those texts, ``max_windows`` at random are used. Rows without a letter or a language teach nothing; without any row left,
    every prediction is ``und``.
    """
    rows = bounded_sample(labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
                          .select("doc_id", "text", "lang"), max_texts, "doc_id", "text", "lang")
    languages = sorted(set(rows["lang"].to_pylist()))
    network = ByteNetwork(languages)
    if languages:
        windows, text = cut_windows(*utf8(rows["text"].combine_chunks()))
        target = np.array([languages.index(x) for x in rows["lang"].to_pylist()])[text]
        chosen = np.random.default_rng(7).permutation(len(windows))[:max_windows]
        network.train(windows[chosen], target[chosen], epochs)
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add lang_pred and score to all columns of ``docs``, which must hold ``text``.

    ``und`` with score 0 where text is NULL or has no letter. Repeated rows stay.
    Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            known = has_letter(batch["text"]) & bool(network.languages)
            windows, text = cut_windows(*utf8(batch["text"]))
            mean = np.zeros((batch.num_rows, max(1, len(network.languages))))
            for i in range(0, len(windows) if network.languages else 0, 64):
                found = network.probabilities(windows[i: i + 64])
                np.add.at(mean, text[i: i + 64], found)
            mean /= np.maximum(1, np.bincount(text, minlength=batch.num_rows))[:, None]
            best = mean.argmax(1)
            names = np.array([*network.languages, "und"], object)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                 pa.array(np.where(known, np.clip(mean.max(1), 0, 1), 0.0))],
                names=[*batch.schema.names, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, lang_pred string, score double")


def held_out() -> Column:
    """The third of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    network = fit_languages(docs.where(~held_out()))
    return (identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), network)
            .drop("text"))
