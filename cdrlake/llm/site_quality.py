"""Document quality from text and site: hierarchical empirical Bayes.

A logistic model of words gives each document's own evidence. Its site (host)
and section (path) add what their other documents show. Sections shrink toward
their site, and sites toward the global prior: the fewer documents, the more.
The strength of each shrinkage is estimated from the spread between groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.llm.words import LOWER, RangeHash, bounded_sample, small_batches, utf8, word_spans
from cdrlake.session import checkpoint_dir

BITS = 18


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs: each different word in lower case, and each word's last two bytes as written."""
    data, offsets = utf8(texts)
    starts, ends, before = word_spans(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    words = RangeHash(LOWER[data])(starts, ends)
    tails = RangeHash(data)(np.maximum(starts, ends - 2), ends) ^ np.uint64(1 << 63)
    found = (np.concatenate([words, tails]) >> np.uint64(64 - BITS)).astype(np.int64)
    both = np.unique((np.concatenate([text, text]) << BITS) | found)
    return both >> BITS, both & ((1 << BITS) - 1)


class WordEvidence:
    """Logistic regression on the presence of words; weights of rare words stay 0."""

    def __init__(self) -> None:
        self.weights, self.bias = np.zeros(1 << BITS, np.float64), 0.0

    def fit(self, texts: pa.Array, good: np.ndarray, min_texts: int = 8, steps: int = 150) -> None:
        found, before = [], 0
        for batch in small_batches(iter([pa.record_batch({"text": texts})]), "text"):
            text, feature = features(batch["text"])
            found.append((text + before, feature))
            before += batch.num_rows
        text, feature = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
        often = np.bincount(feature, minlength=1 << BITS) >= min_texts
        text, feature = text[often[feature]], feature[often[feature]]
        share = np.clip(good.mean(), 0.01, 0.99) if len(good) else 0.5
        self.bias = float(np.log(share / (1 - share)))
        speed = np.full(1 << BITS, 1e-8)
        for _ in range(steps if len(good) else 0):  # AdaGrad
            wrong = good - 1 / (1 + np.exp(-self.logits(text, feature, len(good))))
            slope = np.bincount(feature, wrong[text], 1 << BITS) - 0.5 * self.weights
            speed += slope * slope
            self.weights += 0.15 * slope / np.sqrt(speed)

    def logits(self, text: np.ndarray, feature: np.ndarray, texts: int) -> np.ndarray:
        return np.clip(np.bincount(text, self.weights[feature], texts) + self.bias, -12, 12)


def fit_evidence(docs: DataFrame, labels: DataFrame, max_texts: int = 6000) -> WordEvidence:
    """Learn from the texts of at most ``max_texts`` rows of ``labels`` (doc_id and good, a boolean), chosen by hash.

    The sample is drawn before its texts are fetched, so the texts of ``docs`` aren't
    shuffled. Rows that share a doc_id in ``docs`` are all learned from, up to as
    many again.
    """
    chosen = bounded_sample(labels.where("doc_id IS NOT NULL AND good IS NOT NULL").select("doc_id", "good"),
                            max_texts, "doc_id")
    chosen = F.broadcast(docs.sparkSession.createDataFrame(chosen))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").limit(2 * max_texts).toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    evidence = WordEvidence()
    evidence.fit(rows["text"].combine_chunks(), rows["good"].to_numpy().astype(float))
    return evidence


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, good: str, n: str, prior: Column) -> float:
    """How many documents the prior counts for: from the spread of group means beyond chance."""
    mean = F.col(good) / F.col(n)
    row = groups.where(F.col(n) > 1).agg(
        F.sum(F.col(n) * (mean - prior) ** 2).alias("spread"), F.sum(prior * (1 - prior)).alias("chance"),
        F.sum(n).alias("n"), F.sum(F.col(n) * prior * (1 - prior)).alias("room")).first()
    if not row.n or not row.room:
        return 100.0
    between = max((row.spread - row.chance) / row.n, 1e-6)
    return float(min(max(row.room / row.n / between, 1.0), 10_000.0))


def score_sites(docs: DataFrame, evidence: WordEvidence) -> DataFrame:
    """Quality of rows of doc_id, host, path and text; other columns are left out.

    Returns doc_id, evidence (the text alone), site_prior (its section's other
    documents) and quality, all from 0 to 1. A NULL host or path is a group of
    its own, and NULL text an empty one. Repeated rows stay and count one by one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            score = evidence.logits(*features(batch["text"]), batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["host"], batch["path"], pa.array(1 / (1 + np.exp(-score)))],
                names=["doc_id", "host", "path", "evidence"])

    checkpoint_dir(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("host", F.lit("")).alias("host"),
                       F.coalesce("path", F.lit("")).alias("path"), "text").mapInArrow(
        run, f"doc_id {kind}, host string, path string, evidence double").checkpoint()
    paths = rows.groupBy("host", "path").agg(F.sum("evidence").alias("good"), F.count("*").alias("n")).checkpoint()
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    total = hosts.agg(F.sum("host_good"), F.sum("host_n")).first()
    share = min(max(total[0] / total[1], 0.001), 0.999) if total[1] else 0.5
    m_host = _strength(hosts, "host_good", "host_n", F.lit(share))
    paths = paths.join(hosts, "host")
    host_mean = (F.col("host_good") + m_host * share) / (F.col("host_n") + m_host)
    m_path = _strength(paths, "good", "n", host_mean)

    # A document doesn't vote on itself: what it adds to its section and site is taken off.
    own = F.col("evidence")
    host_rest = (F.col("host_good") - own + m_host * share) / (F.col("host_n") - 1 + m_host)
    prior = (F.col("good") - own + m_path * host_rest) / (F.col("n") - 1 + m_path)
    prior = F.greatest(F.lit(0.001), F.least(F.lit(0.999), prior))
    logit = _logit(F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), own))) + _logit(prior) - _logit(F.lit(share))
    return rows.join(paths, ["host", "path"]).select(
        "doc_id", "evidence", prior.alias("site_prior"), (1 / (1 + F.exp(-logit))).alias("quality"))


def document_site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; its source is the site, and the language part the section.

    Good are labelled documents of quality 1 that aren't toxic.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").dropDuplicates(["doc_id"]).select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    evidence = fit_evidence(docs, labels)
    rows = docs.select("doc_id", F.col("source").alias("host"), F.col("lang").alias("path"), "text")
    return score_sites(rows, evidence).withColumn("kept", F.col("quality") >= 0.5)
