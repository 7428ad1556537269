"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote, so a run that is cut off leaves
every finished stage on storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.llm import decontamination, jaccard_join, language_id, packing, repeated_text
from cdrlake.session import scratch_path

# Under this mean probability no language stands out.
MIN_LANGUAGE_SCORE = 0.35
# Names for two signs while a text is repaired: one that is looked for, and the first sign of every name.
SIGNS = [("\ue000", "\ue000a"), ("\ufffd", "\ue000b")]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is in one of the languages of the labelled documents."""
    found = language_id.identify_languages(docs, language_id.fit_languages(docs))
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts connected by a similarity of 0.8 over five-word shingles, keep the smallest doc_id."""
    rest = jaccard_join.jaccard_components(docs, width=5, percent=80).where("doc_id != component_id")
    return docs.join(rest.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left.

    Halves of characters at the cuts go too. n_chars follows the new text.
    """
    cut = repeated_text.remove_repeats(docs, carried=F.struct(*[c for c in docs.columns if c != "text"]))
    text = F.col("kept").cast("string")
    for sign, name in SIGNS:  # halves will become U+FFFD, which a text may hold itself
        text = F.replace(text, F.lit(sign), F.lit(name))
    text = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    for sign, name in SIGNS[::-1]:
        text = F.replace(text, F.lit(name), F.lit(sign))
    text = F.when(F.col("n_removed") > 0, text).otherwise(F.col("kept").cast("string"))
    cut = cut.where("n_removed < n_bytes OR n_bytes = 0").select("carried.*", text.alias("text"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that give away a benchmark item."""
    items = decontamination.split_items(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = decontamination.find_leaks(docs, items)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark leaks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written as Parquet and read again."""
    folder = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
