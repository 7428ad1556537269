"""What each stage of the corpus pipeline keeps. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile

import corpus_pipeline as stages

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def said(draw, words, letters="abcdefgh"):
    return " ".join("".join(draw.choices(letters, k=5)) for _ in range(words))


def run(stage, spark, texts, folder=""):
    rows = [(i, t, "xx", "s", len(t or "")) for i, t in texts.items()]
    found = stage(spark, spark.createDataFrame(rows, COLUMNS), folder)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return {r.doc_id: r for r in found.collect()}


def test_one_text_of_each_group_stays(spark):
    draw = random.Random(1)
    a, b = said(draw, 200), said(draw, 200)
    found = run(stages.one_of_each_group, spark, {3: a, 4: a + " end", 5: b, 6: b, 7: None, 8: said(draw, 4)})
    assert sorted(found) == [3, 5, 7, 8] and found[3].text == a


def test_repeats_are_cut_and_signs_stay(spark):
    draw = random.Random(2)
    shared = "é" * 3 + said(draw, 40) + "é" * 3
    texts = {1: f"one {shared} two", 2: f"� b three è{shared[1:]}è four", 3: shared, 4: "", 5: "�"}
    found = run(stages.without_repeats, spark, texts)
    assert sorted(found) == [1, 2, 4, 5] and found[1].text == texts[1] and found[5].text == "�"
    assert found[2].text.startswith("� b three è") and found[2].text.endswith("è four")
    assert len(found[2].text) < 30 and found[2].n_chars == len(found[2].text)


def test_texts_with_benchmark_items_go(spark):
    draw = random.Random(3)
    folder = tempfile.mkdtemp(prefix="items-")
    item = f"{said(draw, 20)}. {said(draw, 5)}."
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = run(stages.without_benchmarks, spark, {1: said(draw, 90), 2: f"{said(draw, 60)} {item}", 3: None}, folder)
    assert sorted(found) == [1, 3]


def test_texts_without_a_language_go(spark):
    draw = random.Random(4)
    rows = [(i, said(draw, 60, letters), lang, "s", 1) for lang, letters in (("xx", "kzvw"), ("yy", "aeio"))
            for i in range(100 * (lang == "yy"), 100 * (lang == "yy") + 60)]
    docs = spark.createDataFrame([*rows, (900, None, None, "s", 0), (901, "12 !", "xx", "s", 4)], COLUMNS)
    kept = {r.doc_id for r in stages.known_language(spark, docs, "").collect()}
    assert kept == {r[0] for r in rows}


def test_stages_are_packed_in_turn(spark):
    draw = random.Random(5)
    folder = tempfile.mkdtemp(prefix="corpus-")
    texts = [said(draw, 80) for _ in range(30)]
    spark.createDataFrame([(i, t, "xx", "s", len(t)) for i, t in enumerate(texts + texts[:5])], COLUMNS).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(1, texts[7])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert os.environ["TOKENIZER_DIR"]
    assert {r.doc_id for r in stages.run(spark, folder).collect()} == set(range(30)) - {7}
