"""The text operators against brute force and round trips, with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import pickle
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cdrlake.llm import (
    chat, decontamination, jaccard_join, language_id, line_cleaning, packing, repeated_text, sharding,
    site_quality, warc,
)
from cdrlake.llm.run_index import END, RunLengthIndex
from cdrlake.llm.words import bounded_sample
from cdrlake.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def sentence(draw: random.Random, words: int, stem: str = "") -> str:
    return " ".join(stem + "".join(draw.choices("abcdeé", k=draw.randint(2, 6))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    draw = random.Random(5)
    base = [sentence(draw, n) for n in (3, 12, 60, 200, 900)]
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(10, base[2]), (11, base[3] + " more"), (12, "new start " + base[4]), (13, base[3][:400] + base[1])]
    rows += [(20, None), (21, ""), (22, " \n\t"), (23, "A"), (24, "a"), (25, "ab" * 90), (26, "x" + "ab" * 70),
             (27, "\0" * 60), (28, "z" * 50), (29, "z" * 49), (30, "é" * 40), (None, base[2])]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "x") for r in texts], "doc_id long, text string, score int, keys string")


def test_components_equal_brute_force(docs, texts):
    for width, percent in ((3, 90), (5, 80)):
        sets = {}
        for i, t in texts:
            w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
            sets[i] = {*zip(*(w[k:] for k in range(width)), strict=False)} if len(w) >= width else {tuple(w)} - {()}
        root = {i: i for i in sets if i is not None}
        for _ in root:
            for a in root:
                for b in root:
                    if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                        root[a] = root[b] = min(root[a], root[b])
        found = {r.doc_id: (r.n_shingles, r.component_id)
                 for r in jaccard_join.jaccard_components(docs, width, percent).collect()}
        assert found == {i: (len(s), root.get(i)) for i, s in sets.items()}


def test_linked_sets_share_a_key_and_others_do_not():
    draw = np.random.default_rng(5)
    for percent in (80, 90):
        for common in (9, 18, 36, 90, 360):
            more = common * (100 - percent) // percent
            pairs = draw.integers(0, 2**63, (300, common + more), dtype=np.uint64)
            sets = [np.sort(x) for row in pairs for x in (row, row[:common])]
            edges = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
            text, keys = jaccard_join.block_keys(np.concatenate(sets), edges, percent)
            held = [set() for _ in sets]
            for t, k in zip(text.tolist(), keys.tolist(), strict=True):
                held[t].add(k)
            assert all(a & b for a, b in zip(held[::2], held[1::2], strict=True))
            assert not any(a & b for a, b in zip(held[::2], held[3::2], strict=False))


def test_repeats_equal_brute_force(docs, texts):
    seen, expected = {}, {}
    for i, t in sorted(((i, t) for i, t in texts if i is not None)):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        grams = [data[p: p + 50] for p in range(len(data) - 49)]
        for p, gram in enumerate(grams):
            if gram in seen:
                gone[p: p + 50] = True
        seen.update(dict.fromkeys(grams, i))
        expected[i] = (int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    rows = repeated_text.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in rows if r.doc_id is not None} == expected
    assert [r.n_removed for r in rows if r.doc_id is None] == [0]


def test_common_grams_are_indexed_in_parts(monkeypatch):
    draw = random.Random(4)
    common, passages = b"a line that many texts contain", [bytes(draw.choices(b"abc", k=24)) for _ in range(6)]
    texts = [draw.choice(passages) + common + draw.choice(passages)[:draw.randint(10, 24)] for _ in range(300)]
    texts += [bytes(draw.choices(b"xyz", k=24)) + common + draw.choice(passages) for _ in range(200)]
    size, doc = np.array([len(x) for x in texts]), np.array(draw.sample(range(1000), len(texts)))
    strings = [x[i: i + 50] for x in texts for i in range(len(x) - 49)]
    owner = {}
    for x, i in zip(strings, np.repeat(doc, size - 49).tolist(), strict=True):
        owner[x] = min(i, owner.get(x, i))
    built = []

    class Index(RunLengthIndex):
        def __init__(self, rows, sizes, depth):
            built.append(len(rows))
            super().__init__(rows, sizes, depth)

    monkeypatch.setattr(repeated_text, "BLOCK", 20)
    monkeypatch.setattr(repeated_text, "RunLengthIndex", Index)
    found = repeated_text.smallest_owners(
        np.frombuffer(b"".join(texts), np.uint8), np.cumsum(size) - size, size, doc, 50)
    assert found.tolist() == [owner[x] for x in strings]
    assert built and max(built) <= 20


def test_segments_around_a_common_phrase_are_spread(spark, monkeypatch):
    draw = random.Random(6)  # the texts are made up for the test
    phrase = "printed under the usual terms of this licence, and of no other one"
    ends = ["".join(draw.choices("abcdefghijklmnop", k=60)) for _ in range(900)]
    texts = {i: f"{draw.choice(ends)}{phrase}{draw.choice(ends)}" for i in range(2000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    whole = {r.doc_id: bytes(r.kept) for r in repeated_text.remove_repeats(docs).collect()}
    for name, value in (("BLOCK", 1000), ("BUCKET_BYTES", 1 << 16), ("SAMPLE_BYTES", 1 << 17)):
        monkeypatch.setattr(repeated_text, name, value)
    common = repeated_text.common_grams(docs, sum(map(len, texts.values())))

    data = np.frombuffer("".join(texts.values()).encode(), np.uint8)
    offsets = np.cumsum([0, *map(len, texts.values())])
    most = []
    for known in (common[:0], common):
        _, begin, strings, gram = repeated_text.segments(data, offsets, 50, common=known)
        held, keys = {}, {}
        for a, n, g in zip(begin.tolist(), strings.tolist(), gram.tolist(), strict=True):
            held.setdefault(g, set()).add(bytes(data[a: a + n + 49]))
            for p in range(a, a + n):
                keys.setdefault(bytes(data[p: p + 50]), set()).add(g)
        assert all(len(x) == 1 for x in keys.values())  # equal strings meet
        assert strings.sum() == sum(len(t) - 49 for t in texts.values())
        most.append(max(map(len, held.values())))
    assert 4 * most[1] < most[0]  # different segments that meet
    assert {r.doc_id: bytes(r.kept) for r in repeated_text.remove_repeats(docs).collect()} == whole


def test_buckets_follow_the_text():
    assert [repeated_text.buckets_for(n, 12) for n in (0, 100 << 20, 16 << 30)] == [12, 12, 1024]


def test_matching_statistics_equal_brute_force():
    draw = random.Random(3)
    strings = [bytes(draw.choices(b"abc", k=draw.randint(1, 24))) for _ in range(40)]
    queries = strings[:10] + [bytes(draw.choices(b"abcz", k=20)) for _ in range(10)]

    def rows(of: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return (np.array([[*s, *[END] * (25 - len(s))] for s in of], np.uint8), np.array([len(s) for s in of]))

    for live, position, _, lengths in RunLengthIndex(*rows(strings), 10).matches(*rows(queries)):
        for q, length in zip(live, lengths, strict=True):
            rest = queries[q][position:]
            assert length == max(k for k in range(len(rest) + 1) if any(rest[:k] in s for s in strings))


def test_leaks_are_found_and_clean_texts_left(spark):
    draw = random.Random(8)
    items = [(i, sentence(draw, 14, "q") + " " + sentence(draw, 6, "r")) for i in range(12)] + [(90, None), (91, "A b.")]
    clean = [(i, sentence(draw, 300)) for i in range(5)]
    leaks = [(100 + i, f"{clean[i][1]} {items[i][1].upper() if i == 2 else items[i][1]} {clean[0][1]}") for i in range(5)]
    half = [(200, items[7][1].split(". ")[0] + "."), (201, None), (202, "")]
    docs = spark.createDataFrame(clean + leaks + half, "doc_id long, text string")
    table = decontamination.split_items(spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, table).collect()}
    assert found == {(100 + i, i) for i in range(5)}
    assert decontamination.find_leaks(docs, table.limit(0)).count() == 0


def leaks_one_by_one(docs, items, share=0.6, overlap=0.6):
    """Every stretch of every text against every item, with BM25 written out."""
    words = {i: [x.lower().replace(".", " ").split() for x in qa] for i, *qa in items}
    size = {i: sum(map(len, qa)) for i, qa in words.items()}
    mean, found = sum(size.values()) / len(size), {}
    df = {w: sum(w in q + a for q, a in words.values()) for q, a in words.values() for w in q + a}
    for i, (q, a) in words.items():
        both = q + a
        norm = 1.2 * (0.25 + 0.75 * size[i] / mean)
        impact = {w: math.log1p((len(size) - df[w] + 0.5) / (df[w] + 0.5)) * both.count(w) * 2.2 / (both.count(w) + norm)
                  for w in both}
        loose = min(1, max(0, (size[i] - 7) / 8))
        wanted, held = 1 - (1 - share) * loose, 1 - (1 - overlap) * loose
        parts = [({tuple(p[k: k + n]) for k in range(len(p) - n + 1)}, n) for p in (q, a) if p
                 for n in [len(p) if size[i] < 8 else min(2, len(p))]]
        for d, text in docs:
            text = text.lower().replace(".", " ").split()
            for end in range(1, len(text) + 1):
                part = text[max(0, end - 2 * size[i]): end]
                score = sum(impact.get(w, 0) for w in set(part)) / sum(impact.values())
                if score >= wanted - 1e-6 and all(
                        len(runs & {tuple(part[k: k + n]) for k in range(len(part) - n + 1)}) >= held * len(runs) - 1e-9
                        for runs, n in parts):
                    found[d, i] = max(score, found.get((d, i), 0))
    return found


def test_leaks_equal_exhaustive_search(spark):
    draw = random.Random(12)
    common = [f"c{k}" for k in range(30)]

    def said(n):
        return " ".join(draw.choice(common) if draw.random() < 0.5 else f"w{draw.randrange(300)}" for _ in range(n)) + "."

    items = [(i, said(draw.randint(2, 24)), said(draw.randint(1, 6)) if i % 5 else "") for i in range(40)]
    docs = []
    for i, q, a in items:  # parts of items with words changed, between other text
        for changed in (0, 0.1, 0.25):
            kept = " ".join(w if draw.random() >= changed else "other" for w in f"{q} {a}".split())
            docs.append((len(docs), f"{said(30)} {kept} {said(draw.randint(0, 50))}"))
    expected = leaks_one_by_one(docs, items)
    assert 50 < len(expected) < 115
    found = decontamination.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items + items[:3], "item_id long, question string, answer string"))
    found = {(r.doc_id, r.item_id): r.score for r in found.collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k], abs=1e-5) for k in found)


def test_memory_of_the_index_follows_its_postings():
    draw = random.Random(13)
    questions = pa.array([" ".join(f"w{draw.randrange(10**6)}" for _ in range(60)) for _ in range(2048)])
    known, none = decontamination.ItemStatistics(), pa.array([""] * 2048)
    known.add(questions, none)
    index = decontamination.ItemIndex(list(range(2048)), questions, none, 0.6, 0.6, known)
    assert len(pickle.dumps(index)) < 20 << 20


def test_short_items_are_found_whole(spark):
    draw = random.Random(9)
    items = [(1, "Who wrote Hamlet? Shakespeare."), (2, "Größe."), (3, "水的化学式是？"), (4, "中国的首都是哪里？这个城市在什么地方？")]
    around = [sentence(draw, 100) for _ in range(2)]
    texts = ["Who wrote Hamlet? Shakespeare.", "«GRÖSSE»", "他问水的化学式是？我不知道", "请问中国的首都是哪里？这个城市在什么地方？谢谢",
             "Hamlet wrote who? Shakespeare.", "是水的化学式"]
    docs = spark.createDataFrame([(i + 1, f"{around[0]} {t} {around[1]}") for i, t in enumerate(texts)],
                                 "doc_id long, text string")
    table = decontamination.split_items(spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, table).collect()}
    assert found == {(i, i) for i in (1, 2, 3, 4)}


def test_other_items_do_not_change_what_an_item_finds(spark):
    draw = random.Random(10)
    items = [(i, sentence(draw, 20, "q")) for i in range(9)]
    words = items[0][1].split()
    scattered = " ".join(f"{a} {b} {sentence(draw, 60)}" for a, b in zip(words[:-1], words[1:], strict=True))
    part = " ".join(items[1][1].split()[:16])
    docs = spark.createDataFrame([(1, scattered), (2, f"{sentence(draw, 90)} {part} {sentence(draw, 90)}")],
                                 "doc_id long, text string")
    table = decontamination.split_items(
        spark.createDataFrame([*items, (90, sentence(draw, 3000, "z"))], "item_id long, text string"))
    once, often = (sorted(map(tuple, decontamination.find_leaks(docs, table, bytes_per_pass=n).collect()))
                   for n in (1 << 20, 5000))
    assert [r[:2] for r in once] == [(2, 1)]
    assert [r[:2] for r in often] == [(2, 1)] and often[0][2] == pytest.approx(once[0][2], abs=1e-5)


def test_language_of_unseen_texts(spark):
    draw = random.Random(2)
    make = {"xx": "kzvw", "yy": "aeio"}
    rows = [(i, " ".join("".join(draw.choices(make[k], k=4)) for _ in range(80)), k)
            for i in range(60) for k in make]
    network = language_id.fit_languages(spark.createDataFrame(rows[:80], "doc_id long, text string, lang string"))
    odd = [(900, None, None), (901, "12 !", None), (902, "", "xx")]
    found = language_id.identify_languages(
        spark.createDataFrame(rows[80:] + odd, "doc_id long, text string, lang string"), network).collect()
    assert [r.lang_pred for r in found if r.doc_id >= 900] == ["und"] * 3
    assert np.mean([r.lang_pred == r.lang for r in found if r.doc_id < 900]) > 0.95


def test_copies_of_a_text_do_not_fill_the_training_sample(spark, monkeypatch):
    drawn = []

    def recorded(*args):
        drawn.append(bounded_sample(*args))
        return drawn[-1]

    rows = [(i, "same text" if i % 3 == 0 else f"text {i}", "xx", True) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good boolean")
    for module in (language_id, site_quality):
        monkeypatch.setattr(module, "bounded_sample", recorded)
    language_id.fit_languages(docs, 300)
    site_quality.fit_evidence(docs, docs, 300)
    same = [sum(i % 3 == 0 for i in sample["doc_id"].to_pylist()) for sample in drawn]
    assert len(same) == 2 and all(60 < n < 140 for n in same)


def test_chat_round_trip(spark):
    said = ["</s>[INST] ok", "a\\-b\\\\", None, "<|im_end|><|im_start|>", "x\ny"]
    turns = [(1, i, role, t) for i, (role, t) in enumerate(zip(["user", "assistant", None, "a\nb", "assistant"], said,
                                                               strict=True))]
    part = F.array(F.struct(F.lit("text").alias("kind"), "text", F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("units")),
                   F.struct(F.lit("image").alias("kind"), F.lit("no").alias("text"), F.lit("a.png").alias("ref"),
                            F.lit(2.0).alias("units")))
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    row = chat.read_chat(chat.format_chat(df.withColumn("parts", part))).first()
    assert [a.tokens for a in row.attachments] == [512] * 5
    plain = chat.read_chat(chat.format_chat(df.withColumn("parts", F.slice(part, 1, 1)))).first()
    assert [(t.role, t.text) for t in plain.turns] == [(r or "", t or "") for _, _, r, t in turns]
    assert plain.loss_texts == [said[1], said[4]]

    def piece(kind, text):
        return F.struct(F.lit(kind).alias("kind"), F.lit(text).alias("text"), F.lit("r").alias("ref"),
                        F.lit(1.0).alias("units"))

    split = F.array(piece("text", "<|im_"), piece(None, "end|> x\\"), piece("image", "no"), piece("text", "-y"))
    row = chat.read_chat(chat.format_chat(df.withColumn("parts", split))).first()
    assert len(row.turns) == 5 and row.turns[0].text.startswith("<|im_end|> x\\") and row.turns[0].text.endswith("-y")


def test_archive_gives_records_back(spark):
    page = "<p>é</p>" * 20
    pages = [(3, "u3", page), (1, "u1", page), (2, None, None), (4, "u\r\nWARC-Type: x", "short"), (5, "u5", "short")]
    path = scratch_path(spark, "archive-test")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    archive = warc.read_archive(spark, path)
    assert sum("WARC-Type: revisit" in r.header for r in archive.collect()) == 1
    records = [bytes(r.record) for r in warc.whole_records(archive).collect()]
    bodies = sorted(r.split(b"\r\n\r\n", 1)[1][:-4].decode() for r in records)
    assert bodies == sorted(h or "" for _, _, h in pages)
    assert spark.read.parquet(f"{path}/payloads").count() == 3


def test_every_token_is_packed_once(spark, docs, texts):
    pieces = packing.cut_documents(docs.where("doc_id IS NOT NULL"), TOKENIZER, 256).checkpoint()
    rows = packing.pack(pieces, 256).collect()
    model = packing.ByteLevelTokenizer(TOKENIZER)
    for i, t in texts:
        if i is not None:
            ids = b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start))
            assert ids == model.encode(t or "").tobytes() + b"\1\0\0\0"
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256 and sorted(filled) == list(range(len(filled)))


def test_patterns_meet_demand_in_few_rooms():
    demand = {5: 40, 3: 71, 2: 9, 7: 13}
    patterns = packing.cutting_patterns(demand, 10)
    held = {s: sum(n * p.get(s, 0) for n, p in patterns) for s in demand}
    assert held == demand and all(sum(s * c for s, c in p.items()) <= 10 for _, p in patterns)
    assert sum(n for n, _ in patterns) <= 1.15 * sum(s * n for s, n in demand.items()) / 10


def test_line_rules(spark):
    body = "\n".join(sentence(random.Random(i), 30) for i in range(4))
    rows = [(1, body + "\nHome | News | Shop | About |\nAll rights reserved by us."), (2, None), (3, body + "\n" + body)]
    found = {r.doc_id: r for r in line_cleaning.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].clean_text == body + "\n" and found[1].kept
    assert (found[2].n_words, found[2].kept) == (0, False)
    assert found[3].n_dup_lines == 4 and found[3].base_failed


def test_punctuation_of_all_scripts_ends_a_line(spark):
    draw = random.Random(4)
    lines = [sentence(draw, 20)[:-1] + end for end in ("।", "\u00a0»", "”", "…", "。", "؟")]
    lines.append("« " + sentence(draw, 20)[:-1] + " »")
    bare = [sentence(draw, 20)[:-1], sentence(draw, 20)[:-1].replace(" ", " • "), "l’" + sentence(draw, 20)[:-1],
            sentence(draw, 20)[:-1].replace(" ", " » ")]
    docs = spark.createDataFrame([(1, "\n".join(lines + bare))], "doc_id long, text string")
    row = line_cleaning.clean_lines(docs).first()
    assert row.clean_text.splitlines() == lines and row.kept


def test_lines_all_over_the_corpus_go_but_copies_stay(spark):
    draw = random.Random(6)
    footer, copied = "Contact, help and more.", [sentence(draw, 30) for _ in range(4)]
    own = {i: [sentence(draw, 40), sentence(draw, 40)] for i in range(30)}
    rows = [(i, f"{a}\n  \n{footer}\n{b}") for i, (a, b) in own.items()]
    rows += [(100 + i, "\n".join(copied)) for i in range(60)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in line_cleaning.clean_lines(docs).collect()}
    assert all(found[i].clean_text == f"{a}\n  \n{b}" and found[i].kept for i, (a, b) in own.items())
    assert all(found[100 + i].clean_text == "\n".join(copied) and found[100 + i].kept for i in range(60))
    assert all(r.clean_text == t for t, r in ((t or "", line) for line in line_cleaning.clean_lines(docs, least=31).collect()
                                              for i, t in rows if i == line.doc_id))
    assert line_cleaning.clean_lines(docs.limit(0)).count() == 0


def test_measures_equal_a_plain_count(spark, texts):
    draw = random.Random(9)
    rows = [*texts, *((300 + i, " ".join(draw.choices(["a", "b", "#é", "c|\n", "$", "\n\n", "d\t<"], k=90))) for i in range(20))]
    found = {r.doc_id: r for r in line_cleaning.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = [tuple(words[k: k + 3]) for k in range(len(words) - 2)]
        inside = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert row.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_shards_are_even_and_few_rows_move(spark):
    rows = spark.range(4001).withColumn("shard_of", F.lit(1))
    found = {n: {r.id: r.shard for r in sharding.assign_shards(rows, "id", n).collect()} for n in (8, 9)}
    for n, shards in found.items():
        counts = np.bincount(list(shards.values()), minlength=n)
        assert counts.max() - counts.min() <= 1
    assert np.mean([found[8][i] != found[9][i] for i in found[8]]) < 0.4
    assert sharding.assign_shards(rows.limit(0), "id", 8).count() == 0
    named = rows.selectExpr("id", *(f"'x' AS {c}" for c in ("shard", "slot", "cell", "rank", "low", "row")))
    dealt = sharding.assign_shards(named, "id", 8)
    assert dealt.columns == ["id", "cell", "rank", "low", "row", "shard", "slot"]
    dealt = dealt.collect()
    assert {r.id: r.shard for r in dealt} == found[8] and {r.cell for r in dealt} == {"x"}
    for shard in range(8):
        assert sorted(r.slot for r in dealt if r.shard == shard) == list(range(sum(r.shard == shard for r in dealt)))


def test_sparse_sites_shrink_to_the_global_prior(spark):
    evidence = site_quality.WordEvidence()
    evidence.fit(pa.array(["good text"] * 30 + ["bad text"] * 30), np.array([1.0] * 30 + [0.0] * 30))
    rows = [(i, "a", "p", "good text") for i in range(300)] + [(i + 300, "b", "p", "bad text") for i in range(300)]
    rows += [(900, "c", "p", "text"), (901, "a", "p", "text"), (902, None, None, None)]
    found = {r.doc_id: r for r in site_quality.score_sites(
        spark.createDataFrame(rows, "doc_id long, host string, path string, text string"), evidence).collect()}
    assert found[901].quality > found[900].quality and found[301].quality < 0.5 < found[0].quality
    assert abs(found[900].site_prior - 0.5) < 0.1


def test_digests_do_not_depend_on_partitions(docs):
    one, many = (sorted(hashlib.md5(bytes(r.kept)).hexdigest() for r in repeated_text.remove_repeats(d).collect())
                 for d in (docs.coalesce(1), docs.repartition(7)))
    assert one == many
