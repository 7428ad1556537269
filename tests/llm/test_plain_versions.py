"""Models and checks against plain versions of themselves. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from cdrlake.llm import jaccard_join, line_cleaning, packing, site_quality
from cdrlake.llm.language_id import DEPTH, REACH, WIDTHS, ByteNetwork

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture
def network():
    made = ByteNetwork(["aa", "bb", "cc"], seed=3)
    made.parts = {k: v.astype(np.float64) for k, v in made.parts.items()}
    made.parts["shift"] += np.random.default_rng(1).normal(0, 0.1, made.parts["shift"].shape)
    return made


def test_network_equals_a_plain_loop(network):
    windows = np.random.default_rng(2).integers(0, 256, (4, REACH + 6)).astype(np.uint8)
    widths = [w for w, n in WIDTHS.items() for _ in range(n)]
    p = network.parts
    for window, found in zip(windows, network.probabilities(windows), strict=True):
        top = []
        for f, width in enumerate(widths):
            sums = [sum(p["embed"][window[at + j]] @ p["filters"][j * DEPTH: (j + 1) * DEPTH, f] for j in range(width))
                    for at in range(len(window) - REACH + 1)]
            top.append(max(0, max(sums) + p["shift"][f]))
        score = [math.exp(sum(t * w for t, w in zip(top, p["dense"][:, k], strict=True)) + p["bias"][k]) for k in range(3)]
        assert found == pytest.approx([s / sum(score) for s in score])


def test_gradients_equal_finite_differences(network):
    draw = np.random.default_rng(4)
    windows, target = draw.integers(97, 105, (6, REACH + 10)).astype(np.uint8), draw.integers(0, 3, 6)

    def loss():
        return -np.log(network.probabilities(windows)[np.arange(6), target]).mean()

    for name, slope in network.gradients(windows, target).items():
        part = network.parts[name]
        for at in draw.choice(np.flatnonzero(slope), 8) if slope.any() else []:
            place, step = np.unravel_index(at, part.shape), 1e-6
            part[place] += step
            above = loss()
            part[place] -= 2 * step
            below = loss()
            part[place] += step
            assert slope[place] == pytest.approx((above - below) / (2 * step), rel=1e-3, abs=1e-7), name


def test_ids_equal_those_of_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    theirs, ours = tokenizers.Tokenizer.from_file(TOKENIZER), packing.ByteLevelTokenizer(TOKENIZER)
    theirs.encode_special_tokens = True
    draw = random.Random(7)
    bits = ["the", "The", " ", "  ", "\n", "\t", "\r\n", "'s", "'S", "12", "3", "é", "ß", "漢字", "🙂", " ", " ", "\0", "...",
            "<|endoftext|>", "don't", "_", "́", "x" * 40]
    for _ in range(1500):
        text = "".join(draw.choices(bits, k=draw.randint(0, 30)))
        assert ours.encode(text).tolist() == theirs.encode(text, add_special_tokens=False).ids, repr(text)


def test_priors_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(site_quality, "_strength", lambda *_: 5.0)
    evidence = site_quality.WordEvidence()
    evidence.fit(pa.array(["good text", "bad text"] * 30), np.array([1.0, 0.0] * 30))
    draw = random.Random(3)
    rows = [(i, draw.choice(["a", "b", None]), draw.choice(["p", "q", None]), draw.choice(["good", "bad", "text", None]))
            for i in range(60)]
    found = {r.doc_id: r for r in site_quality.score_sites(
        spark.createDataFrame(rows, "doc_id long, host string, path string, text string"), evidence).collect()}
    score = {i: found[i].evidence for i, *_ in rows}
    share = sum(score.values()) / len(score)
    for i, host, path, _ in rows:
        site = [score[j] for j, h, _, _ in rows if h == host and j != i]
        section = [score[j] for j, h, p, _ in rows if (h, p) == (host, path) and j != i]
        prior = (sum(section) + 5 * (sum(site) + 5 * share) / (len(site) + 5)) / (len(section) + 5)
        odds = score[i] / (1 - score[i]) * prior / (1 - prior) * (1 - share) / share
        assert found[i].site_prior == pytest.approx(prior) and found[i].quality == pytest.approx(odds / (1 + odds))


def test_repeated_rows_stay(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, text + " more"), (3, None), (3, None), (4, "some other words stand in here"), (4, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = sorted((r.doc_id, r.component_id) for r in jaccard_join.jaccard_components(docs).collect())
    assert groups == [(1, 1), (1, 1), (2, 1), (3, 3), (3, 3), (4, 1), (4, 1)]
    packed = packing.pack_documents(docs, TOKENIZER, 64).collect()
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)
    assert sum(r.length for r in packed if r.doc_id == 1) == 2 * max(r.doc_tokens for r in packed if r.doc_id == 1)
    assert line_cleaning.clean_lines(docs).count() == len(rows)
