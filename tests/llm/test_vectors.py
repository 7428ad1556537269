"""Operators on embeddings against plain loops. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cdrlake.llm import hard_negatives, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, key string, deviation int"


def usable(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


@pytest.fixture(scope="module")
def rows():
    """Vectors with repeated rows and NULL or non-finite parts, and columns named like those of the operators."""
    draw = np.random.default_rng(3)
    mix = draw.normal(size=(5, 5))
    found = [(i, (draw.normal(size=5) @ mix * 0.3).astype(np.float32).tolist(), i % 3, "x", 1) for i in range(400)]
    found += found[10:20]
    found += [(500, None, 1, "x", 1), (501, [], 1, "x", 1), (502, [1.0, None, 0.0, 0.0, 0.0], 1, "x", 1),
              (503, [math.nan] + [0.0] * 4, 1, "x", 1), (504, [math.inf] + [0.0] * 4, 1, "x", 1),
              (505, [0.5] * 5, None, None, None), (None, [0.25] * 5, 1, "x", 1)]
    return found


def test_cross_products_are_exact():
    draw = np.random.default_rng(1)
    for low, high in ((0, 1), (-3, 4), (-500, 700), (-2**43, 2**43)):
        values = draw.integers(low, high, (130, 4), endpoint=True)
        assert (whitening.cross_products(values) == values.T.astype(object) @ values.astype(object)).all()


def test_whitened_vectors(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    model = whitening.fit_whitening(table, components=3)
    x = np.array([[math.floor(1024 * c) for c in v] for _, v, *_ in rows if usable(v)])
    variance, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == len(x)
    np.testing.assert_allclose(model.explained, variance[::-1][:3] / variance.sum(), rtol=1e-9)
    white = whitening.whiten(table, model)
    found = {r.vec_id: r for r in white.collect()}
    assert white.count() == len(x) and set(found) == {r[0] for r in rows if usable(r[1])}
    for i, v, *_ in rows:
        if usable(v):
            own = np.array([math.floor(1024 * c) for c in v])
            assert found[i].deviation == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(own, x.sum(0), strict=True))
            expected = (own - x.mean(0)) @ axes[:, ::-1][:, :3] / np.sqrt(variance[::-1][:3])
            np.testing.assert_allclose(np.abs(found[i].whitened), np.abs(expected), atol=1e-9)
    assert whitening.identity_error(white) < 1e-9
    assert whitening.identity_error(white.where("vec_id < 50")) > 1e-3


def test_whitening_without_variance_or_rows(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    for some in (table.where("vec_id > 1000"), table.where("vec_id IN (500, 501)")):
        assert whitening.whiten(some, whitening.fit_whitening(some)).count() == 0
    one = table.where("vec_id = 7")
    found = whitening.whiten(one, whitening.fit_whitening(one)).collect()
    assert [(r.deviation, r.whitened) for r in found] == [(0, [])]


def test_products_are_exact():
    draw = np.random.default_rng(2)
    for size, width in ((2, 1), (150, 64), (2**20, 64), (2**21, 1500)):
        a, b = (draw.integers(-size, size, (n, width), endpoint=True).astype(np.int32) for n in (9, 30))
        assert (hard_negatives.exact_products(a, b) == a.astype(object) @ b.T.astype(object)).all()
    same = np.full((3, 64), -2**21, np.int32)
    assert (hard_negatives.exact_products(same, same) == 64 * 2**42).all()


def one_by_one(rows, anchor):
    """Each anchor with every row, in plain Python."""
    live = {i: (label, [math.floor(256 * c) for c in v]) for i, v, label, *_ in rows
            if usable(v) and None not in (i, label)}
    found = set()
    for a in filter(anchor, live):
        score = {i: sum(x * y for x, y in zip(v, live[a][1], strict=True)) for i, (_, v) in live.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if live[i][0] == live[a][0]][:5]:
            fits = [i for i in order if live[i][0] != live[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:10], 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, rows, monkeypatch):
    ties = [(i, [0.5, 0.5, 0.0, 0.0, 0.0 if i % 2 else 0.25], i % 2, "x", 1) for i in range(600, 630)]
    table = spark.createDataFrame(rows + ties + ties[:5] * 4, SCHEMA).repartition(6)
    expected = one_by_one(rows + ties, lambda i: i % 20 == 0)
    assert len(expected) > 500
    for broadcast in (hard_negatives.BROADCAST, 0):
        monkeypatch.setattr(hard_negatives, "BROADCAST", broadcast)
        monkeypatch.setattr(hard_negatives, "BLOCK", 50)
        found = hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0).collect()
        assert len(found) == len(expected)
        assert {tuple(r) for r in found} == expected


def test_no_anchors(spark, rows):
    assert hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(False)).count() == 0
