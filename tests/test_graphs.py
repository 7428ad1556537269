"""Graph jobs against brute force: union-find components and dense power iteration."""

from __future__ import annotations

import numpy as np
import pytest

from cdrlake.operators import graph as G
from cdrlake.plans import graphs as GR
from cdrlake.plans.records import with_records
from tests.conftest import duck_for

PAIRS_SQL = with_records("""
SELECT caller_prefix_full, receiver_prefix_full FROM records
WHERE service_type IN ('Call', 'SMS') AND caller_prefix_full IS NOT NULL
  AND receiver_prefix_full IS NOT NULL
""")


def union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    out = {}
    for vs in members.values():
        root = min(vs)
        for v in vs:
            out[v] = (root, len(vs))
    return out


def dense_pagerank(pairs, damping=0.85, iters=1000):
    nodes = sorted({x for p in pairs for x in p})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in pairs:
        if a != b:
            w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        dangling = r[out == 0].sum()
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        new = (1 - damping) / n + damping * (flow + dangling / n)
        if np.abs(new - r).max() < 1e-15:
            r = new
            break
        r = new
    return {v: r[idx[v]] for v in nodes}


# Made-up numbers: a chain, a star, a self-link only vertex and a two-node cycle.
SMALL = [("05", "03"), ("03", "09"), ("09", "01"), ("02", "07"), ("02", "08"), ("02", "06"),
         ("04", "04"), ("10", "11"), ("11", "10"), ("11", "10")]


def test_components_small(spark):
    df = spark.createDataFrame(SMALL, "a string, b string")
    got = {r.vertex: (r.component_id, r.component_size)
           for r in G.with_component_size(G.connected_components(df, "a", "b")).collect()}
    assert got == union_find_components(SMALL)
    assert got["04"] == ("04", 1)


@pytest.mark.parametrize("max_edges", [1, 2, 1_000_000])
def test_pagerank_small(spark, max_edges):
    df = spark.createDataFrame(SMALL, "a string, b string")
    got = {r.vertex: r.rank
           for r in G.pagerank(df, "a", "b", max_edges_per_task=max_edges).collect()}
    want = dense_pagerank(SMALL)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-6
    for v, r in want.items():
        assert abs(got[v] - r) <= 1e-4 * r


def test_components_match_union_find(spark, sf001):
    pairs = duck_for(sf001).execute(PAIRS_SQL).fetchall()
    got = {r.number: (r.component_id, r.component_size)
           for r in GR.call_graph_components(spark, sf001).collect()}
    assert got == union_find_components(pairs)


def test_influence_rank_matches_power_iteration(spark, sf001):
    pairs = duck_for(sf001).execute(PAIRS_SQL).fetchall()
    got = {r.number: r.rank for r in GR.caller_influence_rank(spark, sf001).collect()}
    # Sparse check: exact dense iteration is too large here, so solve with
    # scipy-free sparse power iteration over numpy arrays.
    nodes = sorted({x for p in pairs for x in p})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    src = np.array([idx[a] for a, b in pairs if a != b])
    dst = np.array([idx[b] for a, b in pairs if a != b])
    out = np.bincount(src, minlength=n).astype(float)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.bincount(dst, weights=r[src] / out[src], minlength=n)
        new = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
        done = np.abs(new - r).max() < 1e-16
        r = new
        if done:
            break
    assert set(got) == set(nodes)
    worst = max(abs(got[v] - r[idx[v]]) / r[idx[v]] for v in nodes)
    assert worst < 1e-3
