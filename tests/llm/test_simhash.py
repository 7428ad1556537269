"""SimHash groups against brute force. All texts and fingerprints are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from cdrlake.llm import simhash
from cdrlake.llm.vantage_tree import linked

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def one_by_one(text: str | None, width: int) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i: i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(points: list[int], reach: int) -> list[int]:
    root = list(range(len(points)))
    for i, a in enumerate(points):
        for j in range(i):
            if (a ^ points[j]).bit_count() <= reach and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def made_texts() -> list[str | None]:
    draw = random.Random(4)
    texts = [" ".join(draw.choices(["Ab", "cd", "é", "Über", "x1", "the"], k=n)) for n in (1, 2, 3, 9, 60, 400)]
    texts += [texts[4].upper().replace(" ", "\t\n "), texts[5] + " end", texts[5] + " stop", "", None, " \n", " "]
    return texts


def test_fingerprints_equal_a_plain_loop():
    texts = made_texts()
    for width in (3, 5):
        assert simhash.fingerprints(pa.array(texts), width).tolist() == [one_by_one(t, width) for t in texts]


def test_tree_finds_every_link():
    draw = random.Random(8)
    points = [draw.getrandbits(64) for _ in range(300)]
    for p in points[:200]:  # chains of neighbours, and a tight ball around one point
        for _ in range(4):
            p ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            points.append(p)
    points += [points[0] ^ 1 << b for b in range(64)]
    points = list(dict.fromkeys(points))
    draw.shuffle(points)
    for reach in (0, 1, 2, 3):
        found = linked(np.array(points, np.uint64), np.zeros(len(points), bool), reach, leaf_size=8)
        assert found.tolist() == groups(points, reach)


def test_components_equal_brute_force(spark):
    draw = random.Random(9)
    base = [" ".join(f"w{draw.randrange(400)}" for _ in range(300)) for _ in range(40)]
    texts = made_texts() + base
    for text in base:  # copies with a word changed; some fingerprints stay within two bits
        words = text.split()
        for _ in range(5):
            words[draw.randrange(300)] = "other"
            texts.append(" ".join(words))
    texts += [base[0]] * 60
    rows = [(7 * i, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3], (None, base[1], 1, "x")],
                                 "doc_id long, text string, n int, component_id string").repartition(5)
    prints = [one_by_one(t, 3) for t in texts]
    root = groups(prints, 2)
    assert 40 < len(set(root)) < 200
    expected = {7 * i: (prints[i], 7 * root[i]) for i in range(len(texts))}
    expected[None] = expected[7 * texts.index(base[1])]
    for size in (32768, 20):
        found = simhash.simhash_components(docs, width=3, shard_size=size).collect()
        assert len(found) == len(rows) + 2
        assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == expected


def test_no_documents(spark):
    assert simhash.simhash_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
