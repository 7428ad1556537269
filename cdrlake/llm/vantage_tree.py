"""Vantage-point trees over 64-bit fingerprints under Hamming distance.

A node keeps one fingerprint and a radius: points up to that distance are near,
the others far. By the triangle inequality, neighbours within ``reach`` can lie
on both sides of the border only if their distances to the vantage point are
within ``reach`` of the radius. So every point has one home leaf, and visits
those leaves as a guest where neighbours may live that don't visit its own.
Each pair of neighbours then meets in exactly one leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CANDIDATES = 12  # vantage points tried for each node
LOOKED_AT = 2048  # points by which they are judged
PAIRS = 1 << 21  # compared at once


@dataclass
class Node:
    vantage: np.uint64
    radius: int
    near: Node | int
    far: Node | int


def _best_split(points: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """The vantage point and radius with the fewest points at the border; none if all points stay together."""
    some = points[:: -(-len(points) // LOOKED_AT)]
    best, chosen = 2.0, None
    for vantage in some[:: -(-len(some) // CANDIDATES)]:
        upto = np.cumsum(np.bincount(np.bitwise_count(some ^ vantage), minlength=65)) / len(some)
        border = np.append(upto[reach:], [1.0] * reach) - np.append([0.0] * reach, upto[:-reach] if reach else upto)
        smaller = np.minimum(upto, 1 - upto)
        cost = np.where(smaller > 0.05, border + 2 * (0.5 - smaller), 2.0)
        if cost.min() < best:
            best, chosen = cost.min(), (vantage, int(cost.argmin()))
    return chosen


def grow(points: np.ndarray, leaf_size: float, reach: int) -> tuple[Node | int, int]:
    """A tree whose leaves hold about ``leaf_size`` points at most, and the number of its leaves.

    Points that no vantage point can part stay in one larger leaf.
    """
    leaves = 0

    def node(points: np.ndarray) -> Node | int:
        nonlocal leaves
        split = _best_split(points, reach) if len(points) > leaf_size else None
        if split is None:
            leaves += 1
            return leaves - 1
        near = np.bitwise_count(points ^ split[0]) <= split[1]
        return Node(*split, node(points[near]), node(points[~near]))

    return node(points), leaves


def deal(tree: Node | int, points: np.ndarray, home: np.ndarray, guest: np.ndarray,
         reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Leaf by leaf, which of the points live there and which visit."""
    if not isinstance(tree, Node):
        yield tree, home, guest
        return
    away, far_guest = (np.bitwise_count(points[x] ^ tree.vantage).astype(np.int16) for x in (home, guest))
    near = away <= tree.radius
    yield from deal(tree.near, points, home[near], guest[far_guest <= tree.radius + reach], reach)
    crossing = home[near & (away > tree.radius - reach)]
    yield from deal(tree.far, points, home[~near],
                    np.concatenate([guest[far_guest > tree.radius - reach], crossing]), reach)


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Point everything that is linked to its smallest member."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((above := root[root]) != root).any():
            root[:] = above


def linked(points: np.ndarray, is_guest: np.ndarray, reach: int, leaf_size: int = 128) -> np.ndarray:
    """For each point, the first one that it is connected to by neighbours within ``reach``.

    Guests are compared with those at home, not among themselves.
    """
    root, held, waiting = np.arange(len(points)), [], 0
    tree, _ = grow(points[~is_guest], leaf_size, reach)
    for _, home, guest in deal(tree, points, np.flatnonzero(~is_guest), np.flatnonzero(is_guest), reach):
        both = np.concatenate([home, guest])
        step = max(1, PAIRS // max(1, len(home)))
        for start in range(0, len(both) if len(home) else 0, step):
            part = both[start: start + step]
            a, b = np.nonzero(np.bitwise_count(points[part][:, None] ^ points[home]) <= reach)
            a, b = part[a], home[b]
            held.append((a[a != b], b[a != b]))
            waiting += len(held[-1][0])
            if waiting > PAIRS:
                unite(root, *map(np.concatenate, zip(*held, strict=True)))
                held, waiting = [], 0
    if held:
        unite(root, *map(np.concatenate, zip(*held, strict=True)))
    return root
