"""Vantage-point trees over 64-bit fingerprints under Hamming distance."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def distances(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def choose_vantage(points: np.ndarray, rng: np.random.Generator, tries: int = 12) -> tuple[np.uint64, int]:
    """The candidate from which distances spread most, and their median."""
    sample = points if len(points) <= 1000 else rng.choice(points, 1000, replace=False)
    best = max(rng.choice(points, min(tries, len(points)), replace=False), key=lambda p: distances(sample, p).astype(float).var())
    return best, int(np.median(distances(points, best)))


ALL_BITS = np.uint64(2**64 - 1)


@dataclass
class Node:
    """Inside: points at most ``radius`` from the vantage point; outside: the others. A leaf has a number.

    Distances count the bits of ``bits`` alone.
    """

    leaf: int = -1
    vantage: np.uint64 = np.uint64(0)
    radius: int = 0
    inside: Node | None = None
    outside: Node | None = None
    bits: np.uint64 = ALL_BITS


def build_tree(sample: np.ndarray, leaf_size: int, seed: int = 0, bits: np.uint64 = ALL_BITS) -> tuple[Node, int]:
    """A tree whose leaves hold about ``leaf_size`` points of the sample, and its number of leaves.

    A tree over some ``bits`` serves to find points that agree in them. Where many more
    points agree than a leaf should hold, it goes on with all bits.
    """
    rng, count = np.random.default_rng(seed), 0

    def grow(points: np.ndarray, bits: np.uint64, most: int) -> Node:
        nonlocal count
        if len(points) > most:
            vantage, radius = choose_vantage(points & bits, rng)
            away = distances(points & bits, vantage)
            if bits != ALL_BITS:
                radius = min(radius, int(away.max()) - 1)  # parts any two points that differ
            near = away <= radius
            if near.any() and not near.all():
                return Node(-1, vantage, radius, grow(points[near], bits, most), grow(points[~near], bits, most), bits)
            if bits != ALL_BITS:
                return grow(points, ALL_BITS, 16 * most)
        count += 1
        return Node(count - 1)

    return grow(sample, bits, leaf_size), count


def build_forest(sample: np.ndarray, leaf_size: int, reach: int) -> list[Node]:
    """Trees over ``reach`` + 1 parts of the bits: points within ``reach`` agree in one part at least."""
    edges = [64 * i // (reach + 1) for i in range(reach + 2)]
    return [build_tree(sample, leaf_size, bits=np.uint64((1 << high) - (1 << low)))[0] for low, high in zip(edges, edges[1:])]


def visit(tree: Node, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Every leaf that may hold a point within ``reach`` of each point, as (point number, leaf).

    By the triangle inequality, a branch can be left out if the distance to the vantage
    point differs from all distances in it by more than ``reach``. With a reach of 0 each
    point gets the one leaf that it belongs to. In a tree over some bits, only points that
    agree in these bits are looked for.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    todo = [(tree, np.arange(len(points)))]
    while todo:
        node, own = todo.pop()
        if not len(own):
            continue
        if node.leaf >= 0:
            found.append((own, np.full(len(own), node.leaf)))
            continue
        away = distances(points[own] & node.bits, node.vantage).astype(np.int64)
        slack = reach if node.bits == ALL_BITS else 0
        todo.append((node.inside, own[away - slack <= node.radius]))
        todo.append((node.outside, own[away + slack > node.radius]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def roots(parent: np.ndarray, of: np.ndarray) -> np.ndarray:
    while True:
        up = parent[of]
        if np.array_equal(up, of):
            return of
        of = up


def join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i] for all i; ``parent`` points to smaller numbers."""
    while len(a):
        a, b = roots(parent, a), roots(parent, b)
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def local_groups(queries: np.ndarray, points: np.ndarray, reach: int, leaf_size: int = 512, seed: int = 0) -> np.ndarray:
    """For each query the first query of its group: those linked through pairs within ``reach``.

    ``points`` are places in ``queries``; pairs of a query and a point count. Branches are
    pruned as in ``visit``, and pairs are merged block by block, never kept.
    """
    parent, rng = np.arange(len(queries)), np.random.default_rng(seed)
    todo = [(np.arange(len(queries)), points)]
    while todo:
        asking, held = todo.pop()
        if not len(asking) or not len(held):
            continue
        if len(held) > leaf_size:
            vantage, radius = choose_vantage(queries[held], rng)
            near = distances(queries[held], vantage) <= radius
            away = distances(queries[asking], vantage).astype(np.int64)
            inside, outside = asking[away - reach <= radius], asking[away + reach > radius]
            if len(inside) * near.sum() + len(outside) * (~near).sum() < 0.9 * len(asking) * len(held):
                todo += [(inside, held[near]), (outside, held[~near])]
                continue
        step = max(1, (1 << 21) // len(held))
        for low in range(0, len(asking), step):
            block = asking[low : low + step]
            q, p = np.nonzero(np.bitwise_count(queries[block, None] ^ queries[held]) <= reach)
            apart = block[q] != held[p]
            join(parent, block[q[apart]], held[p[apart]])
    return roots(parent, parent)
