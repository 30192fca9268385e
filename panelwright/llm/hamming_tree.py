"""Vantage-point trees over 64-bit fingerprints under Hamming distance.

A node splits fingerprints by their distance to a vantage point: those within
the radius go inside, the others outside.  By the triangle bound, a close pair
that the split separates has its inner member less than the pair's distance away from the
boundary, so those members are also searched on the outside.  Every close pair
then meets in at least one leaf.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Fingerprints that are compared one by one in a leaf.
LEAF_SIZE = 1024

#: Vantage points tried for each split, and fingerprints they are tried on.
CANDIDATES, TRIAL_SIZE = 12, 4096

BITS = 64


@dataclass
class Split:
    """A vantage point, its radius, and what lies on either side: a split or a leaf number."""

    vantage: np.uint64
    radius: int
    inside: Split | int
    outside: Split | int


def distances(values: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(values ^ vantage)


def sides(values: np.ndarray, vantage: np.uint64, radius: int, within: int) -> tuple[np.ndarray, np.ndarray]:
    """Which values are searched inside and which outside; boundary values are in both."""
    away = distances(values, vantage)
    return away <= radius, away > radius - within


def choose_split(values: np.ndarray, within: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """The vantage point and radius whose larger side is smallest, if it leaves out a tenth."""
    trial = rng.choice(values, TRIAL_SIZE) if len(values) > TRIAL_SIZE else values
    best = None
    for vantage in rng.choice(values, CANDIDATES):
        upto = np.cumsum(np.bincount(distances(trial, vantage), minlength=BITS + 1))
        below = np.concatenate([np.zeros(within, int), upto])[: BITS + 1]  # up to radius - within
        larger = np.maximum(upto, len(trial) - below)
        radius = int(np.argmin(larger))
        if best is None or larger[radius] < best[0]:
            best = (larger[radius], vantage, radius)
    return best[1:] if best and best[0] < 0.9 * len(trial) else None


def build(sample: np.ndarray, leaves: int, within: int, crowd: int = 1 << 62) -> tuple[Split | int, list[int]]:
    """A tree of about this many leaves, numbered from 0, and its crowded leaves.

    These hold more than ``crowd`` values of the sample that no vantage point can
    split, because nearly all lie close together.
    """
    rng, numbers, crowded = np.random.default_rng(0), iter(range(1 << 62)), []

    def grow(values: np.ndarray, leaves: int) -> Split | int:
        split = choose_split(values, within, rng) if len(values) > (16 if leaves > 1 else crowd) else None
        if not split or leaves <= 1:
            leaf = next(numbers)
            if not split and len(values) > crowd:
                crowded.append(leaf)
            return leaf
        inside, outside = sides(values, *split, within)
        return Split(*split, grow(values[inside], leaves // 2), grow(values[outside], leaves - leaves // 2))

    return grow(sample, leaves), crowded


def route(tree: Split | int, values: np.ndarray, within: int) -> tuple[np.ndarray, np.ndarray]:
    """Leaf numbers and the values that are searched there."""
    if not isinstance(tree, Split):
        return np.full(len(values), tree, np.int64), values
    inside, outside = sides(values, tree.vantage, tree.radius, within)
    parts = [route(tree.inside, values[inside], within), route(tree.outside, values[outside], within)]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def connect(size: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The smallest member of each item's component, for links between items."""
    roots = np.arange(size)
    while True:
        low = np.minimum(roots[first], roots[second])
        before = roots.copy()
        np.minimum.at(roots, roots[first], low)
        np.minimum.at(roots, roots[second], low)
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        if np.array_equal(roots, before):
            return roots


def _compare(values: np.ndarray, within: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that span each component of a leaf, by comparing all its values in blocks."""
    first, second = [np.empty(0, int)], [np.empty(0, int)]
    for start in range(0, len(values), LEAF_SIZE):
        near = np.bitwise_count(values[start : start + LEAF_SIZE, None] ^ values[None, start:]) <= within
        a, b = np.nonzero(near)
        apart = a < b
        first.append(a[apart] + start)
        second.append(b[apart] + start)
        if sum(map(len, first)) > 4_000_000:
            roots = connect(len(values), np.concatenate(first), np.concatenate(second))
            first, second = [np.flatnonzero(roots != np.arange(len(values)))], [roots[roots != np.arange(len(values))]]
    roots = connect(len(values), np.concatenate(first), np.concatenate(second))
    linked = np.flatnonzero(roots != np.arange(len(values)))
    return values[linked], values[roots[linked]]


def close_links(values: np.ndarray, within: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between distinct values that connect all values within a distance.

    Links that add nothing to what is connected already may be left out.
    """
    rng = np.random.default_rng(0)
    found, open_parts = [(values[:0], values[:0])], [values]
    while open_parts:
        part = open_parts.pop()
        split = choose_split(part, within, rng) if len(part) > LEAF_SIZE else None
        if split:
            inside, outside = sides(part, *split, within)
            open_parts += [part[inside], part[outside]]
        elif len(part) > 1:
            found.append(_compare(part, within))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])
