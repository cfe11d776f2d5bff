"""Weighted minwise signatures by throwing hashed darts.

An element of weight x owns a strip of height x.  Darts land in every strip of
height one as a Poisson process that a hash of the element fixes, so two sets
that share an element see the same darts in it.  A signature has a number of
coordinates; each dart belongs to one of them, and the earliest dart in a
coordinate is its value.  Two sets agree in a coordinate with a probability
equal to their weighted Jaccard similarity.

Darts are only thrown until a set of total weight W has met about
k log k + 2k of them, so the cost is that of reading the set once.
"""

from __future__ import annotations

import math

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finalizer)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _unit(hashes: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from the upper bits of hashes."""
    return ((hashes >> np.uint64(11)).astype(float) + 1) / 2.0**53


def signatures(
    elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int, coordinates: int
) -> np.ndarray:
    """The signatures of ``sets`` weighted sets, one row each.

    ``owner`` says which set an element belongs to; an element occurs once per
    set and has a positive weight.  A set without elements has a row of zeros.
    """
    result = np.zeros((sets, coordinates), np.uint64)
    total = np.bincount(owner, weights, minlength=sets)
    # One strip of height one per unit of weight, the last one cut off.
    strips = np.ceil(weights).astype(np.int64)
    layer = np.arange(strips.sum()) - np.repeat(np.cumsum(strips) - strips, strips)
    strip = mixed(np.repeat(elements, strips) + layer.astype(np.uint64) * _STEP)
    height, set_of = np.repeat(weights, strips) - layer, np.repeat(owner, strips)
    reach = (coordinates * math.log(coordinates) + 2 * coordinates) / np.maximum(total, 1e-300)
    pending = total > 0
    while pending.any():
        live = np.flatnonzero(pending[set_of])
        rank, seed = np.zeros(live.size), strip[live]
        found = []
        while live.size:
            seed = mixed(seed + _STEP)
            rank = rank - np.log(_unit(seed))
            inside = rank <= reach[set_of[live]]
            live, rank, seed = live[inside], rank[inside], seed[inside]
            place = mixed(seed ^ _STEP)
            hit = _unit(mixed(place)) <= height[live]
            cell = set_of[live] * coordinates + (place % np.uint64(coordinates)).astype(np.int64)
            found.append((rank[hit], cell[hit], seed[hit]))
        ranks, cells, darts = map(np.concatenate, zip(*found))
        order = np.argsort(-ranks)
        flat = np.zeros(sets * coordinates, np.uint64)
        # Of several darts in one coordinate the last one written, the earliest, stays.
        flat[cells[order]] = darts[order] | np.uint64(1)
        rows = flat.reshape(sets, coordinates)
        complete = pending & (rows != 0).all(axis=1)
        result[complete] = rows[complete]
        pending &= ~complete
        reach = np.where(pending, 2 * reach, reach)
    return result
