"""The E8 lattice as a hash for vectors: nearest points and neighbouring cells."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np

#: The 240 shortest vectors of E8: steps from a lattice point to its neighbours.
STEPS = np.array(
    [[a * (k == i) + b * (k == j) for k in range(8)] for i, j in combinations(range(8), 2) for a, b in product((-1, 1), repeat=2)]
    + [[s / 2 for s in signs] for signs in product((-1, 1), repeat=8) if signs.count(-1) % 2 == 0]
)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of an even sum."""
    out = np.rint(points)
    odd = np.flatnonzero(out.sum(axis=1) % 2)
    error = points[odd] - out[odd]
    worst = np.abs(error).argmax(axis=1)
    out[odd, worst] += np.where(error[np.arange(len(odd)), worst] < 0, -1, 1)
    return out


def nearest(points: np.ndarray) -> np.ndarray:
    """The nearest point of E8 for each row of an n x 8 array."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def cells(points: np.ndarray, neighbours: int) -> np.ndarray:
    """The cell of each point and the `neighbours` cells next to it that are closest: n x (1 + neighbours) x 8."""
    own = nearest(points)
    towards = (points - own) @ STEPS.T
    best = np.argsort(-towards, axis=1, kind="stable")[:, :neighbours]
    return np.concatenate([own[:, None], own[:, None] + STEPS[best]], axis=1)
