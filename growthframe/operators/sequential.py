"""Stopping boundaries for tests that are looked at while data still arrive.

Under no difference, the statistics at successive looks behave like a Brownian motion that is
read at growing shares of the information. The boundary of each look spends exactly the error
rate planned for it: the chance to cross it for the first time there. These chances come from
the density of the paths that have not crossed yet, carried from look to look by numerical
integration (Armitage, McPherson and Rowe 1969; error spending after Lan and DeMets 1983).
"""
from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(8)
#: Steps further than this many standard deviations add less than 1e-16.
REACH = 8.5

_tail = np.frompyfunc(lambda x: math.erfc(x / math.sqrt(2)) / 2, 1, 1)


def _panels(bound: float, width: float) -> tuple[np.ndarray, np.ndarray]:
    """Integration nodes and weights over (-bound, bound), in panels of about ``width``."""
    count = max(4, math.ceil(2 * bound / width))
    half = bound / count
    centres = -bound + half * (2 * np.arange(count) + 1)
    return (centres[:, None] + half * _NODES).ravel(), np.tile(half * _WEIGHTS, count)


def _carried(at: np.ndarray, nodes: np.ndarray, mass: np.ndarray, step: float) -> np.ndarray:
    """Density at sorted points ``at`` after a normal step from ``mass`` on sorted ``nodes``."""
    out = np.empty(len(at))
    for first in range(0, len(at), 256):
        points = at[first:first + 256]
        low, high = np.searchsorted(nodes, [points[0] - REACH * step, points[-1] + REACH * step])
        z = (points[:, None] - nodes[None, low:high]) / step
        out[first:first + 256] = np.exp(-z * z / 2) @ mass[low:high]
    return out / (step * math.sqrt(2 * math.pi))


def spending_boundaries(information: Sequence[float], spent: Sequence[float]) -> list[float]:
    """Two-sided boundary for |Z| at each look.

    ``information`` grows strictly from above 0; ``spent`` is the error rate used up by each
    look and must grow too. Statistics of two looks i < j have the correlation
    ``sqrt(information[i] / information[j])``.
    """
    bounds: list[float] = []
    nodes, mass = np.zeros(1), np.ones(1)  # where paths that have not crossed are, and how likely
    before_t = before_spent = 0.0
    for k, (t, total) in enumerate(zip(information, spent)):
        step = math.sqrt(t - before_t)
        after = math.sqrt(information[k + 1] - t) if k + 1 < len(information) else step
        wanted = total - before_spent

        def crossing(bound: float) -> float:
            near = slice(*np.searchsorted(nodes, [bound - 40 * step, math.inf]))  # by symmetry one side is enough
            return 2 * float(np.dot(_tail((bound - nodes[near]) / step).astype(float), mass[near]))

        low, high = 0.0, float(nodes[-1]) + 38 * step
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if crossing(middle) > wanted else (low, middle)
            if high - low <= 1e-13 * high:
                break
        bound = (low + high) / 2
        bounds.append(bound / math.sqrt(t))
        at, weights = _panels(bound, min(step, after))
        nodes, mass = at, _carried(at, nodes, mass, step) * weights
        before_t, before_spent = t, total
    return bounds
