"""Boundaries for a test that is looked at more than once.

Without an effect, z times the root of the information moves like a random walk.  Its
density, cut off at every boundary, is carried from look to look on quadrature nodes, so
each boundary is crossed for the first time with exactly the chance allotted to its look.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

#: Nodes and weights on -1..1; a panel is at most as wide as one and a half steps of the walk.
NODES, WEIGHTS = np.polynomial.legendre.leggauss(10)
MOST_PANELS = 1_000
LEAST_SPENT = 1e-6

_erfc = np.frompyfunc(math.erfc, 1, 1)


def _upper_tail(z: np.ndarray) -> np.ndarray:
    return 0.5 * _erfc(z / math.sqrt(2)).astype(float)


def allowed_alarms(information: float, alpha: float) -> float:
    """Chance of a false alarm allowed up to a share of the information: little early, ``alpha`` at 1."""
    if information <= 0:
        return 0.0
    quantile = NormalDist().inv_cdf(1 - alpha / 4)
    return 2 * math.erfc(quantile / math.sqrt(2 * information))


def _nodes(edge: float, step: float) -> tuple[np.ndarray, np.ndarray]:
    """Quadrature nodes and weights on -edge..edge that resolve a bell curve of deviation ``step``."""
    panels = min(MOST_PANELS, math.ceil(2 * edge / (1.5 * step)))
    half = edge / panels
    centres = -edge + half * (2 * np.arange(panels) + 1)
    return (centres[:, None] + half * NODES).ravel(), np.tile(half * WEIGHTS, panels)


def _solve(chance, wanted: float, high: float) -> float:
    """Where a falling ``chance`` equals ``wanted``, between 0 and ``high``."""
    low = 0.0
    while high - low > 1e-13 * high:
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if chance(middle) > wanted else (low, middle)
    return (low + high) / 2


def boundaries(information: list[float], alpha: float = 0.05) -> list[float | None]:
    """Boundary of |z| at each look; None while nothing may be spent yet.

    ``information`` holds each look's share of the information at the last one, rising.  A
    look that adds none has no boundary either.
    """
    found: list[float | None] = []
    spent, before = 0.0, 0.0
    nodes, mass = np.zeros(1), np.ones(1)  # the walk's places at the last look that spent something
    for at, now in enumerate(information):
        total = allowed_alarms(now, alpha)
        if total < LEAST_SPENT or now <= before or total <= spent:
            found.append(None)
            continue
        step = math.sqrt(now - before)
        edge = _solve(
            lambda b: float(mass @ (_upper_tail((b - nodes) / step) + _upper_tail((b + nodes) / step))),
            total - spent,
            10 * math.sqrt(now),
        )
        found.append(edge / math.sqrt(now))
        later = next((t for t in information[at + 1 :] if t > now), None)
        if later is not None:
            places, weights = _nodes(edge, min(step, math.sqrt(later - now)))
            blocks = np.array_split(places, -(-len(places) // 500))
            density = np.concatenate([np.exp(-0.5 * ((b[:, None] - nodes) / step) ** 2) @ mass for b in blocks])
            nodes, mass = places, weights * density / (step * math.sqrt(2 * math.pi))
        spent, before = total, now
    return found
