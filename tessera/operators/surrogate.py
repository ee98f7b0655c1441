"""Choosing the next trial of a costly search from the scores of earlier ones."""

from __future__ import annotations

import math

import numpy as np


def surrogate(tried: np.ndarray, scores: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of a Gaussian process at ``points`` (rows in the unit cube), given scores so far.

    Width and noise are those under which the scores are most likely, from a small grid.
    """
    centre, spread = scores.mean(), scores.std() or 1.0
    y = (scores - centre) / spread
    apart = lambda a, b: ((a[:, None] - b[None]) ** 2).sum(axis=2)
    best = None
    for width in (0.05, 0.1, 0.2, 0.4, 0.8):
        for noise in (1e-6, 1e-3, 1e-1):
            k = np.exp(-apart(tried, tried) / (2 * width**2)) + noise * np.eye(len(y))
            root = np.linalg.cholesky(k + 1e-10 * np.eye(len(y)))
            z = np.linalg.solve(root, y)
            likely = -z @ z / 2 - np.log(np.diag(root)).sum()
            if best is None or likely > best[0]:
                best = likely, width, root, z
    _, width, root, z = best
    v = np.linalg.solve(root, np.exp(-apart(tried, points) / (2 * width**2)))
    return centre + spread * (v.T @ z), spread * np.sqrt(np.clip(1 - (v * v).sum(axis=0), 1e-12, None))


def propose(tried: list[list[float]], scores: list[float], size: int, rng: np.random.Generator, first: int = 3) -> list[float]:
    """The next point in the unit cube: the one of largest expected improvement among many drawn ones.

    The first few points are spread at random.
    """
    if len(tried) < first:
        return rng.random(size).tolist()
    near = np.clip(np.array(tried[int(np.argmax(scores))]) + rng.normal(0, 0.05, (200, size)), 0, 1)
    points = np.vstack([rng.random((1000, size)), near])
    mean, deviation = surrogate(np.array(tried), np.array(scores), points)
    gain = (mean - max(scores)) / deviation
    below = np.array([math.erfc(-g / math.sqrt(2)) / 2 for g in gain])
    return points[int(np.argmax(deviation * (gain * below + np.exp(-gain**2 / 2) / math.sqrt(2 * math.pi))))].tolist()
