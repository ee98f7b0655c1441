import json

import numpy as np
import pytest

from tessera.operators.surrogate import propose


def test_proposals_beat_random_search():
    """On a function with one narrow peak, with the same number of trials, over several starts."""
    peak = lambda x: float(np.exp(-((x[0] - 0.73) ** 2 + (x[1] - 0.21) ** 2) / 0.03))
    found, drawn = [], []
    for seed in range(8):
        rng, tried, scores = np.random.default_rng(seed), [], []
        for _ in range(20):
            tried.append(propose(tried, scores, 2, rng))
            scores.append(peak(tried[-1]))
        found.append(max(scores))
        drawn.append(max(peak(x) for x in np.random.default_rng(seed).random((60, 2))))
    assert np.mean(found) > 0.97 > np.mean(drawn)
