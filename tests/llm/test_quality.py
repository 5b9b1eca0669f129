"""The line model on made-up features."""

from itertools import product

import numpy as np
import pytest

from funnelscope.llm import quality


def log_likelihood(features, labels, weights, transitions):
    """Penalised mean per line, with every labelling of a document counted out."""
    total = 0.0
    for x, good in zip(features, labels):
        def value(path):
            return sum(x[t] @ weights * y for t, y in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:]))

        total += value([good] * len(x)) - np.logaddexp.reduce([value(p) for p in product((0, 1), repeat=len(x))])
    size = (weights**2).sum() + (transitions**2).sum()
    return total / sum(map(len, features)) - quality.PENALTY / 2 * size


def test_no_other_model_is_likelier(monkeypatch):
    random = np.random.default_rng(5)
    labels = [0, 1] * 15
    features = [(random.normal(0.8 * y, 1, (n, 3))).astype(np.float32) for y, n in zip(labels, random.integers(1, 6, 30))]
    weights, transitions = quality.fit(features, labels)
    best = log_likelihood(features, labels, weights, transitions)
    for _ in range(40):
        near = random.normal(0, 0.05, 7)
        assert log_likelihood(features, labels, weights + near[:3], transitions + near[3:].reshape(2, 2)) < best
    monkeypatch.setattr(quality, "MOST_STEPS", 1)
    with pytest.raises(RuntimeError):
        quality.fit(features, labels)


def test_labels_that_features_tell_apart_exactly():
    features = [np.full((2, 1), y, np.float32) for y in (-1, 1, -1, 1)]
    weights, transitions = quality.fit(features, [0, 1, 0, 1])
    assert weights[0] > 1 and np.isfinite(transitions).all()
