from itertools import combinations, permutations

import numpy as np
import pytest

from funnelscope.plans.attribution import tier_journey_mix
from funnelscope.plans.shapley import shapley_credit

PATHS = "path array<string>, converted boolean"


def by_orders(rows):
    """Mean rise in value over every order in which the channels can join."""
    sets = [frozenset(path) for path, _ in rows if path]
    won = [bool(c) for path, c in rows if path]
    channels = sorted(set().union(*sets))
    rate = {s: np.mean([w for t, w in zip(sets, won) if t == s]) for s in set(sets)}
    value = {frozenset(g): sum(rate.get(s & frozenset(g), 0) for s in sets) for n in range(len(channels) + 1) for g in combinations(channels, n)}
    credit = dict.fromkeys(channels, 0.0)
    orders = list(permutations(channels))
    for order in orders:
        for at, channel in enumerate(order):
            credit[channel] += (value[frozenset(order[: at + 1])] - value[frozenset(order[:at])]) / len(orders)
    return credit


def test_credit_equals_the_mean_over_all_orders(spark):
    rng = np.random.default_rng(2)
    rows = [(rng.choice(list("abcde"), rng.integers(0, 6)).tolist(), bool(rng.random() < 0.4)) for _ in range(300)] + [(["f"], None)]
    got = shapley_credit(spark.createDataFrame(rows, PATHS)).collect()
    expected = by_orders(rows)
    assert {r.channel: r.conversions for r in got} == pytest.approx(expected)
    assert sum(r.conversions for r in got) == pytest.approx(sum(bool(c) for p, c in rows if p))
    assert sum(r.share for r in got) == pytest.approx(1)


def test_small_cases(spark):
    rows = [(["a", "b"], True), (["b"], True), (["a"], True), (["a", "a"], False)]
    got = {r.channel: r.conversions for r in shapley_credit(spark.createDataFrame(rows, PATHS)).collect()}
    assert got == pytest.approx({"a": 1.25, "b": 1.75})
    lost = shapley_credit(spark.createDataFrame([(["a"], False), ([], True)], PATHS)).collect()
    assert [tuple(r) for r in lost] == [("a", 0.0, None)]
    assert shapley_credit(spark.createDataFrame([], PATHS)).count() == 0


def test_tier_journey_mix(spark):
    paths = spark.createDataFrame([(1, 3, True), (1, 0, None), (2, 2, False)], "tier int, n_touches int, converted boolean")
    spend = spark.createDataFrame([(1, "a", 5.0), (1, "b", 2.5), (9, "a", 1.0)], "tier int, channel string, spend double")
    got = sorted(map(tuple, tier_journey_mix(paths, spend).collect()))
    assert got == [(1, 2, 3, 1.5, 1, 0.5, 7.5), (2, 1, 2, 2.0, 0, 0.0, None)]
