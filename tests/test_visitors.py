import datetime as dt
import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelscope.operators.sequential import allowed_alarms, boundaries
from funnelscope.plans import visitors

EXPOSURES = "id bigint, variant string, purchase boolean, exposure_date date"
DAY = dt.date(2020, 8, 1)


def exposures(spark, rows):
    return spark.createDataFrame([(i, v, p, DAY + dt.timedelta(d)) for i, v, p, d in rows], EXPOSURES)


def two_sided(z):
    return math.erfc(abs(z) / math.sqrt(2))


def test_visitor_test_by_hand(spark):
    rows = [(1, "A", True, 0), (1, "A", False, 0), (2, "A", False, 0), (2, "A", False, 1)]
    rows += [(3, "B", True, 0), (3, "B", True, 0), (4, "B", True, 0), (4, "B", False, 1)]
    got = {r.scope: r for r in visitors.visitor_test(exposures(spark, rows)).collect()}
    r = got["all"]
    assert (r.visitors, r.n_a, r.n_b, r.p_a, r.p_b) == (4, 4, 4, 0.25, 0.75)
    assert (r.std_err, r.z_score) == pytest.approx((0.25, 2)) and r.p_value == pytest.approx(two_sided(2)) and r.reject
    assert (got["without_largest"].visitors, got["without_largest"].n_a) == (3, 2)  # of equal ones id 1 goes


def test_visitor_test_against_a_loop(spark):
    rng = np.random.default_rng(3)
    rows = [(int(rng.integers(60)) if rng.random() < 0.9 else None, "AB"[rng.integers(2)], bool(rng.random() < 0.3), 0) for _ in range(600)]
    rows += [(7, "B", False, 0)] * 200
    got = {r.scope: r for r in visitors.visitor_test(exposures(spark, rows)).collect()}
    for scope, kept in (("all", rows), ("without_largest", [r for r in rows if r[0] != 7])):
        arms = {v: [r for r in kept if r[1] == v] for v in "AB"}
        rate = {v: sum(r[2] for r in arms[v]) / len(arms[v]) for v in "AB"}
        pulls = {}
        for at, (i, v, bought, _) in enumerate(kept):
            key = ("row", at) if i is None else i
            pulls[key] = pulls.get(key, 0) + (1 if v == "B" else -1) * (bought - rate[v]) / len(arms[v])
        r = got[scope]
        assert r.visitors == len(pulls)
        assert r.std_err == pytest.approx(math.sqrt(sum(p * p for p in pulls.values())))
        assert r.z_score == pytest.approx((rate["B"] - rate["A"]) / r.std_err)


def test_an_empty_arm_has_no_test(spark):
    for rows in ([], [(1, "A", True, 0)], [(None, "B", True, 0)]):
        for r in visitors.visitor_test(exposures(spark, rows)).collect():
            assert (r.std_err, r.z_score, r.p_value, r.reject) == (None,) * 4


def test_assignment(spark):
    rows = [(i, "A" if i < 60 else "B", False, 0) for i in range(100)] + [(200, v, False, 0) for v in "ABB"] + [(None, "A", False, 0)]
    r = visitors.assignment_check(exposures(spark, rows)).first()
    assert tuple(r)[:5] == (60, 40, 1, 3, 0.4)
    assert r.z_score == pytest.approx(-2) and r.p_value == pytest.approx(two_sided(2)) and r.skewed
    assert tuple(visitors.assignment_check(exposures(spark, [])).first()) == (0, 0, 0, 0, None, None, None, None)


def test_known_boundaries():
    assert boundaries([0.5, 1]) == pytest.approx([2.963, 1.969], abs=5e-4)
    assert boundaries([0.2, 0.4, 0.6, 0.8, 1]) == pytest.approx([4.877, 3.357, 2.680, 2.290, 2.031], abs=5e-4)
    assert boundaries([0.01, 0.5, 0.5, 1])[::2] == [None, None]
    assert allowed_alarms(1, 0.05) == pytest.approx(0.05)


def test_false_alarms_stay_within_alpha_in_null_trials():
    looks = np.sort(np.random.default_rng(8).random(30)).tolist() + [1.0]
    edges = np.array([np.inf if b is None else b for b in boundaries(looks)])
    steps = np.sqrt(np.diff([0, *looks]))
    walks = np.cumsum(np.random.default_rng(9).normal(size=(40_000, 31)) * steps, axis=1)
    alarms = (np.abs(walks / np.sqrt(looks)) >= edges).any(axis=1).mean()
    assert alarms == pytest.approx(0.05, abs=0.004)


def test_monitor_counts_all_rows_so_far(spark):
    rng = np.random.default_rng(4)
    rows = [(None, "AB"[i % 2], bool(rng.random() < (0.1, 0.4)[i % 2]), i // 100) for i in range(1000)]
    got = visitors.sequential_monitor(exposures(spark, rows)).orderBy("day").collect()
    assert [r.n_a for r in got] == [50 * d for d in range(1, 11)] and got[-1].information == 1
    a, b = ([r[2] for r in rows if r[1] == v] for v in "AB")
    pooled = statistics.mean(a + b)
    assert got[-1].z_score == pytest.approx((statistics.mean(b) - statistics.mean(a)) / math.sqrt(pooled * (1 - pooled) / 250))
    assert got[-1].stop and [r.stop for r in got] == sorted(r.stop for r in got)
    only_a = visitors.sequential_monitor(exposures(spark, [(1, "A", True, 0)])).first()
    assert (only_a.information, only_a.boundary, only_a.stop) == (None, None, False)


def test_reach_of_every_span(spark, out_dir):
    rng = np.random.default_rng(5)
    rows = [(int(i), "AB"[int(i) % 2], False, int(d)) for i, d in zip(rng.integers(0, 3000, 20_000), rng.integers(0, 120, 20_000))]
    valid = exposures(spark, rows + rows[:500] + [(None, "A", False, 0)])
    visitors.store_reach(valid, f"{out_dir}/reach")
    read = lambda: visitors.reach(spark.read.schema(visitors.SUMMARY).parquet(f"{out_dir}/reach")).collect()
    got = {(r.first_month, r.last_month, r.variant): (r.exposures, r.reach) for r in read()}
    months = sorted({(DAY + dt.timedelta(r[3])).replace(day=1) for r in rows})
    assert len(got) == 3 * len(months) * (len(months) + 1) // 2
    for (first, last, variant), (n, reached) in got.items():
        inside = [r[0] for r in rows + rows[:500] if first <= (DAY + dt.timedelta(r[3])).replace(day=1) <= last and variant in ("all", r[1])]
        assert n == len(inside) and reached == pytest.approx(len(set(inside)), rel=0.05)

    visitors.store_reach(valid.where(F.col("exposure_date") < "2020-09-01").limit(10), f"{out_dir}/reach")  # one month again
    again = {(r.first_month, r.last_month, r.variant): (r.exposures, r.reach) for r in read()}
    assert again[months[0], months[0], "all"][0] == 10
    assert all(again[k] == v for k, v in got.items() if k[0] > months[0])
