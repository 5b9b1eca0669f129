import math
import random

import numpy as np
import pytest

from funnelscope.plans import churn as C

SCORED = "subid bigint, churn_TF int, lpm_score double, logit_score double, draw double"


@pytest.fixture(scope="module")
def worked(spark):
    # The five worked subscribers (churn, score, draw); both models share the score.
    rows = [(1, 1, 0.9, 0.9, 0.1), (2, 1, 0.9, 0.9, 0.8), (3, 0, 0.6, 0.6, 0.5), (4, 0, 0.5, 0.5, 0.5), (5, 1, 0.2, 0.2, 0.1)]
    return spark.createDataFrame(rows, SCORED)


def test_worked_offers(worked):
    dec = {(r["subid"], r["case"]): r["paid"] for r in C.offer_decisions(worked).collect()}
    assert [dec[(i, "lpm_offer")] for i in range(1, 6)] == [7.0, 0.0, 7.0, 10.0, 0.0]
    assert [dec[(i, "no_offer")] for i in range(1, 6)] == [0.0, 0.0, 10.0, 10.0, 0.0]
    impact = {r["case"]: r for r in C.offer_impact(C.offer_decisions(worked)).collect()}
    assert (impact["no_offer"]["subs"], impact["no_offer"]["revenue"]) == (2, 20.0)
    assert (impact["lpm_offer"]["subs"], impact["lpm_offer"]["revenue"]) == (3, 24.0)
    assert impact["lpm_offer"]["lift_from_no_offer"] == pytest.approx(0.2)
    assert impact["no_offer"]["lift_from_no_offer"] == 0.0


def test_worked_confusion(worked):
    conf = {(r["model"], r["threshold"]): r for r in C.confusion(worked).collect()}
    pairs = [(conf[("lpm", t)]["tp"], conf[("lpm", t)]["fp"]) for t in (0.0, 0.33, 0.66, 0.99)]
    assert pairs == [(3, 2), (2, 2), (2, 0), (0, 0)]
    assert all(r["tn"] + r["fp"] + r["fn"] + r["tp"] == 5 for r in conf.values())
    roc = {(r["model"], r["threshold"]): r for r in C.roc(C.confusion(worked)).collect()}
    assert roc[("logit", 0.0)]["tpr"] == 1.0 and roc[("logit", 0.99)]["fpr"] == 0.0


def _brute_lift(rows, threshold=0.5, price=10.0, discount=0.3, acc_churn=0.3, acc_stay=1.0, model="lpm"):
    base_total = sum(0.0 if r[1] == 1 else price for r in rows)
    total = 0.0
    for r in rows:
        base = 0.0 if r[1] == 1 else price
        score = r[2] if model == "lpm" else r[3]
        rate = acc_churn if r[1] == 1 else acc_stay
        accepted = score > threshold and r[4] < rate
        total += price * (1 - discount) if accepted else base
    return total / base_total - 1


@pytest.fixture(scope="module")
def random_scored(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        s = rng.choice([rng.random(), round(rng.random(), 2), -0.1, 1.2])
        rows.append((i, int(rng.random() < 0.4), s, rng.random(), rng.choice([rng.random(), round(rng.random(), 2)])))
    return rows, spark.createDataFrame(rows, SCORED)


def test_sweeps_match_brute_force(random_scored):
    rows, df = random_scored
    thr = {r["threshold"]: r for r in C.sweep_threshold(df).collect()}
    acc = {r["acceptance_rate_churn"]: r for r in C.sweep_acceptance(df).collect()}
    disc = {r["discount"]: r for r in C.sweep_discount(df).collect()}
    assert len(thr) == len(acc) == len(disc) == 100
    for i in range(100):
        v = i / 100
        for m in ("lpm", "logit"):
            assert thr[v][f"{m}_offer"] == pytest.approx(_brute_lift(rows, threshold=v, model=m), abs=1e-12)
            assert acc[v][f"{m}_offer"] == pytest.approx(_brute_lift(rows, acc_churn=v, model=m), abs=1e-12)
            assert disc[v][f"{m}_offer"] == pytest.approx(_brute_lift(rows, discount=v, model=m), abs=1e-12)
        assert thr[v]["no_offer"] == acc[v]["no_offer"] == disc[v]["no_offer"] == 0.0
    lifts = [acc[i / 100]["lpm_offer"] for i in range(100)]
    assert all(a <= b + 1e-15 for a, b in zip(lifts, lifts[1:]))


def _planted(spark, n=3000, seed=3):
    # Made-up subscribers with a planted logistic churn relationship.
    rng = np.random.default_rng(seed)
    age = rng.uniform(18, 88, n)
    income = rng.lognormal(10.5, 0.6, n)
    hours = rng.gamma(2.0, 5.0, n)
    female = rng.integers(0, 2, n)
    eta = -1.0 + 0.03 * age - 0.00001 * income - 0.08 * hours + 0.3 * female
    churn = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    rows = [(int(i), int(c), float(a), float(b), float(h), int(f)) for i, c, a, b, h, f in zip(range(n), churn, age, income, hours, female)]
    return spark.createDataFrame(rows, "subid bigint, churn_TF int, age double, income double, hours double, female int")


def test_fits_match_numpy(spark):
    churn = _planted(spark)
    run = C.ChurnRun(churn)
    train = run.train.toPandas()
    x = np.column_stack([np.ones(len(train))] + [train[c].to_numpy(float) for c in C.FEATURES])
    y = train["churn_TF"].to_numpy(float)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    lpm = {r["term"]: r for r in run.lpm_table.collect()}
    for k, t in enumerate(["const"] + C.FEATURES):
        assert lpm[t]["coef"] == pytest.approx(beta[k], rel=1e-6, abs=1e-12)
    resid = y - x @ beta
    n, p = x.shape
    se = np.sqrt(np.diag(resid @ resid / (n - p) * np.linalg.inv(x.T @ x)))
    assert lpm["age"]["std_err"] == pytest.approx(se[1], rel=1e-6)
    assert lpm["age"]["ci_high"] - lpm["age"]["coef"] == pytest.approx(se[1] * 1.9606, rel=1e-3)
    assert lpm["const"]["n_train"] == n
    b = np.zeros(p)
    for _ in range(50):
        mu = 1 / (1 + np.exp(-x @ b))
        w = mu * (1 - mu)
        b = b + np.linalg.solve(x.T @ (x * w[:, None]), x.T @ (y - mu))
    logit = {r["term"]: r for r in run.logit_table.collect()}
    for k, t in enumerate(["const"] + C.FEATURES):
        assert logit[t]["coef"] == pytest.approx(b[k], rel=1e-5, abs=1e-9)
    mu = 1 / (1 + np.exp(-x @ b))
    ll = float(np.sum(y * np.log(mu) + (1 - y) * np.log(1 - mu)))
    assert logit["age"]["log_likelihood"] == pytest.approx(ll, rel=1e-8)
    scores = run.scores.limit(5).toPandas()
    feats = run.test.toPandas().set_index("subid").loc[scores["subid"]]
    eta = b[0] + sum(b[k + 1] * feats[c].to_numpy(float) for k, c in enumerate(C.FEATURES))
    assert np.allclose(scores["logit_score"].to_numpy(), 1 / (1 + np.exp(-eta)), rtol=1e-5)


def test_split_is_keyed_and_stable(spark):
    churn = _planted(spark, n=2000)
    a = {r["subid"]: r["in_test"] for r in C.train_test_split(churn).collect()}
    b = {r["subid"]: r["in_test"] for r in C.train_test_split(churn.repartition(6)).collect()}
    assert a == b and len(a) == 2000
    held = sum(a.values())
    assert abs(held - 600) < 5 * math.sqrt(2000 * 0.3 * 0.7)


def test_gini_counts_equal_scores_one_half(spark):
    rows = [(1, 0.9), (1, 0.9), (0, 0.6), (0, 0.5), (1, 0.2), (0, 0.2)]
    scored = spark.createDataFrame([(y, s, 0.5) for y, s in rows], "churn_TF int, lpm_score double, logit_score double")
    got = {r["model"]: r for r in C.gini(scored).collect()}
    pairs = [(s > t) + 0.5 * (s == t) for y, s in rows for z, t in rows if y == 1 and z == 0]
    assert got["lpm"]["auc"] == pytest.approx(sum(pairs) / len(pairs))
    assert got["logit"]["auc"] == pytest.approx(0.5) and got["logit"]["gini"] == pytest.approx(0)
    assert [r["auc"] for r in C.gini(scored.where("churn_TF = 1")).collect()] == [None, None]
    assert [r["churners"] for r in C.gini(scored.where("churn_TF = 2")).collect()] == [0, 0]


def test_cohort_retention_by_hand(spark):
    # Made-up subscribers, four of them left out.
    rows = [
        (True, "2020-01-31 10:00:00", "2020-01-31"),  # still subscribed, whatever the cancel date
        (False, "2020-01-02", "2020-01-30"),
        (None, "2020-01-02", "2020-03-01"),
        (True, "2020-02-29", None),
        (False, "2020-02-30", "2020-06-01"),
        (False, "2020-02-01", None),
        (False, "2020-02-01", "soon"),
        (False, "2020-02-01", "2020-01-31"),
    ]
    subscribers = spark.createDataFrame(rows, "current_sub_TF boolean, account_creation_date string, cancel_date string")
    months = C.membership_months(subscribers)
    reasons = sorted(r["reason"] for r in months.where("reason is not null").collect())
    assert reasons == ["bad_cancel_date", "bad_creation_date", "left_before_joining", "missing_cancel_date"]
    got = sorted((str(r[0]), *r[1:4]) for r in C.cohort_retention(months).collect())
    assert got == [
        ("2020-01-01", 0, 3, 2), ("2020-01-01", 1, 3, 2), ("2020-01-01", 2, 3, 1),
        ("2020-02-01", 0, 1, 1), ("2020-02-01", 1, 1, 1),
    ]
    assert C.cohort_retention(months.where("false")).count() == 0
