import numpy as np
import pytest

from funnelscope.operators import mixture
from funnelscope.plans import segmentation as S

LINES = "ticket_id bigint, order_timestamp string, location int, item_name string, item_count int, lat double, long double"


def test_line_validation_and_ticket_items(spark):
    # Made-up ticket lines: a split line, an exact repeat, bad times and counts.
    rows = [
        (1, "2019-01-01 12:00:00", 1, "soup", 2, 1.0, 2.0),
        (1, "2019-01-01 12:00:00", 1, "soup", 1, 1.0, 2.0),
        (1, "2019-01-01 12:00:00", 1, "wrap", 1, 1.0, 2.0),
        (1, "2019-01-01 12:00:00", 1, "wrap", 1, 1.0, 2.0),
        (2, "2019-01-02 23:59:59.123456", None, "juice", 3, None, None),
        (3, "2019-02-30 10:00:00", 2, "soup", 1, 3.0, 4.0),
        (4, "2019-01-03 10:00", 2, "soup", 1, 3.0, 4.0),
        (5, "2019-01-03 10:00:00", 2, None, 1, 3.0, 4.0),
        (6, "2019-01-03 10:00:00", 2, "soup", 0, 3.0, 4.0),
    ]
    raw = spark.createDataFrame(rows, LINES)
    valid, bad = S.split_lines(raw)
    assert sorted(r["reason"] for r in bad.collect()) == ["bad_count", "bad_timestamp", "bad_timestamp", "missing_item"]
    items = {(r["ticket_id"], r["item_name"]): r for r in S.ticket_items(valid).collect()}
    assert items[(1, "soup")]["item_count"] == 3 and items[(1, "wrap")]["item_count"] == 2
    assert items[(2, "juice")]["location"] is None
    feats = {r["ticket_id"]: r for r in S.basket_features(valid, ["wrap", "soup", "noodles", "juice"]).collect()}
    assert feats[1]["soup"] == 3 and feats[1]["noodles"] == 0 and feats[1]["store_1"] == 1 and feats[1]["hour"] == 12
    assert feats[2]["hour"] == 23 and sum(feats[2][f"store_{s}"] for s in range(1, 10)) == 0


def _blobs(spark, n=150, seed=1):
    rng = np.random.default_rng(seed)
    centres = np.array([[0.0, 0.0, 5.0], [10.0, 0.0, 0.0], [0.0, 10.0, 0.0]])
    rows = []
    for k, c in enumerate(centres):
        for i in range(n):
            p = c + rng.normal(0, 0.5, 3)
            rows.append((k * 1000 + i, k, *map(float, p)))
    return spark.createDataFrame(rows, "id bigint, truth int, a double, b double, c double")


def test_store_cluster_keeps_ties(spark):
    labelled = spark.createDataFrame(
        [(1, 0), (1, 1), (2, 1), (2, 1), (None, 0)], "location int, cluster int"
    )
    coords = spark.createDataFrame([(1, 1.5, 2.5), (2, 3.5, 4.5)], "store int, lat double, long double")
    got = sorted(tuple(r) for r in S.store_cluster(labelled, coords).collect())
    assert got == [(1, 0, 1.5, 2.5, 1), (1, 1, 1.5, 2.5, 1), (2, 1, 3.5, 4.5, 2)]


def test_mixture_and_stability_of_tickets(spark, small_dir, out_dir):
    rows = S.seg_gmm(spark, small_dir, out_dir).collect()
    labels = spark.read.parquet(f"{out_dir}/labels")
    assert sum(r.weight for r in rows) == pytest.approx(1) and sum(r.tickets for r in rows) == labels.count()
    x = labels.select(*S.feature_columns(labels.drop("cluster"))).toPandas().to_numpy(float)
    rows.sort()
    now = mixture.Mixture(*(np.array([r[c] for r in rows]) for c in ("weight", "mean", "covariance")))

    def fit(m):
        logs = mixture.log_densities(x, m)
        total = np.logaddexp.reduce(logs, axis=1)
        return total.mean(), np.exp(logs - total[:, None])

    before, share = fit(now)
    share, weights = share / share.sum(axis=0), share.mean(axis=0)
    means = np.einsum("nk,np->kp", share, x)
    away = [x - m for m in means]
    spread = [np.einsum("n,np,nq->pq", s, a, a) + 1e-6 * np.eye(x.shape[1]) for s, a in zip(share.T, away)]
    assert abs(fit(mixture.Mixture(weights, means, np.array(spread)))[0] - before) < 1e-3

    stable = S.seg_split_stability(spark, small_dir).toPandas()
    tickets = stable.groupby("fit").tickets.sum()
    assert tickets["train"] + tickets["test"] == tickets["all"]
    whole = {tuple(r) for r in S.seg_cluster_profile(spark, small_dir).select("cluster", "tickets", "store_1").collect()}
    assert {tuple(r) for r in stable[stable.fit == "all"][["cluster", "tickets", "store_1"]].to_numpy()} == whole


def test_later_tickets_go_to_stored_centres(spark, small_dir, out_dir):
    mix = S.basket_scoring_job(spark, small_dir, out_dir).toPandas()
    labels = spark.read.parquet(f"{out_dir}/labels").toPandas()
    assert mix.tickets.sum() == len(labels) == labels.ticket_id.nunique()
    assert (mix.scored == (mix.month.astype(str) >= "2019-10-01")).all()
    centres = np.array([r.centre for r in spark.read.parquet(f"{out_dir}/centres").orderBy("cluster").collect()])
    features = S.seg_basket_features(spark, small_dir).toPandas().set_index("ticket_id").loc[labels.ticket_id]
    x = features.drop(columns="location").to_numpy(float)
    distance = np.sqrt(((x[:, None] - centres) ** 2).sum(axis=2))
    assert (distance.argmin(axis=1) == labels.cluster).all() and np.allclose(distance.min(axis=1), labels.distance)
    early = ~labels.scored.to_numpy()
    means = np.array([x[early & (labels.cluster == i)].mean(axis=0) for i in range(3)])
    assert np.allclose(means, centres, atol=1e-6)


def test_channels_of_segments_by_hand(spark):
    subscribers = [(1, 20.0, True, "a"), (2, 30.0, False, "a"), (3, 40.0, True, "b"), (4, 50.0, True, "a"), (5, 1.0, True, None), (6, 1.0, True, "a")]
    subscribers = spark.createDataFrame(subscribers, "subid bigint, age double, current_sub_TF boolean, attribution_technical string")
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1), (5, 1)], "subid bigint, cluster int")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in S.channel_mix(subscribers, labels).collect()}
    assert got == {
        (0, "a"): pytest.approx((2, 2 / 3, (2 / 3) / (3 / 4), 25.0, 1, 0.5)),
        (0, "b"): pytest.approx((1, 1 / 3, (1 / 3) / (1 / 4), 40.0, 1, 1.0)),
        (1, "a"): pytest.approx((1, 1.0, 4 / 3, 50.0, 1, 1.0)),
    }
