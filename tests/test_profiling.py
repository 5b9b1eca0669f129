import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from funnelscope.plans import profiling as P
from funnelscope.sources.tables import read_table


@pytest.fixture(scope="module")
def subs(spark, data_root):
    return read_table(spark, os.path.join(data_root, "odd"), "subscribers")


def test_null_profile_counts_nan_and_keeps_empty_strings(spark):
    df = spark.createDataFrame([(1.0, ""), (float("nan"), None), (None, "x")], "a double, b string")
    df = df.select(F.when(F.isnan("a"), None).otherwise(F.col("a")).alias("a"), "b")
    got = {r["column_name"]: r for r in P.null_profile(df).collect()}
    assert got["a"]["null_count"] == 2 and got["b"]["null_count"] == 1
    assert got["a"]["data_type"] == "double"
    assert got["b"]["null_share"] == pytest.approx(1 / 3)


def test_frequencies_shares_sum_to_one(subs):
    freq = P.frequencies(subs).toPandas()
    sums = freq.groupby("column_name")["share"].sum()
    assert np.allclose(sums.to_numpy(), 1.0)
    assert set(freq.loc[freq.column_name == "current_sub_TF", "value"]) <= {"true", "false"}
    assert (freq["log_count"] - np.log(freq["count"])).abs().max() < 1e-12


def test_histogram_and_density(subs):
    hist = P.histogram(subs).toPandas()
    pdf = subs.select("age", "weekly_consumption_hour").toPandas()
    kept_age = pdf["age"].dropna()
    kept_age = kept_age[kept_age < 100]
    assert hist.loc[hist.column_name == "age", "count"].sum() == len(kept_age)
    assert hist.groupby("column_name").size().tolist() == [20, 20]
    age = hist[hist.column_name == "age"].sort_values("bin")
    assert age["upper"].iloc[-1] == kept_age.max()
    dens = P.density(subs).toPandas().sort_values("point")
    assert len(dens) == 200
    area = np.trapezoid(dens["density"], dens["x"])
    assert area == pytest.approx(1.0, abs=0.01)
    v = kept_age.to_numpy()
    h = v.std(ddof=1) * len(v) ** (-0.2)
    x = dens["x"].iloc[100]
    brute = np.exp(-0.5 * ((x - v) / h) ** 2).sum() / (len(v) * h * math.sqrt(2 * math.pi))
    assert dens["density"].iloc[100] == pytest.approx(brute, rel=1e-9)


def test_box_stats_against_numpy(subs):
    box = {r["column_name"]: r for r in P.box_stats(subs).collect()}
    v = subs.select("payment_period").toPandas()["payment_period"].dropna().to_numpy(float)
    q1, q3 = np.quantile(v, [0.25, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = v[(v >= lo) & (v <= hi)]
    r = box["payment_period"]
    assert (r["q1"], r["q3"]) == (q1, q3)
    assert r["lower_whisker"] == inside.min() and r["upper_whisker"] == inside.max()
    assert r["outliers"] == len(v) - len(inside)


def test_quantiles_approx_rank_error(subs):
    approx = P.quantiles_approx(subs).toPandas()
    data = subs.select("weekly_consumption_hour").toPandas()["weekly_consumption_hour"].dropna().sort_values().to_numpy()
    n = len(data)
    for _, r in approx[approx.column_name == "weekly_consumption_hour"].iterrows():
        lo = np.searchsorted(data, r["value"], side="left")
        hi = np.searchsorted(data, r["value"], side="right")
        assert lo - 0.01 * n - 1 <= r["probability"] * n <= hi + 0.01 * n + 1
        assert r["count"] == n


def test_correlations_match_pandas_pairwise(subs):
    enc = P.profiling_encoding(subs)
    wide = enc.frame.toPandas().drop(columns=["subid"])
    wide.columns = enc.names
    expected = wide.corr(method="pearson", min_periods=2)
    got = P.correlation_matrix(enc).toPandas()
    assert len(got) == len(enc.names) * (len(enc.names) - 1) // 2
    checked = 0
    for _, r in got.iterrows():
        e = expected.loc[r["col_a"], r["col_b"]]
        if pd.isna(e) or wide[r["col_a"]].nunique() < 2 or wide[r["col_b"]].nunique() < 2:
            continue
        assert r["corr"] == pytest.approx(e, abs=1e-9), (r["col_a"], r["col_b"])
        checked += 1
    assert checked > 1000
    constant = got[(got.col_a == "country_ZZ") | (got.col_b == "country_ZZ")]
    assert constant["corr"].isna().all()
    top = P.target_correlation(enc).toPandas().sort_values("rank")
    assert (top["r"].abs() > 0.2).all()
    assert list(top["r"]) == sorted(top["r"], reverse=True)


def test_regression_r2_matches_numpy(subs):
    enc = P.profiling_encoding(subs)
    feats = ["trial_completed", "payment_period"]
    out = P.regression_r2(enc, features=feats).first()
    from funnelscope.functions.columns import keyed_uniform

    frame = enc.frame.select(
        "subid",
        F.col(enc.column("current_sub_TF")).alias("y"),
        *[F.col(enc.column(f)).alias(f) for f in feats],
        (keyed_uniform(P.SPLIT_SEED, "subid") < P.TEST_SHARE).alias("t"),
    ).dropna().toPandas()
    train = frame[~frame.t]
    x = np.column_stack([np.ones(len(train))] + [train[f] for f in feats])
    beta = np.linalg.lstsq(x, train["y"], rcond=None)[0]
    r2 = 1 - ((train["y"] - x @ beta) ** 2).sum() / ((train["y"] - train["y"].mean()) ** 2).sum()
    assert out["train_r2"] == pytest.approx(r2, rel=1e-6)
    assert out["n_train"] + out["n_test"] == len(frame)


def test_histogram_value_on_an_edge_belongs_to_the_upper_bin(spark):
    df = spark.createDataFrame([(39.0,), (72.0,), (83.0,)], "age double")
    got = {r["bin"] for r in P.histogram(df, ["age"]).where("count > 0").collect()}
    assert got == {1, 16, 20}
