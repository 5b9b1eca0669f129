import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from funnelscope.plans import experiments as E
from funnelscope.sources.tables import SCHEMAS
from tests.helpers import jobs_of

RAW = "id bigint, date string, Variant string, purchase_TF boolean, logged_at timestamp"


def _ts(day):
    return dt.datetime(2020, 8, day, 12, 0, 0)


def test_validation_and_quarantine(spark):
    # Made-up exposures covering each validity rule.
    rows = [
        (1, "2020-08-01", "A", True, _ts(1)),
        (2, "2020-08-01", " b ", None, _ts(1)),
        (None, "2020-07-31", "a", False, _ts(2)),
        (3, "2020/08/01", "A", True, _ts(2)),
        (4, "2020-08-02", "C", True, _ts(3)),
        (5, None, None, True, _ts(3)),
        (6, "2020-02-30", "A", True, _ts(3)),
        (7, "", "B", False, _ts(4)),
        (8, "2020-08-05", None, True, _ts(5)),
        (1, "2020-08-01", "A", True, _ts(1)),
    ]
    raw = spark.createDataFrame(rows, RAW)
    valid, bad = E.split_exposures(raw)
    assert valid.count() + bad.count() == raw.count()
    reasons = sorted(r["reason"] for r in bad.collect())
    assert reasons == ["bad_date", "bad_date", "bad_date", "bad_date", "bad_variant", "bad_variant"]
    got = {(r["id"], r["variant"], r["purchase"], r["in_trial"]) for r in valid.collect()}
    assert (2, "B", False, True) in got and (None, "A", False, False) in got
    summary = {(r["month"], r["variant"]): r for r in E.monthly_summary(valid).collect()}
    assert summary[(8, "A")]["num_exposures"] == 2 and summary[(8, "A")]["num_bookings"] == 2
    assert summary[(7, "A")]["num_exposures"] == 0 and summary[(7, "A")]["conv_rate"] is None


def test_z_and_sample_size_worked_examples(spark):
    df = spark.createDataFrame([(0.15, 0.18, 1000)], "pa double, pb double, nb long")
    z = df.select(E.one_sample_z(F.col("pa"), F.col("pb"), F.col("nb"))).first()[0]
    assert z == pytest.approx(2.6568, abs=1e-4)
    n = df.select(E.required_sample_size(F.col("pa"), 0.03, 0.05, 0.8)).first()[0]
    assert n == 2402


def _exposures(spark, n_a=400, n_b=300, buy_a=40, buy_b=45, pre=200, buy_pre=30):
    rows = []
    for i in range(pre):
        rows.append((i, "2020-07-15", "A", i < buy_pre, dt.datetime(2020, 7, 15)))
    for i in range(n_a):
        rows.append((10_000 + i, f"2020-08-{1 + i % 20:02d}", "A", i < buy_a, dt.datetime(2020, 8, 1)))
    for i in range(n_b):
        rows.append((20_000 + i, f"2020-08-{1 + i % 20:02d}", "B", i < buy_b, dt.datetime(2020, 8, 1)))
    rows.append(rows[-1])  # an exact replay
    return E.valid_exposures(spark.createDataFrame(rows, RAW))


def test_z_test_and_daily_monitoring_agree(spark):
    valid = _exposures(spark)
    test = E.z_test(valid).first()
    assert test["n_a"] == 400 and test["n_b"] == 301
    p_a, p_b = 40 / 400, 45 / 301
    assert test["z_score"] == pytest.approx((p_b - p_a) / ((p_a * (1 - p_a) / 301) ** 0.5), rel=1e-12)
    assert test["z_crit"] == pytest.approx(1.959963984540054)
    daily = E.daily_cumulative_test(valid).orderBy("day").collect()
    assert all(a["n_a"] <= b["n_a"] and a["n_b"] <= b["n_b"] for a, b in zip(daily, daily[1:]))
    assert daily[-1]["z_score"] == pytest.approx(test["z_score"], rel=1e-12)
    assert daily[-1]["p_value"] == pytest.approx(test["p_value"], abs=1e-12)


def test_z_is_null_for_degenerate_arms(spark):
    valid = _exposures(spark, buy_a=0)
    assert E.z_test(valid).first()["z_score"] is None


def test_subsample_replicates(spark):
    valid = _exposures(spark)
    reps = E.subsample_tests(valid, replicates=6, fraction=0.5, seed=3).orderBy("replicate").collect()
    assert [r["replicate"] for r in reps] == list(range(6))
    p_a = 0.1
    for r in reps:
        z = (r["sample_rate"] - p_a) / ((p_a * (1 - p_a) / r["sample_size"]) ** 0.5)
        assert r["z_score"] == pytest.approx(z, rel=1e-9)
        assert r["reject"] == (r["p_value"] <= 0.05)
        assert abs(r["sample_size"] - 150.5) < 5 * (301 * 0.25) ** 0.5
    again = E.subsample_tests(valid.repartition(5), replicates=6, fraction=0.5, seed=3).orderBy("replicate").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in reps]
    whole = E.subsample_tests(valid, replicates=2, fraction=1.0).collect()
    assert all(r["sample_size"] == 301 for r in whole)
    rate = E.rejection_rate(E.subsample_tests(valid, replicates=6, fraction=0.5, seed=3)).first()
    assert rate["rejections"] == sum(r["reject"] for r in reps)


def test_conversion_rates_periods(spark):
    valid = _exposures(spark)
    rates = {(r["period"], r["variant"]): r for r in E.conversion_rates(valid).collect()}
    assert ("pre_trial", "B") not in rates
    assert rates[("all", "A")]["n"] == 600 and rates[("all", "A")]["purchases"] == 70
    size = E.sample_size(valid).first()
    assert size["p0"] == pytest.approx(0.15) and size["n_b"] == 301


def test_segment_lift_counts_labelled_visitors(spark):
    # Made-up exposures: (id, variant, purchase, in_trial)
    rows = [(1, "A", True, True), (1, "A", False, True), (2, "B", True, True), (3, "B", True, True), (3, "B", True, False)]
    rows += [(None, "A", True, True), (9, "A", True, True)]
    valid = spark.createDataFrame(rows, "id bigint, variant string, purchase boolean, in_trial boolean")
    accounts = spark.createDataFrame([(1, 10), (1, 10), (2, 10), (3, 11), (9, 99)], "visitor_id bigint, subid bigint")
    labels = spark.createDataFrame([(10, 0), (11, 1)], "subid bigint, cluster int")
    got = {r.cluster: r for r in E.segment_lift(valid, accounts, labels).collect()}
    assert (got[0].n_a, got[0].n_b, got[0].p_a, got[0].p_b, got[0].lift, got[0].z_score) == (2, 1, 0.5, 1.0, 1.0, 1.0)
    assert (got[1].n_a, got[1].n_b, got[1].p_a, got[1].p_b, got[1].lift, got[1].reject) == (0, 1, None, 1.0, None, None)


def _write_segment_tables(spark, out_dir):
    # made-up subscribers, each with one exposure
    ids = spark.range(60)
    number = {f.name: (F.col("id") % 7 if f.name != "subid" else F.col("id")).cast(f.dataType) for f in SCHEMAS["subscribers"]}
    ids.select(*[c.alias(n) for n, c in number.items()]).write.parquet(f"{out_dir}/subscribers.parquet")
    ids.select(F.col("id").alias("visitor_id"), F.col("id").alias("subid")).write.parquet(f"{out_dir}/visitor_accounts.parquet")
    ids.selectExpr(
        "id", "'2020-08-05' AS date", "if(id % 2 = 0, 'A', 'B') AS Variant", "id % 3 = 0 AS purchase_TF", "timestamp'2020-08-05 12:00:00' AS logged_at"
    ).write.parquet(f"{out_dir}/ab_trial.parquet")


def test_segment_lift_finds_its_segments_in_few_passes(spark, out_dir):
    _write_segment_tables(spark, out_dir)
    found = []
    assert jobs_of(spark, lambda: found.extend(E.ab_segment_lift(spark, out_dir).collect())) < 40
    assert (sum(r.n_a for r in found), sum(r.n_b for r in found)) == (30, 30)


def test_segment_lift_writes_no_encoded_subscribers(spark, out_dir):
    _write_segment_tables(spark, out_dir)
    shared = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(shared.glob("rdd-*"))
    assert E.ab_segment_lift(spark, out_dir).count()
    assert set(shared.glob("rdd-*")) <= before
