"""Whole jobs: written tables agree with the returned rows, and reruns replace outputs."""

import os

from pyspark.sql import functions as F

from funnelscope.plans import attribution as A
from funnelscope.plans import economics as M
from funnelscope.plans import experiments as E
from funnelscope.sources.spend import spend_parse


def test_exposure_ingest_partitions_and_replaces(spark, small_dir, out_dir):
    first = E.ab_trial_ingest(spark, small_dir, out_dir).count()
    again = E.ab_trial_ingest(spark, small_dir, out_dir).count()
    assert first == again
    written = spark.read.parquet(f"{out_dir}/exposures")
    assert {"year", "month"} <= set(written.columns)
    raw = spark.read.parquet(os.path.join(small_dir, "ab_trial.parquet")).count()
    assert first + spark.read.parquet(f"{out_dir}/quarantine").count() == raw


def test_attribution_job_writes_consistent_tables(spark, small_dir, out_dir):
    marginal = A.attribution_cac_job(spark, small_dir, out_dir)
    direct = A.attr_marginal_cac(spark, small_dir)
    assert marginal.exceptAll(direct.select(*marginal.columns)).count() == 0
    models = {r[0] for r in spark.read.parquet(f"{out_dir}/cac_report").select("model").distinct().collect()}
    assert models == set(A.MODELS)
    rec = spark.read.parquet(f"{out_dir}/reconciliation")
    assert rec.where(F.col("model") == "last_nondirect_touch_point").first()["balanced"]
    plan = spark.read.parquet(f"{out_dir}/budget_allocation")
    assert plan.groupBy("model").agg(F.sum("spend").alias("s")).where(F.col("s") > 11000).count() == 0


def test_tier_job_and_spend_rejects(spark, small_dir, out_dir):
    table = M.tier_economics_job(spark, small_dir, out_dir)
    assert table.count() == M.tier_cac(spark, small_dir).count()
    assert spark.read.parquet(f"{out_dir}/spend_rejects").count() == 0
    rows = spend_parse(spark, small_dir, out_dir)
    assert rows.count() == rows.select("source", "tier", "channel").distinct().count()


def test_spend_parse_reports_bad_text(spark):
    # Made-up spend rows: one good, one malformed dictionary, one bad tier name.
    from funnelscope.sources.spend import parse_spend

    raw = spark.createDataFrame(
        [("tier1", "{'a': 2099.9999999999995, 'b': 1}"), ("tier2", "{'a': oops"), ("top", "{'a': 1.0}")],
        "tier string, spend string",
    )
    rows, rejects = parse_spend(raw, "demo")
    got = {(r["tier"], r["channel"]): r["spend"] for r in rows.collect()}
    assert got == {(1, "a"): 2099.9999999999995, (1, "b"): 1.0}
    assert sorted(r["reason"] for r in rejects.collect()) == ["bad_dictionary", "bad_tier"]
