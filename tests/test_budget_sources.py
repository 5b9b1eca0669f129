import os

import pytest

from funnelscope.plans import budget_sources

MERGED = "subid bigint, tier int, in_subscribers boolean, current_sub_TF boolean, attribution_technical string, attribution_survey string"


def test_budget_follows_the_source(spark):
    rows = [
        (1, 1, True, True, "search_ads", "video site"), (2, 1, True, True, "search_ads", "video site"),
        (3, 1, True, True, "video_ads", "Video site"), (4, 1, True, False, "video_ads", "online search"),
        (5, 2, True, True, "organic", "online search"), (6, None, True, True, "video_ads", None),
        (7, 2, False, None, None, None),
    ]
    marginal = [(1, "search_ads", 100.0), (2, "search_ads", 50.0), (1, "video_ads", 90.0), (2, "video_ads", 10.0), (1, "posters", 5.0)]
    counts = budget_sources.credited(spark.createDataFrame(rows, MERGED))
    marginal = spark.createDataFrame(marginal, "tier int, channel string, marginal_spend double")
    channels = marginal.select("channel").distinct()
    left = {r.source: r.subscribers for r in budget_sources.uncredited(counts, channels).collect()}
    assert left == {"technical": 1, "survey": 2}
    steps = budget_sources.source_steps(counts, marginal, budget=120)
    taken = {(r.source, r.channel, r.tier, r.subscribers) for r in steps.collect()}
    # tracking: search ads win two for 100, the one of video ads no longer fits
    # surveys: search ads stop at their first tier, which wins nobody
    assert taken == {("technical", "search_ads", 1, 2), ("survey", "video_ads", 1, 2)}
    got = {r[0]: tuple(r)[1:] for r in budget_sources.budget_shift(steps, channels).collect()}
    assert got == {"search_ads": (100.0, 0.0, 2, 0, -100.0), "video_ads": (0.0, 90.0, 0, 2, 90.0), "posters": (0.0, 0.0, 0, 0, 0.0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_no_source_spends_more_than_the_budget(spark, data_root, out_dir, folder):
    got = budget_sources.budget_source_job(spark, os.path.join(data_root, folder), out_dir)
    assert dict(got.dtypes)["survey_subscribers"] == "bigint"
    rows = got.collect()
    assert rows and sum(r.technical_spend for r in rows) <= 11000 and sum(r.survey_spend for r in rows) <= 11000
    steps = spark.read.parquet(f"{out_dir}/steps")
    assert steps.agg({"marginal_spend": "sum"}).first()[0] == pytest.approx(sum(r.technical_spend + r.survey_spend for r in rows))
