import pytest

from funnelscope.plans import economics as M


@pytest.fixture(scope="module")
def fixture_tiers(spark):
    # Per-tier counts and summed marginal spend of the published tier table (two tiers).
    counts = spark.createDataFrame([(1, 1200, 300), (2, 4093, 0)], "tier int, n_current bigint, n_lapsed bigint")
    marginal = spark.createDataFrame(
        [(1, "a", 20000.0, 20000.0), (1, "b", 2402.0, 2402.0), (2, "a", 25000.0, 5000.0), (2, "b", 4513.0, 2111.0)],
        "tier int, channel string, spend_level double, marginal_spend double",
    )
    return counts, marginal


def test_published_tier_values(fixture_tiers):
    counts, marginal = fixture_tiers
    table = {r["tier"]: r for r in M.economics_table(counts, marginal).collect()}
    t1, t2 = table[1], table[2]
    assert t1["marginal_spend"] == 22402.0 and t2["marginal_spend"] == 7111.0
    assert round(t1["cac"], 2) == 18.67 and round(t2["cac"], 2) == 1.74
    assert t1["revenue"] == pytest.approx(22724.64) and t2["revenue"] == pytest.approx(155019.92)
    assert t1["clv"] == pytest.approx(0.2689, abs=1e-4) and round(t2["clv"], 2) == 36.14
    assert t1["profit"] == pytest.approx(322.64) and t1["budget"] == 32 and t2["budget"] == 14790


def test_lapsed_and_cumulative_basis(fixture_tiers):
    counts, marginal = fixture_tiers
    rev = M.revenue(counts)
    clv = {r["tier"]: r for r in M.clv(rev, counts, marginal).collect()}
    assert clv[2]["lapsed_clv"] is None
    assert clv[1]["lapsed_clv"] == pytest.approx(-22402.0 / 300)
    cum = {r["tier"]: r["cost"] for r in M.clv(rev, counts, marginal, basis="cumulative").collect()}
    assert cum == {1: 22402.0, 2: 29513.0}
    with pytest.raises(ValueError):
        M.clv(rev, counts, marginal, basis="average")
    loss = {r["tier"]: r["budget"] for r in M.profit_budget(rev, M.clv(rev, counts, marginal)).collect()}
    assert loss[1] == 32


def test_marginal_spend_fills_missing_channels(spark):
    spend = spark.createDataFrame(
        [(1, "x", 10.0), (1, "y", 5.0), (2, "x", 12.0), (3, "x", 20.0), (3, "y", 9.0)],
        "tier int, channel string, spend double",
    )
    got = {(r["tier"], r["channel"]): (r["spend_level"], r["marginal_spend"]) for r in M.marginal_spend(spend).collect()}
    assert got[(2, "y")] == (0.0, -5.0)
    assert got[(3, "y")] == (9.0, 9.0)
    assert got[(1, "x")] == (10.0, 10.0)
    share = {(r["channel"], r["tier"]): r for r in M.spend_share(M.marginal_spend(spend)).collect()}
    assert sum(share[("x", t)]["share"] for t in (1, 2, 3)) == pytest.approx(1.0)
    assert share[("x", 1)]["stack_offset"] == 0.0
    assert share[("x", 3)]["stack_offset"] == pytest.approx(0.6)


def test_merge_counts_and_channel_split(spark):
    # Made-up subscribers and tier rows: a repeated tier row, an orphan tier, a subscriber without tier.
    subs = spark.createDataFrame(
        [(1, True, "ads", None), (2, False, "ads", "tv"), (3, True, "mail", None), (4, None, "ads", None),
         (5, True, None, None), (6, True, "mail", None)],
        "subid bigint, current_sub_TF boolean, attribution_technical string, attribution_survey string",
    )
    tiers = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (9, 2)], "subid bigint, tier int")
    merged = M.merge_subscriber_tiers(subs, tiers)
    assert merged.count() == 7
    cov = M.coverage(merged).first()
    assert (cov["merged_rows"], cov["without_tier"], cov["orphan_tiers"]) == (7, 1, 1)
    counts = {r["tier"]: r for r in M.status_counts(merged).collect()}
    assert (counts[1]["n_current"], counts[1]["n_lapsed"]) == (2, 1)
    assert counts[1]["tier_share"] == 1.0
    conv = M.channel_conversion(merged)
    marginal = conv.sparkSession.createDataFrame(
        [(1, "ads", 30.0, 30.0), (1, "mail", 10.0, 10.0)],
        "tier int, channel string, spend_level double, marginal_spend double",
    )
    split = {r["channel"]: r for r in M.cac_by_channel(conv, M.status_counts(merged), marginal).collect()}
    assert split["ads"]["channel_cac"] + split["mail"]["channel_cac"] == pytest.approx(40.0 / 2)
    per = {r["channel"]: r for r in M.spend_per_signup(conv, marginal).collect()}
    assert per["ads"]["current_spend"] + per["ads"]["lapsed_spend"] == pytest.approx(30.0 / 2)
    cac = {r["channel"]: r for r in M.channel_cac(conv, marginal).collect()}
    assert cac["mail"]["current_cac"] == 10.0 and cac["mail"]["lapsed_cac"] is None
