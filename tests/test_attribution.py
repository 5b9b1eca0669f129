import pytest
from pyspark.sql import functions as F

from funnelscope.plans import attribution as A
from funnelscope.sources.spend import parse_spend, spend_tiers

SCHEMA = (
    "journey_id bigint, convert_TF boolean, tier int, touch1 string, touch2 string, "
    "touch3 string, touch4 string, touch10 string, touch9 string"
)


@pytest.fixture(scope="module")
def journeys(spark):
    # Made-up journeys: the worked examples plus dirty labels, a repeat and no-touch rows.
    rows = [
        (1, True, 1, "social", "direct", "email", "direct", None, None),
        (2, True, 1, None, " Email", None, "SOCIAL ", None, None),
        (3, True, 2, "direct", None, None, None, None, None),
        (4, True, 2, None, None, None, None, None, None),
        (5, False, 1, "banner", "", "seo", None, None, None),
        (5, False, 1, "banner", "", "seo", None, None, None),
        (6, True, 1, "seo", None, None, None, "direct", "email"),
        (7, False, 2, None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def credits(df):
    return {(r["journey_id"], r["channel"]): r["credit"] for r in df.collect()}


def test_paths_order_touch_columns_by_number(journeys):
    paths = {r["journey_id"]: r["path"] for r in A.journey_paths(journeys).collect()}
    assert paths[1] == ["social", "direct", "email", "direct"]
    assert paths[2] == ["email", "social"]
    assert paths[5] == ["banner", "seo"]
    assert paths[6] == ["seo", "email", "direct"]  # touch9 before touch10
    assert paths[4] == []
    assert len(paths) == 7


def test_worked_examples(journeys):
    paths = A.journey_paths(journeys)
    last = credits(A.model_credit(paths, "last_touch_point"))
    first = credits(A.model_credit(paths, "first_touch_point"))
    lnd = credits(A.model_credit(paths, "last_nondirect_touch_point"))
    lin = credits(A.model_credit(paths, "linear"))
    pos = credits(A.model_credit(paths, "position"))
    assert last[(1, "direct")] == 1 and first[(1, "social")] == 1 and lnd[(1, "email")] == 1
    assert lin[(1, "social")] == pytest.approx(0.25) and lin[(1, "direct")] == pytest.approx(0.5)
    assert pos[(1, "social")] == pytest.approx(0.4)
    assert pos[(1, "email")] == pytest.approx(0.1)
    assert pos[(1, "direct")] == pytest.approx(0.5)
    assert first[(2, "email")] == 1 and last[(2, "social")] == 1 and lnd[(2, "social")] == 1
    assert lin[(2, "email")] == pytest.approx(0.5) and pos[(2, "social")] == pytest.approx(0.5)
    assert lnd[(3, "direct")] == 1 and lin[(3, "direct")] == 1 and pos[(3, "direct")] == 1
    # a converted journey without touches: only last non-direct credits it (to direct)
    assert lnd[(4, "direct")] == 1
    assert all(k[0] != 4 for k in list(last) + list(first) + list(lin) + list(pos))
    # unconverted journeys earn nothing
    assert all(k[0] not in (5, 7) for k in list(last) + list(lnd))


def test_unknown_model_raises(journeys):
    with pytest.raises(ValueError):
        A.model_credit(A.journey_paths(journeys), "u_shaped")


def test_credit_sums_to_one_and_reconciles(journeys):
    paths = A.journey_paths(journeys)
    for model in ("linear", "position"):
        sums = A.model_credit(paths, model).groupBy("journey_id").agg(F.sum("credit").alias("s")).collect()
        assert all(abs(r["s"] - 1.0) < 1e-12 for r in sums)
    rec = {r["model"]: r for r in A.reconciliation(paths).collect()}
    assert rec["last_nondirect_touch_point"]["balanced"]
    assert rec["last_touch_point"]["uncredited"] == 1.0 and not rec["last_touch_point"]["balanced"]
    assert rec["linear"]["conversions"] == 5
    untouched = A.untouched_conversions(paths).first()[0]
    assert untouched == 1


def test_channel_credit_grid_and_vocabulary(journeys):
    paths = A.journey_paths(journeys)
    cc = A.channel_credit(paths)
    chans = {r["channel"] for r in cc.collect()}
    assert chans == {"social", "direct", "email", "banner", "seo"}
    assert cc.count() == 5 * 5
    banner = [r["conversions"] for r in cc.where(F.col("channel") == "banner").collect()]
    assert banner == [0.0] * 5
    vocab = {r["channel"]: r for r in A.channel_vocabulary(paths).collect()}
    assert vocab["direct"]["n_touches"] == 4
    assert vocab["direct"]["n_journeys"] == 3
    assert vocab["banner"]["n_converted"] == 0
    assert all(r["n_converted"] <= r["n_journeys"] <= r["n_touches"] for r in vocab.values())


# Credit per tier and spend from the published last-touch table (paid channels spend
# 1000, 2000 and 3000 by tier; organic_search and direct spend nothing).
GOLDEN_CREDIT = {
    "referral": (1211, 2107, 2696),
    "social": (625, 1060, 1275),
    "display": (528, 818, 946),
    "email": (281, 555, 655),
    "paid_search": (176, 347, 481),
    "organic_search": (2, 4, 5),
    "direct": (1, 1, 5),
}


@pytest.fixture(scope="module")
def golden_marginal(spark):
    credit = spark.createDataFrame(
        [("last_touch_point", t + 1, ch, float(v[t])) for ch, v in GOLDEN_CREDIT.items() for t in range(3)],
        "model string, tier int, channel string, conversions double",
    )
    paid = ["referral", "social", "display", "email", "paid_search"]
    spend = spark.createDataFrame(
        [(t, ch, 1000.0 * t if ch in paid else 0.0) for t in (1, 2, 3) for ch in GOLDEN_CREDIT],
        "tier int, channel string, spend double",
    )
    return A.marginal_cac(credit, spend)


def test_golden_marginal_cac(golden_marginal):
    got = {(r["channel"], r["tier"]): r["marginal_cac"] for r in golden_marginal.collect()}
    expected = {
        "referral": (0.8258, 1.1161, 1.6978),
        "social": (1.6000, 2.2989, 4.6512),
        "display": (1.8939, 3.4483, 7.8125),
        "email": (3.5587, 3.6496, 10.0000),
        "paid_search": (5.6818, 5.8480, 7.4627),
        "organic_search": (0.0, 0.0, 0.0),
    }
    for ch, vals in expected.items():
        for t, v in enumerate(vals, start=1):
            assert got[(ch, t)] == pytest.approx(v, abs=5e-5)
    assert got[("direct", 1)] == 0.0 and got[("direct", 2)] is None and got[("direct", 3)] == 0.0


def test_golden_budget_allocation(golden_marginal):
    plan = {r["channel"]: r for r in A.budget_allocation(golden_marginal, 11000).collect()}
    assert {c: r["spend"] for c, r in plan.items()} == {
        "referral": 3000.0, "social": 3000.0, "display": 2000.0, "email": 2000.0, "paid_search": 1000.0,
    }
    assert sum(r["conversions"] for r in plan.values()) == 5520.0


def test_cumulative_equals_levels(golden_marginal):
    cum = {(r["channel"], r["tier"]): r for r in A.cumulative_cac(golden_marginal).collect()}
    assert cum[("referral", 3)]["cum_conversions"] == 2696.0
    assert cum[("referral", 3)]["cum_spend"] == 3000.0
    assert cum[("direct", 2)]["average_cac"] == 0.0


def test_cac_report_is_wide(golden_marginal):
    report = A.cac_report(golden_marginal, [1, 2, 3])
    assert report.columns[:5] == ["model", "channel", "marginal_conversions_t1", "marginal_spend_t1", "marginal_CAC_t1"]
    assert report.count() == len(GOLDEN_CREDIT)


def test_average_cac_zero_rules(spark):
    credit = spark.createDataFrame(
        [("m", "paid", 0.0), ("m", "free", 0.0), ("m", "x", 4.0)], "model string, channel string, conversions double"
    )
    spend = spark.createDataFrame(
        [(1, "paid", 10.0), (1, "free", 0.0), (1, "x", 2.0), (2, "x", 6.0)], "tier int, channel string, spend double"
    )
    got = {r["channel"]: r["average_cac"] for r in A.average_cac(credit, spend).collect()}
    assert got == {"paid": 0.0, "free": None, "x": 2.0}


def test_path_length_mix(journeys):
    got = {(r.n_touches, r.first_channel): (r.journeys, r.conversions) for r in A.path_length_mix(A.journey_paths(journeys)).collect()}
    assert got == {
        (4, "social"): (1, 1), (2, "email"): (1, 1), (1, "direct"): (1, 1), (0, None): (2, 1),
        (2, "banner"): (1, 0), (3, "seo"): (1, 1),
    }


def test_tier_without_spend_entries_keeps_its_conversions(spark, journeys):
    raw = spark.createDataFrame([("tier1", "{'email': 5.0}"), ("tier2", "not a dictionary")], "tier string, spend string")
    rows, _ = parse_spend(raw, "made up")
    credit = A.tier_credit(A.journey_paths(journeys), rows, tiers=spend_tiers(raw))
    per_tier = {r["tier"]: r["n"] for r in credit.where("model = 'last_nondirect_touch_point'").groupBy("tier").agg(F.sum("conversions").alias("n")).collect()}
    assert per_tier == {1: 3, 2: 2}


def test_position_credit_names_middle_channels_without_weight(journeys):
    got = credits(A.model_credit(A.journey_paths(journeys), "position", first_weight=0.5, last_weight=0.5))
    assert got[(1, "email")] == 0 and got[(1, "social")] == 0.5
