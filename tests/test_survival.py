import pytest

from funnelscope.plans import churn

SUBSCRIBERS = "subid bigint, current_sub_TF boolean, account_creation_date string, cancel_date string"


def curve(spark, subscribers, tiers):
    stays = churn.tier_stays(spark.createDataFrame(subscribers, SUBSCRIBERS), spark.createDataFrame(tiers, "subid bigint, tier int"))
    return stays, [tuple(r) for r in churn.survival(stays).orderBy("tier", "day").collect()]


def test_survival_by_hand(spark):
    rows = [
        (1, False, "2020-01-01 10:00:00", "2020-01-02"), (2, False, "2020-01-01", "2020-01-04"),
        (3, True, "2020-01-02", None), (4, True, "2020-01-01", "2020-01-02"),  # still subscribed
        (5, False, "2020-01-03", "2020-01-04"),  # alone in its tier
        (6, False, "2020-01-01", None), (7, False, "2020-01-05", "2020-01-02"), (8, True, "2020-02-30", None),
        (9, True, "2019-01-01", None),  # no tier
    ]
    tiers = [(i, 1) for i in (1, 2, 3, 4, 6, 7, 8)] + [(1, 1), (5, 2), (99, 1)]
    stays, got = curve(spark, rows, tiers)
    first = 0.75 * (1 / 12) ** 0.5
    second = 0.375 * (1 / 12 + 1 / 2) ** 0.5
    assert got[0] == pytest.approx((1, 1, 4, 1, 0.75, first))
    assert got[1] == pytest.approx((1, 3, 2, 1, 0.375, second))
    assert got[2:] == [(2, 1, 1, 1, 0.0, 0.0)]
    reasons = {r.reason: r["count"] for r in stays.where("reason is not null").groupBy("reason").count().collect()}
    assert reasons == {"missing_cancel_date": 1, "left_before_joining": 1, "bad_creation_date": 1}


def test_nobody_left(spark):
    assert curve(spark, [(1, True, "2020-01-01", None)], [(1, 1)])[1] == []
    assert curve(spark, [], [])[1] == []
