import datetime as dt
import random

import pytest

from funnelscope.plans import journeys as J
from funnelscope.plans.removal import removal_effect

PATHS = "journey_id bigint, converted boolean, path array<string>"


def test_removal_effect_by_hand(spark):
    rows = [(1, True, ["a", "b"]), (2, True, ["b"]), (3, False, ["a"]), (4, True, [])]
    got = {r.channel: (r.removal_effect, r.conversions) for r in removal_effect(spark.createDataFrame(rows, PATHS)).collect()}
    assert got["a"] == pytest.approx((0.5, 2 / 3)) and got["b"] == pytest.approx((1, 4 / 3))
    lost = spark.createDataFrame([(1, False, ["a", "a"]), (2, None, ["a"])], PATHS)
    assert [tuple(r) for r in removal_effect(lost).collect()] == [("a", None, 0.0)]
    assert removal_effect(lost.limit(0)).count() == 0


def test_journeys_match_a_walk_over_each_user(spark):
    # made-up events: nulls, repeats, equal times and unknown types among them
    rng, start = random.Random(5), dt.datetime(2024, 1, 1)
    kinds = ["view", " Click", "SIGNUP ", "purchase", "error", None]
    rows = [
        (rng.choice([None, *range(50)]), start + dt.timedelta(hours=rng.randrange(0, 400, 4)), rng.choice([None, 1, 1, 1, 2, 3]), rng.choice(kinds), 1.0)
        for _ in range(600)
    ]
    rows += rows[:50] + [(1, None, 1, "view", 1.0)]
    events = spark.createDataFrame(rows, "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double")
    valid, bad = J.split_events(events)
    assert valid.count() + bad.count() == len(rows)
    assert {r.reason for r in bad.select("reason").collect()} == {"missing_ts", "missing_user_id", "missing_event_type"}
    expected = []
    for user in (1, 2, 3):
        steps = sorted(
            (ts, -1 if i is None else i, kind.strip().lower())
            for i, ts, u, kind, _ in set(rows)
            if u == user and ts and kind and kind != "error"
        )
        groups = []
        for step in steps:
            if not groups or groups[-1][-1][2] == "purchase" or step[0] - groups[-1][-1][0] > dt.timedelta(hours=24):
                groups.append([])
            groups[-1].append(step)
        for number, group in enumerate(groups, 1):
            path = [k for _, _, k in group if k != "purchase"]
            expected.append((user, number, group[0][0], group[-1][0], group[-1][2] == "purchase", path, len(path)))
    assert sorted(map(tuple, J.build_journeys(valid).collect())) == expected


def test_journey_job_writes_its_tables(spark, small_dir, out_dir):
    built = J.journey_build_job(spark, small_dir, out_dir)
    assert spark.read.parquet(f"{out_dir}/journeys").count() == built.count()
    credit = spark.read.parquet(f"{out_dir}/touch_credit").where("model = 'last_nondirect_touch_point'")
    assert credit.groupBy().sum("conversions").first()[0] == built.where("converted").count()
