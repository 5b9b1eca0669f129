import os

import pytest

from funnelscope.plans import erasure, experiments, visitors
from funnelscope.sources.tables import table_path


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erasure_keeps_every_experiment_result(spark, data_root, out_dir, folder):
    source = os.path.join(data_root, folder)
    before = "2020-02-01"
    report = {r.table_name: r for r in erasure.subscriber_erasure_job(spark, source, out_dir, before).collect()}
    assert set(report) == {"subscribers", "subscriber_tiers", "visitor_accounts", "ab_trial"}
    assert all(r.rows_after == r.rows_before - r.deleted for r in report.values())
    assert report["subscribers"].deleted > 0 and report["ab_trial"].deleted == 0

    def table(folder, name):
        return spark.read.parquet(table_path(folder, name))

    gone = {r.subid for r in table(source, "subscribers").where("not current_sub_TF and cancel_date < '2020-02-01'").collect()}
    old = {r.visitor_id for r in table(source, "visitor_accounts").collect() if r.subid in gone}
    for name in ("subscribers", "subscriber_tiers", "visitor_accounts"):
        assert rows(table(out_dir, name)) == sorted(str(r) for r in table(source, name).collect() if r.subid not in gone)
    exposures, copied = table(source, "ab_trial"), table(out_dir, "ab_trial")
    known, ids = ({r.id for r in t.select("id").collect()} for t in (exposures, copied))
    assert not ids & old and len(ids) == len(known) and known - ids == known & old
    assert report["ab_trial"].replaced == sum(r.id in old for r in exposures.select("id").collect())
    assert rows(exposures.drop("id")) == rows(copied.drop("id"))
    for query in (experiments.ab_monthly_summary, visitors.ab_assignment_check):
        assert rows(query(spark, source)) == rows(query(spark, out_dir))


def test_who_is_erased(spark):
    subscribers = [
        (1, False, "2019-12-31"), (2, False, "2020-01-01"), (3, True, "2019-01-01"), (4, False, None),
        (5, False, "2019-02-30"), (6, None, "2019-01-01"), (7, False, "2019-05-01 10:00:00"),
    ]
    df = spark.createDataFrame(subscribers, "subid bigint, current_sub_TF boolean, cancel_date string")
    assert sorted(r.subid for r in erasure.erased_subscribers(df).collect()) == [1, 7]


def test_replacements_are_one_to_one_and_differ_by_key():
    numbers = [*range(-500, 500), 2**63 - 1, -(2**63)]
    first, second = ([erasure.permuted(n, key) for n in numbers] for key in (b"a", b"b"))
    assert len(set(first)) == len(numbers) and not set(first) & set(second)
    assert all(-(2**63) <= n < 2**63 for n in first)


def test_new_ids_avoid_taken_ones(spark, monkeypatch):
    keys = iter([b"first", b"second"])
    monkeypatch.setattr(erasure.secrets, "token_bytes", lambda n: next(keys))
    taken = spark.createDataFrame([(1,), (erasure.permuted(1, b"first"),)], "id bigint")
    got = erasure.replacement_ids(spark.createDataFrame([(1,)], "id bigint"), taken).first()
    assert tuple(got) == (1, erasure.permuted(1, b"second"))
