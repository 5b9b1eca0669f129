"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import uuid

import duckdb

TABLES = (
    "ab_trial",
    "journeys",
    "journey_spend",
    "tier_spend",
    "subscribers",
    "subscriber_tiers",
    "transactions",
    "churn_subscribers",
)


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row, idx):
    return tuple("" if row[i] is None else str(row[i]) for i in idx)


def assert_rows_match(spark_df, expected_cols, expected_rows, keys, rel=1e-9, abs_=1e-9):
    got_cols = spark_df.columns
    assert got_cols == list(expected_cols), (got_cols, expected_cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected_rows), (len(got), len(expected_rows))
    idx = [got_cols.index(k) for k in keys]
    got_map = {_key(r, idx): r for r in got}
    assert len(got_map) == len(got), "key is not unique in the result"
    for exp in expected_rows:
        k = _key(exp, idx)
        assert k in got_map, f"missing key {k}"
        g = got_map[k]
        for c, a, b in zip(got_cols, g, exp):
            assert _close(a, b, rel, abs_), (k, c, a, b)


def jobs_of(spark, action) -> int:
    """How many Spark jobs ``action`` starts."""
    group = f"jobs-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, "")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
