"""Mined URL rules against all combinations of tokens, and on deep paths."""

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from funnelscope.llm import url_rules

LABELS = "doc_id bigint, quality int, toxic int"


def test_pages_that_share_a_deep_path(spark):
    deep = "/".join(f"part{chr(97 + i)}" for i in range(20)) + "/" + "/".join(f"more{chr(97 + i)}" for i in range(10))
    urls = [(i, f"http://{'bad' if i < 40 else 'good'}.org/{deep}/{i}") for i in range(80)]
    pages = spark.createDataFrame(urls + [(90, "http://bad.org/new"), (91, "http://good.org/new")], "page_id bigint, url string")
    labels = spark.createDataFrame([(i, int(i >= 20), 0) for i in range(60) if i < 20 or i >= 40], LABELS)
    blocked = {r.page_id for r in url_rules.judge(pages, labels).where("verdict = 'block'").collect()}
    assert blocked == {*range(40), 90}


def test_rules_equal_all_combinations(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(600):
        parts = [f"t{chr(97 + int(p))}" for p in np.flatnonzero(rng.random(6) < 0.4)]
        bad = ("ta" in parts and "tc" in parts) or rng.random() < 0.15
        rows.append((i, parts + (["twin"] if "ta" in parts else []), bool(bad)))
    pages = spark.createDataFrame([(i, t) for i, t, _ in rows], "page_id bigint, tokens array<string>")
    labels = spark.createDataFrame([(i, int(not bad), None) for i, _, bad in rows if i < 500], LABELS)
    got = {r.page_id for r in url_rules.mined_pages(pages, labels).collect()}
    tokens = sorted({t for _, ts, _ in rows for t in ts})
    rules = []
    for n in range(1, len(tokens) + 1):
        for combination in map(set, combinations(tokens, n)):
            labelled = [bad for i, ts, bad in rows if i < 500 and combination <= set(ts)]
            if sum(labelled) >= url_rules.MIN_PAGES and sum(labelled) / len(labelled) >= url_rules.MIN_CONFIDENCE:
                rules.append(combination)
    assert rules and got == {i for i, ts, _ in rows if any(r <= set(ts) for r in rules)}


def test_no_labels_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x"), (None, None)], "page_id bigint, url string")
    none = spark.createDataFrame([], LABELS)
    assert {r.verdict for r in url_rules.judge(pages, none).collect()} == {"allow"}
    assert url_rules.judge(pages.where(F.lit(False)), none).count() == 0
