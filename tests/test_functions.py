import math
import random

import pytest
from pyspark.sql import functions as F

from funnelscope.functions.columns import (
    clean_label,
    grid_index_below,
    keyed_uniform,
    strict_date,
    strict_timestamp_ntz,
)
from funnelscope.functions.stats import (
    normal_quantile,
    normal_two_sided_p,
    normal_upper_tail,
    student_t_cdf,
    student_t_quantile,
)


def test_normal_tails_match_erfc(spark):
    zs = [i / 8 for i in range(-80, 81)] + [1.299845615246759, 2.829219691920751, 37.5, -37.5]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    rows = df.select("z", normal_two_sided_p(F.col("z")).alias("p2"), normal_upper_tail(F.col("z")).alias("p1")).collect()
    for r in rows:
        assert abs(r["p2"] - math.erfc(abs(r["z"]) / math.sqrt(2))) < 1e-12
        assert abs(r["p1"] - 0.5 * math.erfc(r["z"] / math.sqrt(2))) < 1e-12


def test_published_p_values(spark):
    df = spark.createDataFrame([(1.299845615246759,), (2.829219691920751,)], "z double")
    p = [r[0] for r in df.select(normal_two_sided_p(F.col("z"))).collect()]
    assert p[0] == pytest.approx(0.19365388787682258, abs=1e-12)
    assert p[1] == pytest.approx(0.004666165563967706, abs=1e-12)


def test_null_z_gives_null_p(spark):
    df = spark.createDataFrame([(None,)], "z double")
    assert df.select(normal_two_sided_p(F.col("z"))).first()[0] is None


def test_quantiles():
    assert normal_quantile(0.975) == pytest.approx(1.959963984540054, abs=1e-14)
    assert student_t_quantile(0.975, 10) == pytest.approx(2.2281388519649385, abs=1e-10)
    assert student_t_quantile(0.975, 1) == pytest.approx(12.706204736174707, abs=1e-8)
    assert student_t_quantile(0.025, 30) == pytest.approx(-2.0422724563012373, abs=1e-10)
    assert student_t_cdf(0.0, 7) == pytest.approx(0.5)


def test_grid_index_matches_brute_force(spark):
    rng = random.Random(7)
    xs = [i / 100 for i in range(-2, 103)] + [rng.random() for _ in range(300)]
    xs += [0.29, 0.57, 0.58, 1.0, 1.5, -0.3, 0.1 + 0.2, 0.07 * 100 / 100]
    df = spark.createDataFrame([(x,) for x in xs] + [(None,)], "x double")
    rows = df.select(
        "x",
        grid_index_below(F.col("x")).alias("strict"),
        grid_index_below(F.col("x"), inclusive=True).alias("incl"),
    ).collect()
    for r in rows:
        if r["x"] is None:
            assert r["strict"] is None
            continue
        assert r["strict"] == sum(1 for i in range(100) if i / 100 < r["x"])
        assert r["incl"] == sum(1 for i in range(100) if i / 100 <= r["x"])


def test_keyed_uniform_is_layout_independent(spark):
    df = spark.range(5000).withColumn("u", keyed_uniform(11, "id"))
    a = {r["id"]: r["u"] for r in df.collect()}
    b = {r["id"]: r["u"] for r in spark.range(5000).repartition(7).withColumn("u", keyed_uniform(11, "id")).collect()}
    assert a == b
    values = list(a.values())
    assert all(0.0 <= v < 1.0 for v in values)
    assert abs(sum(values) / len(values) - 0.5) < 0.02
    other = {r["id"]: r["u"] for r in spark.range(5000).withColumn("u", keyed_uniform(12, "id")).collect()}
    assert other != a


def test_cleaning_and_strict_parsing(spark):
    df = spark.createDataFrame(
        [(" Social ", "2020-08-01", "2019-01-02 03:04:05"),
         ("DIRECT", "2020/08/01", "2019-01-02 03:04:05.123456"),
         ("", "2020-02-30", "2019-01-02 03:04:05.1234567"),
         ("  ", "01-08-2020", "2019-13-02 03:04:05"),
         (None, None, None)],
        "label string, d string, t string",
    )
    rows = df.select(
        clean_label("label").alias("c"), strict_date("d").alias("d"), strict_timestamp_ntz("t").alias("t")
    ).collect()
    assert [r["c"] for r in rows] == ["social", "direct", None, None, None]
    assert [r["d"] is not None for r in rows] == [True, False, False, False, False]
    assert [r["t"] is not None for r in rows] == [True, True, False, False, False]
    assert rows[1]["t"].microsecond == 123456


def test_only_exactly_written_dates_count(spark):
    # layouts of ten characters or so that a cast alone would take or that resemble a date
    texts = ["2020-08-01", "0000-01-01", "2020-8-01 ", " 2020-8-01", "2020-08-1 ", "2020-08-1T", "12020-8-01", "2020-8-01T", "2020-08-01\n", "2020-08-01T01", "+2020-08-01", "2020-08", "1900-02-29"]
    rows = spark.createDataFrame([(t,) for t in texts], "d string").where(strict_date("d").isNotNull()).collect()
    assert [r.d for r in rows] == ["2020-08-01", "0000-01-01"]
