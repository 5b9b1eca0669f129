import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelscope.plans import exchange
from funnelscope.sources.csv import read_csv, write_csv

# Made-up texts that CSV readers like to change.
TEXTS = [
    None, "", " ", " padded ", "\ttab\t", 'say "hi"', '"', '""', "a,b", "back\\slash", "\\", '\\"', "two\nlines", "\r\n", "\r",
    "a\rb", "é 😀", "null", "NULL", "NaN", "#", "# comment", "'", "\n", "x\\", "0", " ",
]


def test_every_value_survives_csv(spark, out_dir):
    rows = [(i, t, -0.0 if i % 3 else 0.1 + 0.2, dt.datetime(2020, 3, 1, 4, 5, 6, i), i % 2 == 0) for i, t in enumerate(TEXTS)]
    rows += [(None, None, float("nan"), None, None), (None, None, float("inf"), None, None), (1, "", -1e-300, None, None)] * 2
    df = spark.createDataFrame(rows, "n bigint, text string, x double, at timestamp, yes boolean")
    for name, source in {"all": df, "first": df.select("text", "n")}.items():
        write_csv(source, f"{out_dir}/{name}")
        write_csv(source, f"{out_dir}/{name}")  # replaces
        assert exchange.differences(source, read_csv(spark, f"{out_dir}/{name}", source.schema)).collect() == []
    with pytest.raises(ValueError):
        write_csv(df.select("text"), f"{out_dir}/one")


def test_differences_count_repeats(spark):
    one, two = (spark.createDataFrame([("a",)] * n + [(None,)], "c string") for n in (2, 3))
    assert [tuple(r) for r in exchange.differences(one, two).collect()] == [("a", -1)]


def test_profile_counts_values(spark):
    rows = [(0.0, "a"), (-0.0, None), (float("nan"), ""), (float("nan"), "a"), (None, "b")]
    df = spark.createDataFrame(rows, "x double, t string")
    got = {r.column_name: tuple(r)[2:] for r in exchange.column_profile(df, "made_up").collect()}
    assert got == {"x": (5, 1, 2), "t": (5, 1, 3)}
    empty = spark.createDataFrame([], T.StructType([T.StructField("x", T.LongType())]))
    assert [tuple(r) for r in exchange.column_profile(empty, "none").collect()] == [("none", "x", 0, 0, 0)]


def test_exchange_of_all_tables(spark, odd_dir, out_dir):
    profile = exchange.csv_exchange_job(spark, odd_dir, out_dir)
    assert profile.count() == profile.select("table_name", "column_name").distinct().count()
    for name in exchange.TABLES:
        assert spark.read.parquet(f"{out_dir}/differences/{name}").count() == 0


def test_differences_name_only_changed_rows(spark):
    # made-up rows: a null changes its column, an empty text becomes null, one row is lost
    same = [(i, str(i), None, -0.0) for i in range(3000)]
    schema = "n bigint, a string, b string, x double"
    source = spark.createDataFrame([*same, (1, "v", None, 0.0), (2, "", "w", 0.0), (3, "lost", None, 0.0)], schema)
    loaded = spark.createDataFrame([*same[::-1], (1, None, "v", 0.0), (2, None, "w", 0.0)], schema)
    assert {tuple(r) for r in exchange.differences(source, loaded).collect()} == {
        (1, "v", None, 0.0, 1), (1, None, "v", 0.0, -1), (2, "", "w", 0.0, 1), (2, None, "w", 0.0, -1), (3, "lost", None, 0.0, 1),
    }


def test_equal_tables_are_compared_without_moving_their_rows(spark, out_dir):
    df = spark.range(20_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    df.write.parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    found = exchange.differences(rows, rows)
    assert found.collect() == []
    assert found.inputFiles() == []
