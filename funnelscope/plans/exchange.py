"""Exchange of the raw tables as CSV files, with a proof that nothing changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelscope.session import job_dir
from funnelscope.sources.csv import read_csv, write_csv
from funnelscope.sources.sinks import write_table
from funnelscope.sources.tables import SCHEMAS, table_path, table_schema

TABLES = ("journeys", *SCHEMAS)
#: Groups of rows that are compared by their fingerprints first.
GROUPS = 1_000


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls and different values of every column, counted in one aggregate.

    NaN is one value, and 0.0 equals -0.0.
    """

    def text(f: T.StructField):
        value = F.col(f.name) + 0.0 if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
        return F.struct(F.lit(f.name).alias("column_name"), value.cast("string").alias("value"))

    values = df.select(F.explode(F.array(*map(text, df.schema))).alias("v")).groupBy("v.column_name", "v.value").count()
    counted = values.groupBy("column_name").agg(
        F.sum("count").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
    names = df.sparkSession.createDataFrame([(table_name, c) for c in df.columns], "table_name string, column_name string")
    return names.join(counted, "column_name", "left").select("table_name", "column_name", "rows", "nulls", "distinct_values").fillna(0)


def fingerprint_parts(columns: list[str]) -> list[Column]:
    """Four numbers of 32 bits that stand for a row; equal rows have equal ones."""
    nulls = [F.isnull(c) for c in columns]  # hashes skip nulls
    hashes = [F.xxhash64(F.lit(salt), *columns, *nulls) for salt in (1, 2)]
    return [part for h in hashes for part in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]


def differences(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows that occur more often on one side, with ``surplus``: source rows less loaded rows.

    Rows are dealt into ``GROUPS`` by content.  Only groups whose summed fingerprints of 128 bits
    differ between the sides are compared row by row, so equal tables are never shuffled.
    """
    both = source.withColumn("surplus", F.lit(1)).union(loaded.withColumn("surplus", F.lit(-1)))
    parts = fingerprint_parts(source.columns)
    group = parts[0] % GROUPS
    sums = both.groupBy(group.alias("group")).agg(
        F.sum("surplus").alias("rows"), *[F.sum(F.col("surplus") * p).alias(f"part{i}") for i, p in enumerate(parts)]
    )
    unequal = [r.group for r in sums.where(" or ".join(f"{c} != 0" for c in sums.columns[1:])).collect()]
    return both.where(group.isin(unequal)).groupBy(*source.columns).agg(F.sum("surplus").alias("surplus")).where("surplus != 0")


def csv_exchange_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every raw table as CSV, load the files and profile what was loaded.

    Writes ``csv/<table>`` and ``differences/<table>``, the rows that did not come back equal.
    """
    out = output_dir or job_dir(spark, "csv_exchange_job")
    profiles = []
    for name in TABLES:
        schema = table_schema(spark, data_dir, name)
        source = spark.read.schema(schema).parquet(table_path(data_dir, name))
        write_csv(source, f"{out}/csv/{name}")
        loaded = read_csv(spark, f"{out}/csv/{name}", schema)
        write_table(differences(source, loaded), f"{out}/differences/{name}")
        profiles.append(column_profile(loaded, name))
    return reduce(DataFrame.union, profiles)
