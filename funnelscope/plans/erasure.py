"""Erase long-gone subscribers from every table that can identify them.

Exposures stay, so that experiment results do not change, but the visitor ids of erased
subscribers are replaced.  New ids come from a keyed permutation: different visitors never
share one, and a lost task computes the same ids again.  The key is drawn for each run, lives
in memory only and reaches the tasks inside a function, so neither a table nor a query plan
records which id replaced which.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import reduce
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.plans.churn import valid_day
from funnelscope.session import job_dir
from funnelscope.sources.sinks import write_and_read
from funnelscope.sources.tables import table_path

BEFORE = "2020-01-01"
ACCOUNT_TABLES = ("subscribers", "subscriber_tiers", "visitor_accounts")
ROUNDS = 6


def permuted(number: int, key: bytes) -> int:
    """The signed 64-bit number that takes the place of ``number`` under ``key``."""
    left, right = divmod(number % 2**64, 2**32)
    for step in range(ROUNDS):
        mixed = blake2b(right.to_bytes(4, "big"), key=key, salt=bytes([step]), digest_size=4).digest()
        left, right = right, left ^ int.from_bytes(mixed, "big")
    return int.from_bytes(((left << 32) | right).to_bytes(8, "big"), "big", signed=True)


def _replacement(key: bytes) -> Callable:
    @F.pandas_udf("bigint")
    def new_id(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: permuted(int(i), key)).astype("int64")

    return new_id


def erased_subscribers(subscribers: DataFrame, before: str = BEFORE) -> DataFrame:
    """``subid`` of subscribers who left before a day; without a valid date nobody is erased."""
    gone = ~F.col("current_sub_TF") & (valid_day("cancel_date") < F.lit(before).cast("date"))
    return subscribers.where(gone).select("subid").distinct()


def replacement_ids(visitors: DataFrame, taken: DataFrame) -> DataFrame:
    """``id`` and ``new_id`` for every id of ``visitors``; no new id is in ``taken`` (column ``id``)."""
    while True:
        ids = visitors.withColumn("new_id", _replacement(secrets.token_bytes(32))("id"))
        if ids.join(taken.select(F.col("id").alias("new_id")), "new_id", "left_semi").isEmpty():
            return ids


def subscriber_erasure_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, before: str = BEFORE
) -> DataFrame:
    """Copies of the four tables without the erased subscribers; a row of counts per table.

    The copies have the layout of the input folder, so every analysis can read them.  The job
    fails if a copy still holds an erased subscriber or visitor id.
    """
    out = output_dir or job_dir(spark, "subscriber_erasure_job")
    tables = {name: spark.read.parquet(table_path(data_dir, name)) for name in (*ACCOUNT_TABLES, "ab_trial")}
    erased = erased_subscribers(tables["subscribers"], before)
    counts = []
    for name in ACCOUNT_TABLES:
        table = tables[name]
        copy = write_and_read(spark, table.join(erased, "subid", "left_anti").select(*table.columns), table_path(out, name))
        _check_gone(copy, erased, "subid", name)
        counts.append((name, table.count(), table.join(erased, "subid", "left_semi").count(), 0, copy.count()))

    trial, accounts = tables["ab_trial"], tables["visitor_accounts"]
    visitors = accounts.join(erased, "subid", "left_semi").where("visitor_id is not null").select(F.col("visitor_id").alias("id")).distinct()
    id_columns = [trial.select("id"), accounts.select("visitor_id"), *(tables[name].select("subid") for name in ACCOUNT_TABLES)]
    ids = replacement_ids(visitors, reduce(DataFrame.union, id_columns))
    replaced = trial.join(ids, "id", "left").withColumn("id", F.coalesce("new_id", "id")).select(*trial.columns)
    copy = write_and_read(spark, replaced, table_path(out, "ab_trial"))
    _check_gone(copy, visitors, "id", "ab_trial")
    counts.append(("ab_trial", trial.count(), 0, trial.join(visitors, "id", "left_semi").count(), copy.count()))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, deleted bigint, replaced bigint, rows_after bigint")


def _check_gone(copy: DataFrame, erased: DataFrame, column: str, name: str) -> None:
    if not copy.join(erased, column, "left_semi").isEmpty():
        raise RuntimeError(f"the copy of {name} still holds an erased {column}")
