"""Parse per-tier spend dictionaries into long rows.

Spend tables hold one row per tier (``tier1`` ...) and a dictionary written with
single quotes (``{'newsletter': 1200.0, ...}``), channel to spend level.  The
level is the tier's total spend on the channel, not the step from the tier
below.  ``from_json`` reads single-quoted JSON natively, so parsing stays in the
JVM and values keep their float noise (``2099.9999999999995``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.session import job_dir
from funnelscope.sources.sinks import write_table
from funnelscope.sources.tables import read_table

_MAP = "map<string,double>"


def _parsed(spend_raw: DataFrame) -> DataFrame:
    return spend_raw.select(
        F.col("tier").alias("tier_text"),
        F.col("spend").alias("spend_text"),
        F.regexp_extract("tier", r"(\d+)", 1).try_cast("int").alias("tier"),
        F.from_json("spend", _MAP).alias("entries"),
    )


def parse_spend(spend_raw: DataFrame, source: str) -> tuple[DataFrame, DataFrame]:
    """Return ``(rows, rejects)`` for one spend table.

    ``rows``: ``source, tier, channel, spend`` -- one row per dictionary entry.
    ``rejects``: ``source, tier, spend, reason`` -- rows whose text or tier
    name does not parse; they contribute no entries.
    """
    parsed = _parsed(spend_raw)
    ok = F.col("entries").isNotNull() & F.col("tier").isNotNull()
    rows = parsed.where(ok).select(
        F.lit(source).alias("source"),
        "tier",
        F.explode("entries").alias("channel", "spend"),
    )
    rejects = parsed.where(~ok).select(
        F.lit(source).alias("source"),
        F.col("tier_text").alias("tier"),
        F.col("spend_text").alias("spend"),
        F.when(F.col("entries").isNull(), F.lit("bad_dictionary"))
        .otherwise(F.lit("bad_tier"))
        .alias("reason"),
    )
    return rows, rejects


def spend_tiers(spend_raw: DataFrame) -> DataFrame:
    """Every tier number named in a spend table, whether or not its text has entries."""
    return _parsed(spend_raw).where(F.col("tier").isNotNull()).select("tier").distinct()


def parse_spend_tables(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Parse several spend tables, tagging each row with its table name."""
    rows, rejects = zip(*(parse_spend(df, name) for name, df in tables.items()))
    out_rows, out_rejects = rows[0], rejects[0]
    for r in rows[1:]:
        out_rows = out_rows.unionByName(r)
    for r in rejects[1:]:
        out_rejects = out_rejects.unionByName(r)
    return out_rows, out_rejects


def spend_levels(spend_raw: DataFrame) -> DataFrame:
    """``tier, channel, spend`` for a single spend table, bad rows dropped."""
    rows, _ = parse_spend(spend_raw, "spend")
    return rows.drop("source")


def spend_parse(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse both spend tables into ``source, tier, channel, spend`` rows.

    Rows whose text does not parse are written to ``<output_dir>/rejects``
    (default: under the shared folder) and logged; the parsed rows are returned.
    """
    tables = {name: read_table(spark, data_dir, name) for name in ("journey_spend", "tier_spend")}
    rows, rejects = parse_spend_tables(tables)
    out = output_dir or job_dir(spark, "spend_parse")
    write_table(rejects, f"{out}/rejects")
    bad = spark.read.parquet(f"{out}/rejects").count()
    if bad:
        logging.getLogger(__name__).warning("%d spend rows did not parse; see %s/rejects", bad, out)
    return rows
