"""How the marketing budget shifts when surveys instead of tracking say which channel won a subscriber."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import safe_div
from funnelscope.plans.attribution import BUDGET, affordable_steps
from funnelscope.plans.economics import marginal_spend, merge_subscriber_tiers
from funnelscope.session import job_dir
from funnelscope.sources.sinks import write_and_read, write_table
from funnelscope.sources.spend import spend_levels
from funnelscope.sources.tables import read_table

SOURCES = ("technical", "survey")
#: Paid channel that each survey answer stands for; other answers credit nobody.
ANSWERS = {"online search": "search_ads", "social network": "social_feed", "video site": "video_ads"}


def credited(merged: DataFrame, answers: Mapping[str, str] = ANSWERS) -> DataFrame:
    """Current subscribers per source, channel (null: none) and spend tier (null: unknown)."""
    survey = F.lit(None).cast("string")
    for answer, channel in answers.items():
        survey = F.when(F.col("attribution_survey") == answer, channel).otherwise(survey)
    channels = {"technical": F.col("attribution_technical"), "survey": survey}
    by_source = F.explode(F.array(*(F.struct(F.lit(s).alias("source"), channels[s].alias("channel")) for s in SOURCES)))
    current = merged.where("current_sub_TF").select("tier", by_source.alias("c"))
    return current.groupBy("c.source", "c.channel", "tier").agg(F.count("*").alias("subscribers"))


def source_steps(counts: DataFrame, marginal: DataFrame, budget: float = BUDGET) -> DataFrame:
    """The tier steps that ``budget`` pays for under each source, with cost and subscribers won."""
    sources = counts.sparkSession.createDataFrame([(s,) for s in SOURCES], "source string")
    won = F.coalesce("subscribers", F.lit(0))
    steps = (
        marginal.crossJoin(F.broadcast(sources))  # two rows
        .join(counts, ["source", "channel", "tier"], "left")
        .select(
            F.col("source").alias("model"),
            "channel",
            "tier",
            "marginal_spend",
            won.alias("marginal_conversions"),
            safe_div(F.col("marginal_spend"), won).alias("marginal_cac"),
        )
    )
    return affordable_steps(steps, budget).select(
        F.col("model").alias("source"), "channel", "tier", "marginal_spend", F.col("marginal_conversions").alias("subscribers"), "cost"
    )


def budget_shift(steps: DataFrame, channels: DataFrame) -> DataFrame:
    """Spend and subscribers per channel under both sources, 0 where nothing is spent."""

    def total(column: str, source: str):
        return F.sum(F.when(F.col("source") == source, F.col(column)))

    sums = steps.groupBy("channel").agg(
        *(total("marginal_spend", s).alias(f"{s}_spend") for s in SOURCES),
        *(total("subscribers", s).alias(f"{s}_subscribers") for s in SOURCES),
    )
    return channels.join(sums, "channel", "left").fillna(0).withColumn("shift", F.col("survey_spend") - F.col("technical_spend"))


def uncredited(counts: DataFrame, channels: DataFrame) -> DataFrame:
    """Current subscribers per source that it credits to none of the paid ``channels``."""
    paid = channels.withColumn("paid", F.lit(True))
    unpaid = F.when(F.col("paid").isNull(), F.col("subscribers"))
    return counts.join(paid, "channel", "left").groupBy("source").agg(F.coalesce(F.sum(unpaid), F.lit(0)).alias("subscribers"))


def budget_source_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, budget: float = BUDGET
) -> DataFrame:
    """Budget per channel under tracking and under surveys.

    Writes ``steps``, the tier steps taken under each source, and ``uncredited``, the current
    subscribers that a source credits to no paid channel.
    """
    out = output_dir or job_dir(spark, "budget_source_job")
    merged = merge_subscriber_tiers(read_table(spark, data_dir, "subscribers"), read_table(spark, data_dir, "subscriber_tiers"))
    counts = write_and_read(spark, credited(merged), f"{out}/credited")
    marginal = marginal_spend(spend_levels(read_table(spark, data_dir, "tier_spend")))
    channels = marginal.select("channel").distinct()
    write_table(uncredited(counts, channels), f"{out}/uncredited")
    steps = write_and_read(spark, source_steps(counts, marginal, budget), f"{out}/steps")
    return budget_shift(steps, channels)
