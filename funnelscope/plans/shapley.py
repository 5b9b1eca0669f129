"""Fair channel credit: what each channel adds to the others, averaged over every order.

Journeys are counted by their set of channels.  What a group of channels would convert is a
sum over journeys, each judged by the channels that the group leaves it; so the averages can
be taken journey set by journey set, over the subsets of that set alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import safe_div
from funnelscope.plans.attribution import journey_paths
from funnelscope.sources.tables import read_table

#: Factorials up to here fit into 64 bits.
MOST_CHANNELS = 20


def channel_sets(paths: DataFrame) -> DataFrame:
    """``channels``, ``journeys`` and ``conversions`` per set of channels met in journeys with a touch."""
    channels = F.array_sort(F.array_distinct("path"))
    return paths.where(F.size("path") > 0).groupBy(channels.alias("channels")).agg(
        F.count("*").alias("journeys"), F.count_if("converted").alias("conversions")
    )


def _weight(before: Column, players: Column) -> Column:
    """Share of all orders in which exactly ``before`` given players stand before a given one."""
    return F.factorial(before) * F.factorial(players - before - 1) / F.factorial(players)


def shapley_credit(paths: DataFrame) -> DataFrame:
    """``channel, conversions, share``: conversions sum to the converted journeys with a touch.

    A channel that keeps journeys from converting has negative conversions.  A journey with
    more than 20 different channels is an error.
    """
    sets = channel_sets(paths)
    rates = sets.where("conversions > 0").select(
        F.col("channels").alias("group"), (F.col("conversions") / F.col("journeys")).alias("rate")
    )
    last = F.when(F.size("channels") <= MOST_CHANNELS, F.expr("shiftleft(1, size(channels)) - 1")).otherwise(
        F.raise_error(F.lit(f"a journey has more than {MOST_CHANNELS} channels"))
    )
    subsets = sets.select("channels", "journeys", F.explode(F.sequence(F.lit(1), last.cast("int"))).alias("bits"))
    members = F.expr("filter(channels, (c, i) -> getbit(bits, i) = 1)")
    joined = subsets.withColumn("group", members).join(rates, "group", "left")

    inside, players = F.size("group"), F.size("channels")
    gained, missed = _weight(inside - 1, players), -_weight(inside, players)
    credit = F.when(F.array_contains("group", F.col("channel")), gained).otherwise(missed)
    value = F.col("journeys") * F.coalesce("rate", F.lit(0.0))
    channels = joined.select("journeys", "rate", "group", "channels", F.explode("channels").alias("channel"))
    credited = channels.groupBy("channel").agg(F.sum(credit * value).alias("conversions"))
    return credited.withColumn("share", safe_div(F.col("conversions"), F.sum("conversions").over(Window.partitionBy())))


def attr_shapley(spark: SparkSession, data_dir: str) -> DataFrame:
    return shapley_credit(journey_paths(read_table(spark, data_dir, "journeys")))
