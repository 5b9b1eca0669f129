"""Customer journeys from a raw log of site events.

A journey is a user's touches up to a purchase; a long pause also ends it.  One user may
hold much of the log, so events are ordered within a user's days, and only one row per
user and day is compared across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import trim_space
from funnelscope.plans.attribution import channel_credit
from funnelscope.session import job_dir
from funnelscope.sources.sinks import write_and_read, write_table
from funnelscope.sources.tables import table_path

TOUCHES = ("view", "click", "signup")
PURCHASE = "purchase"
GAP_HOURS = 24


def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``; the quarantine adds the ``reason``, the first missing column."""
    missing = F.coalesce(*(F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in ("ts", "user_id", "event_type")))
    tagged = events.withColumn("reason", missing)
    return tagged.where("reason is null").drop("reason"), tagged.where("reason is not null")


def build_journeys(valid: DataFrame, gap_hours: float = GAP_HOURS) -> DataFrame:
    """One row per journey: its number, times, outcome and ordered touch types.

    Events that are equal in every column count once; types other than touches and
    purchases are ignored.
    """
    kind = F.lower(trim_space("event_type"))
    steps = valid.where(kind.isin(*TOUCHES, PURCHASE)).distinct()
    steps = steps.select("user_id", F.to_date("ts").alias("day"), F.struct("ts", "event_id", kind.alias("kind")).alias("step"))
    in_day = Window.partitionBy("user_id", "day").orderBy("step")
    days = Window.partitionBy("user_id").orderBy("day")

    last = steps.groupBy("user_id", "day").agg(F.max("step").alias("last"))
    earlier = last.select("user_id", "day", F.lag("last").over(days).alias("earlier"))
    before = F.coalesce(F.lag("step").over(in_day), "earlier")
    pause = F.col("step.ts") - F.col("before.ts") > F.make_dt_interval(secs=F.lit(gap_hours * 3600))
    begins = F.col("before").isNull() | (F.col("before.kind") == PURCHASE) | pause
    marked = (
        steps.join(earlier, ["user_id", "day"])
        .withColumn("before", before)
        .withColumn("begins", begins.cast("int"))
        .withColumn("in_day", F.sum("begins").over(in_day))
    )
    begun = marked.groupBy("user_id", "day").agg(F.sum("begins").alias("n"))
    offsets = begun.select("user_id", "day", (F.sum("n").over(days) - F.col("n")).alias("offset"))
    journeys = (
        marked.join(offsets, ["user_id", "day"])
        .groupBy("user_id", (F.col("offset") + F.col("in_day")).cast("int").alias("journey"))
        .agg(F.array_sort(F.collect_list("step")).alias("steps"))
    )
    path = F.filter(F.col("steps.kind"), lambda k: k != PURCHASE)
    return journeys.select(
        "user_id",
        "journey",
        F.col("steps")[0]["ts"].alias("started"),
        F.element_at("steps", -1)["ts"].alias("ended"),
        F.array_contains("steps.kind", PURCHASE).alias("converted"),
        path.alias("path"),
        F.size(path).alias("n_touches"),
    )


def journey_build_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write ``quarantine``, ``journeys`` and ``touch_credit``; return the journeys.

    ``touch_credit`` holds conversions per touch type under the five attribution models.
    """
    out = output_dir or job_dir(spark, "journey_build_job")
    valid, quarantine = split_events(spark.read.parquet(table_path(data_dir, "events")))
    write_table(quarantine, f"{out}/quarantine")
    journeys = write_and_read(spark, build_journeys(valid), f"{out}/journeys")
    paths = journeys.withColumns({"journey_id": F.struct("user_id", "journey"), "tier": F.lit(None).cast("int")})
    write_table(channel_credit(paths), f"{out}/touch_credit")
    return journeys
