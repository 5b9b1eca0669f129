"""Revenue of the next months per plan, and the leave rate at which a price rise stops paying."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.plans.churn import membership
from funnelscope.session import job_dir
from funnelscope.sources.sinks import write_table
from funnelscope.sources.tables import read_table

MONTHS = 12
PRICE_CHANGE = 0.1
#: Halvings of the interval from 0 to 1 that leave no double in between.
HALVINGS = 60


def months_paid(leave_rate: Column, months: int = MONTHS) -> Column:
    """Months that a subscriber pays for on average within the next ``months``."""
    total = F.lit(0.0)
    for _ in range(months):
        total = (1 - leave_rate) * (1 + total)
    return total


def break_even_rate(leave_rate: Column, price_change: float, months: int = MONTHS) -> Column:
    """Leave rate at which changed prices earn what today's do at ``leave_rate``; null if none does."""
    if price_change <= -1:
        raise ValueError("price_change must be above -1: prices stay positive")

    def halve(state: Column, _: Column) -> Column:
        middle = (state["low"] + state["high"]) / 2
        earns_more = months_paid(middle, months) > state["wanted"]
        return F.struct(
            F.when(earns_more, middle).otherwise(state["low"]).alias("low"),
            F.when(earns_more, state["high"]).otherwise(middle).alias("high"),
            state["wanted"].alias("wanted"),
        )

    wanted = months_paid(leave_rate, months) / (1 + price_change)
    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"), wanted.alias("wanted"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve, lambda s: s["high"])
    return F.when(wanted <= months, found)


def revenue_forecast(members: DataFrame, price_change: float = PRICE_CHANGE, months: int = MONTHS) -> DataFrame:
    """Expected subscribers and revenue per plan for the ``months`` after the last one seen.

    ``members`` has ``plan_type``, ``monthly_price``, ``cohort`` and ``left_in``, the months of
    joining and leaving (null: still subscribed).
    """
    stayed = F.col("left_in").isNull()
    groups = members.groupBy("plan_type", "cohort", "left_in").agg(
        F.count("*").alias("n"), F.sum("monthly_price").alias("price"), F.count("monthly_price").alias("priced")
    )
    last = groups.agg(F.max(F.greatest("cohort", "left_in")).alias("last"))  # one row
    at_risk = F.months_between(F.coalesce("left_in", "last"), "cohort") + 1
    plans = groups.crossJoin(F.broadcast(last)).groupBy("plan_type", "last").agg(
        (F.coalesce(F.sum(F.when(~stayed, F.col("n"))), F.lit(0)) / F.sum(F.col("n") * at_risk)).alias("leave_rate"),
        F.coalesce(F.sum(F.when(stayed, F.col("n"))), F.lit(0)).alias("staying"),
        F.try_divide(F.sum(F.when(stayed, F.col("price"))), F.sum(F.when(stayed, F.col("priced")))).alias("mean_price"),
    )
    rated = plans.withColumn("break_even_rate", break_even_rate(F.col("leave_rate"), price_change, months))
    ahead = rated.select("*", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("h"))
    expected = F.col("staying") * F.pow(1 - F.col("leave_rate"), F.col("h"))
    return ahead.select(
        "plan_type",
        F.add_months("last", F.col("h")).alias("month"),
        "leave_rate",
        expected.alias("expected_subscribers"),
        F.when(F.col("staying") == 0, F.lit(0.0)).otherwise(expected * F.col("mean_price")).alias("revenue"),
        "break_even_rate",
    )


def revenue_forecast_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, price_change: float = PRICE_CHANGE
) -> DataFrame:
    """Twelve months of revenue per plan; writes ``left_out``, the subscribers not counted by reason."""
    members = membership(read_table(spark, data_dir, "subscribers"), keep=("plan_type", "monthly_price"))
    left_out = members.where("reason is not null").groupBy("reason").agg(F.count("*").alias("subscribers"))
    write_table(left_out, f"{output_dir or job_dir(spark, 'revenue_forecast_job')}/left_out")
    return revenue_forecast(members.where("reason is null"), price_change)
