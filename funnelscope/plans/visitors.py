"""A/B read-outs by visitor: tests that respect repeated visits, assignment, reach, stopping.

Exposures are reduced to one row per visitor and these to counts of equal visit profiles,
so a visitor id shared by many people is one row after the partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import safe_div
from funnelscope.functions.stats import normal_two_sided_p
from funnelscope.operators.sequential import boundaries
from funnelscope.plans.experiments import ALPHA, valid_exposures
from funnelscope.session import run_dir
from funnelscope.sources.tables import read_table

PLANNED_SHARE = 0.5
LEAST_ERROR = 1e-12
#: Registers of a distinct-count sketch, as a power of two: about 0.8 % standard error.
SKETCH_SIZE = 14
SUMMARY = "month date, variant string, exposures bigint, visitors binary"
PROFILE = ("n_a", "n_b", "buy_a", "buy_b")


def _arms() -> list[Column]:
    a, b = F.col("variant") == "A", F.col("variant") == "B"
    return [
        F.count_if(a).alias("n_a"),
        F.count_if(b).alias("n_b"),
        F.count_if(a & F.col("purchase")).alias("buy_a"),
        F.count_if(b & F.col("purchase")).alias("buy_b"),
    ]


def visit_profiles(trial: DataFrame) -> DataFrame:
    """How many visitors share the same exposures and purchases per arm.

    ``known`` tells visitors with an id from rows without one, each a visitor of its own;
    ``lowest_id`` is the lowest id of a profile.
    """
    known = trial.where("id is not null").groupBy("id").agg(*_arms())
    known = known.groupBy(*PROFILE).agg(F.count("*").alias("visitors"), F.min("id").alias("lowest_id"))
    single = trial.where("id is null").groupBy("variant", "purchase").agg(F.count("*").alias("visitors"))
    flags = [F.coalesce(flag, F.lit(False)).cast("bigint") for flag in (
        F.col("variant") == "A",
        F.col("variant") == "B",
        (F.col("variant") == "A") & F.col("purchase"),
        (F.col("variant") == "B") & F.col("purchase"),
    )]
    single = single.select(*(f.alias(n) for f, n in zip(flags, PROFILE)), "visitors", F.lit(None).cast("bigint").alias("lowest_id"))
    return known.union(single).withColumn("known", F.col("lowest_id").isNotNull())


def visitor_test(trial: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Two-sample z test of B against A whose variance is clustered by visitor.

    One row over all visitors, one without the id that has most rows (of equal ones the lowest).
    """
    profiles = visit_profiles(trial)
    size = F.col("n_a") + F.col("n_b")
    largest = profiles.where("known").agg(F.max(F.struct(size.alias("size"), (-F.col("lowest_id")).alias("id"))).alias("largest"))
    is_largest = F.coalesce(
        F.col("known") & (size == F.col("largest.size")) & (F.col("lowest_id") == -F.col("largest.id")), F.lit(False)
    )
    scopes = F.explode(
        F.array(
            F.struct(F.lit("all").alias("scope"), F.col("visitors").alias("visitors")),
            F.struct(F.lit("without_largest").alias("scope"), (F.col("visitors") - is_largest.cast("int")).alias("visitors")),
        )
    )
    counted = profiles.crossJoin(F.broadcast(largest)).select(*PROFILE, scopes.alias("s")).select(*PROFILE, "s.*")

    sums = [F.sum(F.col(c) * F.col("visitors")).alias(f"sum_{c}") for c in PROFILE]
    totals = counted.groupBy("scope").agg(F.sum("visitors").alias("total"), *sums)  # two rows
    p_a, p_b = safe_div(F.col("sum_buy_a"), F.col("sum_n_a")), safe_div(F.col("sum_buy_b"), F.col("sum_n_b"))
    pull = safe_div(F.col("buy_b") - p_b * F.col("n_b"), F.col("sum_n_b")) - safe_div(
        F.col("buy_a") - p_a * F.col("n_a"), F.col("sum_n_a")
    )
    errors = (
        counted.join(F.broadcast(totals), "scope")
        .groupBy("scope")
        .agg(F.sqrt(F.sum(F.col("visitors") * pull * pull)).alias("std_err"))
    )
    both = trial.sparkSession.createDataFrame([("all",), ("without_largest",)], "scope string")
    rows = both.join(totals, "scope", "left").join(errors, "scope", "left")
    z = F.when(F.col("std_err") >= LEAST_ERROR, (F.col("p_b") - F.col("p_a")) / F.col("std_err"))
    count = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("total", "sum_n_a", "sum_n_b")}
    return (
        rows.select(
            "scope",
            count["total"].alias("visitors"),
            count["sum_n_a"].alias("n_a"),
            count["sum_n_b"].alias("n_b"),
            p_a.alias("p_a"),
            p_b.alias("p_b"),
            "std_err",
        )
        .withColumn("z_score", z)
        .withColumn("p_value", normal_two_sided_p(F.col("z_score")))
        .withColumn("reject", F.col("p_value") <= alpha)
    )


def assignment_check(trial: DataFrame, planned_share: float = PLANNED_SHARE, alpha: float = ALPHA) -> DataFrame:
    """Visitors who saw only A, only B or both, and whether the split departs from ``planned_share`` of B."""
    in_a, in_b = F.col("n_a") > 0, F.col("n_b") > 0

    def total(condition: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("bigint")

    visitors = F.col("visitors")
    counts = visit_profiles(trial).where("known").agg(
        total(in_a & ~in_b, visitors).alias("visitors_a"),
        total(in_b & ~in_a, visitors).alias("visitors_b"),
        total(in_a & in_b, visitors).alias("visitors_both"),
        total(in_a & in_b, visitors * (F.col("n_a") + F.col("n_b"))).alias("exposures_both"),
    )
    single = F.col("visitors_a") + F.col("visitors_b")
    error = F.sqrt(safe_div(F.lit(planned_share * (1 - planned_share)), single))
    return (
        counts.withColumn("share_b", safe_div(F.col("visitors_b"), single))
        .withColumn("z_score", safe_div(F.col("share_b") - planned_share, error))
        .withColumn("p_value", normal_two_sided_p(F.col("z_score")))
        .withColumn("skewed", F.col("p_value") <= alpha)
    )


def sequential_monitor(trial: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Per day: the test on all rows so far, its boundary, and whether the trial may stop.

    Exposures are reduced to one row per day; the boundaries follow from the days' information alone.
    """
    upto = Window.orderBy("day")  # one row per day
    days = trial.groupBy(F.col("exposure_date").alias("day")).agg(*_arms())
    days = days.select("day", *(F.sum(c).over(upto).alias(c) for c in PROFILE)).orderBy("day").collect()
    spark = trial.sparkSession
    schema = "day date, n_a bigint, n_b bigint, information double, z_score double, boundary double, stop boolean"
    weights = [r.n_a * r.n_b / (r.n_a + r.n_b) for r in days]
    if not days or not weights[-1]:
        return spark.createDataFrame([(r.day, r.n_a, r.n_b, None, None, None, False) for r in days], schema)
    shares = [w / weights[-1] for w in weights]
    rows, stop = [], False
    for r, weight, share, boundary in zip(days, weights, shares, boundaries(shares, alpha)):
        bought = (r.buy_a + r.buy_b) / (r.n_a + r.n_b)
        spread = bought * (1 - bought)
        z = (r.buy_b / r.n_b - r.buy_a / r.n_a) / (spread / weight) ** 0.5 if weight and spread else None
        stop = stop or (z is not None and boundary is not None and abs(z) >= boundary)
        rows.append((r.day, r.n_a, r.n_b, share, z, boundary, stop))
    return spark.createDataFrame(rows, schema)


# --------------------------------------------------------------------------- reach

def store_reach(valid: DataFrame, path: str) -> None:
    """Write one summary per month and variant: exposures and a distinct-count sketch of the visitors.

    Only the months found in ``valid`` are replaced, so a single month can be run again.
    """
    month = F.trunc("exposure_date", "month")
    summaries = valid.where("id is not null").groupBy(month.alias("month"), "variant").agg(
        F.count("*").alias("exposures"), F.hll_sketch_agg("id", F.lit(SKETCH_SIZE)).alias("visitors")
    )
    writer = summaries.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("month").parquet(path)


def reach(summaries: DataFrame) -> DataFrame:
    """Exposures, visitors reached and frequency over every span of months, from the summaries alone."""
    either = summaries.withColumn("variant", F.explode(F.array("variant", F.lit("all"))))
    seen = either.select("variant", "month").distinct()
    first, last = seen.withColumnRenamed("month", "first_month"), seen.withColumnRenamed("month", "last_month")
    spans = first.join(last, "variant").where("first_month <= last_month")  # months squared
    reached = F.hll_sketch_estimate(F.hll_union_agg("visitors"))
    return (
        spans.join(either, "variant")
        .where(F.col("month").between(F.col("first_month"), F.col("last_month")))
        .groupBy("first_month", "last_month", "variant")
        .agg(F.sum("exposures").alias("exposures"), reached.alias("reach"))
        .withColumn("frequency", safe_div(F.col("exposures"), F.col("reach")))
    )


# --------------------------------------------------------------------------- table entry points

def _exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_exposures(read_table(spark, data_dir, "ab_trial"))


def ab_visitor_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_test(_exposures(spark, data_dir).where("in_trial"))


def ab_assignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return assignment_check(_exposures(spark, data_dir).where("in_trial"))


def ab_sequential_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequential_monitor(_exposures(spark, data_dir).where("in_trial"))


def visitor_reach_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the monthly summaries under ``output_dir`` and answer every span of months from them."""
    path = f"{output_dir or run_dir(spark, 'visitor_reach_job')}/monthly_reach"
    store_reach(_exposures(spark, data_dir), path)
    return reach(spark.read.schema(SUMMARY).parquet(path))
