"""A/B test read-outs: validation, monthly summary, z test, sample size, replicates.

Every statistic here derives from a handful of counts per (period, variant), so
each query is one scan with a partial aggregate that shuffles a few rows; the
test statistics and p-values are column expressions over that tiny result.
Subsample replicates avoid exploding the exposures: each replicate's keep/drop
draw is a keyed hash, and all replicates are summed side by side in the same
single aggregate.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import keyed_uniform, safe_div, strict_date, trim_space
from funnelscope.functions.stats import (
    normal_quantile,
    normal_two_sided_p,
    normal_upper_tail,
)
from funnelscope.plans.segmentation import seg_kmeans_subscribers
from funnelscope.session import job_dir
from funnelscope.sources.sinks import write_table
from funnelscope.sources.tables import read_table

log = logging.getLogger(__name__)

TRIAL_START = "2020-08-01"
ALPHA = 0.05
POWER = 0.8
MDE = 0.03
REPLICATES = 10
SEED = 20200801
#: Optional column that tells exposures apart, exact replays included.
ROW_KEY = "row_key"


# --------------------------------------------------------------------------- validation

def _variant(c: Column) -> Column:
    # nearly all labels are clean, and trimming costs more than the rest of a row
    return F.when(c.isin("A", "B"), c).otherwise(F.upper(trim_space(c)))


def split_exposures(raw: DataFrame, trial_start: str = TRIAL_START) -> tuple[DataFrame, DataFrame]:
    """Return ``(valid, quarantine)``.

    A row is valid when ``date`` is a real date written exactly ``yyyy-MM-dd``
    and ``Variant``, trimmed and upper-cased, is A or B.  Valid rows become
    ``id, exposure_date, variant, purchase, logged_at, in_trial`` (a null
    purchase is false; replays are kept).  Invalid rows keep their raw columns
    plus ``reason``: ``bad_date`` (checked first) or ``bad_variant``.
    """
    tagged = raw.withColumns(
        {"_date": strict_date("date"), "_variant": _variant(F.col("Variant"))}
    )
    # Valid dates sort alike as text, which spares parsing them once more.
    start = F.lit(trial_start).cast("date").cast("string")
    # NULL variants must land in the quarantine, so the test may not stay NULL.
    good_variant = F.coalesce(F.col("_variant").isin("A", "B"), F.lit(False))
    valid = tagged.where(F.col("_date").isNotNull() & good_variant).select(
        "id",
        F.col("_date").alias("exposure_date"),
        F.col("_variant").alias("variant"),
        F.coalesce(F.col("purchase_TF"), F.lit(False)).alias("purchase"),
        "logged_at",
        (F.col("date") >= start).alias("in_trial"),
        *([ROW_KEY] if ROW_KEY in raw.columns else []),
    )
    reason = F.when(F.col("_date").isNull(), F.lit("bad_date")).otherwise(F.lit("bad_variant"))
    quarantine = tagged.where(F.col("_date").isNull() | ~good_variant).select(
        *[F.col(c) for c in raw.columns], reason.alias("reason")
    )
    return valid, quarantine


def valid_exposures(raw: DataFrame, trial_start: str = TRIAL_START) -> DataFrame:
    return split_exposures(raw, trial_start)[0]


# --------------------------------------------------------------------------- summaries

def monthly_summary(valid: DataFrame) -> DataFrame:
    """Exposures (non-null ids), bookings and conversion rate per month and variant."""
    agg = valid.groupBy(
        F.year("exposure_date").alias("year"),
        F.month("exposure_date").alias("month"),
        "variant",
    ).agg(
        F.count("id").alias("num_exposures"),
        F.count_if("purchase").alias("num_bookings"),
    )
    return agg.withColumn("conv_rate", safe_div(F.col("num_bookings"), F.col("num_exposures")))


def arm_counts(valid: DataFrame) -> DataFrame:
    """Rows and purchases per (in_trial, variant): the sufficient statistics of every test."""
    return valid.groupBy("in_trial", "variant").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("purchase").alias("purchases")
    )


def conversion_rates(valid: DataFrame) -> DataFrame:
    """Purchase rate per variant over the trial, the pre-trial period and all data."""
    counts = arm_counts(valid)
    by_period = counts.select(
        F.when(F.col("in_trial"), F.lit("trial")).otherwise(F.lit("pre_trial")).alias("period"),
        "variant",
        "n",
        "purchases",
    )
    overall = counts.groupBy("variant").agg(
        F.sum("n").alias("n"), F.sum("purchases").alias("purchases")
    ).select(F.lit("all").alias("period"), "variant", "n", "purchases")
    both = by_period.unionByName(overall).where(F.col("n") > 0)
    return both.select(
        "period",
        "variant",
        F.col("n").cast("long").alias("n"),
        F.col("purchases").cast("long").alias("purchases"),
        (F.col("purchases") / F.col("n")).alias("rate"),
    )


def _trial_arms(counts: DataFrame, *by: str) -> DataFrame:
    """n_a, n_b and purchase counts of the trial arms (0 when absent), per group or in one row."""
    trial = counts.where(F.col("in_trial"))

    def pick(variant: str, col: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("variant") == variant, F.col(col))), F.lit(0)).cast(
            "long"
        )

    return trial.groupBy(*by).agg(
        pick("A", "n").alias("n_a"),
        pick("B", "n").alias("n_b"),
        pick("A", "purchases").alias("buy_a"),
        pick("B", "purchases").alias("buy_b"),
    )


def one_sample_z(p_a: Column, p_b: Column, n_b: Column) -> Column:
    """z of B's rate against A's rate taken as known: (pB - pA) / sqrt(pA(1 - pA) / nB)."""
    defined = (n_b > 0) & p_a.isNotNull() & (p_a > 0) & (p_a < 1)
    return F.when(defined, (p_b - p_a) / F.sqrt(p_a * (F.lit(1.0) - p_a) / n_b))


def p_value(z: Column, sides: int) -> Column:
    if sides == 2:
        return normal_two_sided_p(z)
    if sides == 1:
        return normal_upper_tail(z)
    raise ValueError("sides must be 1 or 2")


def critical_value(alpha: float, sides: int) -> float:
    return normal_quantile(1.0 - alpha / 2.0) if sides == 2 else normal_quantile(1.0 - alpha)


def z_test_from_counts(counts: DataFrame, alpha: float = ALPHA, sides: int = 2, by: tuple[str, ...] = ()) -> DataFrame:
    """The z test on counts per arm, for each group of the ``by`` columns."""
    arms = _trial_arms(counts, *by)
    p_a = safe_div(F.col("buy_a"), F.col("n_a"))
    p_b = safe_div(F.col("buy_b"), F.col("n_b"))
    with_rates = arms.select(*by, "n_a", "n_b", p_a.alias("p_a"), p_b.alias("p_b"))
    z = one_sample_z(F.col("p_a"), F.col("p_b"), F.col("n_b"))
    nonempty = (F.col("n_a") > 0) & (F.col("n_b") > 0)
    tested = with_rates.withColumn("z_score", F.when(nonempty, z))
    tested = tested.withColumns(
        {
            "z_crit": F.lit(critical_value(alpha, sides)),
            "p_value": p_value(F.col("z_score"), sides),
        }
    )
    return tested.select(
        *by,
        "n_a",
        "n_b",
        "p_a",
        "p_b",
        "z_score",
        "z_crit",
        "p_value",
        (F.col("p_value") <= F.lit(alpha)).alias("reject"),
    )


def z_test(valid: DataFrame, alpha: float = ALPHA, sides: int = 2) -> DataFrame:
    """One-sample z test of trial B against trial A's rate (one row)."""
    return z_test_from_counts(arm_counts(valid), alpha, sides)


def segment_lift(valid: DataFrame, accounts: DataFrame, labels: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Conversion lift of B over A and its test within each subscriber segment.

    ``accounts`` maps ``visitor_id`` to ``subid`` and ``labels`` maps ``subid`` to ``cluster``.
    Exposures are counted per visitor before the joins, so a busy visitor is one row there.
    """
    visitors = valid.where("in_trial and id is not null").groupBy("id", "in_trial", "variant").agg(
        F.count("*").alias("n"), F.count_if("purchase").alias("purchases")
    )
    segments = accounts.distinct().join(labels, "subid").select(F.col("visitor_id").alias("id"), "cluster")
    tested = z_test_from_counts(visitors.join(segments, "id"), alpha, by=("cluster",))
    lift = F.try_divide("p_b", "p_a") - 1
    return tested.select("cluster", "n_a", "n_b", "p_a", "p_b", lift.alias("lift"), "z_score", "p_value", "reject")


def required_sample_size(p0: Column, mde: float, alpha: float, power: float) -> Column:
    """Two-sided per-arm sample size to detect ``mde`` over baseline ``p0``."""
    za, zb = normal_quantile(1.0 - alpha / 2.0), normal_quantile(power)
    p1 = p0 + F.lit(mde)
    m = (p0 + p1) / 2.0
    root = F.lit(za) * F.sqrt(2.0 * m * (1.0 - m)) + F.lit(zb) * F.sqrt(
        p0 * (1.0 - p0) + p1 * (1.0 - p1)
    )
    return F.ceil(root * root / F.lit(mde * mde)).cast("long")


def sample_size_from_counts(
    counts: DataFrame, mde: float = MDE, alpha: float = ALPHA, power: float = POWER
) -> DataFrame:
    def pick(trial: bool, variant: str, col: str) -> Column:
        cond = (F.col("in_trial") == F.lit(trial)) & (F.col("variant") == variant)
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast("long")

    base = counts.agg(
        pick(False, "A", "n").alias("n0"),
        pick(False, "A", "purchases").alias("buy0"),
        pick(True, "B", "n").alias("n_b"),
    )
    p0 = safe_div(F.col("buy0"), F.col("n0"))
    sized = base.select(p0.alias("p0"), F.lit(mde).alias("mde"), "n_b")
    sized = sized.withColumn("n_star", required_sample_size(F.col("p0"), mde, alpha, power))
    return sized.select(
        "p0", "mde", "n_star", "n_b", (F.col("n_star") > F.col("n_b")).alias("underpowered")
    )


def sample_size(
    valid: DataFrame, mde: float = MDE, alpha: float = ALPHA, power: float = POWER
) -> DataFrame:
    """p0 (pre-trial A rate), the required n per arm and whether trial B reached it."""
    return sample_size_from_counts(arm_counts(valid), mde, alpha, power)


# --------------------------------------------------------------------------- replicates

def keyed_exposures(raw: DataFrame) -> DataFrame:
    """``raw``, read from files, with each row's file and position as its key.

    Exact replays share every column, so only their place tells them apart.
    """
    place = F.concat_ws(":", "_metadata.file_name", F.col("_metadata.row_index").cast("string"))
    return raw.select("*", place.alias(ROW_KEY))


def _number_replays(exposures: DataFrame) -> DataFrame:
    """Keys for exposures that did not come with their place in a file.

    Equal rows are counted and numbered, which takes a shuffle.
    """
    keys = ["id", "exposure_date", "variant", "purchase", "logged_at"]
    counted = exposures.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
    numbered = counted.select(*keys, F.explode(F.sequence(F.lit(1), F.col("c"))).alias("occurrence"))
    return numbered.withColumn(ROW_KEY, F.to_json(F.struct(*keys, "occurrence")))


def subsample_tests_from(
    valid: DataFrame,
    counts: DataFrame,
    replicates: int = REPLICATES,
    fraction: float | None = None,
    alpha: float = ALPHA,
    sides: int = 2,
    seed: int = SEED,
    mde: float = MDE,
    power: float = POWER,
) -> DataFrame:
    if fraction is None:
        sized = sample_size_from_counts(counts, mde, alpha, power).first()
        n_star, n_b = sized["n_star"], sized["n_b"]
        fraction = 1.0 if not n_b or n_star is None else min(n_star / n_b, 1.0)
    f = float(fraction)

    rows = valid.where(F.col("in_trial") & (F.col("variant") == "B"))
    if ROW_KEY not in rows.columns:
        rows = _number_replays(rows)
    key = [F.col(ROW_KEY)]
    sums = []
    for r in range(replicates):
        kept = keyed_uniform(seed, F.lit(r), *key) < F.lit(f)
        sums += [
            F.count_if(kept).alias(f"n_{r}"),
            F.count_if(kept & F.col("purchase")).alias(f"buy_{r}"),
        ]
    if replicates < 1:
        raise ValueError("replicates must be at least 1")
    wide = rows.agg(*sums)
    stack = ", ".join(f"{r}, n_{r}, buy_{r}" for r in range(replicates))
    long = wide.selectExpr(f"stack({replicates}, {stack}) as (replicate, sample_size, buys)")
    arms = _trial_arms(counts).select(safe_div(F.col("buy_a"), F.col("n_a")).alias("p_a"), "n_a")
    joined = long.crossJoin(arms)
    rate = safe_div(F.col("buys"), F.col("sample_size"))
    z = F.when(
        (F.col("n_a") > 0) & (F.col("sample_size") > 0),
        one_sample_z(F.col("p_a"), rate, F.col("sample_size")),
    )
    out = joined.select(
        F.col("replicate").cast("int").alias("replicate"),
        F.col("sample_size").cast("long").alias("sample_size"),
        rate.alias("sample_rate"),
        z.alias("z_score"),
    ).withColumn("p_value", p_value(F.col("z_score"), sides))
    return out.withColumn("reject", F.col("p_value") <= F.lit(alpha))


def subsample_tests(valid: DataFrame, **kw) -> DataFrame:
    """Repeat the B-against-A test on ``replicates`` Bernoulli subsamples of trial B.

    Each replicate keeps each trial B row with probability ``fraction``
    (default ``min(n_star / n_b, 1)``), decided by a keyed hash of the row's key,
    the replicate and the seed.  With the keys of :func:`keyed_exposures` a fixed seed
    reproduces the replicates however the files are split into tasks.
    """
    return subsample_tests_from(valid, arm_counts(valid), **kw)


def rejection_rate(replicate_tests: DataFrame) -> DataFrame:
    """Share of replicates whose test rejects the null hypothesis."""
    return replicate_tests.agg(
        F.count(F.lit(1)).cast("int").alias("replicates"),
        F.count_if("reject").cast("int").alias("rejections"),
    ).withColumn("rejection_rate", safe_div(F.col("rejections"), F.col("replicates")))


def daily_cumulative_test(valid: DataFrame, sides: int = 2) -> DataFrame:
    """Cumulative trial counts, rates, z and p per calendar day (for monitoring)."""
    daily = (
        valid.where(F.col("in_trial"))
        .groupBy("exposure_date")
        .agg(
            F.count_if(F.col("variant") == "A").alias("da"),
            F.count_if(F.col("variant") == "B").alias("db"),
            F.count_if((F.col("variant") == "A") & F.col("purchase")).alias("ba"),
            F.count_if((F.col("variant") == "B") & F.col("purchase")).alias("bb"),
        )
    )
    # The window runs over one row per day, never over exposures.
    w = Window.orderBy("exposure_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = daily.select(
        F.col("exposure_date").alias("day"),
        F.sum("da").over(w).cast("long").alias("n_a"),
        F.sum("db").over(w).cast("long").alias("n_b"),
        F.sum("ba").over(w).alias("buy_a"),
        F.sum("bb").over(w).alias("buy_b"),
    )
    rated = cum.select(
        "day",
        "n_a",
        "n_b",
        safe_div(F.col("buy_a"), F.col("n_a")).alias("p_a"),
        safe_div(F.col("buy_b"), F.col("n_b")).alias("p_b"),
    )
    z = F.when(F.col("n_a") > 0, one_sample_z(F.col("p_a"), F.col("p_b"), F.col("n_b")))
    return rated.withColumn("z_score", z).withColumn(
        "p_value", p_value(F.col("z_score"), sides)
    )


# --------------------------------------------------------------------------- table entry points

def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_exposures(read_table(spark, data_dir, "ab_trial"))


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_exposures(keyed_exposures(read_table(spark, data_dir, "ab_trial")))


def ab_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_summary(_valid(spark, data_dir))


def ab_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion_rates(_valid(spark, data_dir))


def ab_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return z_test(_valid(spark, data_dir))


def ab_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_size(_valid(spark, data_dir))


def ab_subsample_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return subsample_tests(_keyed(spark, data_dir))


def ab_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejection_rate(subsample_tests(_keyed(spark, data_dir)))


def ab_daily_cumulative_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_cumulative_test(_valid(spark, data_dir))


def ab_segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts = read_table(spark, data_dir, "visitor_accounts")
    return segment_lift(_valid(spark, data_dir), accounts, seg_kmeans_subscribers(spark, data_dir))


def ab_trial_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trial_start: str = TRIAL_START,
) -> DataFrame:
    """Validate exposures, write valid rows by exposure month and quarantine the rest.

    Writes ``exposures`` (partitioned by ``year`` and ``month`` of the exposure
    date) and ``quarantine``; a rerun replaces both.  Returns the valid rows.
    """
    out = output_dir or job_dir(spark, "ab_trial_ingest")
    valid, quarantine = split_exposures(read_table(spark, data_dir, "ab_trial"), trial_start)
    partitioned = valid.withColumns(
        {"year": F.year("exposure_date"), "month": F.month("exposure_date")}
    )
    write_table(partitioned, f"{out}/exposures", partition_by=["year", "month"])
    write_table(quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/exposures").drop("year", "month")


def ab_trial_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Whole experiment read-out from raw exposures (one row).

    Writes the valid exposures, the quarantine, the monthly summary and the
    replicate table; logs a warning when the trial is underpowered.
    """
    out = output_dir or job_dir(spark, "ab_trial_evaluation")
    valid = ab_trial_ingest(spark, data_dir, out)
    write_table(arm_counts(valid), f"{out}/arm_counts")
    counts = spark.read.parquet(f"{out}/arm_counts")
    write_table(monthly_summary(valid), f"{out}/monthly_summary")
    reps = subsample_tests_from(_keyed(spark, data_dir), counts, seed=seed)
    write_table(reps, f"{out}/replicates")
    reps = spark.read.parquet(f"{out}/replicates")
    test = z_test_from_counts(counts)
    size = sample_size_from_counts(counts)
    rate = rejection_rate(reps).select("rejection_rate")
    result = test.crossJoin(size.drop("n_b", "mde")).crossJoin(rate).select(
        "p_a", "p_b", "n_b", "z_score", "p_value", "reject", "p0", "n_star", "underpowered",
        "rejection_rate",
    )
    write_table(result, f"{out}/evaluation")
    result = spark.read.parquet(f"{out}/evaluation")
    row = result.first()
    if row is not None and row["underpowered"]:
        log.warning(
            "trial B has %s exposures, fewer than the %s needed per arm", row["n_b"], row["n_star"]
        )
    return result

