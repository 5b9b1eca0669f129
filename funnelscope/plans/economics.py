"""Spend-tier economics: subscriber counts, spend steps, CAC, lifetime value, budget.

Subscribers are merged with the spend tier they were acquired under (a full
outer join on ``subid``: the one row-level shuffle), then reduced at once to
counts per tier and channel.  Everything after that -- spend parsing, tier
differences, shares, costs, values -- runs on tables of a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import safe_div, zero_clean
from funnelscope.plans.segmentation import seg_kmeans_subscribers
from funnelscope.session import job_dir
from funnelscope.sources.sinks import write_table
from funnelscope.sources.spend import parse_spend
from funnelscope.sources.tables import read_table

PRICE = 4.7343
MONTHS = 4
RATE = 0.10
CHANNEL = "attribution_technical"


# --------------------------------------------------------------------------- merge and counts

def merge_subscriber_tiers(subscribers: DataFrame, tiers: DataFrame) -> DataFrame:
    """Full outer match of subscribers and their (de-duplicated) tier rows on ``subid``."""
    subs = subscribers.select(
        "subid",
        F.lit(True).alias("_in_subs"),
        "current_sub_TF",
        "attribution_technical",
        "attribution_survey",
    )
    tier_rows = tiers.select("subid", "tier").dropDuplicates(["subid"])
    merged = subs.join(tier_rows, "subid", "full")
    return merged.select(
        "subid",
        "tier",
        F.coalesce("_in_subs", F.lit(False)).alias("in_subscribers"),
        "current_sub_TF",
        "attribution_technical",
        "attribution_survey",
    )


def coverage(merged: DataFrame) -> DataFrame:
    """Merged rows, rows without a tier (and their share), tier rows without a subscriber."""
    return merged.agg(
        F.count(F.lit(1)).alias("merged_rows"),
        F.count_if(F.col("tier").isNull()).alias("without_tier"),
        F.count_if(~F.col("in_subscribers")).alias("orphan_tiers"),
    ).select(
        "merged_rows",
        "without_tier",
        safe_div(F.col("without_tier"), F.col("merged_rows")).alias("share_without_tier"),
        "orphan_tiers",
    )


def _counted(merged: DataFrame, channel: str) -> DataFrame:
    return merged.where(
        F.col("tier").isNotNull() & F.col(channel).isNotNull() & F.col("current_sub_TF").isNotNull()
    )


def channel_conversion(merged: DataFrame, channel: str = CHANNEL) -> DataFrame:
    """Current and lapsed subscribers per tier and channel, and the share still subscribed."""
    counts = _counted(merged, channel).groupBy("tier", F.col(channel).alias("channel")).agg(
        F.count_if(F.col("current_sub_TF")).alias("n_current"),
        F.count_if(~F.col("current_sub_TF")).alias("n_lapsed"),
    )
    return counts.withColumn(
        "conversion",
        safe_div(F.col("n_current"), F.col("n_current") + F.col("n_lapsed")),
    )


def status_counts(merged: DataFrame, channel: str = CHANNEL) -> DataFrame:
    """Current and lapsed subscribers per tier, with shares of the tier and of all tiers."""
    per_tier = _counted(merged, channel).groupBy("tier").agg(
        F.count_if(F.col("current_sub_TF")).alias("n_current"),
        F.count_if(~F.col("current_sub_TF")).alias("n_lapsed"),
    )
    total = F.col("n_current") + F.col("n_lapsed")
    every = Window.partitionBy()  # over one row per tier only
    return per_tier.select(
        "tier",
        "n_current",
        "n_lapsed",
        total.alias("total"),
        safe_div(F.col("n_current"), total).alias("current_share"),
        safe_div(total, F.sum(total).over(every)).alias("tier_share"),
    )


# --------------------------------------------------------------------------- spend

def marginal_spend(spend: DataFrame) -> DataFrame:
    """Spend level and marginal spend per tier and channel on the full tier x channel grid."""
    tiers = spend.select("tier").distinct()
    chans = spend.select("channel").distinct()
    grid = tiers.crossJoin(chans)
    levels = grid.join(spend.select("tier", "channel", "spend"), ["tier", "channel"], "left")
    w = Window.partitionBy("channel").orderBy("tier")
    level = F.coalesce(F.col("spend"), F.lit(0.0))
    return levels.select(
        "tier",
        "channel",
        level.alias("spend_level"),
        zero_clean(level - F.lag(level, 1, 0.0).over(w)).alias("marginal_spend"),
    )


def spend_share(marginal: DataFrame) -> DataFrame:
    """Each tier's share of its channel's total marginal spend and the stacked offset."""
    w_all = Window.partitionBy("channel")
    share = safe_div(F.col("marginal_spend"), F.sum("marginal_spend").over(w_all))
    shared = marginal.select("channel", "tier", share.alias("share"))
    w_below = Window.partitionBy("channel").orderBy("tier").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return shared.withColumn(
        "stack_offset", F.coalesce(F.sum("share").over(w_below), F.lit(0.0))
    )


def tier_spend_totals(marginal: DataFrame) -> DataFrame:
    """Summed marginal spend and summed spend level per tier."""
    return marginal.groupBy("tier").agg(
        F.sum("marginal_spend").alias("marginal_spend"),
        F.sum("spend_level").alias("spend_level"),
    )


# --------------------------------------------------------------------------- cost and value

def spend_per_signup(conv: DataFrame, marginal: DataFrame) -> DataFrame:
    """Marginal spend per sign-up, split by status: (S / total) x (count / total)."""
    joined = conv.join(marginal, ["tier", "channel"], "inner")
    total = F.col("n_current") + F.col("n_lapsed")
    per = safe_div(F.col("marginal_spend"), total)
    return joined.select(
        "tier",
        "channel",
        (per * safe_div(F.col("n_current"), total)).alias("current_spend"),
        (per * safe_div(F.col("n_lapsed"), total)).alias("lapsed_spend"),
    )


def channel_cac(conv: DataFrame, marginal: DataFrame) -> DataFrame:
    """Marginal spend per channel over the tier's own current and lapsed counts."""
    joined = marginal.join(conv, ["tier", "channel"], "left")
    n_cur = F.coalesce(F.col("n_current"), F.lit(0)).cast("long")
    n_lap = F.coalesce(F.col("n_lapsed"), F.lit(0)).cast("long")
    return joined.select(
        "tier",
        "channel",
        "marginal_spend",
        n_cur.alias("n_current"),
        n_lap.alias("n_lapsed"),
        safe_div(F.col("marginal_spend"), n_cur).alias("current_cac"),
        safe_div(F.col("marginal_spend"), n_lap).alias("lapsed_cac"),
    )


def blended_cac(counts: DataFrame, marginal: DataFrame) -> DataFrame:
    """Blended CAC per tier: summed marginal spend over current, and over lapsed, subscribers."""
    spend = tier_spend_totals(marginal).select("tier", "marginal_spend")
    joined = counts.join(spend, "tier", "inner")
    return joined.select(
        "tier",
        "marginal_spend",
        "n_current",
        "n_lapsed",
        safe_div(F.col("marginal_spend"), F.col("n_current")).alias("cac"),
        safe_div(F.col("marginal_spend"), F.col("n_lapsed")).alias("lapsed_cac"),
    )


def cac_by_channel(conv: DataFrame, counts: DataFrame, marginal: DataFrame) -> DataFrame:
    """Split blended CAC across channels by current subscribers: S x n_channel / N^2."""
    spend = tier_spend_totals(marginal).select("tier", F.col("marginal_spend").alias("S"))
    base = conv.join(counts.select("tier", F.col("n_current").alias("N")), "tier", "inner").join(
        spend, "tier", "inner"
    )
    cac = safe_div(F.col("S") * F.col("n_current"), F.col("N") * F.col("N"))
    w = Window.partitionBy("tier").orderBy("channel").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_cac = base.select("tier", "channel", cac.alias("channel_cac"))
    return with_cac.withColumn("cum_channel_cac", F.sum("channel_cac").over(w))


def revenue(counts: DataFrame, price: float = PRICE, months: int = MONTHS) -> DataFrame:
    """price x current subscribers x months per period x tier number; lapsed earn 0."""
    return counts.select(
        "tier",
        "n_current",
        (F.lit(price) * F.col("n_current") * F.lit(months) * F.col("tier")).alias("revenue"),
        F.lit(0.0).alias("lapsed_revenue"),
    )


def clv(
    revenue_df: DataFrame, counts: DataFrame, marginal: DataFrame, basis: str = "marginal"
) -> DataFrame:
    """Lifetime value per tier: (revenue - cost) / current and (0 - cost) / lapsed.

    ``basis`` picks the cost: the tier's summed marginal spend (default) or its
    summed spend levels (``cumulative``).
    """
    if basis not in ("marginal", "cumulative"):
        raise ValueError("basis must be 'marginal' or 'cumulative'")
    totals = tier_spend_totals(marginal)
    cost = F.col("marginal_spend") if basis == "marginal" else F.col("spend_level")
    joined = revenue_df.select("tier", "revenue").join(
        counts.select("tier", "n_current", "n_lapsed"), "tier", "inner"
    ).join(totals.select("tier", cost.alias("cost")), "tier", "inner")
    return joined.select(
        "tier",
        "cost",
        safe_div(F.col("revenue") - F.col("cost"), F.col("n_current")).alias("clv"),
        safe_div(F.lit(0.0) - F.col("cost"), F.col("n_lapsed")).alias("lapsed_clv"),
    )


def clv_vs_cac(clv_df: DataFrame, cac_df: DataFrame) -> DataFrame:
    """CLV - CAC and CLV / CAC per tier (CLV is already net of cost; kept as defined)."""
    joined = clv_df.select("tier", "clv").join(cac_df.select("tier", "cac"), "tier", "inner")
    return joined.select(
        "tier",
        "clv",
        "cac",
        (F.col("clv") - F.col("cac")).alias("clv_minus_cac"),
        safe_div(F.col("clv"), F.col("cac")).alias("clv_over_cac"),
    )


def profit_budget(revenue_df: DataFrame, clv_df: DataFrame, rate: float = RATE) -> DataFrame:
    """Profit = revenue - cost, and a budget of ``rate`` x profit truncated toward zero."""
    joined = revenue_df.select("tier", "revenue").join(clv_df.select("tier", "cost"), "tier")
    profit = F.col("revenue") - F.col("cost")
    return joined.select(
        "tier",
        "revenue",
        "cost",
        profit.alias("profit"),
        (F.lit(rate) * profit).cast("long").alias("budget"),
    )


def segment_mix(merged: DataFrame, labels: DataFrame) -> DataFrame:
    """Customers per tier and segment cluster, with the share of the tier."""
    joined = merged.where(F.col("tier").isNotNull()).select("subid", "tier").join(
        labels.select("subid", "cluster"), "subid", "inner"
    )
    counts = joined.groupBy("tier", "cluster").agg(F.count(F.lit(1)).alias("customers"))
    w = Window.partitionBy("tier")
    return counts.withColumn("share", F.col("customers") / F.sum("customers").over(w))


# --------------------------------------------------------------------------- table entry points

def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_subscriber_tiers(
        read_table(spark, data_dir, "subscribers"), read_table(spark, data_dir, "subscriber_tiers")
    )


def _marginal(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = parse_spend(read_table(spark, data_dir, "tier_spend"), "tier_spend")
    return marginal_spend(rows.drop("source"))


def tier_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage(_merged(spark, data_dir))


def tier_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_counts(_merged(spark, data_dir))


def tier_channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_conversion(_merged(spark, data_dir))


def tier_marginal_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _marginal(spark, data_dir)


def tier_spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_share(_marginal(spark, data_dir))


def tier_spend_per_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_per_signup(channel_conversion(_merged(spark, data_dir)), _marginal(spark, data_dir))


def tier_channel_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_cac(channel_conversion(_merged(spark, data_dir)), _marginal(spark, data_dir))


def tier_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    return blended_cac(status_counts(_merged(spark, data_dir)), _marginal(spark, data_dir))


def tier_cac_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = _merged(spark, data_dir)
    return cac_by_channel(
        channel_conversion(merged), status_counts(merged), _marginal(spark, data_dir)
    )


def tier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue(status_counts(_merged(spark, data_dir)))


def _clv_parts(spark: SparkSession, data_dir: str, basis: str = "marginal"):
    counts = status_counts(_merged(spark, data_dir))
    marginal = _marginal(spark, data_dir)
    rev = revenue(counts)
    return counts, marginal, rev, clv(rev, counts, marginal, basis)


def tier_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clv_parts(spark, data_dir)[3]


def tier_clv_vs_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, marginal, _, value = _clv_parts(spark, data_dir)
    return clv_vs_cac(value, blended_cac(counts, marginal))


def tier_profit_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, rev, value = _clv_parts(spark, data_dir)
    return profit_budget(rev, value)


def tier_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier x subscriber-segment mix, with labels from the subscriber clustering."""
    return segment_mix(_merged(spark, data_dir), seg_kmeans_subscribers(spark, data_dir))


def economics_table(
    counts: DataFrame,
    marginal: DataFrame,
    price: float = PRICE,
    months: int = MONTHS,
    basis: str = "marginal",
    rate: float = RATE,
) -> DataFrame:
    """Per tier: marginal spend, current subscribers, CAC, revenue, CLV, profit, budget."""
    cac = blended_cac(counts, marginal)
    rev = revenue(counts, price, months)
    value = clv(rev, counts, marginal, basis)
    budget = profit_budget(rev, value, rate)
    return (
        cac.select("tier", "marginal_spend", "n_current", "cac")
        .join(rev.select("tier", "revenue"), "tier")
        .join(value.select("tier", "clv"), "tier")
        .join(budget.select("tier", "profit", "budget"), "tier")
    )


def subscriber_tier_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the merged subscriber-tier table keyed by ``subid``; return it."""
    out = output_dir or job_dir(spark, "subscriber_tier_merge")
    write_table(_merged(spark, data_dir), f"{out}/merged")
    return spark.read.parquet(f"{out}/merged")


def tier_economics_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Whole tier economics run from raw subscribers, tiers and spend text.

    Writes ``spend_rejects`` (rows whose text does not parse), ``merged`` (the
    subscriber-tier table) and ``economics`` (one row per tier); returns the
    economics table.
    """
    out = output_dir or job_dir(spark, "tier_economics_job")
    rows, rejects = parse_spend(read_table(spark, data_dir, "tier_spend"), "tier_spend")
    write_table(rejects, f"{out}/spend_rejects")
    merged = subscriber_tier_merge(spark, data_dir, out)
    counts = status_counts(merged)
    write_table(counts, f"{out}/status_counts")
    counts = spark.read.parquet(f"{out}/status_counts")
    write_table(economics_table(counts, marginal_spend(rows.drop("source"))), f"{out}/economics")
    return spark.read.parquet(f"{out}/economics")
