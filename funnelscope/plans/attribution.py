"""Multi-touch attribution and acquisition cost.

Journeys arrive wide (``touch1 .. touchN``).  They become one ordered path per
journey; five credit models share out each converted journey's single
conversion over its touches; credit is summed per spend tier and channel and
set against the tiers' spend to give average, marginal and cumulative
acquisition cost (CAC) and a budget plan.

Plan shape: the journeys are scanned once and de-duplicated by id (one
shuffle); all five models come from a single ``posexplode`` of the converted
paths, with one weight column per model, and a partial aggregate per (tier,
channel) so only a few hundred rows cross the shuffle.  Windows (tier-to-tier
differences, running sums, the budget order) run on those aggregates only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import clean_label, safe_div, zero_clean
from funnelscope.session import job_dir
from funnelscope.sources.sinks import write_table
from funnelscope.sources.spend import parse_spend, spend_tiers
from funnelscope.sources.tables import read_table, touch_columns

MODELS = (
    "last_touch_point",
    "first_touch_point",
    "last_nondirect_touch_point",
    "linear",
    "position",
)
DIRECT = "direct"
# Models that give a journey's whole credit to one touch.
SINGLE_CREDIT = ("last_touch_point", "first_touch_point", "last_nondirect_touch_point")
FIRST_WEIGHT = 0.4
LAST_WEIGHT = 0.4
BUDGET = 11000.0


# --------------------------------------------------------------------------- paths

def _path(journeys: DataFrame) -> Column:
    labels = [clean_label(c) for c in touch_columns(journeys.columns)]
    return F.array_compact(F.array(*labels)) if labels else F.array().cast("array<string>")


def journey_paths(journeys: DataFrame, converted_only: bool = False) -> DataFrame:
    """One row per distinct journey: ``journey_id, converted, tier, path, n_touches``.

    Touch columns are found by name and ordered by their number; labels are
    trimmed and lower-cased, and null, empty or blank labels are skipped so
    gaps close up.  Repeated journey rows are copies and count once.
    ``converted_only`` filters before the de-duplicating shuffle (safe because
    repeats are whole-row copies), so credit queries shuffle converted journeys only.
    """
    path = _path(journeys)
    if converted_only:
        journeys = journeys.where(F.col("convert_TF"))
    return (
        journeys.select(
            "journey_id",
            F.col("convert_TF").alias("converted"),
            "tier",
            path.alias("path"),
        )
        .dropDuplicates(["journey_id"])
        .withColumn("n_touches", F.size("path"))
    )


def untouched_conversions(paths: DataFrame) -> DataFrame:
    """Converted journeys with an empty path (only last non-direct can credit them)."""
    return paths.where(F.col("converted") & (F.col("n_touches") == 0)).agg(
        F.count(F.lit(1)).alias("converted_without_touch")
    )


def key_touchpoints(paths: DataFrame, direct_label: str = DIRECT) -> DataFrame:
    """First, last and last non-direct touch of every journey, converted or not."""
    nondirect = F.array_remove("path", direct_label)
    return paths.select(
        "journey_id",
        "converted",
        F.try_element_at("path", F.lit(1)).alias("first_touch"),
        F.try_element_at("path", F.lit(-1)).alias("last_touch"),
        F.try_element_at(nondirect, F.lit(-1)).alias("last_nondirect_touch"),
    )


def channel_vocabulary(paths: DataFrame) -> DataFrame:
    """Distinct labels with touch, journey and converted-journey counts.

    A touch is its label's first occurrence in the path when ``array_position``
    points back at it, so journeys are counted in the same single aggregate as
    touches, with no second shuffle.
    """
    touches = paths.select("converted", "path", F.posexplode("path").alias("pos", "channel"))
    first = F.array_position("path", F.col("channel")) == F.col("pos") + 1
    return touches.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_touches"),
        F.count_if(first).alias("n_journeys"),
        F.count_if(first & F.col("converted")).alias("n_converted"),
    )


def channels(paths: DataFrame, direct_label: str = DIRECT) -> DataFrame:
    """Every label seen in any journey, plus the direct label.

    ``paths`` may be the path table or the raw journeys: the label set needs no
    de-duplication, so from raw journeys it is one scan and a partial aggregate.
    """
    col = F.col("path") if "path" in paths.columns else _path(paths)
    seen = paths.select(F.explode(col).alias("channel"))
    direct = paths.sparkSession.createDataFrame([(direct_label,)], "channel string")
    return seen.unionByName(direct).distinct()


# --------------------------------------------------------------------------- credit

def _position_weight(pos: Column, n: Column, f: float, l: float) -> Column:
    middle = (1.0 - f - l) / (n.cast("double") - 2.0)
    return (
        F.when(n == 1, F.lit(1.0))
        .when(n == 2, F.when(pos == 0, F.lit(f / (f + l))).otherwise(F.lit(l / (f + l))))
        .when(pos == 0, F.lit(f))
        .when(pos == n - 1, F.lit(l))
        .otherwise(middle)
    )


def credit_rows(
    paths: DataFrame,
    first_weight: float = FIRST_WEIGHT,
    last_weight: float = LAST_WEIGHT,
    direct_label: str = DIRECT,
) -> DataFrame:
    """Credit of every converted journey under all five models, one row per touch.

    Columns: ``journey_id, tier, channel`` and one weight column per model.
    Each path is extended by one extra element, the last non-direct label (or
    the direct label), so a single ``posexplode`` yields the touch rows for four
    models and the one credited row for last non-direct -- including journeys
    without any touch.
    """
    nondirect_last = F.coalesce(
        F.try_element_at(F.array_remove("path", direct_label), F.lit(-1)), F.lit(direct_label)
    )
    extended = paths.where(F.col("converted")).select(
        "journey_id",
        "tier",
        "n_touches",
        F.concat("path", F.array(nondirect_last)).alias("slots"),
    )
    pos, n = F.col("pos"), F.col("n_touches")
    is_touch = pos < n
    zero = F.lit(0.0)
    return extended.select(
        "journey_id", "tier", "n_touches", F.posexplode("slots").alias("pos", "channel")
    ).select(
        "journey_id",
        "tier",
        "channel",
        F.when(is_touch & (pos == n - 1), 1.0).otherwise(zero).alias("last_touch_point"),
        F.when(is_touch & (pos == 0), 1.0).otherwise(zero).alias("first_touch_point"),
        F.when(~is_touch, 1.0).otherwise(zero).alias("last_nondirect_touch_point"),
        F.when(is_touch, F.lit(1.0) / n.cast("double")).otherwise(zero).alias("linear"),
        F.when(is_touch, _position_weight(pos, n, first_weight, last_weight))
        .otherwise(zero)
        .alias("position"),
    )


def _unpivot_models(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    return df.unpivot(keys, list(MODELS), "model", value)


def model_credit(
    paths: DataFrame,
    model: str,
    first_weight: float = FIRST_WEIGHT,
    last_weight: float = LAST_WEIGHT,
    direct_label: str = DIRECT,
) -> DataFrame:
    """Per-journey credit of one model: ``journey_id, channel, credit``.

    Last, first and last non-direct give one row per credited journey; linear
    and position give one row per channel in the path (repeats add up).
    """
    if model not in MODELS:
        raise ValueError(f"unknown attribution model {model!r}; expected one of {MODELS}")
    # every touch has linear credit, also where the position weights leave it none
    credited = "linear" if model == "position" else model
    rows = credit_rows(paths, first_weight, last_weight, direct_label).where(F.col(credited) > 0)
    if model in SINGLE_CREDIT:
        # exactly one credited row per journey: no aggregation, no shuffle
        return rows.select("journey_id", "channel", F.col(model).alias("credit"))
    return rows.groupBy("journey_id", "channel").agg(F.sum(model).alias("credit"))


def channel_credit(
    paths: DataFrame,
    first_weight: float = FIRST_WEIGHT,
    last_weight: float = LAST_WEIGHT,
    direct_label: str = DIRECT,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Conversions credited per model and channel over the full model x channel grid.

    The channel axis is every label in ``labels`` (raw journeys or a path table;
    default ``paths``) plus the direct label.
    """
    rows = credit_rows(paths, first_weight, last_weight, direct_label)
    sums = rows.groupBy("channel").agg(*[F.sum(m).alias(m) for m in MODELS])
    long = _unpivot_models(sums, ["channel"], "conversions")
    grid = _model_frame(paths.sparkSession).crossJoin(
        channels(paths if labels is None else labels, direct_label)
    )
    return grid.join(long, ["model", "channel"], "left").select(
        "model", "channel", F.coalesce("conversions", F.lit(0.0)).alias("conversions")
    )


def _model_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(m,) for m in MODELS], "model string")


def reconciliation(
    paths: DataFrame,
    first_weight: float = FIRST_WEIGHT,
    last_weight: float = LAST_WEIGHT,
    direct_label: str = DIRECT,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Per model: converted journeys, allocated credit, the gap and a balance flag."""
    rows = credit_rows(paths, first_weight, last_weight, direct_label)
    allocated = _unpivot_models(
        rows.agg(*[F.sum(m).alias(m) for m in MODELS]), [], "allocated"
    )
    conversions = paths.agg(F.count_if(F.col("converted")).alias("conversions"))
    return allocated.crossJoin(conversions).select(
        "model",
        "conversions",
        F.coalesce("allocated", F.lit(0.0)).alias("allocated"),
        (F.col("conversions") - F.coalesce("allocated", F.lit(0.0))).alias("uncredited"),
        (
            F.abs(F.coalesce("allocated", F.lit(0.0)) - F.col("conversions"))
            <= F.lit(tolerance) * F.col("conversions")
        ).alias("balanced"),
    )


# --------------------------------------------------------------------------- spend and cost

def total_spend(spend: DataFrame) -> DataFrame:
    """Spend per channel summed over all tiers (the first tier included)."""
    return spend.groupBy("channel").agg(F.sum("spend").alias("total_spend"))


def average_cac(credit: DataFrame, spend: DataFrame) -> DataFrame:
    """``total_spend / conversions`` per model and channel.

    With no conversions the cost is 0 when the channel has spend and NULL when it
    has none.
    """
    totals = total_spend(spend)
    joined = credit.join(totals, "channel", "left").withColumn(
        "total_spend", F.coalesce("total_spend", F.lit(0.0))
    )
    cac = (
        F.when(F.col("conversions") != 0, F.col("total_spend") / F.col("conversions"))
        .when(F.col("total_spend") > 0, F.lit(0.0))
    )
    return joined.select(
        "model", "channel", "conversions", "total_spend", zero_clean(cac).alias("average_cac")
    )


def tier_credit(
    paths: DataFrame,
    spend: DataFrame,
    first_weight: float = FIRST_WEIGHT,
    last_weight: float = LAST_WEIGHT,
    direct_label: str = DIRECT,
    labels: DataFrame | None = None,
    tiers: DataFrame | None = None,
) -> DataFrame:
    """Credited conversions per model, spend tier and channel on a zero-filled grid.

    The grid is every model x every tier in ``tiers`` (default: those with spend entries) x
    every channel, so a
    later tier-to-tier difference never skips a tier.  Journeys whose tier has
    no spend row are left out.
    """
    tiers = (spend if tiers is None else tiers).select("tier").distinct()
    rows = credit_rows(paths, first_weight, last_weight, direct_label)
    sums = rows.groupBy("tier", "channel").agg(*[F.sum(m).alias(m) for m in MODELS])
    long = _unpivot_models(sums, ["tier", "channel"], "conversions")
    grid = (
        _model_frame(paths.sparkSession)
        .crossJoin(tiers)
        .crossJoin(channels(paths if labels is None else labels, direct_label))
    )
    return grid.join(long, ["model", "tier", "channel"], "left").select(
        "model", "tier", "channel", F.coalesce("conversions", F.lit(0.0)).alias("conversions")
    )


def marginal_cac(credit_by_tier: DataFrame, spend: DataFrame) -> DataFrame:
    """Tier-to-tier change in conversions and spend, and their ratio.

    Before the first tier both are 0.  A channel missing from a tier's spend has
    spend 0 there.  Negative changes are kept; a zero change in conversions gives
    a NULL cost.
    """
    levels = spend.select("tier", "channel", "spend")
    joined = credit_by_tier.join(levels, ["tier", "channel"], "left").withColumn("spend", F.coalesce("spend", F.lit(0.0)))
    w = Window.partitionBy("model", "channel").orderBy("tier")
    d_conv = F.col("conversions") - F.lag("conversions", 1, 0.0).over(w)
    d_spend = F.col("spend") - F.lag("spend", 1, 0.0).over(w)
    out = joined.select(
        "model",
        "channel",
        "tier",
        zero_clean(d_conv).alias("marginal_conversions"),
        zero_clean(d_spend).alias("marginal_spend"),
    )
    return out.withColumn(
        "marginal_cac",
        zero_clean(safe_div(F.col("marginal_spend"), F.col("marginal_conversions"))),
    )


def cumulative_cac(marginal: DataFrame) -> DataFrame:
    """Running spend and conversions over tiers, with their ratio, beside the marginals."""
    w = (
        Window.partitionBy("model", "channel")
        .orderBy("tier")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cum = marginal.select(
        "model",
        "channel",
        "tier",
        F.sum("marginal_spend").over(w).alias("cum_spend"),
        F.sum("marginal_conversions").over(w).alias("cum_conversions"),
        "marginal_spend",
        "marginal_conversions",
        "marginal_cac",
    )
    return cum.select(
        "model",
        "channel",
        "tier",
        "cum_spend",
        "cum_conversions",
        zero_clean(safe_div(F.col("cum_spend"), F.col("cum_conversions"))).alias("average_cac"),
        "marginal_spend",
        "marginal_conversions",
        "marginal_cac",
    )


def cac_report(marginal: DataFrame, tiers: list[int]) -> DataFrame:
    """Wide report: one row per (model, channel), three columns per tier."""
    piv = (
        marginal.groupBy("model", "channel")
        .pivot("tier", tiers)
        .agg(
            F.first("marginal_conversions").alias("c"),
            F.first("marginal_spend").alias("s"),
            F.first("marginal_cac").alias("k"),
        )
    )
    cols = [F.col("model"), F.col("channel")]
    for t in tiers:
        cols += [
            F.col(f"{t}_c").alias(f"marginal_conversions_t{t}"),
            F.col(f"{t}_s").alias(f"marginal_spend_t{t}"),
            F.col(f"{t}_k").alias(f"marginal_CAC_t{t}"),
        ]
    return piv.select(*cols)


def affordable_steps(marginal: DataFrame, budget: float = BUDGET) -> DataFrame:
    """The cheapest tier steps of each model that ``budget`` pays for.

    A step is a (channel, tier) with positive marginal spend.  Within a channel
    steps go in tier order and stop before the first one that adds no
    conversions; a step costs the highest marginal CAC of its channel so far.
    All steps of a model are ordered by (cost, channel, tier) and the longest
    prefix within the budget is taken.
    """
    steps = marginal.where(F.col("marginal_spend") > 0)
    w_ch = (
        Window.partitionBy("model", "channel")
        .orderBy("tier")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    flagged = steps.withColumn(
        "stopped", F.max((F.col("marginal_conversions") <= 0).cast("int")).over(w_ch)
    ).where(F.col("stopped") == 0)
    costed = flagged.withColumn("cost", F.max("marginal_cac").over(w_ch))
    w_model = (
        Window.partitionBy("model")
        .orderBy("cost", "channel", "tier")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return costed.withColumn("running", F.sum("marginal_spend").over(w_model)).where(
        F.col("running") <= F.lit(float(budget))
    )


def budget_allocation(marginal: DataFrame, budget: float = BUDGET) -> DataFrame:
    """Spend and expected conversions per channel of the steps that ``budget`` pays for."""
    return affordable_steps(marginal, budget).groupBy("model", "channel").agg(
        F.sum("marginal_spend").alias("spend"),
        F.sum("marginal_conversions").alias("conversions"),
    )


def model_comparison(allocation: DataFrame) -> DataFrame:
    """Allocated spend per channel with one column per model (0 when not allocated)."""
    wide = allocation.groupBy("channel").pivot("model", list(MODELS)).agg(F.sum("spend"))
    return wide.select(
        "channel", *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in MODELS]
    )


# --------------------------------------------------------------------------- table entry points

def _paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return journey_paths(read_table(spark, data_dir, "journeys"))


def _converted(spark: SparkSession, data_dir: str) -> DataFrame:
    return journey_paths(read_table(spark, data_dir, "journeys"), converted_only=True)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "journeys")


def _spend(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = parse_spend(read_table(spark, data_dir, "journey_spend"), "journey_spend")
    return rows.drop("source")


def _spend_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_tiers(read_table(spark, data_dir, "journey_spend"))


def _tiers(spend: DataFrame) -> list[int]:
    return sorted(r["tier"] for r in spend.select("tier").distinct().collect())


def attr_key_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_touchpoints(_paths(spark, data_dir))


def attr_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_credit(_converted(spark, data_dir), "last_touch_point")


def attr_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_credit(_converted(spark, data_dir), "first_touch_point")


def attr_last_nondirect(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_credit(_converted(spark, data_dir), "last_nondirect_touch_point")


def attr_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_credit(_converted(spark, data_dir), "linear")


def attr_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_credit(_converted(spark, data_dir), "position")


def attr_channel_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_credit(_converted(spark, data_dir), labels=_raw(spark, data_dir))


def attr_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation(_converted(spark, data_dir))


def journey_channel_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_vocabulary(_paths(spark, data_dir))


def attr_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_spend(_spend(spark, data_dir))


def attr_average_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    credit = channel_credit(_converted(spark, data_dir), labels=_raw(spark, data_dir))
    return average_cac(credit, _spend(spark, data_dir))


def attr_tier_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tier_credit(spark, data_dir, _spend(spark, data_dir))


def _tier_credit(spark: SparkSession, data_dir: str, spend: DataFrame) -> DataFrame:
    paths, labels = _converted(spark, data_dir), _raw(spark, data_dir)
    return tier_credit(paths, spend, labels=labels, tiers=_spend_tiers(spark, data_dir))


def _marginal(spark: SparkSession, data_dir: str) -> DataFrame:
    spend = _spend(spark, data_dir)
    return marginal_cac(_tier_credit(spark, data_dir, spend), spend)


def attr_marginal_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    return _marginal(spark, data_dir)


def attr_cumulative_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_cac(_marginal(spark, data_dir))


def attr_cac_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cac_report(_marginal(spark, data_dir), _tiers(_spend_tiers(spark, data_dir)))


def attr_budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_allocation(_marginal(spark, data_dir))


def attr_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_comparison(budget_allocation(_marginal(spark, data_dir)))


def journey_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the path table keyed by journey id and a count of untouched conversions.

    Returns the written path table.
    """
    out = output_dir or job_dir(spark, "journey_ingest")
    paths = journey_paths(read_table(spark, data_dir, "journeys"))
    write_table(paths, f"{out}/paths")
    written = spark.read.parquet(f"{out}/paths")
    write_table(untouched_conversions(written), f"{out}/converted_without_touch")
    return written


def attribution_cac_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: float = BUDGET,
) -> DataFrame:
    """Whole attribution run from raw journeys and spend text.

    Writes under ``output_dir``: ``paths``, ``spend_rejects``, ``cac_report/model=<m>``
    (one wide report per model), ``reconciliation`` (with ``balanced`` flags) and
    ``budget_allocation``.  Journeys are read once; the path table is written and
    reused, which also cuts the lineage.  Returns the marginal CAC rows.
    """
    out = output_dir or job_dir(spark, "attribution_cac_job")
    spend_rows, rejects = parse_spend(read_table(spark, data_dir, "journey_spend"), "journey_spend")
    write_table(rejects, f"{out}/spend_rejects")
    write_table(spend_rows.drop("source"), f"{out}/spend")
    spend = spark.read.parquet(f"{out}/spend")
    write_table(journey_paths(read_table(spark, data_dir, "journeys")), f"{out}/paths")
    paths = spark.read.parquet(f"{out}/paths")

    tiers = _spend_tiers(spark, data_dir)
    write_table(marginal_cac(tier_credit(paths, spend, tiers=tiers), spend), f"{out}/marginal_cac")
    marginal = spark.read.parquet(f"{out}/marginal_cac")
    write_table(cac_report(marginal, _tiers(tiers)), f"{out}/cac_report", partition_by=["model"])
    write_table(reconciliation(paths), f"{out}/reconciliation")
    write_table(budget_allocation(marginal, budget), f"{out}/budget_allocation")
    return marginal


def path_length_mix(paths: DataFrame) -> DataFrame:
    """Journeys, conversions and conversion rate per path length and first channel.

    Long paths spread credit and short ones do not, so this mix explains where the
    attribution models differ.  Journeys without a touch form one row without a channel.
    """
    first = F.get("path", F.lit(0)).alias("first_channel")
    counted = paths.groupBy(F.col("n_touches").cast("int").alias("n_touches"), first).agg(
        F.count(F.lit(1)).alias("journeys"), F.count_if("converted").alias("conversions")
    )
    return counted.withColumn("conversion_rate", F.col("conversions") / F.col("journeys"))


def tier_journey_mix(paths: DataFrame, spend: DataFrame) -> DataFrame:
    """Journeys, touches and conversion rate per spend tier, beside the tier's total spend."""
    mix = paths.groupBy("tier").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.sum("n_touches").cast("bigint").alias("touches"),
        F.count_if("converted").alias("conversions"),
    )
    return mix.join(spend.groupBy("tier").agg(F.sum("spend").alias("spend")), "tier", "left").select(
        "tier",
        "journeys",
        "touches",
        (F.col("touches") / F.col("journeys")).alias("touches_per_journey"),
        "conversions",
        (F.col("conversions") / F.col("journeys")).alias("conversion_rate"),
        "spend",
    )


def source_agreement(subscribers: DataFrame) -> DataFrame:
    """How often each tracked channel meets each surveyed one, against chance.

    Only subscribers with both answers count.  A ratio of 1 means that the two sources
    are unrelated for the pair.
    """
    both = subscribers.where(F.col("attribution_technical").isNotNull() & F.col("attribution_survey").isNotNull())
    pairs = both.groupBy(
        F.col("attribution_technical").alias("technical"), F.col("attribution_survey").alias("survey")
    ).agg(F.count(F.lit(1)).alias("subscribers"), F.count_if("current_sub_TF").alias("n_current"))
    # the windows see one row per pair of channels
    of_technical, of_survey, of_all = (
        F.sum("subscribers").over(Window.partitionBy(*keys)) for keys in (["technical"], ["survey"], [])
    )
    n = F.col("subscribers")
    return pairs.select(
        "technical",
        "survey",
        "subscribers",
        "n_current",
        (n / of_technical).alias("technical_share"),
        (n / of_survey).alias("survey_share"),
        (n * of_all / (of_technical * of_survey)).alias("ratio"),
    )


def attr_path_length_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return path_length_mix(_paths(spark, data_dir))


def attr_tier_journey_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return tier_journey_mix(_paths(spark, data_dir), _spend(spark, data_dir))


def attr_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_agreement(read_table(spark, data_dir, "subscribers"))
