"""Churn models and retention-offer pricing.

Subscribers are split by a keyed hash of ``subid`` (layout-independent and
stable under added rows), a linear probability model and a logit are fitted on
the training rows with ``pyspark.ml``, and the held-out rows are scored with the
coefficients folded into column expressions.  A discount offer is priced per
subscriber under no offer and under each model's scores.

The three sweeps never copy the customer table per scenario: each row is
assigned to the grid bucket where its decision flips, the rows are summed per
bucket (at most 101 groups), and a running sum over the buckets gives the
revenue at every grid point -- one pass for 100 scenarios.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import grid_index_below, keyed_uniform, safe_div, strict_date
from funnelscope.operators import regression
from funnelscope.session import job_dir
from funnelscope.sources.sinks import write_table
from funnelscope.sources.tables import read_table

FEATURES = ["age", "income", "hours", "female"]
LABEL = "churn_TF"
TEST_SHARE = 0.3
SPLIT_SEED = 86
DRAW_SEED = 181
THRESHOLD = 0.5
PRICE = 10.0
DISCOUNT = 0.3
ACCEPT_CHURN = 0.3
ACCEPT_STAY = 1.0
CONFUSION_THRESHOLDS = (0.0, 0.33, 0.66, 0.99)
GRID = 100
MODELS = ("lpm", "logit")
CASES = ("no_offer", "lpm_offer", "logit_offer")


# --------------------------------------------------------------------------- split, fit, score

def train_test_split(churn: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """``subid, in_test``: each subscriber held out with probability ``test_share``.

    The decision depends on the subid and the seed alone.
    """
    return churn.select("subid", (keyed_uniform(seed, "subid") < F.lit(test_share)).alias("in_test"))


def _with_split(churn: DataFrame, test_share: float, seed: int) -> DataFrame:
    return churn.withColumn("in_test", keyed_uniform(seed, "subid") < F.lit(test_share))


def fit_models(train: DataFrame) -> tuple[DataFrame, dict, DataFrame, dict]:
    """Fit both models on the training rows: (lpm table, lpm coefs, logit table, logit coefs)."""
    lpm_table, lpm_coefs = regression.ols(train, FEATURES, LABEL)
    logit_table, logit_coefs = regression.logit(train, FEATURES, LABEL)
    return lpm_table, lpm_coefs, logit_table, logit_coefs


def score(test: DataFrame, lpm_coefs: dict, logit_coefs: dict) -> DataFrame:
    """Features and scores of held-out rows: the linear score unclipped, the logit as a probability."""
    lpm = regression.linear_predictor(lpm_coefs, FEATURES)
    eta = regression.linear_predictor(logit_coefs, FEATURES)
    return test.select(
        "subid",
        *FEATURES,
        LABEL,
        lpm.alias("lpm_score"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))).alias("logit_score"),
    )


class ChurnRun:
    """One reproducible run: split, both fits and held-out scores."""

    def __init__(
        self, churn: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED
    ) -> None:
        split = _with_split(churn, test_share, seed)
        self.train = split.where(~F.col("in_test"))
        self.test = split.where(F.col("in_test"))
        self.lpm_table, self.lpm_coefs, self.logit_table, self.logit_coefs = fit_models(self.train)
        self.scored_features = score(self.test, self.lpm_coefs, self.logit_coefs)
        self.scores = self.scored_features.drop(*FEATURES)


# --------------------------------------------------------------------------- evaluation

def _long_scores(scored: DataFrame) -> DataFrame:
    return scored.select(
        "subid",
        LABEL,
        F.explode(
            F.array(
                F.struct(F.lit("lpm").alias("model"), F.col("lpm_score").alias("score")),
                F.struct(F.lit("logit").alias("model"), F.col("logit_score").alias("score")),
            )
        ).alias("s"),
    ).select("subid", LABEL, "s.model", "s.score")


def confusion(scored: DataFrame, thresholds=CONFUSION_THRESHOLDS) -> DataFrame:
    """tn, fp, fn, tp per model and threshold; positive means score > threshold."""
    long = _long_scores(scored)
    actual = F.col(LABEL) == 1
    aggs = []
    for i, t in enumerate(thresholds):
        pred = F.col("score") > F.lit(float(t))
        aggs += [
            F.count_if(~actual & ~pred).alias(f"tn_{i}"),
            F.count_if(~actual & pred).alias(f"fp_{i}"),
            F.count_if(actual & ~pred).alias(f"fn_{i}"),
            F.count_if(actual & pred).alias(f"tp_{i}"),
        ]
    wide = long.groupBy("model").agg(*aggs)
    stack = ", ".join(
        f"CAST({float(t)!r} AS DOUBLE), tn_{i}, fp_{i}, fn_{i}, tp_{i}" for i, t in enumerate(thresholds)
    )
    return wide.selectExpr(
        "model", f"stack({len(thresholds)}, {stack}) as (threshold, tn, fp, fn, tp)"
    )


def roc(confusion_df: DataFrame) -> DataFrame:
    """False and true positive counts and rates per model and threshold."""
    return confusion_df.select(
        "model",
        "threshold",
        "fp",
        "tp",
        safe_div(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr"),
        safe_div(F.col("tp"), F.col("tp") + F.col("fn")).alias("tpr"),
    )


def model_comparison(scored_features: DataFrame, bins: int = 10) -> DataFrame:
    """Actual churn and both mean scores per equal-width bin of each feature."""
    cont = [f for f in FEATURES if f != "female"]
    stats = scored_features.agg(
        *[F.min(f).alias(f"{f}_lo") for f in cont], *[F.max(f).alias(f"{f}_hi") for f in cont]
    )
    rows = scored_features.crossJoin(F.broadcast(stats))  # one-row statistics
    parts = []
    for f in cont:
        lo, hi = F.col(f"{f}_lo"), F.col(f"{f}_hi")
        w = (hi - lo) / F.lit(float(bins))
        raw = F.floor((F.col(f) - lo) / w).cast("int") + 1
        b = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
        parts.append(
            F.struct(
                F.lit(f).alias("feature"),
                b.alias("bin"),
                (lo + (b - 1) * F.when(hi == lo, 0.0).otherwise(w)).alias("lower"),
                F.when(hi == lo, hi).otherwise(lo + b * w).alias("upper"),
            )
        )
    fem = F.col("female").cast("double")
    parts.append(
        F.struct(
            F.lit("female").alias("feature"),
            F.col("female").cast("int").alias("bin"),
            fem.alias("lower"),
            fem.alias("upper"),
        )
    )
    long = rows.select(LABEL, "lpm_score", "logit_score", F.explode(F.array(*parts)).alias("p"))
    return long.groupBy("p.feature", "p.bin").agg(
        F.min("p.lower").alias("lower"),
        F.max("p.upper").alias("upper"),
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(LABEL).cast("double")).alias("actual_rate"),
        F.avg("lpm_score").alias("mean_lpm"),
        F.avg("logit_score").alias("mean_logit"),
        F.min("lpm_score").alias("min_lpm"),
        F.max("lpm_score").alias("max_lpm"),
    )


# --------------------------------------------------------------------------- offers

def draws(scored: DataFrame, seed: int = DRAW_SEED) -> DataFrame:
    """One U[0, 1) draw per subscriber, fixed by subid and seed, shared by every case.

    A ``draw`` column already present (for example from a saved run) is kept.
    """
    if "draw" in scored.columns:
        return scored
    return scored.withColumn("draw", keyed_uniform(seed, "subid"))


def _base_price(price: float) -> Column:
    return F.when(F.col(LABEL) == 1, F.lit(0.0)).otherwise(F.lit(price))


def _accept_rate(acc_churn: float, acc_stay: float) -> Column:
    return F.when(F.col(LABEL) == 1, F.lit(acc_churn)).otherwise(F.lit(acc_stay))


def offer_decisions(
    scored: DataFrame,
    threshold: float = THRESHOLD,
    price: float = PRICE,
    discount: float = DISCOUNT,
    acc_churn: float = ACCEPT_CHURN,
    acc_stay: float = ACCEPT_STAY,
    seed: int = DRAW_SEED,
) -> DataFrame:
    """One row per (subscriber, case): offered, accepted and the price paid."""
    d = draws(scored, seed)
    base = _base_price(price)
    rate = _accept_rate(acc_churn, acc_stay)

    def case(name: str, score: Column | None) -> Column:
        offered = F.lit(False) if score is None else score > F.lit(threshold)
        accepted = offered & (F.col("draw") < rate)
        paid = F.when(accepted, F.lit(price * (1.0 - discount))).otherwise(base)
        return F.struct(
            F.lit(name).alias("case"),
            offered.alias("offered"),
            accepted.alias("accepted"),
            paid.alias("paid"),
        )

    cases = F.array(
        case("no_offer", None),
        case("lpm_offer", F.col("lpm_score")),
        case("logit_offer", F.col("logit_score")),
    )
    return d.select("subid", LABEL, "draw", F.explode(cases).alias("c")).select(
        "subid", "c.case", LABEL, "draw", "c.offered", "c.accepted", "c.paid"
    )


def offer_impact(decisions: DataFrame) -> DataFrame:
    """Paying subscribers, revenue and lift over no offer per case."""
    per_case = decisions.groupBy("case").agg(
        F.count_if(F.col("paid") > 0).alias("subs"), F.sum("paid").alias("revenue")
    )
    base = per_case.where(F.col("case") == "no_offer").select(F.col("revenue").alias("_base"))
    lift = F.when(F.col("case") == "no_offer", F.lit(0.0)).otherwise(
        safe_div(F.col("revenue"), F.col("_base")) - F.lit(1.0)
    )
    return per_case.crossJoin(base).select(
        "case", "subs", "revenue", F.when(F.col("_base") != 0, lift).alias("lift_from_no_offer")
    )


def _sweep_table(spark: SparkSession, value_name: str, parts: dict[str, DataFrame]) -> DataFrame:
    """Assemble ``value, no_offer, lpm_offer, logit_offer`` from per-model (i, lift) tables."""
    grid = spark.range(GRID).select(F.col("id").cast("int").alias("i"))
    out = grid
    for model, df in parts.items():
        out = out.join(df.withColumnRenamed("lift", f"{model}_offer"), "i", "left")
    return out.select(
        (F.col("i").cast("double") / F.lit(float(GRID))).alias(value_name),
        F.lit(0.0).alias("no_offer"),
        "lpm_offer",
        "logit_offer",
    )


def sweep_threshold(
    scored: DataFrame,
    price: float = PRICE,
    discount: float = DISCOUNT,
    acc_churn: float = ACCEPT_CHURN,
    acc_stay: float = ACCEPT_STAY,
    seed: int = DRAW_SEED,
) -> DataFrame:
    """Lift of each case for thresholds i / 100, i = 0 .. 99, on one set of draws.

    A row is offered at threshold t_i exactly when fewer than its bucket
    ``b = #{t_j < score}`` points lie below it, i.e. for i < b; its revenue
    change is summed into bucket b and a suffix sum over buckets gives every t_i.
    """
    d = draws(scored, seed)
    base = _base_price(price)
    accepted = F.col("draw") < _accept_rate(acc_churn, acc_stay)
    delta = F.when(accepted, F.lit(price * (1.0 - discount)) - base).otherwise(F.lit(0.0))
    totals = d.agg(F.sum(base).alias("base"))
    spark = scored.sparkSession
    parts = {}
    for model in MODELS:
        bucket = grid_index_below(F.col(f"{model}_score"), GRID)
        sums = d.groupBy(bucket.alias("b")).agg(F.sum(delta).alias("delta"))
        # i = b - 1 is the largest threshold index whose offers include bucket b.
        w = Window.orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding, 0)
        grid = spark.range(GRID).select(F.col("id").cast("int").alias("i"))
        per_i = grid.join(
            sums.select((F.col("b") - 1).alias("i"), "delta"), "i", "left"
        ).select("i", F.sum(F.coalesce("delta", F.lit(0.0))).over(w).alias("gain"))
        parts[model] = per_i.crossJoin(totals).select(
            "i", (safe_div(F.col("base") + F.col("gain"), F.col("base")) - 1.0).alias("lift")
        )
    return _sweep_table(spark, "threshold", parts)


def sweep_acceptance(
    scored: DataFrame,
    threshold: float = THRESHOLD,
    price: float = PRICE,
    discount: float = DISCOUNT,
    acc_stay: float = ACCEPT_STAY,
    seed: int = DRAW_SEED,
) -> DataFrame:
    """Lift of each case for churner acceptance rates i / 100 on one set of draws.

    An offered churner accepts at rate r_i when draw < r_i, i.e. for every
    i >= g with ``g = #{r_j <= draw}``; a running sum over g gives each r_i.
    """
    d = draws(scored, seed)
    spark = scored.sparkSession
    churner = F.col(LABEL) == 1
    base = _base_price(price)
    offer_price = F.lit(price * (1.0 - discount))
    stay_accept = F.col("draw") < F.lit(acc_stay)
    totals = d.agg(F.sum(base).alias("base"))
    parts = {}
    for model in MODELS:
        offered = F.col(f"{model}_score") > F.lit(threshold)
        stayer_rev = F.when(offered & stay_accept, offer_price).otherwise(base)
        fixed = d.where(~churner).agg(F.coalesce(F.sum(stayer_rev), F.lit(0.0)).alias("fixed"))
        g = grid_index_below(F.col("draw"), GRID, inclusive=True)
        counts = d.where(churner & offered).groupBy(g.alias("i")).agg(F.count(F.lit(1)).alias("k"))
        w = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
        grid = spark.range(GRID).select(F.col("id").cast("int").alias("i"))
        per_i = grid.join(counts, "i", "left").select(
            "i", F.sum(F.coalesce("k", F.lit(0))).over(w).alias("accepting")
        )
        revenue = F.col("fixed") + F.col("accepting") * offer_price
        parts[model] = per_i.crossJoin(fixed).crossJoin(totals).select(
            "i", (safe_div(revenue, F.col("base")) - 1.0).alias("lift")
        )
    return _sweep_table(spark, "acceptance_rate_churn", parts)


def sweep_discount(
    scored: DataFrame,
    threshold: float = THRESHOLD,
    price: float = PRICE,
    acc_churn: float = ACCEPT_CHURN,
    acc_stay: float = ACCEPT_STAY,
    seed: int = DRAW_SEED,
) -> DataFrame:
    """Lift of each case for discounts i / 100.

    Acceptance does not depend on the discount, so one aggregate gives the number
    of acceptors A and the revenue B of everyone else, and revenue at discount d
    is the straight line A x price x (1 - d) + B.
    """
    d = draws(scored, seed)
    spark = scored.sparkSession
    base = _base_price(price)
    rate = _accept_rate(acc_churn, acc_stay)
    aggs = [F.sum(base).alias("base")]
    for model in MODELS:
        acc = (F.col(f"{model}_score") > F.lit(threshold)) & (F.col("draw") < rate)
        aggs += [
            F.count_if(acc).alias(f"{model}_a"),
            F.sum(F.when(~acc, base).otherwise(F.lit(0.0))).alias(f"{model}_b"),
        ]
    stats = d.agg(*aggs)
    grid = spark.range(GRID).select(
        F.col("id").cast("int").alias("i"),
        (F.col("id").cast("double") / F.lit(float(GRID))).alias("discount"),
    )
    rows = grid.crossJoin(stats)
    cols = [F.col("discount"), F.lit(0.0).alias("no_offer")]
    for model in MODELS:
        rev = F.col(f"{model}_a") * F.lit(price) * (F.lit(1.0) - F.col("discount")) + F.col(f"{model}_b")
        cols.append((safe_div(rev, F.col("base")) - 1.0).alias(f"{model}_offer"))
    return rows.select(*cols)


# --------------------------------------------------------------------------- table entry points

def _run(spark: SparkSession, data_dir: str) -> ChurnRun:
    return ChurnRun(read_table(spark, data_dir, "churn_subscribers"))


def churn_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_test_split(read_table(spark, data_dir, "churn_subscribers"))


def churn_lpm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).lpm_table


def churn_logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).logit_table


def churn_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).scores


def churn_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_comparison(_run(spark, data_dir).scored_features)


def churn_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion(_run(spark, data_dir).scores)


def churn_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc(confusion(_run(spark, data_dir).scores))


def churn_offer_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return offer_decisions(_run(spark, data_dir).scores)


def churn_offer_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return offer_impact(offer_decisions(_run(spark, data_dir).scores))


def churn_sweep_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweep_threshold(_run(spark, data_dir).scores)


def churn_sweep_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweep_acceptance(_run(spark, data_dir).scores)


def churn_sweep_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweep_discount(_run(spark, data_dir).scores)


def churn_offer_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Whole churn study; writes every intermediate table and returns the offer impact.

    Tables: ``lpm_coefficients``, ``logit_coefficients``, ``scores`` (keyed by
    subid), ``confusion`` (counts and rates), ``decisions``, ``impact`` and the
    three sweeps.  Scores are written once and every later table reads them, so
    all tables agree with each other.
    """
    out = output_dir or job_dir(spark, "churn_offer_job")
    run = _run(spark, data_dir)
    write_table(run.lpm_table, f"{out}/lpm_coefficients")
    write_table(run.logit_table, f"{out}/logit_coefficients")
    write_table(run.scores, f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    conf = confusion(scores)
    write_table(
        conf.join(roc(conf).select("model", "threshold", "fpr", "tpr"), ["model", "threshold"]),
        f"{out}/confusion",
    )
    write_table(offer_decisions(scores), f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    write_table(offer_impact(decisions), f"{out}/impact")
    write_table(sweep_threshold(scores), f"{out}/sweep_threshold")
    write_table(sweep_acceptance(scores), f"{out}/sweep_acceptance")
    write_table(sweep_discount(scores), f"{out}/sweep_discount")
    return spark.read.parquet(f"{out}/impact")


# --------------------------------------------------------------------------- rank quality and retention

def gini(scored: DataFrame) -> DataFrame:
    """Area under the ROC curve and Gini coefficient of each model.

    Equal scores count one half.  Both figures are null without a churner or a stayer.
    """
    counts = scored.agg(F.count_if(F.col(LABEL) == 1), F.count_if(F.col(LABEL) == 0)).first()
    rows = []
    for model in MODELS:
        curve = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol=f"{model}_score", numBins=0)
        labelled = scored.withColumn("label", F.col(LABEL).cast("double"))
        auc = curve.evaluate(labelled) if all(counts) else None
        rows.append((model, *counts, auc, None if auc is None else 2 * auc - 1))
    return scored.sparkSession.createDataFrame(
        rows, "model string, churners bigint, stayers bigint, auc double, gini double"
    )


def valid_day(c: str) -> Column:
    """The day of a ``yyyy-MM-dd`` date, alone or followed by a time."""
    timed = F.col(c).rlike(r"^\S{10}( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?$")
    return F.when(timed, strict_date(F.substring(c, 1, 10)))


def _month(c: str) -> Column:
    return F.trunc(valid_day(c), "month")


def membership(subscribers: DataFrame, date: Callable[[str], Column] = _month, keep: tuple[str, ...] = ()) -> DataFrame:
    """``cohort``, ``left_in`` (null while subscribed) and ``reason`` to leave a subscriber out.

    ``date`` reads a date column by month or by day; columns to ``keep`` come first.
    """
    active = F.coalesce("current_sub_TF", F.lit(False))
    months = subscribers.select(
        *keep,
        date("account_creation_date").alias("cohort"),
        F.when(~active, date("cancel_date")).alias("left_in"),
        active.alias("active"),
        F.col("cancel_date").isNull().alias("no_cancel_date"),
    )
    reason = (
        F.when(F.col("cohort").isNull(), "bad_creation_date")
        .when(~F.col("active") & F.col("no_cancel_date"), "missing_cancel_date")
        .when(~F.col("active") & F.col("left_in").isNull(), "bad_cancel_date")
        .when(F.col("left_in") < F.col("cohort"), "left_before_joining")
    )
    return months.select(*keep, "cohort", "left_in", reason.alias("reason"))


def membership_months(subscribers: DataFrame) -> DataFrame:
    return membership(subscribers)


def cohort_retention(months: DataFrame) -> DataFrame:
    """Share of each joining month's subscribers who stay, month after month.

    Subscribers are reduced to counts per joining and leaving month first.
    """
    changes = months.where("reason is null").groupBy("cohort", "left_in").agg(F.count("*").alias("n"))
    last = changes.agg(F.max(F.greatest("cohort", "left_in")).alias("last"))  # one row
    sizes = changes.groupBy("cohort").agg(F.sum("n").alias("cohort_size")).crossJoin(F.broadcast(last))
    since = F.sequence(F.lit(0), F.months_between("last", "cohort").cast("int"))
    grid = sizes.select("cohort", "cohort_size", F.explode(since).alias("months_since"))
    lost = changes.where("left_in is not null").select(
        "cohort", F.months_between("left_in", "cohort").cast("int").alias("months_since"), "n"
    )
    so_far = Window.partitionBy("cohort").orderBy("months_since")  # one row per month
    retained = F.col("cohort_size") - F.coalesce(F.sum("n").over(so_far), F.lit(0))
    return (
        grid.join(lost, ["cohort", "months_since"], "left")
        .withColumn("retained", retained)
        .select("cohort", "months_since", "cohort_size", "retained", (F.col("retained") / F.col("cohort_size")).alias("retention"))
    )


def churn_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank quality of both churn models on the held-out subscribers."""
    return gini(_run(spark, data_dir).scores)


def tier_stays(subscribers: DataFrame, tiers: DataFrame) -> DataFrame:
    """Days that subscribers with a spend tier stayed, or have stayed so far, and why some are left out."""
    known = membership(subscribers, valid_day, ("subid",)).join(tiers.select("subid", "tier").distinct(), "subid")
    last = known.where("reason is null").agg(F.max(F.greatest("cohort", "left_in")).alias("last"))  # one row
    return known.crossJoin(F.broadcast(last)).select(
        "tier",
        F.date_diff(F.coalesce("left_in", "last"), "cohort").alias("day"),
        F.col("left_in").isNotNull().alias("left"),
        "reason",
    )


def survival(stays: DataFrame) -> DataFrame:
    """Share of each tier's subscribers who stay beyond each day on which someone left.

    Subscribers who have not left count as at risk for as long as they have been observed.
    Stays are reduced to one row per tier and length first.
    """
    lengths = stays.where("reason is null").groupBy("tier", "day").agg(
        F.count("*").alias("n"), F.count_if("left").alias("n_left")
    )
    later = Window.partitionBy("tier").orderBy(F.col("day").desc())  # one row per day
    so_far = Window.partitionBy("tier").orderBy("day")
    risk = lengths.withColumn("at_risk", F.sum("n").over(later)).where("n_left > 0")
    stayed = F.col("at_risk") - F.col("n_left")
    curve = risk.withColumn("survival", F.product(stayed / F.col("at_risk")).over(so_far))
    variance = F.sum(safe_div(F.col("n_left"), F.col("at_risk") * stayed)).over(so_far)
    error = F.when(F.col("survival") == 0, F.lit(0.0)).otherwise(F.col("survival") * F.sqrt(variance))
    return curve.select("tier", "day", "at_risk", "n_left", "survival", error.alias("std_err"))


def tier_survival(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Survival per spend tier; writes ``left_out``, the subscribers not counted by reason."""
    stays = tier_stays(read_table(spark, data_dir, "subscribers"), read_table(spark, data_dir, "subscriber_tiers"))
    left_out = stays.where("reason is not null").groupBy("reason").agg(F.count("*").alias("subscribers"))
    write_table(left_out, f"{output_dir or job_dir(spark, 'tier_survival')}/left_out")
    return survival(stays)


def subscriber_cohort_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retention by joining month; writes ``left_out``, the subscribers not counted by reason."""
    months = membership_months(read_table(spark, data_dir, "subscribers"))
    out = output_dir or job_dir(spark, "subscriber_cohort_retention")
    left_out = months.where("reason is not null").groupBy("reason").agg(F.count("*").alias("subscribers"))
    write_table(left_out, f"{out}/left_out")
    return cohort_retention(months)
