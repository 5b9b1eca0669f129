"""Who responds to variant B: a model of B's effect on buying, and its proof on held-out visitors.

One logistic regression per variant predicts the chance of buying from subscriber attributes;
the score is the predicted chance under B minus that under A.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import keyed_uniform, safe_div
from funnelscope.operators.ranking import running_totals
from funnelscope.plans.experiments import valid_exposures
from funnelscope.session import job_dir
from funnelscope.sources.sinks import write_and_read, write_table
from funnelscope.sources.tables import read_table

TEST_SHARE = 0.3
SEED = 412
VARIANTS = ("A", "B")
CATEGORIES = (
    "package_type", "preferred_genre", "intended_use", "attribution_technical", "attribution_survey", "op_sys",
    "plan_type", "payment_type", "male_TF", "current_sub_TF", "trial_completed",
)
NUMBERS = (
    "age", "num_weekly_services_utilized", "weekly_consumption_hour", "num_ideal_streaming_services",
    "num_trial_days", "payment_period",
)
#: Plausible range of every number; values outside count as missing.
RANGE = (0.0, 1000.0)
#: Penalty on the squared coefficients, which keeps rare levels near the mean.
PENALTY = 0.01


def attributes(subscribers: DataFrame) -> DataFrame:
    """``subid`` and model inputs; a missing attribute is a level, or a number, of its own."""
    numbers = [F.when(F.col(c).between(*RANGE), F.col(c).cast("double")) for c in NUMBERS]
    return subscribers.select(
        "subid",
        *(F.coalesce(F.col(c).cast("string"), F.lit("missing")).alias(c) for c in CATEGORIES),
        *(F.coalesce(n, F.lit(0.0)).alias(c) for c, n in zip(NUMBERS, numbers)),
        *(n.isNull().cast("double").alias(f"{c}_missing") for c, n in zip(NUMBERS, numbers)),
    )


def counted_visitors(trial: DataFrame, accounts: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Visitors who saw one variant only and whose account is a subscriber: ``visitor_id, subid, variant, bought``."""
    seen = trial.where("id is not null").groupBy(F.col("id").alias("visitor_id")).agg(
        F.min("variant").alias("variant"), F.max("variant").alias("last"), F.max("purchase").alias("bought")
    )
    single = seen.where("variant = last").join(accounts.distinct(), "visitor_id")
    return single.join(subscribers.select("subid"), "subid", "left_semi").select("visitor_id", "subid", "variant", "bought")


def fit_uplift(training: DataFrame, model_dir: str) -> None:
    """Fit the encoding and one model per variant on visitors with attributes, and store them."""
    indexed, coded = ([f"{c}_{suffix}" for c in CATEGORIES] for suffix in ("index", "code"))
    inputs = [*coded, *NUMBERS, *(f"{c}_missing" for c in NUMBERS)]
    encoding = Pipeline(
        stages=[
            StringIndexer(inputCols=list(CATEGORIES), outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=indexed, outputCols=coded),
            VectorAssembler(inputCols=inputs, outputCol="features"),
        ]
    ).fit(training)
    encoding.write().overwrite().save(f"{model_dir}/encoding")
    encoded = encoding.transform(training).withColumn("label", F.col("bought").cast("double"))
    for variant in VARIANTS:
        arm = encoded.where(F.col("variant") == variant)
        if arm.isEmpty():
            raise ValueError(f"no visitor of variant {variant} to learn from")
        LogisticRegression(regParam=PENALTY).fit(arm).write().overwrite().save(f"{model_dir}/{variant}")


def score_uplift(people: DataFrame, model_dir: str) -> DataFrame:
    """``people`` with ``score``, by the stored models; they need the columns of :func:`attributes`."""
    encoded = PipelineModel.load(f"{model_dir}/encoding").transform(people)
    for variant in VARIANTS:
        model = LogisticRegressionModel.load(f"{model_dir}/{variant}")
        model.setProbabilityCol(f"chance_{variant}").setRawPredictionCol(f"raw_{variant}").setPredictionCol(f"class_{variant}")
        encoded = model.transform(encoded)
    chance_a, chance_b = (vector_to_array(F.col(f"chance_{v}"))[1] for v in VARIANTS)
    return encoded.select(*people.columns, (chance_b - chance_a).alias("score"))


def qini(scored: DataFrame) -> DataFrame:
    """Place by falling score, and the extra buyers that B won up to there."""
    in_b = F.col("variant") == "B"
    counts = {
        "place": 1,
        "n_a": (~in_b).cast("int"),
        "n_b": in_b.cast("int"),
        "buy_a": (~in_b & F.col("bought")).cast("int"),
        "buy_b": (in_b & F.col("bought")).cast("int"),
    }
    ranked = running_totals(scored, [F.col("score").desc(), F.col("visitor_id")], counts)
    expected = safe_div(F.col("buy_a") * F.col("n_b"), F.col("n_a"))
    return ranked.select("visitor_id", "variant", "bought", "score", "place", (F.col("buy_b") - expected).alias("qini"))


def uplift_targeting_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Held-out visitors with scores and the Qini curve.

    Writes the ``model``, ``subscriber_scores`` for targeting and ``held_out``.  All visitors of
    an account are on one side of the split.
    """
    out = output_dir or job_dir(spark, "uplift_targeting_job")
    subscribers = read_table(spark, data_dir, "subscribers")
    trial = valid_exposures(read_table(spark, data_dir, "ab_trial")).where("in_trial")
    visitors = counted_visitors(trial, read_table(spark, data_dir, "visitor_accounts"), subscribers)
    people = attributes(subscribers)
    known = write_and_read(spark, visitors.join(people, "subid"), f"{out}/visitors")
    held_out = keyed_uniform(seed, "subid") < test_share
    fit_uplift(known.where(~held_out), f"{out}/model")
    write_table(score_uplift(people, f"{out}/model").select("subid", "score"), f"{out}/subscriber_scores")
    return write_and_read(spark, qini(score_uplift(known.where(held_out), f"{out}/model")), f"{out}/held_out")
