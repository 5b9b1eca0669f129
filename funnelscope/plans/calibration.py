"""Churn scores as probabilities that can be taken at face value.

Each model's scores are mapped by the never-falling function that fits the training
subscribers best, an isotonic regression.  Subscribers with equal scores are counted first.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.plans.churn import LABEL, MODELS, ChurnRun, score
from funnelscope.session import job_dir
from funnelscope.sources.sinks import write_and_read, write_table
from funnelscope.sources.tables import read_table

#: Nearest to 0 and 1 that a probability counts as in the log loss.
LEAST_CHANCE = 1e-15


def fit_calibration(scored: DataFrame, model: str) -> IsotonicRegressionModel:
    """Isotonic regression of churn on a model's score; equal scores share one value."""
    counted = scored.groupBy(F.col(f"{model}_score").alias("score")).agg(
        F.avg(LABEL).alias("label"), F.count("*").cast("double").alias("weight")
    )
    return IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight").fit(counted)


def calibrate(scored: DataFrame, models: dict[str, IsotonicRegressionModel]) -> DataFrame:
    """``scored`` with ``<model>_calibrated``, straight between training scores and level beyond them."""
    for name, model in models.items():
        scored = (
            model.setFeaturesCol(f"{name}_score").setPredictionCol(f"{name}_calibrated").transform(scored)
        )
    return scored


def calibration_table(spark: SparkSession, models: dict[str, IsotonicRegressionModel]) -> DataFrame:
    """``model, score, calibrated``: the points that each calibration runs through."""
    points = [
        (name, float(x), float(y)) for name, m in models.items() for x, y in zip(m.boundaries, m.predictions)
    ]
    return spark.createDataFrame(points, "model string, score double, calibrated double")


def _log_loss(chance: Column) -> Column:
    inside = F.greatest(F.least(chance, F.lit(1 - LEAST_CHANCE)), F.lit(LEAST_CHANCE))
    return F.avg(-F.when(F.col(LABEL) == 1, F.log(inside)).otherwise(F.log(1 - inside)))


def log_losses(calibrated: DataFrame) -> DataFrame:
    """``model, before, after``: mean log loss of the raw scores, cut to 0..1, and of the calibrated ones."""
    losses = [
        F.struct(F.lit(m).alias("model"), _log_loss(F.col(f"{m}_score")).alias("before"), _log_loss(F.col(f"{m}_calibrated")).alias("after"))
        for m in MODELS
    ]
    return calibrated.agg(F.array(*losses).alias("losses")).select(F.inline("losses"))


def churn_calibration(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Held-out subscribers with raw and calibrated scores; writes ``calibrations``, ``scores`` and ``log_loss``."""
    out = output_dir or job_dir(spark, "churn_calibration")
    run = ChurnRun(read_table(spark, data_dir, "churn_subscribers"))
    training = score(run.train, run.lpm_coefs, run.logit_coefs)
    models = {name: fit_calibration(training, name) for name in MODELS}
    write_table(calibration_table(spark, models), f"{out}/calibrations")
    calibrated = write_and_read(spark, calibrate(run.scores, models), f"{out}/scores")
    write_table(log_losses(calibrated), f"{out}/log_loss")
    return calibrated
