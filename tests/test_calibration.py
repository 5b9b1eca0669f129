import numpy as np
import pytest

from funnelscope.plans import calibration

SCORES = "subid bigint, churn_TF int, lpm_score double, logit_score double"


def test_calibration_by_hand(spark):
    training = spark.createDataFrame([(i, y, x, x) for i, (x, y) in enumerate(zip((0.1, 0.2, 0.3, 0.4), (0, 1, 0, 1)))], SCORES)
    model = calibration.fit_calibration(training, "lpm")
    test = spark.createDataFrame([(i, 0, x, x) for i, x in enumerate((-5.0, 0.1, 0.15, 0.25, 0.35, 9.0))], SCORES)
    got = [r.lpm_calibrated for r in calibration.calibrate(test, {"lpm": model}).orderBy("subid").collect()]
    assert got == pytest.approx([0, 0, 0.25, 0.5, 0.75, 1])


def test_equal_scores_share_a_value_and_the_mean_is_kept(spark):
    rng = np.random.default_rng(1)
    rows = [(i, int(rng.random() < x**2), float(x), float(x)) for i, x in enumerate(np.round(rng.random(3000), 2))]
    df = spark.createDataFrame(rows, SCORES).repartition(5)
    model = calibration.fit_calibration(df, "logit")
    got = calibration.calibrate(df, {"logit": model}).orderBy("logit_score").collect()
    values = [r.logit_calibrated for r in got]
    assert values == sorted(values) and 0 <= values[0] and values[-1] <= 1
    assert np.mean(values) == pytest.approx(np.mean([r.churn_TF for r in got]))


def test_calibrated_scores_predict_better(spark, data_root, out_dir):
    got = calibration.churn_calibration(spark, f"{data_root}/sf0.1", out_dir)
    assert got.columns == ["subid", "churn_TF", "lpm_score", "logit_score", "lpm_calibrated", "logit_calibrated"]
    losses = {r.model: r for r in spark.read.parquet(f"{out_dir}/log_loss").collect()}
    assert losses["lpm"].after < losses["lpm"].before
    points = spark.read.parquet(f"{out_dir}/calibrations").where("model = 'lpm'").orderBy("score").collect()
    row = got.where("lpm_score between 0.3 and 0.6").first()
    assert row.lpm_calibrated == pytest.approx(np.interp(row.lpm_score, [p.score for p in points], [p.calibrated for p in points]), abs=1e-9)
