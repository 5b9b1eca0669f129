import numpy as np
import pytest

from funnelscope.operators.quantiles import exact_quantiles

QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]


@pytest.mark.parametrize("sorted_values", [1_000_000, 60])
def test_quantiles_equal_a_full_sort(spark, sorted_values):
    rng = np.random.default_rng(6)
    columns = {
        "even": np.arange(1001.0),
        "skewed": np.exp(rng.normal(size=2000) * 5),
        "tied": np.where(rng.random(3000) < 0.6, 7.0, rng.normal(size=3000) * 20),
        "constant": np.full(50, 3.5),
        "pair": np.array([-1.0, 2.0]),
        "single": np.array([4.0]),
    }
    rows = [(name, float(v)) for name, values in columns.items() for v in values] + [("pair", None), ("missing", None)]
    df = spark.createDataFrame(rows, "column_name string, value double").repartition(6)
    got = {r.column_name: r.q for r in exact_quantiles(df, QUARTILES, sorted_values).collect()}
    assert got.keys() == columns.keys()
    for name, values in columns.items():
        assert got[name] == pytest.approx(np.quantile(values, QUARTILES).tolist(), rel=1e-12)


def test_no_values_have_no_quantiles(spark):
    assert exact_quantiles(spark.createDataFrame([], "column_name string, value double"), [0.5]).count() == 0
