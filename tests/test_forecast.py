import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelscope.plans import forecast

MEMBERS = "plan_type string, monthly_price double, cohort date, left_in date"


def day(month):
    return dt.date(2020, month, 1)


def test_forecast_by_hand(spark):
    rows = [
        ("basic", 4.0, day(1), None), ("basic", 6.0, day(3), None), ("basic", 9.0, day(1), day(2)),
        ("gone", 5.0, day(2), day(2)), ("new", None, day(4), None), ("new", 3.0, day(4), None),
    ]
    got = forecast.revenue_forecast(spark.createDataFrame(rows, MEMBERS)).orderBy("plan_type", "month").collect()
    assert len(got) == 36 and [r.month for r in got[:12]] == [*map(day, range(5, 13)), *(dt.date(2021, m, 1) for m in range(1, 5))]
    first, second = got[:2]
    # at risk: 4 months, 2 months, and January and February of the one who left
    assert first.leave_rate == pytest.approx(1 / 8)
    assert (first.expected_subscribers, first.revenue) == pytest.approx((1.75, 8.75))
    assert second.revenue == pytest.approx(8.75 * 7 / 8)
    gone, new = got[12], got[24]
    assert (gone.leave_rate, gone.expected_subscribers, gone.revenue) == (1.0, 0.0, 0.0)
    assert (new.leave_rate, new.revenue) == (0.0, 6.0)
    assert forecast.revenue_forecast(spark.createDataFrame([], MEMBERS)).count() == 0


def test_break_even_rate(spark):
    rates = spark.createDataFrame([(0.05,), (0.0,), (1.0,)], "rate double")
    raised, same, cut = (rates.select(forecast.break_even_rate(F.col("rate"), c)).collect() for c in (0.1, 0.0, -0.1))
    assert raised[0][0] == pytest.approx(0.0655, abs=5e-5)
    assert [r[0] for r in same] == pytest.approx([0.05, 0, 1], abs=1e-12)
    assert cut[1][0] is None and cut[0][0] < 0.05
    with pytest.raises(ValueError):
        forecast.break_even_rate(F.col("rate"), -1)


def test_revenue_never_rises(spark, small_dir, out_dir):
    rows = forecast.revenue_forecast_job(spark, small_dir, out_dir).orderBy("plan_type", "month").collect()
    assert len(rows) % 12 == 0 and rows
    for a, b in zip(rows, rows[1:]):
        assert a.plan_type != b.plan_type or a.revenue >= b.revenue
    assert spark.read.parquet(f"{out_dir}/left_out").columns == ["reason", "subscribers"]
