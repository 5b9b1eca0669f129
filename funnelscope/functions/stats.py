"""Normal and Student-t distribution helpers.

Data-dependent probabilities (p-values of z scores computed from the data) are
Spark column expressions, so they run on the executors next to the aggregates
that produce the scores.  Quantiles of parameters (``alpha``, ``power``) are
scalar constants computed once on the driver and folded into the plan.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_SERIES_TERMS = 160
_ERF_CUTOFF = 6.5  # erfc(6.5) < 1e-19, below double resolution next to 1


def _erf_nonneg(y: Column) -> Column:
    """erf(y) for y >= 0 as a column expression.

    Uses the all-positive series
    erf(y) = 2/sqrt(pi) * exp(-y^2) * sum_n (2y^2)^n * y / (1*3*...*(2n+1)),
    which has no cancellation, so the absolute error stays near 1e-15 for
    every y below the cut-off; beyond it erf is 1 to double precision.
    """
    a = F.lit(2.0) * y * y
    init = F.struct(y.alias("term"), y.alias("total"))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_SERIES_TERMS)),
        init,
        lambda acc, n: F.struct(
            (acc["term"] * a / (F.lit(2.0) * n + F.lit(1.0))).alias("term"),
            (acc["total"] + acc["term"] * a / (F.lit(2.0) * n + F.lit(1.0))).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    value = F.lit(2.0 / math.sqrt(math.pi)) * F.exp(-y * y) * series
    return F.when(y >= _ERF_CUTOFF, F.lit(1.0)).otherwise(F.least(value, F.lit(1.0)))


def normal_upper_tail(z: Column) -> Column:
    """1 - Phi(z), the standard normal upper-tail probability, for any sign of z."""
    y = F.abs(z) / F.lit(math.sqrt(2.0))
    half_erfc = F.lit(0.5) * (F.lit(1.0) - _erf_nonneg(y))
    return F.when(z.isNull(), F.lit(None).cast("double")).when(
        z >= 0, half_erfc
    ).otherwise(F.lit(1.0) - half_erfc)


def normal_two_sided_p(z: Column) -> Column:
    """2 * (1 - Phi(|z|))."""
    y = F.abs(z) / F.lit(math.sqrt(2.0))
    return F.when(z.isNull(), F.lit(None).cast("double")).otherwise(
        F.lit(1.0) - _erf_nonneg(y)
    )


def normal_quantile(p: float) -> float:
    """Standard normal quantile of a parameter (e.g. 0.975 gives 1.959963984540054)."""
    return NormalDist().inv_cdf(p)


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h


def _reg_inc_beta(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
        + a * math.log(x) + b * math.log1p(-x)
    )
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def student_t_cdf(t: float, df: float) -> float:
    """Distribution function of Student's t with ``df`` degrees of freedom."""
    x = df / (df + t * t)
    tail = 0.5 * _reg_inc_beta(df / 2.0, 0.5, x)
    return 1.0 - tail if t >= 0 else tail


def student_t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t, by bisection on the distribution function."""
    if not 0.0 < p < 1.0:
        raise ValueError("p must lie strictly between 0 and 1")
    if p < 0.5:
        return -student_t_quantile(1.0 - p, df)
    lo, hi = 0.0, 1.0
    while student_t_cdf(hi, df) < p:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if student_t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)
