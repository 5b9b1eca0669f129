"""Gaussian mixture with a floor under its variances.

Features that are constant within a component, such as store flags, leave a covariance
without an inverse; ``FLOOR`` is added to every variance, which the mixture of
``pyspark.ml`` does not offer.  Equal rows are counted first.  Each update is one pass in
which every task sums its rows' shares, so the driver sees only sums per component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.session import checkpointed

FLOOR = 1e-6
GAIN = 1e-4
MAX_UPDATES = 1_000


class Mixture(NamedTuple):
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray


def vector(cols: list[str]) -> Column:
    return F.array(*(F.col(c).cast("double") for c in cols))


def log_densities(x: np.ndarray, mixture: Mixture) -> np.ndarray:
    """Log of weight times density, a column per component."""
    logs = []
    for weight, mean, covariance in zip(*mixture):
        root = np.linalg.cholesky(covariance)
        away = np.einsum("ij,nj->in", np.linalg.inv(root), x - mean)
        scale = np.log(np.diag(root)).sum() + len(mean) * np.log(2 * np.pi) / 2
        logs.append(np.log(weight) - scale - (away**2).sum(axis=0) / 2)
    return np.stack(logs, axis=1)


def _soft(mixture: Mixture) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Component probabilities and log densities of rows under a mixture."""

    def shares(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        logs = log_densities(x, mixture)
        density = np.logaddexp.reduce(logs, axis=1)
        return np.exp(logs - density[:, None]), density

    return shares


def _hard(centres: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Rows belong wholly to their nearest centre."""

    def shares(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nearest = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        return np.eye(len(centres))[nearest], np.zeros(len(x))

    return shares


def _update(counted: DataFrame, about: np.ndarray, shares: Callable) -> tuple[float, Mixture]:
    """Mean log density under the present shares, and the mixture that follows from them.

    Sums are taken of distances from ``about``, a point per component, to keep their digits.
    """
    k, p = about.shape

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            x, times = np.stack(part.x.to_numpy()), part.n.to_numpy()
            share, density = shares(x)
            share = share * times[:, None]
            sums = [[density @ times]]
            for i in range(k):
                away = x - about[i]
                pulled = away * share[:, [i]]
                sums += [[share[:, i].sum()], pulled.sum(axis=0), (pulled.T @ away).ravel()]
            values = np.concatenate(sums)
            yield pd.DataFrame({"place": np.arange(len(values)), "value": values})

    rows = counted.mapInPandas(run, "place int, value double").groupBy("place").agg(F.sum("value")).collect()
    values = np.array([value for _, value in sorted(map(tuple, rows))])
    parts = values[1:].reshape(k, 1 + p + p * p)
    n = np.maximum(parts[:, 0], 1e-9)
    moved = parts[:, 1 : 1 + p] / n[:, None]
    products = parts[:, 1 + p :].reshape(k, p, p) / n[:, None, None]
    covariances = products - moved[:, :, None] * moved[:, None] + FLOOR * np.eye(p)
    return values[0] / n.sum(), Mixture(n / n.sum(), about + moved, covariances)


def fit_mixture(df: DataFrame, cols: list[str], centres: np.ndarray) -> Mixture:
    """Updates from the clusters around ``centres`` until one changes the fit by less than ``GAIN``.

    Components are numbered by their means in ascending lexicographic order.
    """
    counted = checkpointed(df.groupBy(vector(cols).alias("x")).agg(F.count("*").alias("n")))
    _, mixture = _update(counted, centres, _hard(centres))
    before = -np.inf
    for _ in range(MAX_UPDATES):
        fit, following = _update(counted, mixture.means, _soft(mixture))
        if abs(fit - before) < GAIN:
            order = np.lexsort(mixture.means.T[::-1])
            return Mixture(*(x[order] for x in mixture))
        before, mixture = fit, following
    raise RuntimeError(f"the mixture did not settle in {MAX_UPDATES} updates")


def most_probable(cols: list[str], mixture: Mixture) -> Column:
    """Each row's most probable component; ties go to the lower number."""

    @F.pandas_udf("int")
    def component(x: pd.Series) -> pd.Series:
        return pd.Series(log_densities(np.stack(x.to_numpy()), mixture).argmax(axis=1).astype("int32"))

    return component(vector(cols))
