"""Whitened principal components of embedding vectors.

The covariance is fitted on every distinct vector once, so copies carry no weight.  Spark
sums it up; what reaches the driver is one matrix, as wide as a vector.

Its leading eigenvalues are found by slicing the spectrum: the signs in an LDL^T
factorisation of the shifted covariance count the eigenvalues above the shift, and
bisection on that count isolates each of them.  Rayleigh quotient iteration then converges
from within the interval, and two more counts certify the component's number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelscope.session import checkpointed
from funnelscope.sources.tables import table_path

#: Steps per unit on which vector entries are placed before anything is fitted.
GRID = 256
#: Eigenvalues are told apart down to this share of the largest possible one.
RESOLUTION = 1e-12
#: An off-diagonal entry this much larger than the diagonal ones calls for a 2 x 2 pivot.
PIVOT_RATIO = 0.6404


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    The shifted matrix is factorised as L D L^T with symmetric pivoting; D has as many
    positive eigenvalues as the shifted matrix.  A 2 x 2 pivot always has one of each sign.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        size = np.abs(rest)
        best = int(size.diagonal().argmax())
        row, column = np.unravel_index(size.argmax(), size.shape)
        if not size[row, column]:
            break
        single = size[best, best] >= PIVOT_RATIO * size[row, column]
        pivot = [best] if single else [int(row), int(column)]
        above += int(rest[best, best] > 0) if single else 1
        kept = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(kept, pivot)]
        rest = rest[np.ix_(kept, kept)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return above


def _solve_shifted(matrix: np.ndarray, shift: float, scale: float, vector: np.ndarray) -> np.ndarray:
    """``vector`` times the inverse of the shifted matrix; a shift that hits an eigenvalue is nudged."""
    nudge = 1e-16 * scale
    while True:
        try:
            return np.linalg.solve(matrix - (shift + nudge) * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            nudge *= 8


def _refine(matrix: np.ndarray, start: float, scale: float, found: list[np.ndarray]) -> tuple[float, np.ndarray] | None:
    """Eigenvalue and unit eigenvector near ``start``, orthogonal to those found; None if it doesn't settle."""
    size = len(matrix)
    known = np.array(found).reshape(-1, size)
    vector = np.random.default_rng(size).normal(size=size)
    shift, close = start, False
    for step in range(30):
        vector -= known.T @ (known @ vector)
        vector /= np.linalg.norm(vector)
        if step > 2:  # the first solves keep the start as their shift and turn towards its eigenvector
            shift = float(vector @ matrix @ vector)
            if close:
                return shift, vector
            # once close, one more solve makes the vector right to the last digits
            close = np.linalg.norm(matrix @ vector - shift * vector) <= 1e-14 * size * scale
        vector = _solve_shifted(matrix, shift, scale, vector)
    return None


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix in falling order, with unit eigenvectors as rows.

    Only eigenvalues above zero are returned, ``count`` at most.  Of equal ones, any
    orthogonal vectors of their common space are taken.  A vector's largest entry is positive.
    """
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0.0))  # no eigenvalue is larger
    values: list[float] = []
    vectors: list[np.ndarray] = []
    if not scale:
        return np.empty(0), np.empty((0, len(matrix)))
    least = RESOLUTION * scale
    for number in range(1, min(count, eigenvalues_above(matrix, least)) + 1):
        low, high = least, scale * (1 + RESOLUTION)
        above_low, above_high = eigenvalues_above(matrix, low), 0
        pair = None
        while pair is None:
            narrow = high - low <= least
            if (above_low == number and above_high == number - 1) or narrow:
                pair = _refine(matrix, (low + high) / 2, scale, vectors)
                slack = least if narrow else 0.0
                if pair and not low - slack <= pair[0] <= high + slack:
                    pair = None
                if pair is None and narrow:
                    raise ArithmeticError(f"component {number} does not converge")
            if pair is None:
                middle = (low + high) / 2
                above = eigenvalues_above(matrix, middle)
                if above >= number:
                    low, above_low = middle, above
                else:
                    high, above_high = middle, above
        value, vector = pair
        if not eigenvalues_above(matrix, value + least) < number <= eigenvalues_above(matrix, value - least):
            raise ArithmeticError(f"component {number} is misnumbered")
        values.append(value)
        vectors.append(vector * np.sign(vector[np.abs(vector).argmax()]))
    return np.array(values), np.array(vectors).reshape(-1, len(matrix))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _products(fit: DataFrame, size: int, centre: np.ndarray, onto: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums, and sums of products, of the centred fit vectors projected ``onto`` some directions.

    Every task adds up its own rows; the partial matrices are added row by row.
    """
    width = onto.shape[1]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            rows = (_matrix(batch.column("x"), size) - centre) @ onto
            total[0] += rows.sum(axis=0)
            total[1:] += rows.T @ rows
        ends = np.arange(0, total.size + 1, width, dtype=np.int32)
        sums = pa.ListArray.from_arrays(pa.array(ends), pa.array(total.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1, dtype=np.int32)), sums], ["i", "sums"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": rows.i[:1], "sums": [np.sum(np.stack(rows.sums.to_list()), axis=0)]})

    schema = "i int, sums array<double>"
    rows = fit.mapInArrow(partial, schema).groupBy("i").applyInPandas(add, schema).collect()
    total = np.zeros((width + 1, width))
    for r in rows:
        total[r.i] = r.sums
    return total[0], total[1:]


def _covariance(fit: DataFrame, size: int, n: int, centre: np.ndarray, onto: np.ndarray) -> np.ndarray:
    sums, products = _products(fit, size, centre, onto)
    return products / n - np.outer(sums / n, sums / n)


def usable(vector: Column) -> Column:
    """Whether a vector is present and all its entries are finite numbers."""
    limit = F.lit(float("inf"))
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < limit))
    return F.coalesce(finite, F.lit(False))


def _result_schema(key: T.StructField) -> T.StructType:
    figures = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    return T.StructType([key, *T.StructType.fromDDL(figures)])


def _whiten_length(rows: DataFrame, key: T.StructField, size: int, components: int) -> DataFrame:
    """Whitened components of vectors that all have ``size`` entries."""
    fit = checkpointed(rows.select("x").distinct())
    sums = fit.select(F.count("*"), *(F.sum(F.col("x")[i]) for i in range(size))).first()
    n, total = sums[0], np.array(sums[1:], np.int64)
    centre = total / n
    spread = _covariance(fit, size, n, centre, np.eye(size))
    values, vectors = leading_components(spread, components)
    onto = (vectors / np.sqrt(values)[:, None]).T
    count = len(values)
    error = np.abs(_covariance(fit, size, n, centre, onto) - np.eye(count)).max() if count else 0.0
    explained = values / np.trace(spread) if count else values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), size)
            apart = n * x - total
            if len(x) and ((n * x.astype(float) - total) ** 2).sum(axis=1).max() >= 2.0**63:
                raise OverflowError("the deviation of a vector does not fit into 64 bits")
            deviation = (apart * apart).sum(axis=1)
            of = np.repeat(np.arange(len(x)), count)
            number = np.tile(np.arange(count), len(x))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key.name).take(pa.array(of)),
                    pa.array((number + 1).astype(np.int32)),
                    pa.array(np.full(len(of), n)),
                    pa.array(deviation[of]),
                    pa.array(((x - centre) @ onto).ravel()),
                    pa.array(explained[number]),
                    pa.array(np.full(len(of), error)),
                ],
                schema.names,
            )

    schema = _result_schema(key)
    return rows.mapInArrow(run, schema)


def whiten(vectors: DataFrame, components: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The leading whitened components of every vector, one row each.

    Entries are rounded down to steps of 1/256.  ``n`` is the number of distinct vectors,
    ``deviation`` the exact squared distance from their mean, times n squared, in steps;
    ``explained`` is the component's share of the variance, and ``identity_error`` how far
    the whitened covariance is from the identity.

    Rows whose vector is null or holds a null, NaN or infinite entry are left out.  Repeated
    rows and null keys are kept.  Vectors of each length are whitened on their own.
    Components without variance are left out, so a single distinct vector has no rows, and
    neither has an empty table.
    """
    rows = vectors.where(usable(F.col(vector))).select(
        F.col(key), F.transform(vector, lambda c: F.floor(c.cast("double") * GRID).cast("long")).alias("x")
    )
    sizes = sorted(r[0] for r in rows.select(F.size("x")).distinct().collect())
    field = vectors.schema[key]
    parts = [_whiten_length(rows.where(F.size("x") == size), field, size, components) for size in sizes if size]
    return reduce(DataFrame.unionAll, parts) if parts else vectors.sparkSession.createDataFrame([], _result_schema(field))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four whitened components of every row of ``embeddings``."""
    return whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
