"""Whitened components against NumPy's eigenvectors."""

import numpy as np
import pytest

from funnelscope.llm import whitening


def test_counts_and_components_of_matrices():
    rng = np.random.default_rng(2)
    for size in (1, 2, 5, 20):
        half = rng.normal(size=(size, size))
        indefinite, matrix = half + half.T, half @ half.T
        for shift in (-1.0, 0.0, 0.5):
            assert whitening.eigenvalues_above(indefinite, shift) == (np.linalg.eigvalsh(indefinite) > shift).sum()
        values, vectors = whitening.leading_components(matrix, 4)
        assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:4], rel=1e-10)
        assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-10 * values[0]


@pytest.mark.parametrize("values", [[3, 3, 3, 1, 1], [5, 5 - 1e-9, 2, 2, 0], [1, 0, 0, 0, 0], [0, 0, 0, 0, 0], [4, 1e-6, 1e-6, 0, 0]])
def test_equal_close_and_missing_eigenvalues(values):
    turn, _ = np.linalg.qr(np.random.default_rng(5).normal(size=(5, 5)))
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    got, vectors = whitening.leading_components((matrix + matrix.T) / 2, 4)
    assert got == pytest.approx([v for v in values if v][:4], rel=1e-6)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(got)), abs=1e-7)


def test_every_usable_vector_is_whitened(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 6)).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(300 + i, vectors[0].tolist(), None) for i in range(50)] + [(None, vectors[1].tolist(), None)]  # copies
    rows += [(400, None, ""), (401, [None] * 6, ""), (402, [float("nan")] * 6, ""), (403, [float("-inf")] * 6, "")]
    rows += [(500, [1.0, 2.0], ""), (501, [2.0, 4.0], ""), (502, [], ""), (503, [3.0], "")]  # other lengths
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, component string")
    got = whitening.whiten(df).collect()

    grid = np.floor(vectors.astype(float) * 256).astype(int)
    n, total = len(grid), grid.sum(axis=0)
    values, turn = np.linalg.eigh(np.cov(grid.T, bias=True))
    values, turn = values[::-1], turn[:, ::-1]
    six = [r for r in got if r.n == n]
    assert len(six) == 4 * 251 and {r.vec_id for r in six} == {None, *range(200), *range(300, 350)}
    for k in range(4):
        mine = {r.vec_id: r for r in six if r.component == k + 1}
        expected = (grid - total / n) @ turn[:, k] / np.sqrt(values[k])
        sign = np.sign(mine[0].whitened * expected[0])
        assert [mine[i].whitened for i in range(n)] == pytest.approx((sign * expected).tolist(), abs=1e-9)
        assert [mine[i].deviation for i in range(n)] == ((n * grid - total) ** 2).sum(axis=1).tolist()
        assert mine[300].whitened == mine[0].whitened and mine[0].identity_error < 1e-9
        assert mine[0].explained == pytest.approx(values[k] / values.sum())
    # two vectors lie on one line, and a single one has no spread at all
    assert {(r.vec_id, r.component, round(abs(r.whitened), 9)) for r in got if r.n != n} == {(500, 1, 1.0), (501, 1, 1.0)}
    assert whitening.whiten(df.limit(0)).count() == 0
