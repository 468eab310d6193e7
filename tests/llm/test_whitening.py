import numpy as np
import pytest
from tomesim.llm.whitening import leading_eigenpairs, minres, whiten

SCHEMA = "vec_id long, embedding array<double>, component string"


def made_up_vectors(n=300, dims=12):
    """Made-up whole-number vectors with falling variance."""
    rng = np.random.default_rng(2)
    return np.round(rng.standard_normal((n, dims)) @ np.diag(np.linspace(90, 20, dims)) + 500)


def test_scores_equal_those_of_a_dense_decomposition(spark):
    x = made_up_vectors()
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(900, None, "x"), (901, [*x[0][:-1].tolist(), None], "x"), (902, [float("nan")] * 12, "x"), (903, [float("inf")] * 12, None)]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA), 5).toPandas().sort_values(["vec_id", "component"])
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    want = (x - x.mean(0)) @ axes / np.sqrt(values)
    scores = got.whitened.to_numpy().reshape(len(x), 5)
    assert np.allclose(scores * np.sign(scores[0] * want[0]), want, atol=1e-9)
    assert np.allclose(got.explained[:5], values / np.cov(x.T, bias=True).trace(), rtol=1e-10)
    exact = [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(0), strict=True)) for v in x]
    assert got.deviation.tolist() == np.repeat(exact, 5).tolist()
    assert set(got.n) == {len(x)} and got.identity_error.max() < 1e-9 and got.component.tolist() == [1, 2, 3, 4, 5] * len(x)


def test_tables_with_little_variance(spark):
    line = [(i % 3, [float(i % 3), 1.0], None) for i in range(9)] + [(None, [1.0], None)]
    got = whiten(spark.createDataFrame(line, SCHEMA)).toPandas()
    assert len(got) == 20 and set(got.component) == {1, 2}  # the short vector counts as [1, 0]
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], None)] * 4, SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [], None), (2, None, None)], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    halves = whiten(spark.createDataFrame([(1, [0.5], None), (2, [2.25], None)], SCHEMA)).toPandas()
    assert sorted(halves.whitened.abs()) == pytest.approx([1, 1]) and halves.deviation.isna().all()


@pytest.mark.parametrize("dims", [1, 5, 9, 150])
def test_eigenpairs_come_from_products_alone(dims):
    a = np.random.default_rng(dims).standard_normal((2 * dims, dims))
    matrix, calls = a.T @ a, []
    values, axes = leading_eigenpairs(lambda v: calls.append(1) or matrix @ v, dims, 8)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], rtol=1e-12)
    assert np.abs(matrix @ axes - axes * values).max() < 1e-12 * values[0]
    assert len(calls) < 100


def test_repeated_eigenvalues():
    values, axes = leading_eigenpairs(lambda v: np.diag([3.0] * 4 + [1.0] * 16) @ v, 20, 6)
    assert np.allclose(values, [3, 3, 3, 3, 1, 1]) and np.allclose(axes.T @ axes, np.eye(6))


def test_minres_solves_several_indefinite_systems():
    matrix = np.diag(np.append(np.linspace(-3, -1, 10), np.linspace(1, 4, 10)))
    rhs = np.random.default_rng(1).standard_normal((20, 3))
    assert np.allclose(minres(lambda v: matrix @ v, rhs, 40, 1e-13), np.linalg.solve(matrix, rhs), atol=1e-9)
