import math

import numpy as np
import pytest

from pricebars.llm.whitening import orthogonal_columns, triangular_factor, whitened_embeddings


@pytest.mark.parametrize("rank", [1, 3, 8])
def test_factor_and_rotation_find_the_eigenvalues(rank):
    rows = np.random.default_rng(5).standard_normal((40, rank)) @ np.random.default_rng(6).standard_normal((rank, 8))
    matrix = rows.T @ rows
    factor = triangular_factor(matrix)
    assert factor.shape == (8, rank)
    assert np.allclose(factor @ factor.T, matrix, atol=1e-10)
    order = [int(np.flatnonzero(np.abs(factor[:, k : k + 1]).ravel() > 0).size) for k in range(rank)]
    assert order == sorted(order, reverse=True)  # each column has fewer entries than the one before: triangular
    rotated = orthogonal_columns(factor)
    values = np.linalg.eigvalsh(matrix)[::-1][:rank]
    assert np.allclose((rotated**2).sum(0), values)
    assert np.allclose(matrix @ rotated, rotated * values, atol=1e-8 * values[0])


def test_no_spread_has_no_components():
    assert triangular_factor(np.zeros((4, 4))).shape == (4, 0)
    assert orthogonal_columns(np.zeros((4, 0))).shape == (4, 0)


def _stored(spark, scratch, rows):
    folder = scratch("whitening")
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_matches_a_plain_computation(spark, scratch):
    rng = np.random.default_rng(7)
    vectors = (rng.standard_normal((60, 20)) @ rng.standard_normal((20, 20)) / 20).astype(np.float32).tolist()
    rows = [(i, v, 0) for i, v in enumerate(vectors)] + [(100, vectors[0], 1), (None, vectors[1], None)]
    rows += [(200, None, 0), (201, [math.nan] * 20, 0), (202, [None] + [0.0] * 19, 0), (203, [math.inf] * 20, 0), (204, [1.0], 0), (205, [], 0)]
    result = whitened_embeddings(spark, _stored(spark, scratch, rows)).collect()
    assert len(result) == 62 * 16

    steps = np.floor(64 * np.array(vectors, np.float64)).astype(int) + 1_000_000
    fit = np.unique(steps, axis=0)
    centred = fit - fit.sum(0) / len(fit)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1], axes[:, ::-1]
    by_row = {(row.vec_id, row.component): row for row in result}
    for i in (0, 17, 59):
        for k in range(16):
            row = by_row[(i, k + 1)]
            assert row.n == len(fit)
            assert row.deviation == sum((len(fit) * int(x) - int(s)) ** 2 for x, s in zip(steps[i], fit.sum(0), strict=True))
            assert abs(row.whitened) == pytest.approx(abs((steps[i] - fit.mean(0)) @ axes[:, k]) / math.sqrt(values[k]), abs=1e-7)
            assert row.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
            assert row.identity_error < 1e-9
    assert by_row[(100, 3)].whitened == by_row[(0, 3)].whitened


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [0.5, 0.5], 0), (2, [0.5, 0.5], 0)]])
def test_nothing_to_whiten(spark, scratch, rows):
    result = whitened_embeddings(spark, _stored(spark, scratch, rows))
    assert result.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert result.collect() == []


def test_few_directions_and_huge_entries(spark, scratch):
    rows = [(i, [float(i), 2.0 * i, 1.0], 0) for i in range(9)]
    result = whitened_embeddings(spark, _stored(spark, scratch, rows)).collect()
    assert {row.component for row in result} == {1} and result[0].explained == pytest.approx(1)
    result = whitened_embeddings(spark, _stored(spark, scratch, [*rows, (9, [3e38, 1.0, 1.0], 0)])).collect()
    assert {row.vec_id for row in result} == set(range(10))
    assert next(row for row in result if row.vec_id == 9).deviation is None
