"""Test whitening against a reference singular value decomposition."""

import numpy as np
import pytest
from pyspark.sql.functions import array_size, lit

from tests.rows import count_by_value, table
from tillroll.llm import queries
from tillroll.llm.whitening import (
    compute_covariance,
    fit_whitening,
    solve_triangular,
    whiten,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_embeddings_df(spark, vectors):
    rows = [None if vector is None else list(vector) for vector in vectors]
    return table(spark, VECTORS_SCHEMA, enumerate(rows)).coalesce(3)


def test_solve_triangular_handles_multiple_panels():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(50, 70))
    factor = np.triu(rng.normal(size=(70, 70))) + 9 * np.eye(70)
    np.testing.assert_allclose(
        solve_triangular(rows, factor) @ factor, rows, atol=1e-12
    )


def test_components_are_accurate_when_covariance_is_ill_conditioned(spark):
    rng = np.random.default_rng(1)
    rotation = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    vectors = rng.normal(size=(600, 12)) * np.logspace(0, -10, 12) @ rotation + 0.5
    centred = vectors - vectors.mean(axis=0)
    _, singular_values, components = np.linalg.svd(centred, full_matrices=False)
    min_eigenvalue = np.linalg.eigvalsh(centred.T @ centred)[0]
    assert abs(min_eigenvalue / singular_values[-1] ** 2 - 1) > 1

    embeddings_df = make_embeddings_df(spark, vectors)
    model = fit_whitening(embeddings_df)
    assert model.count == 600 and model.passes >= 3
    np.testing.assert_allclose(model.variances, singular_values**2 / 600, rtol=1e-4)
    np.testing.assert_allclose(
        np.abs(model.components @ components.T), np.eye(12), atol=1e-4
    )
    covariance = compute_covariance(whiten(embeddings_df, model), "whitened", 12)
    np.testing.assert_allclose(covariance, np.eye(12), atol=1e-4)


@pytest.mark.parametrize(("count", "rank"), [(3, 2), (200, 4)])
def test_drops_zero_variance_directions(spark, count, rank):
    features = np.random.default_rng(2).integers(-9, 9, size=(count, 4))
    vectors = (
        np.column_stack(
            [features, features[:, 0] - features[:, 1], np.full(count, 0.1)]
        )
        + 1000
    )
    embeddings_df = make_embeddings_df(spark, vectors)
    model = fit_whitening(embeddings_df)
    variances = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    np.testing.assert_allclose(model.variances, variances[:rank], rtol=1e-9)
    assert model.explained.sum() == pytest.approx(1)


def test_keeps_rows_with_invalid_vectors_and_whitens_equal_variance_components(spark):
    valid_vectors = [[1.0, 0.0], [0.0, 1.0], [-1.0, 0.0], [0.0, -1.0]] * 2
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
        [1.0] * 50_000,
    ]
    embeddings_df = make_embeddings_df(spark, valid_vectors + invalid_vectors)
    embeddings_df = embeddings_df.withColumns(
        {name: lit("extra") for name in ("whitened", "vector", "row")}
    )
    model = fit_whitening(embeddings_df)
    assert model.count == 8 and model.variances == pytest.approx([0.5, 0.5])
    whitened_df = whiten(embeddings_df, model)
    assert whitened_df.columns == embeddings_df.columns
    assert count_by_value(whitened_df.select(array_size("whitened"))) == {
        (2,): 8,
        (None,): 7,
    }
    np.testing.assert_allclose(
        compute_covariance(whitened_df, "whitened", 2), np.eye(2), atol=1e-12
    )


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]] * 3], ids=len)
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, tmp_path, vectors):
    embeddings_df = make_embeddings_df(spark, vectors)
    model = fit_whitening(embeddings_df)
    assert len(model.components) == 0
    assert whiten(embeddings_df, model).count() == len(vectors)
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_vectors(spark, str(tmp_path)).isEmpty()


def test_query_fits_on_distinct_quantized_vectors_and_whitens_all_valid_rows(
    spark, tmp_path
):
    vectors = np.random.default_rng(3).normal(size=(80, 6)) * [3, 1, 2, 5, 4, 0.5]
    vectors = np.vstack([vectors, *[vectors[:1]] * 40])
    invalid_vectors = [None, [np.inf] * 6, [np.nan] * 6, [None] * 6]
    make_embeddings_df(spark, [*vectors, *invalid_vectors]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result = (
        queries.whitened_vectors(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(120, 4) for name in result.column_names
    }

    quantized = np.floor(256 * vectors).astype(np.int64)
    variances, components = np.linalg.eigh(np.cov(quantized[:80].T, bias=True))
    whitened = (
        (quantized - quantized[:80].mean(axis=0)) @ components / np.sqrt(variances)
    )[:, :1:-1]
    signs = np.sign(actual["whitened"][0] * whitened[0])
    np.testing.assert_allclose(actual["whitened"], whitened * signs, atol=1e-11)
    np.testing.assert_allclose(
        actual["explained"][7], variances[:1:-1] / variances.sum()
    )
    deviations = np.square(80 * quantized - quantized[:80].sum(axis=0)).sum(axis=1)
    assert (actual["deviation"].T == deviations).all()
    assert (actual["component"] == [1, 2, 3, 4]).all() and (actual["n"] == 80).all()
    assert actual["identity_error"].max() < 1e-12
