"""Tests for mixed-precision eigendecomposition and whitening against a double-precision NumPy reference."""

import math

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from aerolag.llm.eigen import compute_eigenpairs, refine_eigenvectors
from aerolag.llm.grid_whitening import ExactMean, compute_exact_mean
from aerolag.llm.queries import whitening_report
from aerolag.llm.whitening import Whitening, covariance, fit_whitening
from aerolag.operators.reshape import create_summary_table
from aerolag.session import using_settings
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    load_embeddings_with_edge_cases,
    with_colliding_columns,
    write_corpus,
)
from tests.support import collect_sorted_tuples


def make_matrix_with_eigenvalues(eigenvalues, seed=0):
    eigenvectors = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (len(eigenvalues), len(eigenvalues))
        )
    ).Q
    matrix = eigenvectors * eigenvalues @ eigenvectors.T
    return (matrix + matrix.T) / 2, eigenvectors


def max_eigenvector_error(actual, expected):
    return np.abs(actual * np.sign((actual * expected).sum(axis=0)) - expected).max()


def make_vector_df(spark, vectors):
    return create_summary_table(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )


def test_report_matches_numpy_and_exact_integer_reference(spark, small_dir, tmp_path):
    rows = load_embeddings_with_edge_cases(small_dir)
    report = whitening_report(spark, write_corpus(tmp_path, embeddings=rows)).toPandas()
    valid_rows = sorted(
        (row["vec_id"], row["embedding"])
        for row in rows
        if brute_force.is_finite(row["embedding"])
    )
    x = np.array(
        [
            [math.floor(64 * entry) + 10**6 for entry in vector]
            for _, vector in valid_rows
        ]
    )
    unique_vectors = np.unique(x, axis=0)
    n = len(unique_vectors)
    sums = unique_vectors.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.cov((n * unique_vectors - sums).T / n, bias=True)
    )
    expected = (
        (n * x - sums) / n @ eigenvectors[:, :-17:-1] / np.sqrt(eigenvalues[:-17:-1])
    )

    pivots = {
        name: report.pivot(index="vec_id", columns="component", values=name)
        for name in report.columns[2:]
    }
    assert list(pivots["n"].index) == [vec_id for vec_id, _ in valid_rows] and list(
        pivots["n"]
    ) == list(range(1, 17))
    assert set(report["n"]) == {n} and n < len(valid_rows)
    assert (
        pivots["deviation"].to_numpy()
        == np.square(n * x - sums).sum(axis=1, keepdims=True)
    ).all()
    assert max_eigenvector_error(pivots["whitened"].to_numpy(), expected) < 1e-11
    np.testing.assert_allclose(
        pivots["explained"],
        np.tile(eigenvalues[:-17:-1] / eigenvalues.sum(), (len(x), 1)),
        rtol=1e-13,
    )
    assert (
        report["identity_error"].nunique() == 1
        and 0 < report["identity_error"][0] < 1e-13
    )


def test_refinement_step_converges_quadratically():
    matrix, expected = make_matrix_with_eigenvalues(np.arange(1.0, 31))
    initial = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(float)
    refined, clusters = refine_eigenvectors(matrix, initial)
    assert (
        clusters == []
        and max_eigenvector_error(initial, expected) > 1e-8
        and max_eigenvector_error(refined, expected) < 1e-12
    )


def test_resolves_eigenvalues_indistinguishable_in_float32():
    spectrum = np.array([5, 2 + 3e-9, 2 + 2e-9, 2 + 1e-9, 2, 1, 0.5])
    matrix, expected = make_matrix_with_eigenvalues(spectrum)
    initial = (
        np.linalg.eigh(matrix.astype(np.float32)).eigenvectors[:, ::-1].astype(float)
    )
    assert max_eigenvector_error(initial, expected) > 0.1
    assert [sorted(cluster) for cluster in refine_eigenvectors(matrix, initial)[1]] == [
        [1, 2, 3, 4]
    ]
    eigenvalues, eigenvectors = compute_eigenpairs(matrix)
    np.testing.assert_allclose(eigenvalues, spectrum, rtol=1e-14)
    assert max_eigenvector_error(eigenvectors, expected) < 1e-5


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(-18, 0), min_size=1, max_size=24),
    st.integers(-60, 60),
    st.integers(0, 99),
)
def test_eigendecomposition_reaches_double_precision_for_any_spectrum(
    gap_exponents, scale_exponent, seed
):
    spectrum = np.cumsum(10.0 ** np.array(gap_exponents))[::-1] * 10.0**scale_exponent
    matrix, _ = make_matrix_with_eigenvalues(spectrum, seed)
    eigenvalues, eigenvectors = compute_eigenpairs(matrix)
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(matrix)), atol=1e-14
    )
    np.testing.assert_allclose(
        matrix @ eigenvectors / spectrum[0],
        eigenvectors * eigenvalues / spectrum[0],
        atol=2e-14,
    )
    np.testing.assert_allclose(
        eigenvalues / spectrum[0], spectrum / spectrum[0], atol=2e-14
    )


def test_covariance_is_numerically_stable_with_large_offset_across_partitions(spark):
    base_vectors = np.random.default_rng(1).integers(-9, 9, (900, 5)).astype(float)
    actual = covariance(
        make_vector_df(spark, (base_vectors + 2.0**44).tolist()).repartition(7)
    )
    np.testing.assert_allclose(
        actual.matrix, np.cov(base_vectors.T, bias=True), atol=1e-12
    )
    np.testing.assert_allclose(
        actual.centre - 2.0**44 + actual.drift, base_vectors.mean(axis=0), atol=1e-14
    )


def test_zero_variance_components_are_zeroed_and_short_vectors_are_padded(spark):
    df = with_colliding_columns(
        make_vector_df(
            spark, [[4.0, 0.0, 0.0], [], None, [1.0, math.nan], [4.0], [0.0, 0.0]]
        )
    )
    whitening = fit_whitening(df, components=16)
    actual = whitening.transform(df.selectExpr("*", "'old' AS whitened")).collect()
    assert (
        whitening.explained.tolist() == [1, 0, 0] and whitening.identity_error(df) == 0
    )
    assert {row.vec_id: row.whitened for row in actual} == {
        0: [1, 0, 0],
        1: [-1, 0, 0],
        4: [1, 0, 0],
        5: [-1, 0, 0],
    }
    assert_colliding_columns_preserved(actual)


def test_identical_vectors_report_zero_variance(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        embeddings=[{"vec_id": i, "embedding": [0.5, -1.0]} for i in (3, 3, None)],
    )
    keys = [(3, 1), (3, 1), (3, 2), (3, 2), (None, 1), (None, 2)]
    assert collect_sorted_tuples(whitening_report(spark, data_dir)) == [
        (*key, 1, 0, 0, 0, 0) for key in keys
    ]


def test_deviation_is_null_on_long_overflow(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        embeddings=[{"vec_id": i, "embedding": [i * 2.0**30]} for i in (-1, 0, 1)],
    )
    actual = collect_sorted_tuples(
        whitening_report(spark, data_dir).select("vec_id", "deviation", "whitened")
    )
    assert actual == [
        (-1, None, pytest.approx(-(1.5**0.5))),
        (0, 0, 0),
        (1, None, pytest.approx(1.5**0.5)),
    ]


def test_mean_is_exact_when_sums_exceed_long_range(spark):
    vectors = [[2**61 - i, -(2**61) + i * i, (-3) ** i] for i in range(11)]
    mean = compute_exact_mean(
        create_summary_table(spark, zip(vectors), "vector array<long>").repartition(3),
        3,
    )
    assert mean.count == 11 and list(zip(mean.whole, mean.rest)) == [
        divmod(sum(col), 11) for col in zip(*vectors)
    ]


@given(
    st.integers(1, 2**42),
    st.lists(st.integers(-(2**61), 2**61), min_size=1, max_size=3),
    st.integers(0, 2**42),
)
@example(count=1, vector=[2**31, 2**31], remainder=0)
@example(count=1, vector=[2**31, 2**31 - 1], remainder=0)
@example(count=2**32, vector=[2**32], remainder=0)
def test_scaled_deviation_is_exact_or_null_on_overflow(count, vector, remainder):
    mean = ExactMean(
        count, np.zeros(len(vector), np.int64), np.full(len(vector), remainder % count)
    )
    expected = sum((count * entry - remainder % count) ** 2 for entry in vector)
    assert mean.scaled_deviations(np.array([vector])).to_pylist() == [
        expected if expected < 2**63 else None
    ]


def test_chunked_covariance_aggregation_matches_numpy(spark):
    vectors = np.random.default_rng(2).normal(size=(40, 300))
    vectors[:, 50:200] = 0
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = covariance(
            make_vector_df(spark, vectors.tolist()).repartition(13, "vec_id")
        )
    np.testing.assert_allclose(actual.matrix, np.cov(vectors.T, bias=True), atol=1e-14)


def test_reloaded_whitening_transforms_new_vectors_identically(spark, tmp_path):
    train_df, new_df = (
        make_vector_df(spark, vectors)
        for vectors in np.random.default_rng(3).normal(9, 2, (2, 30, 5)).tolist()
    )
    fitted = fit_whitening(train_df, components=3)
    fitted.to_table(spark).repartition(2).write.parquet(f"{tmp_path}/whitening")
    stored_df = spark.read.parquet(f"{tmp_path}/whitening")
    loaded = Whitening.from_table(stored_df)
    assert collect_sorted_tuples(loaded.transform(new_df)) == collect_sorted_tuples(
        fitted.transform(new_df)
    )
    assert (loaded.covariance.count, loaded.explained.tolist()) == (
        30,
        fitted.explained.tolist(),
    )
    for corrupt_df in (
        stored_df.where("dimension < 4"),
        stored_df.union(stored_df),
        stored_df.limit(0),
    ):
        with pytest.raises(ValueError, match="every dimension once"):
            Whitening.from_table(corrupt_df)
