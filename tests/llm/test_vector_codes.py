"""Tests for the integer Walsh-Hadamard transform, pruned nearest-centroid search and product quantization codes."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aerolag.llm.queries import vector_code_report
from aerolag.llm.vector_codes import Codebooks, fit_codebooks
from aerolag.llm.walsh import nearest_entries, walsh_hadamard
from aerolag.operators.reshape import create_summary_table
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    load_embeddings_with_edge_cases,
    with_colliding_columns,
    write_corpus,
)
from tests.support import collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>"


def test_report_matches_brute_force(spark, small_dir, tmp_path):
    rows = load_embeddings_with_edge_cases(small_dir)
    report_df = vector_code_report(spark, write_corpus(tmp_path, embeddings=rows))
    assert collect_sorted_by_id(report_df) == brute_force.vector_code_report(rows)


def test_report_matches_brute_force_with_padded_subvectors_and_fewer_rows_than_centroids(
    spark, tmp_path
):
    vectors = np.random.default_rng(1).integers(-2, 2, (40, 48)) / 256
    rows = [
        {"vec_id": -i, "embedding": vector, "label": i % 3}
        for i, vector in enumerate(vectors.tolist())
    ]
    report_df = vector_code_report(spark, write_corpus(tmp_path, embeddings=rows))
    assert collect_sorted_by_id(report_df) == brute_force.vector_code_report(rows)


@pytest.mark.parametrize("size", [1, 2, 4, 8, 64])
def test_walsh_basis_is_integer_orthogonal_and_in_sequency_order(size):
    basis = walsh_hadamard(np.eye(size, dtype=np.int64)).T
    assert basis.dtype == np.int64 and (np.abs(basis) == 1).all()
    assert (basis @ basis.T == size * np.eye(size)).all()
    assert np.count_nonzero(np.diff(basis), axis=1).tolist() == list(range(size))


@given(
    st.integers(1, 20),
    st.integers(1, 30),
    st.sampled_from([1, 3, 200, 5792, 2**25]),
    st.integers(0, 999),
)
def test_pruned_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    width, num_centroids, max_abs_value, seed
):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-max_abs_value, max_abs_value, (count, width), endpoint=True)
        for count in (25, num_centroids)
    )
    indices, distances = nearest_entries(points, centroids)
    assert distances.dtype == np.int64
    expected = [
        brute_force.find_nearest_centroid(point, centroids.tolist())
        for point in points.tolist()
    ]
    assert list(zip(distances.tolist(), indices.tolist())) == expected


@pytest.mark.parametrize(("width", "largest"), [(4, 5792), (4, 5793), (6, 90), (48, 3)])
def test_search_is_exact_for_large_batches_and_distances_near_32_bit_limit(
    width, largest
):
    rng = np.random.default_rng(width)
    points = np.vstack(
        [rng.integers(-largest, largest, (3000, width)), np.full(width, largest)]
    )
    for centroids in (
        rng.integers(-largest, largest, (64, width)),
        np.full((2, width), -largest),
    ):
        distances = np.square(points[:, None] - centroids).sum(axis=2)
        np.testing.assert_equal(
            nearest_entries(points, centroids),
            (distances.argmin(axis=1), distances.min(axis=1)),
        )


def test_means_are_floored_and_unused_centroids_are_unchanged(spark):
    rows = [
        (1, [-0.5]),
        (1, [-0.5]),
        (2, [9.0]),
        (None, [-4.0]),
        (0, None),
        (3, [-1.5]),
        (4, []),
    ]
    vectors_df = with_colliding_columns(
        create_summary_table(spark, rows, SCHEMA)
    ).selectExpr("*", "'old' AS code")
    codebooks = fit_codebooks(vectors_df, parts=2, entries=3, rounds=1, scale=1)
    assert codebooks.entries.tolist() == [[[-2], [-1], [9]], [[0], [0], [0]]]
    encoded_df = codebooks.encode(vectors_df)
    assert collect_sorted_tuples(encoded_df.select("vec_id", "code", "error")) == [
        *[(1, b"\1\0", 0)] * 2,
        (2, b"\2\0", 0),
        (3, b"\0\0", 0),
        (4, b"\1\0", 1),
        (None, b"\0\0", 4),
    ]
    assert_colliding_columns_preserved(encoded_df.collect())


def test_reconstruction_error_matches_reported_error_and_decreases_with_training(
    spark, small_dir
):
    vectors_df = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    untrained, trained = (fit_codebooks(vectors_df, rounds=rounds) for rounds in (0, 2))
    assert (fit_codebooks(vectors_df.repartition(5)).entries == trained.entries).all()
    decoded_pdf = trained.decode(trained.encode(vectors_df)).toPandas()
    original, decoded = (
        np.floor(256 * np.stack(decoded_pdf[column]).astype(float))
        for column in ("embedding", "decoded")
    )
    assert (np.square(original - decoded).sum(axis=1) == decoded_pdf["error"]).all()
    assert (
        decoded_pdf["error"].sum()
        < 0.8 * untrained.encode(vectors_df).toPandas()["error"].sum()
    )


def test_values_too_large_for_exact_distances_raise_overflow_error(spark):
    with pytest.raises(OverflowError, match="smaller scale"):
        fit_codebooks(create_summary_table(spark, [(1, [1e30] * 16)], SCHEMA))


def test_codebooks_round_trip_through_parquet_and_reject_invalid_tables(
    spark, tmp_path
):
    centroids = np.random.default_rng(4).integers(-99, 99, (3, 5, 2))
    Codebooks(centroids, scale=8).to_table(spark).repartition(2).write.parquet(
        f"{tmp_path}/codebooks"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/codebooks")
    loaded = Codebooks.from_table(stored_df)
    assert (loaded.entries.tolist(), loaded.scale) == (centroids.tolist(), 8)
    for invalid_df in (
        stored_df.where("part + entry != 1"),
        stored_df.union(stored_df),
        stored_df.limit(0),
    ):
        with pytest.raises(ValueError, match="every entry of every part once"):
            Codebooks.from_table(invalid_df)
