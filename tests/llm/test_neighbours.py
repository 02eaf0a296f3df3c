"""Tests comparing multi-probe LSH nearest-neighbour search with brute force."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerolag.llm.multiprobe import (
    MultiProbeHasher,
    tune_slot_width,
    build_probe_sequence,
)
from aerolag.llm.neighbours import (
    NeighbourSearch,
    SearchSettings,
    find_exact_neighbours,
    find_nearest_neighbours,
    recall,
)
from aerolag.llm.queries import embedding_neighbours
from aerolag.operators.reshape import create_summary_table
from tests.llm.corpora import with_colliding_columns

SCHEMA = "vec_id long, embedding array<double>"


def true_neighbours(vectors, query_id, k):
    scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
    return [
        (int(vec_id), scores[vec_id])
        for vec_id in np.lexsort((np.arange(len(scores)), -scores))
        if vec_id != query_id
    ][:k]


def make_clustered_vectors(num_clusters):
    """Generate unit vectors in clusters of 20."""
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.standard_normal((num_clusters, 32)), 20, axis=0)
    vectors += 0.3 * rng.standard_normal(vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def measure_candidates_per_query(spark, vectors):
    """Return the mean number of distinct candidates and of non-empty buckets probed per query."""
    vectors_df = create_summary_table(spark, enumerate(vectors.tolist()), SCHEMA)
    search = NeighbourSearch(
        vectors_df,
        vectors_df.where("vec_id % 20 = 0"),
        10,
        "vec_id",
        "embedding",
        SearchSettings(),
    )
    index = search.tuned_index()
    members_df = index.hashed.select(
        F.col("id").alias("row"), F.explode("buckets").alias("bucket")
    )
    candidates_df = index.probes(search.queries).join(members_df, "bucket")
    counts = candidates_df.agg(
        F.count_distinct("id", "row"), F.count_distinct("id", "bucket")
    ).first()
    return np.array(counts) / search.query_count


def test_recall_and_scores_on_the_sample_vectors(spark, large_dir):
    embeddings_pdf = pd.read_parquet(f"{large_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    vectors = np.stack(embeddings_pdf["embedding"]).astype(float)
    result_pdf = (
        embedding_neighbours(spark, large_dir)
        .toPandas()
        .sort_values(["query_id", "rank"])
    )
    assert list(result_pdf["query_id"].unique()) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, neighbours in result_pdf.groupby("query_id"):
        assert (
            list(neighbours["rank"]) == list(range(1, 21))
            and neighbours["score"].is_monotonic_decreasing
        )
        assert list(neighbours["score"]) == pytest.approx(
            vectors[neighbours["vec_id"]] @ vectors[query_id], abs=1e-14
        )
        hits += len(
            set(neighbours["vec_id"])
            & {vec_id for vec_id, _ in true_neighbours(vectors, query_id, 20)}
        )
    assert hits / len(result_pdf) >= 0.93


def test_queries_held_out_from_tuning_reach_target_recall(spark, large_dir):
    vectors_df = spark.read.parquet(f"{large_dir}/embeddings.parquet")
    queries_df = vectors_df.where("vec_id % 2 = 1")
    tuning_df = NeighbourSearch(
        vectors_df, queries_df, 20, "vec_id", "embedding", SearchSettings()
    ).tuning_queries()
    held_out_df = queries_df.join(
        tuning_df, queries_df["vec_id"] == tuning_df["id"], "anti"
    )
    assert held_out_df.count() == 800
    assert (
        recall(
            find_nearest_neighbours(vectors_df, queries_df, 20),
            find_exact_neighbours(vectors_df, held_out_df, 20),
        )
        >= 0.93
    )


def test_query_cost_grows_sublinearly_on_clustered_data(spark):
    small_counts, large_counts = (
        measure_candidates_per_query(spark, make_clustered_vectors(num_clusters))
        for num_clusters in (200, 1600)
    )
    assert small_counts[0] < 0.02 * 4000 and (large_counts < 2 * small_counts).all()


def test_large_norm_outlier_is_retrieved_without_degrading_index_selectivity(spark):
    vectors = make_clustered_vectors(200)
    vectors[1] *= 10
    assert measure_candidates_per_query(spark, vectors)[0] < 0.02 * len(vectors)
    vectors_df = create_summary_table(spark, enumerate(vectors.tolist()), SCHEMA)
    queries_df = vectors_df.where("vec_id % 4 = 0")
    approx_df = find_nearest_neighbours(vectors_df, queries_df, 10)
    exact_df = find_exact_neighbours(vectors_df, queries_df, 10)
    assert (
        recall(approx_df, exact_df) >= 0.9
        and recall(approx_df, exact_df.where("vec_id = 1")) >= 0.9
    )


def test_recall_holds_with_sharding_varying_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1500, 16)) * rng.lognormal(0, 0.5, (1500, 1))
    vectors[::3] = vectors[0] * 2
    vectors_df = create_summary_table(spark, enumerate(vectors.tolist()), SCHEMA)
    queries_df = vectors_df.where("vec_id % 5 = 0")
    settings = SearchSettings(tuning_queries=100, task_numbers=32 * 600)
    exact_df = find_exact_neighbours(vectors_df, queries_df, 10, settings=settings)
    assert sorted(exact_df.collect()) == [
        (query_id, rank, *neighbour)
        for query_id in range(0, 1500, 5)
        for rank, neighbour in enumerate(
            true_neighbours(vectors, query_id, 10), start=1
        )
    ]
    assert (
        recall(
            find_nearest_neighbours(vectors_df, queries_df, 10, settings=settings),
            exact_df,
        )
        >= 0.9
    )


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (5, [3.0]),
        (4, [1.0, 1.0]),
        (3, [-100.0, -100.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    vectors_df = with_colliding_columns(
        create_summary_table(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9.0])],
            SCHEMA,
        )
    )
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id = 0 OR vec_id > 9"),
        20,
        settings=SearchSettings(recall=0.3),
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 4, 3.0),
        (0, 2, 5, 3.0),
        (0, 3, 3, -300.0),
    ]


def test_probes_start_at_query_bucket_and_never_cross_both_slot_boundaries():
    probes = build_probe_sequence(3, 100)
    assert [np.flatnonzero(row).tolist() for row in probes[:4]] == [
        [],
        [0],
        [1],
        [0, 1],
    ]
    assert len(np.unique(probes, axis=0)) == len(probes) == 3**3
    assert not (probes & probes[:, ::-1]).any()


def test_multiprobe_improves_recall_with_few_candidates_on_clustered_data():
    vectors = make_clustered_vectors(200)
    query_ids = np.arange(0, 4000, 40)
    ground_truth = np.array(
        [
            [vec_id for vec_id, _ in true_neighbours(vectors, query_id, 10)]
            for query_id in query_ids
        ]
    )
    hasher = MultiProbeHasher.draw(32, 1.0, tables=8, hashes=12, probes=64, seed=1)
    hasher = tune_slot_width(
        hasher, vectors[query_ids.repeat(10)], vectors[ground_truth.ravel()], 0.95
    )

    def measure_recall_and_candidate_fraction(lsh):
        row_keys = lsh.row_keys(vectors)
        probe_keys = [lsh.probe_keys(vectors[query_ids], table) for table in range(8)]
        candidates = [
            np.flatnonzero(np.isin(row_keys, query_keys).any(axis=0))
            for query_keys in np.hstack(probe_keys)
        ]
        return (
            np.mean(
                [
                    np.isin(true_ids, candidate_ids)
                    for true_ids, candidate_ids in zip(ground_truth, candidates)
                ]
            ),
            np.mean(list(map(len, candidates))) / 4000,
        )

    multiprobe_recall, candidate_fraction = measure_recall_and_candidate_fraction(
        hasher
    )
    assert multiprobe_recall >= 0.95 and candidate_fraction < 0.02
    assert (
        measure_recall_and_candidate_fraction(
            hasher._replace(probes=hasher.probes[:1])
        )[0]
        < 0.5
    )
