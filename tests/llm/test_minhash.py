"""Tests for circulant MinHash signatures, exact Jaccard verification and clustering. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aerolag.llm import minhash
from aerolag.llm.jaccard import links_between_classes, find_prefix_filter_pairs
from aerolag.llm.minhash import (
    CirculantHasher,
    choose_band_params,
    drop_jaccard_duplicates,
    cluster_by_jaccard,
)
from aerolag.llm.queries import minhash_classes
from aerolag.llm.shingles import JaccardSimilarity
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    frame,
    make_unique_words,
    read_texts,
    text,
    with_colliding_columns,
)
from tests.support import collect_sorted_tuples

FOUR_GRAM_SIMILARITY = JaccardSimilarity(words=4)


def apply_random_edits(words, seed, num_edits):
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return text(
        [f"edit{seed}" if i in positions else word for i, word in enumerate(words)]
    )


def make_nodes_df(spark, texts):
    return frame(spark, texts).selectExpr(
        "doc_id node", "doc_id root", "bigint(octet_length(text)) n_bytes", "text"
    )


def test_clusters_match_brute_force(spark, mixed_dir):
    assert collect_sorted_by_id(
        minhash_classes(spark, mixed_dir)
    ) == brute_force.jaccard_report(read_texts(mixed_dir))


def test_signature_is_minimum_under_each_circular_shift_of_second_permutation():
    hasher = CirculantHasher(length=40, ring_size=1024)
    hashes = np.random.default_rng(1).integers(0, 2**64, 700, np.uint64)
    assert sorted(hasher.scatter) == sorted(hasher.ranks) == list(range(1024))
    expected = [
        np.roll(hasher.ranks, -shift)[hasher.scatter[hashes % 1024]].min()
        for shift in range(40)
    ]
    assert hasher.signature(hashes).tolist() == expected


def test_band_collision_rate_matches_independent_permutations():
    num_bands, band_size = choose_band_params(80)
    hasher = CirculantHasher(num_bands * band_size)
    rng = np.random.default_rng(2)
    unions = rng.integers(0, 2**64, (2000, 100), np.uint64)
    matches = np.array(
        [
            hasher.signature(union[:90]) == hasher.signature(union[10:])
            for union in unions
        ]
    )
    shared_bands = matches.reshape(-1, num_bands, band_size).all(axis=2).sum(axis=1)
    assert (1 - 0.8**band_size) ** num_bands < minhash.FALSE_NEGATIVE_RATE
    assert matches.mean() == pytest.approx(0.8, abs=0.005)
    assert shared_bands.mean() == pytest.approx(num_bands * 0.8**band_size, rel=0.02)
    assert shared_bands.var() == pytest.approx(
        num_bands * 0.8**band_size * (1 - 0.8**band_size), rel=0.1
    )


@given(
    st.lists(
        st.none() | st.text("aAbÄä \n\x00\x1c", max_size=24), min_size=1, max_size=8
    ),
    st.integers(1, 5),
    st.sampled_from([30, 80, 100]),
)
def test_shingle_counts_and_similar_pairs_match_python_sets(
    texts, shingle_size, percent
):
    similarity = JaccardSimilarity(shingle_size, percent)
    column = pa.array(texts, pa.string())
    all_rows_mask = np.ones(len(texts), bool)
    sizes = [len(brute_force.shingle_set(doc_text, shingle_size)) for doc_text in texts]
    assert [len(shingles) for shingles in similarity.hashed_sets(column)] == sizes
    pairs = [
        (left, right)
        for left, right in zip(
            *similarity.alike_pairs(column, all_rows_mask, all_rows_mask)
        )
        if left < right
    ]
    assert pairs == brute_force.find_jaccard_pairs(texts, shingle_size, percent)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{i}" for i in range(200)]
    other_words = [f"v{i}" for i in range(200)]
    texts = [
        *[text(words[: num_shingles + 3]) for num_shingles in (125, 80, 100)],
        text(other_words[:103]),
        text(other_words[:82]),
    ]
    actual = collect_sorted_by_id(
        cluster_by_jaccard(frame(spark, texts), similarity=FOUR_GRAM_SIMILARITY)
    )
    assert actual == [
        (125, 0, True),
        (80, 0, False),
        (100, 0, False),
        (100, 3, True),
        (79, 4, True),
    ]


def test_skewed_buckets_preserve_connectivity(spark):
    base = make_unique_words("base", 120)
    passage = make_unique_words("passage", 70)
    variant = apply_random_edits(base, "second", 3).split()
    texts = [
        *[apply_random_edits(base, seed, 1 + seed % 5) for seed in range(150)],
        *[apply_random_edits(variant, -seed, 1 + seed % 3) for seed in range(1, 60)],
        *[
            text(passage, make_unique_words(seed // 2, 3 + seed // 4), [f"end{seed}"])
            for seed in range(160)
        ],
        *[text(base)] * 5,
    ]
    random.Random(3).shuffle(texts)
    expected = brute_force.jaccard_report(texts)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 200
    assert (
        collect_sorted_by_id(
            cluster_by_jaccard(
                frame(spark, texts), similarity=FOUR_GRAM_SIMILARITY, slice_bytes=40_000
            )
        )
        == expected
    )


def test_near_duplicates_similar_only_to_original_skip_pairwise_search(
    spark, monkeypatch
):
    base = [f"w{i}" for i in range(303)]
    texts = [*[apply_random_edits(base, seed, 6) for seed in range(300)], text(base)]
    assert {right for _, right in brute_force.find_jaccard_pairs(texts)} >= {300}
    monkeypatch.delattr(minhash, "links_between_classes")
    assert {
        row.component_id
        for row in cluster_by_jaccard(
            frame(spark, texts), similarity=FOUR_GRAM_SIMILARITY
        ).collect()
    } == {0}


def test_common_passage_produces_no_candidate_pairs(spark):
    texts = [
        text(make_unique_words("passage", 100), [f"{seed}-{i}" for i in range(20)])
        for seed in [*range(300), 7]
    ]
    candidates_df = find_prefix_filter_pairs(
        make_nodes_df(spark, texts), FOUR_GRAM_SIMILARITY
    )
    assert set(collect_sorted_tuples(candidates_df)) == {(7, 7), (300, 7)}


@pytest.mark.parametrize("percent", [50, 80])
def test_exact_search_components_match_brute_force(spark, percent):
    rng = random.Random(percent)
    texts = [
        text(rng.sample([f"{seed % 40}-{i}" for i in range(14)], rng.randint(1, 12)))
        for seed in range(240)
    ]
    nodes_df = make_nodes_df(spark, texts)
    edges_df = links_between_classes(
        nodes_df.select("node", "root"),
        nodes_df.drop("root"),
        JaccardSimilarity(1, percent),
        5000,
    )
    expected = brute_force.components(
        range(240), brute_force.find_jaccard_pairs(texts, 1, percent)
    )
    assert (
        brute_force.components(range(240), collect_sorted_tuples(edges_df)) == expected
    )


def test_clustering_handles_nulls_blank_texts_and_duplicate_ids(spark):
    words = [f"w{i}" for i in range(200)]
    short_text, medium_text, long_text = (
        text(words[: num_shingles + 4]) for num_shingles in (80, 100, 125)
    )
    rows = [
        (9, short_text),
        (None, medium_text),
        (4, long_text),
        (7, "A b"),
        (7, "A b"),
        (8, "a\tB"),
        (8, "a"),
        (None, "alone"),
    ]
    rows += [(1, None), (2, ""), (3, " \n"), (5, "")]
    ids, texts = zip(*rows)
    docs_df = with_colliding_columns(frame(spark, texts, ids)).withColumnsRenamed(
        {"doc_id": "key", "text": "root"}
    )
    assert collect_sorted_tuples(
        cluster_by_jaccard(
            docs_df.selectExpr("*", "1 AS doc_id", "2 AS text"), "key", "root"
        )
    ) == [
        *[(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)],
        (4, 125, 4, True),
        (5, 0, 5, True),
        *[(7, 1, 7, True)] * 2,
        (8, 1, 7, False),
        (8, 1, 8, True),
        (9, 80, 4, False),
        (None, 1, None, False),
        (None, 100, 4, False),
    ]


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    words = make_unique_words("original", 300)
    rows = [
        (5, text(words)),
        (3, apply_random_edits(words, 1, 1)),
        (4, "a"),
        (6, "A"),
        (6, "b"),
        (None, "c"),
        (1, None),
        (2, ""),
    ]
    ids, texts = zip(*rows)
    docs_df = with_colliding_columns(frame(spark, texts, ids)).selectExpr(
        "'old' AS kept", "*"
    )
    deduped_rows = drop_jaccard_duplicates(docs_df).collect()
    assert {(row.doc_id, row.text) for row in deduped_rows} == set(rows) - {
        (5, text(words)),
        (None, "c"),
    } and len(deduped_rows) == 6
    assert list(deduped_rows[0].asDict()) == docs_df.columns and {
        row.kept for row in deduped_rows
    } == {"old"}
    assert_colliding_columns_preserved(deduped_rows)
