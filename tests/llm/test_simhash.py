"""Tests for SimHash fingerprints, the block join and connected components."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from aerolag.llm.components import connected_components
from aerolag.llm.queries import simhash_classes
from aerolag.llm.simhash import (
    compute_block_masks,
    drop_near_duplicates,
    cluster_fingerprints,
    find_unresolved_slice_pairs,
)
from aerolag.operators.reshape import create_summary_table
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


def test_clusters_match_brute_force(spark, mixed_dir):
    fingerprints = dict(enumerate(map(brute_force.fingerprint, read_texts(mixed_dir))))
    component_ids = brute_force.fingerprint_classes(fingerprints)
    expected = [
        (f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert collect_sorted_by_id(simhash_classes(spark, mixed_dir)) == expected


@pytest.mark.parametrize(
    ("fingerprints", "keys"), [(10, 5), (10**5, 15), (10**8, 35), (10**12, 126)]
)
def test_fingerprints_at_hamming_distance_four_share_a_join_key(fingerprints, keys):
    masks = np.array(compute_block_masks(fingerprints, 4)).view(np.uint64)
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], 4)],
        np.uint64,
    )
    assert len(masks) == keys
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()


def test_skewed_buckets_preserve_connectivity(spark):
    rng = random.Random(1)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(60):
        chain.append(flip_random_bits(chain[-1], 5 if step % 20 == 19 else 4))
    fingerprints = (
        [centre] * 150
        + [flip_random_bits(centre, rng.randint(3, 7)) for _ in range(250)]
        + chain
        + [0, 15, 2**64 - 1]
    )
    rng.shuffle(fingerprints)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_summary_table(
        spark, enumerate(signed_fingerprints), "doc_id long, fingerprint long"
    )
    result_df = cluster_fingerprints(fingerprints_df, slice_size=12).select(
        "doc_id", "component_id"
    )
    assert dict(result_df.collect()) == brute_force.fingerprint_classes(
        dict(enumerate(fingerprints))
    )


def test_large_cluster_is_compared_only_with_non_members(spark):
    members_df = spark.range(6000).selectExpr(
        "id % 2 bucket", "id fingerprint", "id node", "if(id = 7, 7L, 0L) root"
    )
    pairs = find_unresolved_slice_pairs(members_df, slice_size=30).collect()
    assert len(pairs) == 1 + 3000 // 30
    assert {member.node for pair in pairs for member in pair.a} == {7}
    assert sorted(member.node for pair in pairs for member in pair.b) == list(
        range(1, 6000, 2)
    )


def test_connected_components_merge_across_tasks(spark):
    nodes = random.Random(2).sample(range(-50, 200), 120)
    edges = [
        *pairwise(nodes[:40]),
        *[(nodes[40], leaf) for leaf in nodes[41:100]],
        (nodes[110], nodes[110]),
    ] * 2
    result_df = connected_components(
        create_summary_table(spark, edges, "a long, b long"), links_per_task=40
    )
    expected = brute_force.components(nodes, edges)
    assert sorted(result_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_deduplication_keeps_one_row_per_cluster_with_edge_case_ids_and_colliding_columns(
    spark,
):
    base = make_unique_words(1, 3000)
    texts = [
        text(base),
        text(base, ["more"]),
        text(make_unique_words(2, 50)),
        text(make_unique_words(2, 50)),
        None,
        "",
        text(make_unique_words(3, 50)),
    ]
    docs_df = with_colliding_columns(frame(spark, texts, ids=[5, 3, 7, 7, 8, 9, None]))
    deduped_df = drop_near_duplicates(docs_df)
    rows = deduped_df.collect()
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in rows) == [3, 7, 8]
    assert_colliding_columns_preserved(rows)
