"""Near-duplicate clustering with SimHash fingerprints.

If two fingerprints differ in at most ``d`` bits and are split into ``b`` blocks, at least ``b - d`` blocks are
equal. Using every combination of ``b - d`` blocks as a join key therefore finds all pairs within that Hamming distance
(Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.llm.arrays import (
    Ragged,
    expand_ranges,
    from_binary,
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from aerolag.llm.batches import ColumnBatch, add_batch_columns
from aerolag.llm.components import connected_components, compute_star_edges
from aerolag.llm.rows import apply_to_columns
from aerolag.llm.storage import materialize, materialize_with_total
from aerolag.llm.words import NON_SPACE, split_words
from aerolag.operators.joins import hint_sort_merge_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_SLICE_SIZE = 512

_SEED = 42
_FINGERPRINT_BITS = 64
_MAX_JOIN_KEYS = 128
_SMALL_PAIR_THRESHOLD = 64
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def add_fingerprints(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``fingerprint``, a long with the bits that are set in more than half of the text's XXH64 shingle hashes.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size yields a single
    shingle. A null text or one with no words gets fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, got {shingle_words}")
    return add_batch_columns(
        docs,
        [text],
        "fingerprint long",
        lambda: partial(_compute_fingerprints, shingle_words),
    )


def cluster_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the integer ``doc_id``, ``fingerprint`` and ``component_id`` of every input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. Texts with no words share a cluster. Duplicate rows are preserved. A row
    with a null id joins its fingerprint's cluster if a row with an id has the same fingerprint, and otherwise gets a
    null ``component_id``. A 20 MB text needs about 550 MB of memory.
    """
    input_df = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")
    )
    return cluster_fingerprints(
        materialize(add_fingerprints(input_df, "text", shingle_words).drop("text")),
        max_distance,
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from `cluster_near_duplicates`, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are dropped.
    """
    clusters = cluster_near_duplicates(docs, doc_id, text, shingle_words, max_distance)
    id_stats = clusters.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.max("component_id").alias("component_id")
    )
    representatives, duplicate_count = materialize_with_total(
        id_stats.filter("doc_id = component_id"), F.col("rows") - 1
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        df = df.join(
            hint_sort_merge_join(representatives.select(F.col("doc_id").alias(doc_id))),
            doc_id,
            "semi",
        )
        if not duplicate_count:
            return df
        row_number = F.row_number().over(Window.partitionBy(doc_id).orderBy(text))
        return df.withColumn("place", row_number).filter("place = 1")

    return apply_to_columns(docs, [doc_id, text], deduplicate)


def cluster_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, slice_size: int = MAX_SLICE_SIZE
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of ``doc_id`` and ``fingerprint``.

    Fingerprints are deduplicated first. A bucket with more than ``slice_size`` distinct fingerprints is split into
    slices, and edges are found within each slice. This connects nearly all of a large group of near-duplicates in
    linear time. Only fingerprints left outside the bucket's largest cluster are then compared with the other slices,
    so no connection is missed.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"The distance lies between 0 and {_FINGERPRINT_BITS - 1} bits, got {max_distance}"
        )
    min_ids = (
        df.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
        .filter("node IS NOT NULL")
    )
    nodes, node_count = materialize_with_total(min_ids)
    roots = _find_component_roots(
        nodes, compute_block_masks(node_count, max_distance), max_distance, slice_size
    )
    component_id = F.coalesce("root", "node").alias("component_id")
    clusters = materialize(
        nodes.join(hint_sort_merge_join(roots), "node", "left").select(
            "fingerprint", component_id
        )
    )
    return df.join(hint_sort_merge_join(clusters), "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def compute_block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return the bit mask of each join key as a signed long.

    More blocks give longer keys, but also more keys. Blocks are added until the key space is as large as the number
    of fingerprints, so that unrelated fingerprints rarely collide. The choice affects performance, not the result.
    """
    n_blocks = max_distance + 1
    while (
        2 ** (_FINGERPRINT_BITS * (1 - max_distance / n_blocks)) < n_fingerprints
        and math.comb(n_blocks + 1, max_distance) <= _MAX_JOIN_KEYS
    ):
        n_blocks += 1
    block_masks = [
        2 ** (_FINGERPRINT_BITS * (block + 1) // n_blocks)
        - 2 ** (_FINGERPRINT_BITS * block // n_blocks)
        for block in range(n_blocks)
    ]
    key_masks = [
        sum(combination)
        for combination in combinations(block_masks, n_blocks - max_distance)
    ]
    return np.array(key_masks, np.uint64).view(np.int64).tolist()


def find_unresolved_slice_pairs(members: DataFrame, slice_size: int) -> DataFrame:
    """Return the pairs of slices ``a`` and ``b`` within a bucket that may still contain an edge between two clusters.

    ``members`` has the columns ``bucket``, ``fingerprint``, ``node`` and ``root``, the node's current cluster. Slices
    of a bucket's largest cluster are never paired with each other, and a single-cluster bucket yields no pairs.
    """
    bucket_stats = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("main_root"),
            F.ceil(F.max("count") / slice_size).alias("main"),
            F.ceil((F.sum("count") - F.max("count")) / slice_size).alias("loose"),
        )
    )
    unresolved = members.join(
        hint_sort_merge_join(materialize(bucket_stats.filter("loose > 0"))), "bucket"
    )
    slice_id = F.when(
        F.col("root") == F.col("main_root"), F.col("loose") + _assign_slice("main")
    ).otherwise(_assign_slice("loose"))
    slices = materialize(_group_into_slices(unresolved, slice_id, "loose", "main"))
    high_ids_expr = "sequence(slice, loose + main - 1)"
    low_ids_expr = "sequence(0L, least(slice, loose - 1))"
    left = slices.filter("slice < loose").selectExpr(
        "bucket", "slice low", f"explode({high_ids_expr}) high", "members a"
    )
    right = slices.selectExpr(
        "bucket", f"explode({low_ids_expr}) low", "slice high", "members b"
    )
    return left.join(hint_sort_merge_join(right), ["bucket", "low", "high"])


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> ColumnBatch:
    hashes = _hash_shingles(texts, shingle_words)
    bin_offsets = offsets_to_row_indices(hashes.offsets) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.values.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > hashes.lengths[:, None]
    return {
        "fingerprint": np.packbits(majority_bits, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def _hash_shingles(texts: pa.Array, shingle_words: int) -> Ragged:
    words = split_words(texts, NON_SPACE, lower=True)
    joined = from_binary(words.joined())
    lengths = words.ends - words.starts
    padded_offsets = lengths_to_offsets(lengths + 1)
    starts = padded_offsets[:-1] + np.repeat(
        joined.offsets[:-1] - padded_offsets[words.offsets[:-1]], words.counts
    )

    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    first_words = expand_ranges(words.offsets[:-1], words.offsets[:-1] + shingle_counts)
    last_words = (
        first_words
        + np.repeat(np.minimum(words.counts, shingle_words), shingle_counts)
        - 1
    )
    data = joined.values.tobytes()
    shingles = (
        data[start:end]
        for start, end in zip(
            starts[first_words].tolist(), (starts + lengths)[last_words].tolist()
        )
    )
    return Ragged(
        np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"),
        lengths_to_offsets(shingle_counts),
    )


def _find_component_roots(
    nodes: DataFrame, masks: list[int], max_distance: int, slice_size: int
) -> DataFrame:
    """Run the block join and map each connected ``node`` to its ``root``, the smallest node in its component."""

    def find_edges(slice_pairs: DataFrame) -> DataFrame:
        flattened = slice_pairs.select(
            "a.fingerprint", "a.node", "b.fingerprint", "b.node"
        ).toDF("a", "a_nodes", "b", "b_nodes")
        return flattened.mapInArrow(
            partial(_find_hamming_edges, max_distance), "node long, root long"
        )

    join_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed = nodes.withColumn("bucket", F.explode(F.array(*join_keys)))
    bucket_sizes = bucketed.groupBy("bucket").count()
    is_oversized = F.col("count") > slice_size
    candidate_buckets, oversized_count = materialize_with_total(
        bucket_sizes.filter("count > 1"), is_oversized.cast("int")
    )
    slices = _group_into_slices(
        bucketed.join(hint_sort_merge_join(candidate_buckets), "bucket"),
        _assign_slice(F.ceil(F.col("count") / slice_size)),
    )
    roots = connected_components(
        find_edges(slices.selectExpr("members AS a", "members AS b"))
    )
    if not oversized_count:
        return roots

    oversized_members = bucketed.join(
        hint_sort_merge_join(candidate_buckets.filter(is_oversized)), "bucket", "semi"
    )
    clustered = oversized_members.join(
        hint_sort_merge_join(roots), "node", "left"
    ).withColumn("root", F.coalesce("root", "node"))
    return connected_components(
        roots.union(
            find_edges(find_unresolved_slice_pairs(materialize(clustered), slice_size))
        )
    )


def _assign_slice(slice_count: Column | str) -> Column:
    """Hash to a slice, salting by bucket so that a fingerprint has different candidates under each join key."""
    return F.pmod(F.xxhash64("bucket", "fingerprint"), slice_count)


def _group_into_slices(df: DataFrame, slice_id: Column, *extra_keys: str) -> DataFrame:
    # Without a repartition, the groupBy would reuse the join's partitioning, which puts a whole bucket in one partition.
    repartitioned = df.withColumn("slice", slice_id).repartition("bucket", "slice")
    return repartitioned.groupBy("bucket", "slice", *extra_keys).agg(
        F.collect_list(F.struct("fingerprint", "node")).alias("members")
    )


def _find_hamming_edges(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify Hamming distances within slice pairs, processing a batch's small pairs together and large ones one by one."""
    for batch in batches:
        left, left_nodes, right, right_nodes = map(from_lists, batch.columns)
        is_small = left.lengths * right.lengths <= _SMALL_PAIR_THRESHOLD
        for rows in [np.flatnonzero(is_small), *np.flatnonzero(~is_small)[:, None]]:
            members = expand_ranges(left.offsets[rows], left.offsets[rows + 1])
            member_rows = np.repeat(rows, left.offsets[rows + 1] - left.offsets[rows])
            starts = right.offsets[member_rows]
            ends = right.offsets[member_rows + 1]
            left_indices = np.repeat(members, ends - starts)
            right_indices = expand_ranges(starts, ends)
            is_match = (
                np.bitwise_count(
                    (left.values[left_indices] ^ right.values[right_indices]).view(
                        np.uint64
                    )
                )
                <= max_distance
            )
            edges = compute_star_edges(
                left_nodes.values[left_indices[is_match]],
                right_nodes.values[right_indices[is_match]],
            )
            yield pa.record_batch(list(edges), ["node", "root"])
