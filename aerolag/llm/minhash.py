"""Near-duplicate clustering by Jaccard similarity of word shingles, using circulant MinHash and LSH banding.

One permutation maps shingles to positions on a ring. A second one, circularly shifted by one position per coordinate,
produces the whole signature (Li and Li, "C-MinHash: Rigorously Reducing K Permutations to Two", 2021). Texts that match
on a band of coordinates share a bucket, and every edge is verified on the full shingle sets (`aerolag.llm.jaccard`).

Bucket members are first compared only with the bucket's centre, which resolves a group of near-duplicates in linear
time. Buckets that still span multiple clusters are then searched exactly, regardless of their size.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.llm.arrays import to_list_array
from aerolag.llm.batches import ColumnBatch, add_batch_columns
from aerolag.llm.components import connected_components
from aerolag.llm.jaccard import (
    SLICE_BYTES,
    find_edges_within_groups,
    links_between_classes,
)
from aerolag.llm.rows import (
    ROW_KEY_COLS,
    select_keyed_texts,
    filter_by_keys,
    apply_to_columns,
)
from aerolag.llm.shingles import JaccardSimilarity
from aerolag.llm.storage import materialize, materialize_with_total, stored_for_now
from aerolag.operators.joins import hint_sort_merge_join

FALSE_NEGATIVE_RATE = 1e-8
PERMUTATION_SIZE = 2**20

_SEED = 17
# Use the longest band on which two texts at the similarity threshold still collide with at least this probability.
_MIN_BAND_COLLISION_PROBABILITY = 0.3
_MAX_BAND_LENGTH = 16
_SHINGLE_BATCH_SIZE = 512


class CirculantHasher:
    """Computes C-MinHash signatures of ``length`` coordinates from two permutations of ``ring_size`` positions."""

    def __init__(
        self, length: int, ring_size: int = PERMUTATION_SIZE, seed: int = _SEED
    ):
        rng = np.random.default_rng(seed)
        self.scatter, self.ranks = (
            rng.permutation(ring_size).astype(np.int32) for _ in range(2)
        )
        # Row p holds the ranks of position p under all shifts. They are contiguous, so a shingle costs one memory copy.
        self._turned = sliding_window_view(
            np.resize(self.ranks, ring_size + length - 1), length
        )

    def signature(self, shingle_hashes: np.ndarray) -> np.ndarray:
        """Return the minimum shingle rank for each circular shift, or the ring size if there are no shingles."""
        ring_size, length = self._turned.shape
        positions = self.scatter[shingle_hashes % ring_size]
        min_ranks = np.full(length, ring_size, np.int32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_ranks,
                self._turned[positions[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                ),
                out=min_ranks,
            )
        return min_ranks


def choose_band_params(
    percent: int, false_negative_rate: float = FALSE_NEGATIVE_RATE
) -> tuple[int, int]:
    """Return the band count and length that miss a pair at the threshold with at most ``false_negative_rate``."""
    if not 0 < false_negative_rate < 1:
        raise ValueError(
            f"The chance of a miss lies strictly between 0 and 1, got {false_negative_rate}"
        )
    threshold = percent / 100
    length = max(
        (
            n
            for n in range(1, _MAX_BAND_LENGTH + 1)
            if threshold**n >= _MIN_BAND_COLLISION_PROBABILITY
        ),
        default=1,
    )
    return (
        1
        if threshold == 1
        else math.ceil(math.log(false_negative_rate, 1 - threshold**length))
    ), length


def add_signatures(
    docs: DataFrame,
    length: int,
    text: str = "text",
    similarity: JaccardSimilarity = JaccardSimilarity(),
) -> DataFrame:
    """Add each text's shingle set size as ``n_shingles`` and its MinHash ``signature`` of ``length`` integers."""
    schema = "n_shingles long, signature array<int>"
    return add_batch_columns(
        docs,
        [text],
        schema,
        lambda: partial(_compute_signatures, similarity, CirculantHasher(length)),
    )


def cluster_by_jaccard(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    similarity: JaccardSimilarity = JaccardSimilarity(),
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Cluster near-duplicates, returning an integer ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Similar texts are connected by edges. ``component_id`` is the smallest id in the connected component, and ``kept``
    flags the rows with that id. There are no false positives. A pair at the threshold is missed with probability
    ``false_negative_rate``, and more similar pairs far less often.

    Texts that are null or have no words have no shingles and match nothing. Each row is clustered by its own text, so
    duplicate rows are preserved and rows that share an id may fall into different clusters. A row with a null id can
    connect other rows, but never supplies a component id and is never kept. Other columns are ignored. A 20 MB text
    needs about 250 MB of memory, and comparing two such texts about 600 MB.
    """
    band_count, band_length = choose_band_params(
        similarity.percent, false_negative_rate
    )
    input_df = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")
    )
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.slice("signature", 1 + band * band_length, band_length)
        )
        for band in range(band_count)
    ]
    sketch_df = add_signatures(
        input_df, band_count * band_length, "text", similarity
    ).select(
        "doc_id",
        "n_shingles",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.xxhash64("text").alias("text_hash"),
        F.array(band_hashes).alias("buckets"),
    )
    with stored_for_now(sketch_df, "sketches") as sketches:
        nodes = materialize(_collapse_exact_duplicates(sketches))
        doc_digests = materialize(sketches.select("doc_id", "n_shingles", "digest"))
    members = _find_colliding_nodes(nodes)
    with stored_for_now(
        _join_member_texts(members, nodes, input_df), "candidates"
    ) as texts:
        centre_groups = _group_by_bucket_centre(members, similarity)
        roots = connected_components(
            find_edges_within_groups(centre_groups, texts, similarity, slice_bytes)
        )
        unresolved_nodes, unresolved_count = materialize_with_total(
            _find_unresolved_nodes(members, roots)
        )
        if unresolved_count:
            roots = connected_components(
                roots.union(
                    links_between_classes(
                        unresolved_nodes, texts, similarity, slice_bytes
                    )
                )
            )

    clustered_nodes = materialize(
        _join_roots(nodes.select("node", "digest", "first_id"), roots)
    )
    component_ids = materialize(
        clustered_nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    digest_components = materialize(
        clustered_nodes.join(hint_sort_merge_join(component_ids), "root").select(
            "digest", "component_id"
        )
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    is_representative = F.coalesce(component_id == F.col("doc_id"), F.lit(False))
    joined = doc_digests.join(hint_sort_merge_join(digest_components), "digest", "left")
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_jaccard_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    similarity: JaccardSimilarity = JaccardSimilarity(),
) -> DataFrame:
    """Drop near-duplicates, keeping the full row with the smallest id in each `cluster_by_jaccard` cluster.

    Texts that are null or have no words are all kept. Rows that share an id are all kept if any of them represents its
    cluster, so no cluster loses its text. Rows with a null id are dropped.
    """
    representative_ids = (
        cluster_by_jaccard(docs, doc_id, text, similarity)
        .filter("kept")
        .select(F.col("doc_id").alias(doc_id))
    )
    return apply_to_columns(
        docs, [doc_id], lambda df: filter_by_keys(df, representative_ids.distinct())
    )


def _compute_signatures(
    similarity: JaccardSimilarity, hasher: CirculantHasher, texts: pa.Array
) -> ColumnBatch:
    shingle_sets = similarity.hashed_sets(texts)
    signatures = np.array(
        [hasher.signature(shingle_set) for shingle_set in shingle_sets]
    )
    offsets = np.arange(len(shingle_sets) + 1) * signatures.shape[1]
    return {
        "n_shingles": [len(shingle_set) for shingle_set in shingle_sets],
        "signature": to_list_array(signatures.ravel(), offsets),
    }


def _collapse_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Collapse exact duplicates into one ``node``. Node ids are arbitrary and only stable once materialized."""
    first_values = [
        F.first(name).alias(name) for name in ("n_shingles", "text_hash", "buckets")
    ]
    deduplicated = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), *first_values)
    )
    return deduplicated.withColumn("node", F.monotonically_increasing_id())


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _join_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(hint_sort_merge_join(roots), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_colliding_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes that collide with others, with their shared ``buckets`` and total bucket size (``company``)."""
    node_buckets = _explode_buckets(nodes.select("node", "n_shingles", "buckets"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    agg_exprs = F.collect_list("bucket").alias("buckets"), F.sum("count").alias(
        "company"
    )
    return materialize(
        node_buckets.join(hint_sort_merge_join(shared_buckets), "bucket")
        .groupBy("node", "n_shingles")
        .agg(*agg_exprs)
    )


def _join_member_texts(
    members: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    """Look up one text per member. The join key includes the id so that exact duplicates do not cause skew."""
    keys = nodes.select("node", F.xxhash64("first_id").alias("id_hash"), "text_hash")
    member_keys = materialize(keys.join(hint_sort_merge_join(members), "node", "semi"))
    texts = (
        select_keyed_texts(docs, "doc_id", "text")
        .join(hint_sort_merge_join(member_keys), ROW_KEY_COLS)
        .dropDuplicates(["node"])
    )
    return texts.select(
        "node", F.octet_length("text").cast("long").alias("n_bytes"), "text"
    )


def _group_by_bucket_centre(
    members: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Group each bucket centre with the members of its buckets that pass the Jaccard size filter against it.

    The centre is the member with the largest total bucket size (``company``). Among many edited copies of a text, that
    is the one closest to the original.
    """
    node_buckets = _explode_buckets(members)
    centre = F.max(F.struct("company", "node", "n_shingles")).alias("centre")
    centres = materialize(node_buckets.groupBy("bucket").agg(centre))
    size_cols = "n_shingles", "centre.n_shingles"
    passes_size_filter = 100 * F.least(*size_cols) >= similarity.percent * F.greatest(
        *size_cols
    )
    pairs = node_buckets.join(hint_sort_merge_join(centres), "bucket").filter(
        passes_size_filter & (F.col("node") != F.col("centre.node"))
    )
    groups = pairs.select(
        F.col("centre.node").alias("group"),
        F.explode(F.array("node", "centre.node")).alias("node"),
    )
    return materialize(
        groups.distinct().withColumn("loose", F.col("node") == F.col("group"))
    )


def _find_unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for members of buckets that span multiple clusters and have uncompared pairs."""
    node_buckets = _explode_buckets(
        materialize(_join_roots(members.select("node", "buckets"), roots))
    )
    is_unresolved = (F.count("*") > 2) & (F.min("root") < F.max("root"))
    unresolved_buckets = (
        node_buckets.groupBy("bucket")
        .agg(is_unresolved.alias("is_open"))
        .filter("is_open")
        .select("bucket")
    )
    return (
        filter_by_keys(node_buckets, unresolved_buckets)
        .select("node", "root")
        .distinct()
    )
