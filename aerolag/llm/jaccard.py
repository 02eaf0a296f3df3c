"""Exact Jaccard verification of candidate pairs on their full shingle sets, for groups of any size.

``texts`` is always a materialized table of ``node``, ``n_bytes`` and ``text``. Edges are returned as ``node`` and
``root``. They do not cover every similar pair, but yield the same connected components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.llm.batches import ColumnBatch, flat_map_slices
from aerolag.llm.components import connected_components, compute_star_edges
from aerolag.llm.shingles import JaccardSimilarity
from aerolag.llm.storage import materialize, stored_for_now
from aerolag.operators.joins import hint_sort_merge_join

SLICE_BYTES = 2 * 2**20

# Added to the size of every text to bound the number of short texts in a slice.
_OVERHEAD_BYTES_PER_TEXT = 2048


def find_edges_within_groups(
    members: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Find edges between each ``loose`` member of a ``group`` and all other members, identified by ``node``.

    Groups are split into slices of about ``slice_bytes``. A task compares two slices at a time and keeps a spanning
    forest of their edges, so no task ever holds a whole large group or all of its pairs.
    """
    is_loose = F.col("loose")
    sizes = texts.select(
        "node", (F.col("n_bytes") + _OVERHEAD_BYTES_PER_TEXT).alias("size")
    )

    def count_slices(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, F.col("size"))) / slice_bytes),
            F.count_if(condition),
        )

    slice_counts = (
        members.join(hint_sort_merge_join(sizes), "node")
        .groupBy("group")
        .agg(
            count_slices(is_loose).alias("loose_slices"),
            count_slices(~is_loose).alias("other_slices"),
            F.count_if(is_loose).alias("loose_count"),
        )
    )
    node_hash = F.xxhash64("node")
    slice_id = F.when(is_loose, F.pmod(node_hash, "loose_slices")).otherwise(
        F.col("loose_slices") + F.pmod(node_hash, "other_slices")
    )
    partner_slice_ids = F.expr(
        "sequence(0L, loose_slices + if(loose, other_slices, 0) - 1)"
    )
    assignments = (
        members.join(
            hint_sort_merge_join(materialize(slice_counts.filter("loose_count > 0"))),
            "group",
        )
        .select(
            "group",
            "node",
            "loose_count",
            slice_id.alias("own"),
            F.explode(partner_slice_ids).alias("partner"),
        )
        .filter("own != partner OR loose_count > 1")
    )
    member_struct = F.expr(
        "struct(node, text, own <= partner AS on_left, own >= partner AS on_right)"
    )
    slice_pairs = (
        assignments.join(hint_sort_merge_join(texts), "node")
        .repartition("group", F.least("own", "partner"), F.greatest("own", "partner"))
        .groupBy("group", F.least("own", "partner"), F.greatest("own", "partner"))
        .agg(F.collect_list(member_struct).alias("visitors"))
    )
    return slice_pairs.select("visitors").mapInArrow(
        partial(_verify_candidate_pairs, similarity), "node long, root long"
    )


def links_between_classes(
    clustered_nodes: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Find edges between nodes of different clusters, identified by ``root``, with no false negatives.

    `find_prefix_filter_pairs` prunes texts that only share a passage in linear time. The remaining texts are grouped,
    and within each group only the texts outside the largest cluster are compared with the rest.
    """
    candidates = clustered_nodes.join(hint_sort_merge_join(texts), "node")
    groups = connected_components(
        find_prefix_filter_pairs(candidates, similarity)
    ).toDF("node", "group")
    groups_with_roots = groups.union(groups.select("group", "group").distinct())
    members = materialize(
        groups_with_roots.join(hint_sort_merge_join(clustered_nodes), "node")
    )
    largest_clusters = (
        members.groupBy("group", "root")
        .count()
        .groupBy("group")
        .agg(F.max_by("root", "count").alias("main"))
    )
    flagged_members = members.join(
        hint_sort_merge_join(materialize(largest_clusters)), "group"
    ).withColumn("loose", F.expr("root != main"))
    return find_edges_within_groups(
        materialize(flagged_members.select("group", "node", "loose")),
        texts,
        similarity,
        slice_bytes,
    )


def find_prefix_filter_pairs(
    suspects: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return candidate node pairs that transitively connect any two similar texts from different clusters.

    ``suspects`` has the columns ``node``, ``root`` and ``text``.

    This is the positional prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
    (2008). Within each text, shingles that occur in multiple clusters are ranked by descending document frequency. In
    both texts of a pair, the rarest shared shingle has a rank of at least the size of their overlap. Shingles ranked
    too low to reach the threshold with any other text are therefore pruned, and common passages rank lowest of all.
    """
    percent = similarity.percent
    spans_clusters = (F.min("root") < F.max("root")).alias("mixed")
    schema = "node long, root long, size long, shingle long"
    with stored_for_now(
        flat_map_slices(suspects, schema, partial(_explode_shingles, similarity)),
        "shingles",
    ) as postings:
        doc_freqs = postings.groupBy("shingle").agg(
            F.count("*").alias("texts"), spans_clusters
        )
        shared_shingles = materialize(doc_freqs.filter("mixed").drop("mixed"))
        rank = (
            F.row_number()
            .over(Window.partitionBy("node").orderBy(F.desc("texts"), "shingle"))
            .cast("long")
        )
        ranked = postings.join(hint_sort_merge_join(shared_shingles), "shingle").select(
            *postings.columns, rank.alias("rank")
        )
        prefix_shingles = materialize(
            ranked.filter(100 * F.col("rank") >= percent * F.col("size"))
        )
    hubs = prefix_shingles.groupBy("shingle").agg(
        F.min("node").alias("hub"), F.min("size").alias("least_size"), spans_clusters
    )
    can_reach_threshold = (100 + percent) * F.col("rank") >= percent * (
        F.col("size") + F.col("least_size")
    )
    candidate_pairs = prefix_shingles.join(
        hint_sort_merge_join(materialize(hubs.filter("mixed"))), "shingle"
    )
    return candidate_pairs.filter(can_reach_threshold).select("node", "hub")


def _explode_shingles(
    similarity: JaccardSimilarity, suspects: pa.RecordBatch
) -> ColumnBatch:
    shingle_sets = similarity.hashed_sets(suspects["text"])
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    per_text_columns = {
        "node": suspects["node"].to_numpy(),
        "root": suspects["root"].to_numpy(),
        "size": sizes,
    }
    shingles = np.concatenate(shingle_sets).view(np.int64)
    return {
        **{name: np.repeat(values, sizes) for name, values in per_text_columns.items()},
        "shingle": shingles,
    }


def _verify_candidate_pairs(
    similarity: JaccardSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for members in batch["visitors"]:
            nodes, texts, *side_masks = members.values.flatten()
            pairs = similarity.alike_pairs(
                texts, *(mask.to_numpy(zero_copy_only=False) for mask in side_masks)
            )
            edges.append(compute_star_edges(*nodes.to_numpy()[np.array(pairs)]))
        yield pa.record_batch(list(np.hstack(edges)), ["node", "root"])
