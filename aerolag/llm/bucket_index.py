"""Multi-probe LSH search as a join: the hash bucket is the join key between rows and queries, and drives the shuffle.

Each row is hashed once and shuffled once per hash table. Buckets are assigned to pages of bounded size, and skewed
buckets are salted into slices. Probes are joined with the non-empty buckets, so a query is shuffled only to the pages
its probes hit. A task loads one page at a time, streams its queries and reranks their candidates by exact score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.llm.arrays import (
    changes,
    expand_ranges,
    from_lists,
    offsets_to_row_indices,
    to_list_array,
)
from aerolag.llm.multiprobe import MultiProbeHasher
from aerolag.llm.storage import materialize
from aerolag.llm.vectors import as_matrix
from aerolag.operators.joins import as_lookup, hint_sort_merge_join

SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"

# Several slices can hash to the same page, so each slice is limited to a fraction of the page size.
_SLICES_PER_PAGE = 8
_PAGES_PER_CORE = 2
_QUERY_BATCH_SIZE = 512
_MIN_PAIRS_FOR_MATMUL = 256


class BucketIndex:
    """LSH tables over rows of ``id``, ``vector`` and ``norms``, the key that selects a row's hasher in ``hashings``.

    ``hashed`` holds each row with its ``buckets``, one per table. ``buckets`` holds each bucket's ``slices`` count.
    """

    def __init__(
        self,
        rows: DataFrame,
        count: int,
        hashings: Mapping[int, MultiProbeHasher],
        dimensions: int,
        rows_per_page: int,
    ):
        self._hashings = hashings
        self._dimensions = dimensions
        num_tables = len(next(iter(hashings.values())).shifts)
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        self._pages = max(
            math.ceil(num_tables * count / rows_per_page), _PAGES_PER_CORE * num_cores
        )
        schema = f"id long, vector {rows.schema['vector'].dataType.simpleString()}, buckets array<long>"
        self.hashed = materialize(
            rows.mapInArrow(partial(_hash_rows, hashings, dimensions), schema)
        )
        num_slices = F.ceil(F.count("*") * _SLICES_PER_PAGE / rows_per_page).alias(
            "slices"
        )
        self.buckets = as_lookup(
            self.hashed.select(F.explode("buckets").alias("bucket"))
            .groupBy("bucket")
            .agg(num_slices)
        )
        # Skewed buckets are far fewer, so joining their slice counts to the rows rarely needs a shuffle.
        self._crowded = as_lookup(self.buckets.filter("slices > 1"))

    def probes(self, queries: DataFrame) -> DataFrame:
        """Return each query ``id`` paired with every non-empty ``bucket`` it probes."""
        generate_probes = partial(
            _generate_probe_buckets, self._hashings, self._dimensions
        )
        # Repartition explicitly: each query expands to many probes, so input size does not reflect the work.
        probes_df = queries.repartition(self._pages, "id").mapInArrow(
            generate_probes, "id long, bucket long"
        )
        return probes_df.join(self.buckets, "bucket")

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` rows across all the buckets it probes (see `rank_top_k`)."""
        bucketed_df = self.hashed.withColumn("bucket", F.explode("buckets")).join(
            self._crowded, "bucket", "left"
        )
        page_col = self._page(F.zeroifnull(F.pmod(F.xxhash64("id"), "slices")))
        index_rows_df = bucketed_df.select(
            page_col,
            F.lit(False).alias("asks"),
            "id",
            "vector",
            F.array("bucket").alias("buckets"),
        )

        probe_slices_df = self.probes(queries).withColumn(
            "slice", F.explode(F.expr("sequence(0L, slices - 1)"))
        )
        query_pages_df = probe_slices_df.groupBy("id", self._page(F.col("slice"))).agg(
            F.collect_set("bucket").alias("buckets")
        )
        query_rows_df = (
            materialize(query_pages_df)
            .join(hint_sort_merge_join(queries), "id")
            .withColumn("asks", F.lit(True))
        )

        pages_df = (
            index_rows_df.unionByName(query_rows_df)
            .repartition(self._pages, "page")
            .sortWithinPartitions("page", "asks")
        )
        candidates_df = pages_df.mapInArrow(
            partial(_search_pages, k, self._dimensions), SEARCH_RESULT_SCHEMA
        )
        # A row can match in several tables. Partition by query so deduplication and ranking share one shuffle.
        return rank_top_k(candidates_df.repartition("query_id").distinct(), k)

    def _page(self, slice_index: Column) -> Column:
        return F.pmod(F.xxhash64("bucket", slice_index), F.lit(self._pages)).alias(
            "page"
        )


def rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``; smaller ids win ties."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def to_float64_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert a vector column to a float64 matrix."""
    return as_matrix(vectors.combine_chunks(), dimensions).astype(
        np.float64, copy=False
    )


def select_top_candidates(
    ids: np.ndarray,
    rows: np.ndarray,
    queries: pa.Table,
    candidate_sets: Iterable[np.ndarray],
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` candidates by exact inner product. Candidates are distinct indices of ``rows``."""
    query_ids = queries["id"].to_numpy()
    query_vectors = to_float64_matrix(queries["vector"], rows.shape[1])
    error_bounds = _rounding_error_bounds(
        max(rows.max(initial=0), -rows.min(initial=0)), query_vectors
    )
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for query_id, query, error_bound, candidates in zip(
        query_ids, query_vectors, error_bounds, candidate_sets
    ):
        candidates = candidates[ids[candidates] != query_id]
        if len(candidates) > k:
            approx_scores = rows.take(candidates, axis=0) @ query
            candidates = candidates[
                approx_scores >= np.partition(approx_scores, -k)[-k] - error_bound
            ]
        # Sum left to right so identical vectors get identical scores, which a matrix product does not guarantee.
        scores = np.cumsum(rows[candidates] * query, axis=1)[:, -1]
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _hash_rows(
    hashings: Mapping[int, MultiProbeHasher],
    dimensions: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each row's bucket keys. Keys are pseudorandom, so adding the norm range id keeps the ranges separate."""
    for batch in batches:
        for norm_range in batch["norms"].unique().to_pylist():
            rows = pa.table(
                batch.filter(batch["norms"].to_numpy() == norm_range)
            ).select(["id", "vector"])
            keys = (
                hashings[norm_range]
                .row_keys(to_float64_matrix(rows["vector"], dimensions))
                .T
                + norm_range
            )
            buckets = to_list_array(
                keys.ravel(), np.arange(len(rows) + 1) * keys.shape[1]
            )
            yield from rows.append_column("buckets", buckets).to_batches()


def _generate_probe_buckets(
    hashings: Mapping[int, MultiProbeHasher],
    dimensions: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for queries in _iter_query_batches(batches):
        ids, vectors = queries["id"].to_numpy(), to_float64_matrix(
            queries["vector"], dimensions
        )
        for norm_range, hasher in hashings.items():
            keys = (
                np.hstack(
                    [
                        hasher.probe_keys(vectors, table)
                        for table in range(len(hasher.shifts))
                    ]
                )
                + norm_range
            )
            yield pa.record_batch(
                {"id": np.repeat(ids, keys.shape[1]), "bucket": keys.ravel()}
            )


class _IndexPage:
    """The deduplicated rows of one page, with an inverted index from bucket to rows."""

    def __init__(self, index_rows: pa.Table, dimensions: int):
        self.ids, first_indices, row_indices = np.unique(
            index_rows["id"].to_numpy(), return_index=True, return_inverse=True
        )
        self.rows = to_float64_matrix(
            index_rows["vector"].take(first_indices), dimensions
        )
        self._width, self._largest = dimensions, np.abs(self.rows).max()
        buckets = from_lists(index_rows["buckets"].combine_chunks()).values
        order = np.argsort(buckets)
        self._buckets = buckets[order]
        self._members = row_indices[order]

    def candidates(self, queries: pa.Table, k: int) -> list[np.ndarray]:
        """Return, for each query, the distinct rows in its probed buckets on this page that could be in its top ``k``.

        Buckets with enough query-row pairs are scored with one matrix product each, largest first. A score reached by
        k rows other than the query's own becomes the threshold for pruning lower scores from then on.
        """
        probed_buckets = from_lists(queries["buckets"].combine_chunks())
        vectors = to_float64_matrix(queries["vector"], self._width)
        starts, ends = (
            np.searchsorted(self._buckets, probed_buckets.values, side)
            for side in ("left", "right")
        )
        probe_queries = offsets_to_row_indices(probed_buckets.offsets)
        is_small = np.bincount(starts)[starts] * (ends - starts) < _MIN_PAIRS_FOR_MATMUL
        pairs = [np.repeat(probe_queries[is_small], (ends - starts)[is_small]) << 32]
        pairs[0] |= self._members[expand_ranges(starts[is_small], ends[is_small])]

        matmul_probes = np.flatnonzero(~is_small)
        matmul_probes = matmul_probes[
            np.lexsort((starts[matmul_probes], (starts - ends)[matmul_probes]))
        ]
        thresholds = np.full(len(vectors), -np.inf)
        error_bounds = _rounding_error_bounds(self._largest, vectors)
        for probes in np.split(
            matmul_probes, np.flatnonzero(changes(starts[matmul_probes]))
        )[1:]:
            bucket_queries = probe_queries[probes]
            bucket_rows = self._members[starts[probes[0]] : ends[probes[0]]]
            scores = vectors[bucket_queries] @ self.rows[bucket_rows].T
            if len(
                over_k := np.flatnonzero(
                    (scores >= thresholds[bucket_queries, None]).sum(axis=1) > k
                )
            ):
                thresholds[bucket_queries[over_k]] = (
                    np.partition(scores[over_k], -k - 1)[:, -k - 1]
                    - error_bounds[bucket_queries[over_k]]
                )
            query_positions, row_positions = np.nonzero(
                scores >= thresholds[bucket_queries, None]
            )
            pairs.append(
                bucket_queries[query_positions] << 32 | bucket_rows[row_positions]
            )
        pairs = np.sort(np.concatenate(pairs))
        query_indices, row_indices = np.divmod(pairs[changes(pairs)], 2**32)
        return np.split(
            row_indices, np.searchsorted(query_indices, np.arange(1, len(vectors)))
        )


def _rounding_error_bounds(max_abs_value: float, queries: np.ndarray) -> np.ndarray:
    """Bound the rounding error of each query's inner product with any row with components within ``max_abs_value``."""
    return 1e-12 * max_abs_value * np.abs(queries).sum(axis=1)


def _search_pages(
    k: int, dimensions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each page. Assumes a page's index rows precede its queries and no query is routed to an empty page."""
    page = None
    for (_, is_query), run in groupby(_iter_page_runs(batches), itemgetter(0)):
        run_batches = map(itemgetter(1), run)
        if not is_query:
            page = _IndexPage(pa.Table.from_batches(run_batches), dimensions)
            continue
        for queries in _iter_query_batches(run_batches):
            yield from select_top_candidates(
                page.ids, page.rows, queries, page.candidates(queries, k), k
            ).to_batches()


def _iter_query_batches(queries: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in queries:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            yield pa.table(batch[start : start + _QUERY_BATCH_SIZE])


def _iter_page_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    for batch in batches:
        pages = batch["page"].to_numpy()
        is_query = batch["asks"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            [*np.flatnonzero(changes(pages) | changes(is_query)), len(batch)]
        ):
            yield (pages[start], is_query[start]), batch[start:end]
