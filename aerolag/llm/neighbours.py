"""Maximum inner product search over a table of vectors for a set of queries.

Queries are compared only with rows in the hash buckets they probe (`aerolag.llm.bucket_index`). Rows with similar norms
are indexed together, using the smallest slot width that meets the target recall, so a few high-norm vectors do not
degrade the index for the rest. For duplicate vectors, only the copies that can appear in the top k are indexed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolag.llm.bucket_index import (
    SEARCH_RESULT_SCHEMA,
    BucketIndex,
    to_float64_matrix,
    select_top_candidates,
    rank_top_k,
)
from aerolag.llm.multiprobe import (
    MultiProbeHasher,
    tune_slot_width,
    mean_candidates_per_query,
)
from aerolag.llm.storage import materialize, materialize_with_total
from aerolag.operators.joins import as_lookup
from aerolag.operators.sampling import sample_exactly

# Maximum ratio of the largest to the smallest norm within a norm range. The last range is exempt.
_NORM_RANGE_RATIO = 1.5
_MAX_NORM_RANGES = 16
# Sample size for estimating the cost of an index. Cost is measured in scored rows: every probe is shuffled and
# joined, and a probe that hits a bucket also sends the full query vector to it.
_COST_SAMPLE_ROWS = 4096
_WORK_OF_A_PROBE, _WORK_OF_A_VISIT = 40, 400
# A task processes its (shard, block) pairs sequentially, so capping the task count does not increase memory use.
_MAX_TASKS_PER_CORE = 16


@dataclass(frozen=True)
class SearchSettings:
    """Index parameters and per-task size limit.

    The slot width is tuned to the minimum that reaches ``recall`` on at most ``tuning_queries`` queries, with ground
    truth computed by brute force. Tuning also tries twice the ``hashes`` and fewer ``probes``, and picks the cheapest
    configuration that reaches the recall. A task holds about ``task_numbers`` vector components at a time.
    """

    tables: int = 8
    hashes: int = 12
    probes: int = 256
    recall: float = 0.96
    tuning_queries: int = 200
    task_numbers: int = 2**21
    seed: int = 17


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` of each query's approximate top ``k`` neighbours.

    Both tables need an integer id and a vector; other columns are ignored. The score is the double-precision inner
    product, ties are broken by the smaller id, and a query never matches its own id. Queries whose probes return fewer
    than ``k`` rows fall back to brute force. Rows are dropped if their id is null or their vector is null, zero or has
    a null or non-finite component. Shorter vectors are zero-padded. Duplicate ids keep only their smallest vector.
    """
    search = NeighbourSearch(vectors, queries, k, vec_id, vector, settings)
    if (index := search.tuned_index()) is None:
        return search.exactly(search.queries, search.query_count)
    approx_results = materialize(index.search(search.queries, k))
    complete_ids = approx_results.filter(F.col("rank") == k).select(
        F.col("query_id").alias("id")
    )
    fallback_queries, fallback_count = materialize_with_total(
        search.queries.join(complete_ids, "id", "anti")
    )
    if not fallback_count:
        return approx_results
    complete_results = approx_results.join(
        fallback_queries.select(F.col("id").alias("query_id")), "query_id", "anti"
    )
    return complete_results.union(search.exactly(fallback_queries, fallback_count))


def find_exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find neighbours by brute force, as ground truth for measuring the recall of `find_nearest_neighbours`."""
    search = NeighbourSearch(vectors, queries, k, vec_id, vector, settings)
    return search.exactly(search.queries, search.query_count)


def recall(approx_results: DataFrame, exact_results: DataFrame) -> float:
    """Return the fraction of exact neighbours present in the approximate results, or 1 if there are none to find."""
    join_keys = ["query_id", "vec_id"]
    total, hits = (
        exact_results.select(*join_keys)
        .join(approx_results, join_keys, "left")
        .agg(F.count("*"), F.count("rank"))
        .first()
    )
    return hits / total if total else 1.0


class NeighbourSearch:
    """Indexed and brute-force search over the valid ``rows`` and ``queries``, stored as ``id`` and ``vector``."""

    def __init__(
        self,
        rows: DataFrame,
        queries: DataFrame,
        k: int,
        vec_id: str,
        vector: str,
        settings: SearchSettings,
    ):
        if k < 1:
            raise ValueError(f"At least one neighbour must be asked for, got {k}")
        self._k, self._settings = k, settings
        # Ties are broken by the smaller id, so keep the first k copies of a vector, plus one in case one is the query.
        duplicate_rank = F.row_number().over(
            Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
        )
        candidates = (
            _select_valid_vectors(rows, vec_id, vector)
            .withColumn("copy", duplicate_rank)
            .filter(F.col("copy") <= k + 1)
            .drop("copy")
        )
        norm = F.sqrt(
            F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        )
        self.rows, self._row_count = materialize_with_total(
            candidates.withColumn("norm", norm)
        )
        self.queries, self.query_count = materialize_with_total(
            _select_valid_vectors(queries, vec_id, vector)
        )
        all_vectors = self.rows.unionByName(self.queries, allowMissingColumns=True)
        dimensions, self._max_norm = all_vectors.agg(
            F.max(F.size("vector")), F.max("norm")
        ).first()
        self._dimensions = dimensions or 1
        self._task_rows = max(settings.task_numbers // max(self._dimensions, k), 1)

    def tuning_queries(self) -> DataFrame:
        """Return the sample of queries used to tune the slot width."""
        return sample_exactly(self.queries, self._settings.tuning_queries, "id")

    def tuned_index(self) -> BucketIndex | None:
        """Build an index that meets the target recall on `tuning_queries`; return None if they have no neighbours."""
        log_norm_ratio = F.log(
            _NORM_RANGE_RATIO, F.try_divide(F.lit(self._max_norm), F.col("norm"))
        )
        rows = self.rows.withColumn(
            "norms", F.least(F.floor(log_norm_ratio), F.lit(_MAX_NORM_RANGES - 1))
        )
        query_sample, sample_count = materialize_with_total(self.tuning_queries())
        # Small enough for a lookup table: at most tuning_queries * k pairs.
        ground_truth = as_lookup(
            self.exactly(query_sample, sample_count).select(
                "query_id", F.col("vec_id").alias("id")
            )
        )
        true_pairs = (
            rows.join(ground_truth, "id")
            .join(F.broadcast(query_sample.toDF("query_id", "query")), "query_id")
            .toArrow()
        )
        if not len(true_pairs):
            return None
        row_sample = sample_exactly(
            rows, min(_COST_SAMPLE_ROWS, self._task_rows), "id"
        ).toArrow()
        max_norms = {
            norm_range: norm or 1.0
            for norm_range, norm in rows.groupBy("norms").max("norm").collect()
        }
        tuned_hashers = {
            norm_range: self._cheapest(
                max_norms[norm_range],
                true_pairs.filter(in_range),
                row_sample.filter(in_range),
                self._row_count / len(row_sample),
            )
            for norm_range in sorted(true_pairs["norms"].unique().to_pylist())
            for in_range in [pc.field("norms") == norm_range]
        }
        # Norm ranges with no neighbours of the sampled queries use the hasher with the smallest slot width.
        default_hasher = min(
            tuned_hashers.values(), key=lambda hasher: hasher.slot_width
        )
        hashers = {
            norm_range: tuned_hashers.get(norm_range, default_hasher)._replace(
                max_norm=norm
            )
            for norm_range, norm in max_norms.items()
        }
        return BucketIndex(
            rows.drop("norm"),
            self._row_count,
            hashers,
            self._dimensions,
            self._task_rows,
        )

    def exactly(self, queries: DataFrame, query_count: int) -> DataFrame:
        """Return the exact top k for the given queries by comparing every query block with every row shard."""
        num_shards = max(math.ceil(self._row_count / self._task_rows), 1)
        num_blocks = max(math.ceil(query_count / self._task_rows), 1)
        num_cores = queries.sparkSession.sparkContext.defaultParallelism
        num_shards = max(num_shards, math.ceil(num_cores / num_blocks))
        num_tasks = min(4 * num_shards * num_blocks, _MAX_TASKS_PER_CORE * num_cores)

        def partition_and_replicate(
            df: DataFrame,
            partition_col: str,
            num_partitions: int,
            replica_col: str,
            num_replicas: int,
        ):
            partition_id = (
                F.pmod(F.xxhash64("id"), F.lit(num_partitions))
                .cast("int")
                .alias(partition_col)
            )
            replicated = df.select(
                "*",
                partition_id,
                F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(
                    replica_col
                ),
            )
            # This stage is compute-heavy for its data size, so its partitions must not be coalesced by size.
            return replicated.repartition(num_tasks, "shard", "block").groupBy(
                "shard", "block"
            )

        cogrouped = partition_and_replicate(
            self.rows, "shard", num_shards, "block", num_blocks
        ).cogroup(
            partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        )
        k, dimensions = self._k, self._dimensions
        return rank_top_k(
            cogrouped.applyInArrow(
                lambda shard, block: _search_shard(k, dimensions, shard, block),
                SEARCH_RESULT_SCHEMA,
            ),
            k,
        )

    def _cheapest(
        self,
        max_norm: float,
        true_pairs: pa.Table,
        row_sample: pa.Table,
        sample_weight: float,
    ) -> MultiProbeHasher:
        """Select the lowest-cost hasher for one norm range, given its ground-truth pairs and a sample of its rows."""
        settings = self._settings
        columns = (true_pairs["query"], true_pairs["vector"], row_sample["vector"])
        queries, neighbours, sampled_vectors = (
            to_float64_matrix(column, self._dimensions) for column in columns
        )
        # Even fewer probes would need slots so wide that false positives quickly outnumber the true neighbours.
        param_grid = product(
            (2 * settings.hashes, settings.hashes),
            (math.ceil(settings.probes / 4), settings.probes),
        )
        hashers = [
            MultiProbeHasher.draw(
                self._dimensions, max_norm, settings.tables, *params, settings.seed
            )
            for params in param_grid
        ]

        def estimate_cost(hasher: MultiProbeHasher) -> float:
            num_candidates = (
                mean_candidates_per_query(
                    hasher, np.unique(queries, axis=0), sampled_vectors
                )
                * sample_weight
            )
            num_probes = settings.tables * len(hasher.probes)
            return (
                num_candidates
                + _WORK_OF_A_PROBE * num_probes
                + _WORK_OF_A_VISIT * min(num_candidates, num_probes)
            )

        return min(
            (
                tune_slot_width(hasher, queries, neighbours, settings.recall)
                for hasher in hashers
            ),
            key=estimate_cost,
        )


def _select_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    # Single-precision vectors are shuffled as is and losslessly upcast where they are used.
    vector_type = (
        "array<float>"
        if df.select(vector).dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    rows = df.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(vector).cast(vector_type).alias("vector"),
    )
    # Spark orders NaN above infinity.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    has_no_nulls = F.size(F.array_compact("vector")) == F.size("vector")
    valid_rows = rows.filter(
        F.col("id").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )
    return valid_rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _search_shard(
    k: int, dimensions: int, shard: pa.Table, block: pa.Table
) -> pa.Table:
    candidate_indices = [np.arange(len(shard))] * len(block)
    return select_top_candidates(
        shard["id"].to_numpy(),
        to_float64_matrix(shard["vector"], dimensions),
        block,
        candidate_indices,
        k,
    )
