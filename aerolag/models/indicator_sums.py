"""Aggregations over a sparse 0/1 indicator matrix X, without materializing the Gram matrix X^T X.

Each row is stored as the 1-based indexes of its non-zero columns; index 0 means no value. Rows are packed into blocks
once and never shuffled. Each task reduces its blocks to one vector, and Spark sums those vectors slice by slice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from aerolag.session import collect_and_release_shuffles, register_pickle_by_value

register_pickle_by_value(__name__)

_ROWS_PER_TASK = 4_000_000
_CELLS_PER_SLICE = 2**17


def pack_index_blocks(indexes_df: DataFrame, row_count: int) -> RDD:
    """Pack a DataFrame of indexes into an RDD of blocks, each a matrix with one row per DataFrame column."""
    num_partitions = max(
        indexes_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / _ROWS_PER_TASK),
    )
    packed = indexes_df.coalesce(num_partitions).mapInArrow(
        _pack_batches, "places binary"
    )
    num_columns = len(indexes_df.columns)
    return packed.rdd.map(
        lambda row: np.frombuffer(row["places"], np.int32).reshape(num_columns, -1)
    )


def gram_product(blocks: RDD, vector: np.ndarray) -> np.ndarray:
    """Compute ``X.T @ (X @ vector)``, where X is the indicator matrix stored in ``blocks``."""
    return _sum_over_partitions(
        blocks, partial(_partition_gram_product, np.append(0.0, vector)), len(vector)
    )


def count_cooccurrences(blocks: RDD, size: int) -> np.ndarray:
    """Count the rows that contain each pair of distinct indexes, among the first ``size`` indexes."""
    counts = _sum_over_partitions(
        blocks, partial(_partition_cooccurrences, size), size * size
    ).reshape(size, size)
    return counts + counts.T


def _sum_over_partitions(
    blocks: RDD, partition_fn: Callable[[Iterable[np.ndarray]], np.ndarray], size: int
) -> np.ndarray:
    num_slices = max(math.ceil(size / _CELLS_PER_SLICE), 1)
    partial_sums = blocks.mapPartitions(
        lambda partition: enumerate(np.array_split(partition_fn(partition), num_slices))
    )
    totals = dict(
        collect_and_release_shuffles(
            partial_sums.reduceByKey(
                np.add, min(num_slices, blocks.getNumPartitions()), int
            )
        )
    )
    return np.concatenate([totals[i] for i in range(num_slices)])


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {
                "places": [
                    np.array(
                        [column.to_numpy() for column in batch.columns], np.int32
                    ).tobytes()
                ]
            }
        )


def _partition_gram_product(
    vector: np.ndarray, blocks: Iterable[np.ndarray]
) -> np.ndarray:
    totals = np.zeros(len(vector))
    for block in blocks:
        indexes = block.astype(np.intp)
        row_sums = vector.take(indexes).sum(axis=0)
        for column_indexes in indexes:
            np.add.at(totals, column_indexes, row_sums)
    return totals[1:]


def _partition_cooccurrences(size: int, blocks: Iterable[np.ndarray]) -> np.ndarray:
    counts = np.zeros((size + 1) ** 2)
    for block in blocks:
        for first, second in combinations(
            np.where(block <= size, block, 0).astype(np.intp), 2
        ):
            np.add.at(counts, first * (size + 1) + second, 1.0)
    return counts.reshape(size + 1, size + 1)[1:, 1:].ravel()
