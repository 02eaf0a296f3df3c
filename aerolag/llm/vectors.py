"""Convert vector columns to NumPy matrices and compute distributed sums over their rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerolag.llm.arrays import from_lists, to_list_array
from aerolag.llm.batches import ColumnBatch

_MAX_VALUES_PER_MATRIX = 2**18
_QUANTIZATION_BOUND = 2.0**61
# Partial sums are shuffled in chunks of this many elements. Small sums are salted across several reduce buckets
# (lanes), whose results are collected to the driver.
_CELLS_PER_CHUNK = 2**14
_MAX_PARTIAL_SUM_BYTES = 2**22
_CHUNK_SCHEMA = "start long, lane long, cells binary"


class Quantizer(NamedTuple):
    """Quantises each matrix element ``c``, cast to double, to the long ``floor(scale * c) + offset``.

    Scaled values are clipped to +/- 2 ** 61, so neither an element nor the difference of two can overflow.
    """

    scale: int
    offset: int = 0

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            scaled = np.multiply(vectors, self.scale, dtype=np.float64)
        return (
            np.floor(
                scaled.clip(-_QUANTIZATION_BOUND, _QUANTIZATION_BOUND, out=scaled),
                out=scaled,
            ).astype(np.int64)
            + self.offset
        )


def to_double_array(vector: str) -> Column:
    """Cast a vector column of any numeric element type to ``array<double>``."""
    return F.col(vector).cast("array<double>")


def filter_finite_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Keep the rows whose vector is not null and contains no null, NaN or infinite values."""
    # array_contains returns null when there is no match and the array has a null, so those rows are dropped too.
    # Use float literals, because doubles would make Spark copy a float vector for every check.
    non_finite_literals = (
        F.lit(value).cast("float") for value in (math.inf, -math.inf, math.nan)
    )
    has_pos_inf, has_neg_inf, has_nan = (
        F.array_contains(vector, value) for value in non_finite_literals
    )
    return df.where(~(has_pos_inf | has_neg_inf | has_nan))


def max_vector_length(df: DataFrame, vector: str) -> int:
    """Return the length of the longest vector, or 0 if there are none."""
    return df.agg(F.max(F.size(vector))).first()[0] or 0


def as_matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per vector, zero-padded to ``length``."""
    ragged = from_lists(vectors)
    if (max_length := ragged.lengths.max(initial=0)) > length:
        raise ValueError(
            f"Expected vectors of at most {length} entries, got one of {max_length}"
        )
    matrix = np.zeros((len(vectors), length), ragged.values.dtype)
    matrix[np.arange(length) < ragged.lengths[:, None]] = ragged.values
    return matrix


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one vector per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def add_vector_derived_columns(
    df: DataFrame,
    vector: Column,
    length: int,
    schema: str,
    function: Callable[[np.ndarray], ColumnBatch],
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``function`` to the vectors, one size-limited matrix at a time."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for matrix in _iter_matrices(batches, length):
            yield pa.record_batch(
                dict(function(matrix)), arrow_schema
            ).to_struct_array()

    result_struct = F.arrow_udf(compute, spark_schema)(vector)
    return df.withColumns({name: result_struct[name] for name in spark_schema.names})


def sum_over_vectors(
    vectors_df: DataFrame, length: int, function: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``function`` to matrix batches of a single-column DataFrame of double or long vectors and sum the results.

    ``function`` must return an array of doubles or longs whose shape does not depend on the rows. Each task computes a
    partial sum and shuffles it as binary chunks, which are merged in a streaming reduce. The driver collects at most
    4 MiB or one result array, whichever is larger, regardless of the number of tasks.
    """
    is_double = vectors_df.schema[0].dataType.elementType.simpleString() == "double"
    sample_output = function(
        np.zeros((1, length), np.float64 if is_double else np.int64)
    )
    lanes = max(
        _MAX_PARTIAL_SUM_BYTES // max(sample_output.nbytes, _CELLS_PER_CHUNK), 1
    )
    chunks_df = vectors_df.mapInArrow(
        partial(_partial_sum_chunks, length, function, lanes), _CHUNK_SCHEMA
    )
    merged_df = chunks_df.repartition("start", "lane").mapInArrow(
        partial(_merge_chunks, sample_output.dtype), _CHUNK_SCHEMA
    )
    total = np.zeros(sample_output.size, sample_output.dtype)
    for start, chunk in _sum_chunks(
        sample_output.dtype, merged_df.toArrow().to_batches()
    ).items():
        total[start : start + len(chunk)] = chunk
    return total.reshape(sample_output.shape)


def _partial_sum_chunks(
    length: int,
    function: Callable[[np.ndarray], np.ndarray],
    lanes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    total = np.ravel(
        sum(map(function, _iter_matrices((batch[0] for batch in batches), length)))
    )
    for start in range(0, len(total), _CELLS_PER_CHUNK):
        if (chunk := total[start : start + _CELLS_PER_CHUNK]).any():
            yield _chunk_to_batch(start, TaskContext.get().partitionId() % lanes, chunk)


def _merge_chunks(
    kind: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _chunk_to_batch(start, 0, chunk)
        for start, chunk in _sum_chunks(kind, batches).items()
    )


def _sum_chunks(
    kind: np.dtype, batches: Iterable[pa.RecordBatch]
) -> dict[int, np.ndarray]:
    totals = {}
    for batch in batches:
        for start, chunk in zip(batch["start"].to_pylist(), batch["cells"]):
            totals[start] = totals.get(start, 0) + np.frombuffer(
                chunk.as_buffer(), kind
            )
    return totals


def _chunk_to_batch(start: int, lane: int, chunk: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"start": [start], "lane": [lane], "cells": [chunk.tobytes()]}
    )


def _iter_matrices(batches: Iterable[pa.Array], length: int) -> Iterator[np.ndarray]:
    rows_per_matrix = max(_MAX_VALUES_PER_MATRIX // max(length, 1), 1)
    for batch in batches:
        for start in range(0, len(batch), rows_per_matrix):
            yield as_matrix(batch[start : start + rows_per_matrix], length)
