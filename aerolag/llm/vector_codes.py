"""Compress vectors to one byte per subvector with integer-only product quantisation (Jegou et al., 2011).

Each subvector (part) is replaced by the index of the nearest centroid (entry) in its codebook (`aerolag.llm.walsh`).
Codebooks are trained on all rows with Lloyd's algorithm (k-means). Each iteration shuffles only per-task partial sums,
which are the size of the codebooks, and integer arithmetic makes the result independent of partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.llm.arrays import from_binary, to_binary_array, to_list_array
from aerolag.llm.batches import ColumnBatch, add_batch_columns
from aerolag.llm.vectors import (
    Quantizer,
    add_vector_derived_columns,
    as_matrix,
    as_vectors,
    to_double_array,
    filter_finite_vectors,
    max_vector_length,
    sum_over_vectors,
)
from aerolag.llm.walsh import distance_bound, nearest_entries, padded_length

MAX_ENTRIES = 256


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``) of shape (part, entry, component) for vectors quantised as ``floor(scale * x)``."""

    entries: np.ndarray
    scale: int

    @property
    def length(self) -> int:
        """The total vector dimension across all subvectors."""
        return self.entries.shape[0] * self.entries.shape[2]

    def encode(self, df: DataFrame, vector: str = "embedding") -> DataFrame:
        """Add ``code`` (each subvector's nearest centroid, one byte each) and ``error`` (the total squared distance).

        Ties resolve to the lower index. Rows whose vector is null or has a null or non-finite component are dropped,
        and shorter vectors are zero-padded. Empty codebooks produce no rows. No shuffle is needed.
        """
        valid_df = filter_finite_vectors(df, vector).filter(
            F.lit(self.entries.shape[1] > 0)
        )
        encode_batch = partial(_encode_vectors, self.entries, Quantizer(self.scale))
        return add_vector_derived_columns(
            valid_df,
            to_double_array(vector),
            self.length,
            "code binary, error long",
            encode_batch,
        )

    def decode(self, df: DataFrame, code: str = "code") -> DataFrame:
        """Add ``decoded``, the vector reconstructed from each code on the input scale. It is empty for a null code."""
        # Add half a quantisation step to correct the average bias from flooring.
        decode_batch = partial(_decode_vectors, (self.entries + 0.5) / self.scale)
        return add_batch_columns(
            df, [code], "decoded array<double>", lambda: decode_batch
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``part`` and ``entry`` with its ``components`` and ``scale``, to store with the codes."""
        part, entry = np.indices(self.entries.shape[:2], np.int32).reshape(2, -1)
        components = as_vectors(self.entries[part, entry])
        scale = np.full(len(part), self.scale)
        return spark.createDataFrame(
            pa.table(
                {"part": part, "entry": entry, "components": components, "scale": scale}
            )
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Codebooks:
        """Load codebooks from `to_table` output. Raises if the table is empty or has missing or duplicate entries."""
        rows = table.toArrow().sort_by([("part", "ascending"), ("entry", "ascending")])
        indices = np.array([rows[name].to_numpy() for name in ("part", "entry")])
        shape = indices.max(axis=1, initial=0) + 1
        scales = rows["scale"].unique().to_pylist()
        if len(scales) != 1 or not np.array_equal(
            indices, np.indices(shape).reshape(2, -1)
        ):
            raise ValueError(
                "Expected one set of codebooks, with every entry of every part once"
            )
        return cls(
            np.array(rows["components"].to_pylist(), np.int64).reshape(*shape, -1),
            scales[0],
        )


def fit_codebooks(
    df: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> Codebooks:
    """Train a codebook for each of ``parts`` equal, contiguous subvectors on all rows that `Codebooks.encode` keeps.

    Vectors are zero-padded to a common length divisible by ``parts``. Centroids are initialised from the rows with the
    smallest ids (nulls last, ties broken by vector), so there are fewer than ``entries`` of them if there are fewer
    rows, and none for an empty table. Each iteration updates every centroid to the floored mean of its assigned
    subvectors and leaves those of empty clusters unchanged. Duplicate rows each count. Components too large for exact
    64-bit distances raise an error.
    """
    if not (parts >= 1 and 1 <= entries <= MAX_ENTRIES):
        raise ValueError(
            f"Expected at least one part and 1 to {MAX_ENTRIES} entries, got {parts} and {entries}"
        )
    valid_df = filter_finite_vectors(df, vector)
    quantizer = Quantizer(scale)
    subvector_dim = max(math.ceil(max_vector_length(valid_df, vector) / parts), 1)
    vectors_df = valid_df.select(
        F.col(vec_id).alias("id"), to_double_array(vector).alias("vector")
    )
    seed_vectors = (
        vectors_df.orderBy(F.asc_nulls_last("id"), "vector")
        .limit(entries)
        .toArrow()["vector"]
        .combine_chunks()
    )
    centroids = _split_subvectors(
        quantizer(as_matrix(seed_vectors, parts * subvector_dim)), parts
    )
    for _ in range(rounds if len(seed_vectors) else 0):
        totals = sum_over_vectors(
            vectors_df.select("vector"),
            parts * subvector_dim,
            partial(_sums_by_entry, centroids, quantizer),
        )
        sums = totals[:, :, :-1]
        counts = totals[:, :, -1:]
        centroids = np.where(counts > 0, sums // np.maximum(counts, 1), centroids)
    return Codebooks(centroids, scale)


def _split_subvectors(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Reshape to (part, row, component). The row axis is contiguous in memory, so operations vectorise over rows."""
    return (
        np.ascontiguousarray(vectors.T)
        .reshape(parts, vectors.shape[1] // parts, len(vectors))
        .swapaxes(1, 2)
    )


def _assign_nearest_entries(
    books: np.ndarray, subvectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest centroid indices and the squared distances to them, both of shape (part, row)."""
    parts, _, subvector_dim = books.shape
    if (
        distance_bound(subvectors, books) * max(padded_length(subvector_dim), parts)
        >= 2**63
    ):
        raise OverflowError(
            "The scaled components are too large for exact distances; use a smaller scale"
        )
    indices, distances = zip(*map(nearest_entries, subvectors, books))
    return np.array(indices), np.array(distances)


def _sums_by_entry(
    books: np.ndarray, grid: Quantizer, vectors: np.ndarray
) -> np.ndarray:
    """Return, for each centroid, the element-wise sum of its assigned subvectors followed by their count."""
    parts, entries, subvector_dim = books.shape
    subvectors = _split_subvectors(grid(vectors), parts)
    totals = np.zeros((parts, subvector_dim + 1, entries), np.int64)
    for points, indices, part_totals in zip(
        subvectors, _assign_nearest_entries(books, subvectors)[0], totals
    ):
        for components, total in zip([*points.T, 1], part_totals):
            np.add.at(total, indices, components)
    return totals.swapaxes(1, 2).copy()


def _encode_vectors(
    books: np.ndarray, grid: Quantizer, vectors: np.ndarray
) -> ColumnBatch:
    indices, distances = _assign_nearest_entries(
        books, _split_subvectors(grid(vectors), len(books))
    )
    return {
        "code": to_binary_array(
            indices.T.astype(np.uint8), np.arange(len(vectors) + 1)
        ),
        "error": distances.sum(axis=0),
    }


def _decode_vectors(books: np.ndarray, codes: pa.Array) -> ColumnBatch:
    parts, _, subvector_dim = books.shape
    indices = from_binary(codes)
    if not np.isin(indices.lengths, (0, parts)).all():
        raise ValueError(f"A code has one byte for each of the {parts} parts")
    components = books[np.arange(len(indices.values)) % parts, indices.values]
    return {
        "decoded": to_list_array(components.ravel(), indices.offsets * subvector_dim)
    }
