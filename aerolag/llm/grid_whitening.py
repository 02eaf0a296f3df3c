"""Whitening of vectors that are quantized to an integer grid and deduplicated before fitting.

Quantization makes duplicate and near-duplicate vectors equal, so a vector that makes up a third of the table has the
same weight as any other. Integer arithmetic also makes the mean, and each vector's distance from it, exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerolag.llm.batches import ColumnBatch
from aerolag.llm.vectors import (
    Quantizer,
    add_vector_derived_columns,
    as_vectors,
    to_double_array,
    filter_finite_vectors,
    max_vector_length,
    sum_over_vectors,
)
from aerolag.llm.whitening import Transform, Whitening, fit_whitening
from aerolag.sources.files import checkpoint_for_now

# Each long is summed as three limbs of this many bits, which allows 2 ** 42 rows without overflow.
_LIMB_BITS = 21


class ExactMean(NamedTuple):
    """The exact mean of ``count`` integer vectors, stored per dimension as ``whole + rest / count``."""

    count: int
    whole: np.ndarray
    rest: np.ndarray

    def rounded(self) -> np.ndarray:
        """Return the mean as doubles."""
        return self.whole + self.rest / max(self.count, 1)

    def scaled_deviations(self, vectors: np.ndarray) -> pa.Array:
        """Return each vector's squared distance from the mean times ``count ** 2``, or null if it overflows a long."""
        diffs = vectors - self.whole
        # Integer arithmetic wraps, so it is exact modulo 2 ** 64. The floating-point estimate detects overflow.
        exact = np.square((diffs * self.count - self.rest).view(np.uint64)).sum(axis=1)
        approx = np.square(diffs * float(self.count) - self.rest).sum(axis=1)
        return pa.array(
            exact.view(np.int64), mask=(approx > 1.5 * 2**63) | (exact >= 2**63)
        )


@dataclass(frozen=True)
class GridWhitening:
    """A whitening model for quantized vectors, with its `Whitening.identity_error` on the training vectors."""

    grid: Quantizer
    mean: ExactMean
    whitening: Whitening
    identity_error: float

    def transform(self, df: DataFrame, vector: str = "embedding") -> DataFrame:
        """Quantize the vectors, whiten them as in `Whitening.transform` and add their scaled ``deviation``."""
        batch_fn = partial(
            _compute_deviations_and_whitened,
            self.grid,
            self.mean,
            self.whitening.projection(),
        )
        schema = "deviation long, whitened array<double>"
        return add_vector_derived_columns(
            filter_finite_vectors(df, vector),
            to_double_array(vector),
            len(self.mean.whole),
            schema,
            batch_fn,
        )


def fit_grid_whitening(
    df: DataFrame, components: int, grid: Quantizer, vector: str = "embedding"
) -> GridWhitening:
    """Quantize and deduplicate a vector column, then run `fit_whitening` on the result.

    Vectors that are null or contain a null or non-finite entry are dropped, and shorter vectors are zero-padded first.
    Each task deduplicates locally before the single shuffle. An empty table yields no components.
    """
    valid_df = filter_finite_vectors(df, vector).select(
        to_double_array(vector).alias("vector")
    )
    length = max_vector_length(valid_df, "vector")
    quantized_df = add_vector_derived_columns(
        valid_df,
        valid_df["vector"],
        length,
        "vector array<long>",
        partial(_quantize_vectors, grid),
    )
    with checkpoint_for_now(quantized_df.distinct()) as distinct_df:
        mean = compute_exact_mean(distinct_df, length)
        whitening = fit_whitening(distinct_df, components, "vector", mean.rounded())
        return GridWhitening(
            grid, mean, whitening, whitening.identity_error(distinct_df, "vector")
        )


def compute_exact_mean(vectors: DataFrame, length: int) -> ExactMean:
    """Compute the mean of a single-column table of long vectors in one pass, even if the sums overflow a long."""
    low, middle, high = sum_over_vectors(vectors, length, _sum_limbs).astype(object)
    count, *sums = low + (middle << _LIMB_BITS) + (high << 2 * _LIMB_BITS)
    return ExactMean(
        count,
        *np.array([divmod(total, max(count, 1)) for total in sums], np.int64)
        .reshape(-1, 2)
        .T,
    )


def _sum_limbs(vectors: np.ndarray) -> np.ndarray:
    """Return the row count and the column sums, each as separate sums of the low, middle and high limbs."""
    padded = np.pad(vectors, [(0, 0), (1, 0)], constant_values=1)
    mask = 2**_LIMB_BITS - 1
    limbs = padded & mask, (padded >> _LIMB_BITS) & mask, padded >> 2 * _LIMB_BITS
    return np.array([limb.sum(axis=0) for limb in limbs])


def _quantize_vectors(grid: Quantizer, vectors: np.ndarray) -> ColumnBatch:
    return {"vector": as_vectors(grid(vectors))}


def _compute_deviations_and_whitened(
    grid: Quantizer, mean: ExactMean, projection: Transform, vectors: np.ndarray
) -> ColumnBatch:
    quantized = grid(vectors)
    return {
        "deviation": mean.scaled_deviations(quantized),
        "whitened": as_vectors(projection(quantized)),
    }
