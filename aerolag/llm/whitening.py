"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Spark computes the covariance in two passes, centring the second on the mean from the first, so a large common offset
causes no loss of precision. Only the covariance matrix, whose size is independent of the row count, is collected. It is
decomposed in mixed precision (`aerolag.llm.eigen`). Applying the fitted transform requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.llm.batches import ColumnBatch
from aerolag.llm.eigen import compute_eigenpairs
from aerolag.llm.vectors import (
    add_vector_derived_columns,
    as_matrix,
    as_vectors,
    to_double_array,
    filter_finite_vectors,
    sum_over_vectors,
)

# A covariance matrix with this many dimensions takes 128 MiB.
MAX_DIMENSIONS = 4096

Transform = Callable[[np.ndarray], np.ndarray]


class Covariance(NamedTuple):
    """The population covariance ``matrix`` of ``count`` vectors.

    The mean is ``centre + drift``. The two parts are stored separately because adding them would lose precision.
    """

    count: int
    centre: np.ndarray
    drift: np.ndarray
    matrix: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: the leading eigenvalues (``variances``) and unit eigenvectors (columns of ``axes``)."""

    covariance: Covariance
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is zero."""
        return self.variances / (np.trace(self.covariance.matrix) or 1.0)

    def transform(self, df: DataFrame, vector: str = "embedding") -> DataFrame:
        """Add a ``whitened`` array column with one value per component. Zero-variance components yield 0.

        Rows whose vector is null or contains a null or non-finite element are dropped. Shorter vectors are
        zero-padded, and identical vectors produce identical results.
        """
        whiten = partial(_whiten_vectors, self.projection())
        schema = "whitened array<double>"
        return add_vector_derived_columns(
            filter_finite_vectors(df, vector),
            to_double_array(vector),
            len(self.axes),
            schema,
            whiten,
        )

    def identity_error(self, df: DataFrame, vector: str = "embedding") -> float:
        """Measure how far the covariance of the whitened vectors is from the identity, using all rows.

        Returns the largest absolute element of the difference, over the components with non-zero variance.
        """
        vectors = filter_finite_vectors(df, vector).select(to_double_array(vector))
        count, _, matrix = _compute_moments(vectors, len(self.axes), self.projection())
        return (
            float(np.abs(matrix - np.diag(self.variances > 0)).max(initial=0))
            if count
            else 0.0
        )

    def projection(self) -> Transform:
        """Return `transform` as a function on a matrix of vectors, small enough to serialize to tasks."""
        scaled_axes = self.axes / np.sqrt(
            np.where(self.variances > 0, self.variances, np.inf)
        )
        return partial(
            _project, self.covariance.centre, self.covariance.drift, scaled_axes
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to one row per ``dimension``. Save it to whiten later vectors, such as queries, identically.

        ``variance`` refers to the component with the same index as the row, and is NaN past the last component.
        """
        count, centre, drift, matrix = self.covariance
        columns = {
            "dimension": np.arange(len(centre), dtype=np.int32),
            "count": np.full(len(centre), count),
            "centre": centre,
            "drift": drift,
            "covariance": as_vectors(matrix),
            "axes": as_vectors(self.axes),
            "variance": np.append(
                self.variances, np.full(len(centre) - len(self.variances), np.nan)
            ),
        }
        return spark.createDataFrame(pa.table(columns))

    @classmethod
    def from_table(cls, table: DataFrame) -> Whitening:
        """Load the output of `to_table`. Raises ValueError if it is empty or has a missing or duplicate dimension."""
        rows = table.toArrow().sort_by("dimension")
        if not len(rows) or rows["dimension"].to_pylist() != list(
            range(len(rows["covariance"][0]))
        ):
            raise ValueError("Expected one whitening, with every dimension once")
        matrix, axes = (
            as_matrix(rows[name].combine_chunks(), len(rows[name][0]))
            for name in ("covariance", "axes")
        )
        centre, drift, variances = (
            rows[name].to_numpy() for name in ("centre", "drift", "variance")
        )
        return cls(
            Covariance(rows["count"][0].as_py(), centre, drift, matrix),
            variances[: axes.shape[1]],
            axes,
        )


def fit_whitening(
    df: DataFrame,
    components: int,
    vector: str = "embedding",
    centre: np.ndarray | None = None,
) -> Whitening:
    """Fit the top ``components`` principal components, or all of them if there are fewer dimensions.

    See `covariance` for row filtering and ``centre``. Variances indistinguishable from rounding error are set to 0,
    which includes all but the first n - 1 for n distinct vectors. Components with equal variance get an arbitrary
    orthonormal basis of their eigenspace. An empty DataFrame yields no components.
    """
    if components < 1:
        raise ValueError(f"At least one component must be asked for, got {components}")
    cov = covariance(df, vector, centre)
    variances, axes = compute_eigenpairs(cov.matrix)
    variances[
        variances
        <= variances.max(initial=0) * len(variances) * np.finfo(np.float64).eps
    ] = 0
    return Whitening(cov, variances[:components], axes[:, :components])


def covariance(
    df: DataFrame, vector: str = "embedding", centre: np.ndarray | None = None
) -> Covariance:
    """Compute the mean and covariance of a vector column, counting duplicates each time they occur.

    Vectors that are null or contain a null or non-finite element are skipped. Shorter vectors are zero-padded. Given
    a ``centre`` that is close to the mean and covers all dimensions, only a single pass is needed.
    """
    vectors = filter_finite_vectors(df, vector).select(
        to_double_array(vector).alias("vector")
    )
    if centre is None:
        count, num_dimensions = vectors.agg(
            F.count("*"), F.zeroifnull(F.max(F.size("vector")))
        ).first()
        centre = sum_over_vectors(
            vectors, num_dimensions, partial(np.sum, axis=0)
        ) / max(count, 1)
    if len(centre) > MAX_DIMENSIONS:
        raise ValueError(
            f"A covariance may have {MAX_DIMENSIONS} dimensions, got a vector of {len(centre)}"
        )
    count, drift, matrix = _compute_moments(
        vectors, len(centre), partial(np.add, -centre)
    )
    return Covariance(count, centre, drift, matrix)


def _compute_moments(
    vectors: DataFrame, num_dimensions: int, centring_fn: Transform
) -> tuple[int, np.ndarray, np.ndarray]:
    """Compute count, mean and covariance in one pass, after applying a transform that brings the mean close to zero."""

    def compute_gram_matrix(matrix: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(matrix)), centring_fn(matrix)])
        return augmented.T @ augmented

    sums = sum_over_vectors(vectors, num_dimensions, compute_gram_matrix)
    means = sums / max(sums[0, 0], 1)
    return (
        int(sums[0, 0]),
        means[0, 1:],
        means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]),
    )


def _project(
    centre: np.ndarray, drift: np.ndarray, scaled_axes: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    # Unlike matmul, einsum rounds a row identically at any position in the batch, given a fixed memory layout of the axes.
    return np.einsum(
        "rd,dc->rc", vectors - centre - drift, np.asfortranarray(scaled_axes)
    )


def _whiten_vectors(projection: Transform, vectors: np.ndarray) -> ColumnBatch:
    return {"whitened": as_vectors(projection(vectors))}
