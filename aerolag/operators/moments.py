"""Single-pass pairwise counts, means and sums of squares for many columns.

These are the sufficient statistics for a correlation matrix or a least-squares fit. As SQL aggregates, 54 columns
would need about 6,000 aggregation buffers per row. Instead, each task multiplies Arrow batches as matrices and emits
one partial result per pair, which Spark then merges. Values are shifted by an observed value before summing, so
large-magnitude columns such as day counts keep their precision and a constant column has exactly zero variance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolag.schemas import DOUBLE, INT, schema_of
from aerolag.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Relative tolerance for treating a column as constant: rounding can make means of equal values differ this much.
ROUNDING_TOLERANCE = 1e-12

_MAX_GROUPS_PER_TASK = 1000
_CANCELLATION_LIMIT = 1e-6


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry ``[a, b]`` describes column ``a`` over rows with both ``a`` and ``b`` present."""

    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def pair_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute moments per group and pair of indices ``a <= b`` in ``columns``, over pairwise-complete rows.

    The statistics are ``pair_count``, ``mean_a``, ``mean_b``, the sums of squared deviations ``squares_a`` and
    ``squares_b``, and the sum of cross-products of deviations, ``products``. Pairs with no complete rows are omitted.
    """
    values = df.select(
        *by,
        *[F.col(name).cast("double").alias(f"_{i}") for i, name in enumerate(columns)],
    )
    stat_types = dict.fromkeys(
        ["pair_count", "mean_a", "mean_b", "squares_a", "squares_b", "products"], DOUBLE
    )
    schema = StructType(
        values.schema.fields[: len(by)] + schema_of(a=INT, b=INT, **stat_types).fields
    )
    partials = values.mapInArrow(partial(_partition_moments, list(by)), schema)

    pair_keys = [*by, "a", "b"]
    shifts = {
        f"anchor_{side}": F.min(f"mean_{side}").over(Window.partitionBy(pair_keys))
        for side in "ab"
    }
    count = F.col("pair_count")
    offset = {side: F.col(f"mean_{side}") - F.col(f"anchor_{side}") for side in "ab"}
    mean_offset = {side: F.sum(count * offset[side]) / F.sum(count) for side in "ab"}

    def merge_sums(within_col: str, left: str, right: str) -> Column:
        between = (
            F.sum(count * offset[left] * offset[right])
            - F.sum(count) * mean_offset[left] * mean_offset[right]
        )
        return (F.sum(within_col) + between).alias(within_col)

    totals = (
        partials.withColumns(shifts)
        .groupBy(pair_keys)
        .agg(
            F.sum(count).cast("long").alias("pair_count"),
            *[
                (F.min(f"anchor_{side}") + mean_offset[side]).alias(f"mean_{side}")
                for side in "ab"
            ],
            merge_sums("squares_a", "a", "a"),
            merge_sums("squares_b", "b", "b"),
            merge_sums("products", "a", "b"),
        )
    )
    is_constant = {
        side: F.expr(
            f"squares_{side} <= pair_count * pow({ROUNDING_TOLERANCE} * mean_{side}, 2)"
        )
        for side in "ab"
    }
    zero_if = {
        "squares_a": is_constant["a"],
        "squares_b": is_constant["b"],
        "products": is_constant["a"] | is_constant["b"],
    }
    return totals.withColumns(
        {
            name: F.when(is_zero, 0.0).otherwise(F.col(name))
            for name, is_zero in zero_if.items()
        }
    )


def _partition_moments(
    by: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: dict[tuple, _Moments] = {}
    for batch in batches:
        values = np.column_stack(
            [
                column.to_numpy(zero_copy_only=False)
                for column in batch.columns[len(by) :]
            ]
        )
        for group, row_indices in _iter_groups(batch, by):
            moments = _batch_moments(values[row_indices])
            buffer[group] = (
                _merge_moments(buffer[group], moments) if group in buffer else moments
            )
        if len(buffer) > _MAX_GROUPS_PER_TASK:
            yield from (
                _moments_to_batch(by, group, moments)
                for group, moments in buffer.items()
            )
            buffer.clear()
    yield from (
        _moments_to_batch(by, group, moments) for group, moments in buffer.items()
    )


def _iter_groups(
    batch: pa.RecordBatch, by: list[str]
) -> Iterator[tuple[tuple, np.ndarray | slice]]:
    if not by:
        yield (), slice(None)
        return
    keys = pa.table(batch.select(by)).append_column(
        "_row", pa.array(np.arange(len(batch)))
    )
    grouped = keys.group_by(by, use_threads=False).aggregate([("_row", "list")])
    for *group, row_indices in zip(*grouped.select([*by, "_row_list"]).columns):
        yield tuple(group), row_indices.values.to_numpy()


def _batch_moments(values: np.ndarray) -> _Moments:
    present = ~np.isnan(values)
    shift = np.nan_to_num(values[present.argmax(axis=0), np.arange(values.shape[1])])
    shifted = np.where(present, values - shift, 0.0)
    mask = present.astype(float)
    count = mask.T @ mask
    total = shifted.T @ mask
    raw_squares = np.square(shifted).T @ mask
    offset = total / np.maximum(count, 1)
    moments = _Moments(
        count,
        shift[:, None] + offset,
        raw_squares - total * offset,
        shifted.T @ shifted - total * offset.T,
    )

    # The subtraction above suffers catastrophic cancellation when a column is nearly constant over a pair's rows
    # and far from its shift. Recompute those few pairs with a shift taken from their own rows.
    for a, b in np.argwhere(moments.squares < _CANCELLATION_LIMIT * raw_squares):
        pair = values[:, [a, b]][present[:, a] & present[:, b]]
        pair_offset = (pair - pair[0]).mean(axis=0)
        centred = pair - pair[0] - pair_offset
        moments.mean[a, b] = pair[0, 0] + pair_offset[0]
        moments.squares[a, b] = centred[:, 0] @ centred[:, 0]
        moments.products[a, b] = moments.products[b, a] = centred[:, 0] @ centred[:, 1]
    return moments


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    count = left.count + right.count
    weight = right.count / np.maximum(count, 1)
    delta = right.mean - left.mean
    return _Moments(
        count,
        np.where(left.count > 0, left.mean + delta * weight, right.mean),
        left.squares + right.squares + delta * delta * left.count * weight,
        left.products + right.products + delta * delta.T * left.count * weight,
    )


def _moments_to_batch(by: list[str], group: tuple, moments: _Moments) -> pa.RecordBatch:
    a, b = np.nonzero(np.triu(moments.count))
    keys = {name: pa.repeat(value, len(a)) for name, value in zip(by, group)}
    return pa.record_batch(
        {
            **keys,
            "a": a.astype(np.int32),
            "b": b.astype(np.int32),
            "pair_count": moments.count[a, b],
            "mean_a": moments.mean[a, b],
            "mean_b": moments.mean[b, a],
            "squares_a": moments.squares[a, b],
            "squares_b": moments.squares[b, a],
            "products": moments.products[a, b],
        }
    )
