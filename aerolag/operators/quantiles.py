"""Exact quantiles without sorting.

Spark's ``percentile`` merges every distinct value of a column in one task. This module builds a histogram with a
bounded number of buckets instead. The counts identify the bucket containing the target rank; if that bucket has
several distinct values, it is subdivided in another pass. Integer minute columns converge in one pass and continuous
columns in three or four, and only bucket counts are ever shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.functions.columns import number

_BUCKETS = 4096
_BUCKETS_PER_DOUBLING = 8


class _Bucket(NamedTuple):
    low: float
    high: float
    count: int


class _SearchRange(NamedTuple):
    """A range of a column's values that is known to contain the target ranks."""

    column: str
    low: float = -math.inf
    high: float = math.inf
    values_below: int = 0
    ranks: tuple[int, ...] = ()


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return the exact quantiles of each column. Every quantile is None for a column with no values.

    Quantile ``p`` is the value at position ``(n - 1) * p`` in sorted order, with linear interpolation.
    """
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(f"Probabilities lie between 0 and 1, got {probabilities}")
    searches = [_SearchRange(column) for column in columns]
    histograms = _count_buckets(df, searches)
    positions = {
        column: [
            (sum(bucket.count for bucket in buckets) - 1) * probability
            for probability in probabilities
        ]
        for column, buckets in zip(columns, histograms)
        if buckets
    }
    searches = [
        search._replace(ranks=_adjacent_ranks(positions.get(search.column, [])))
        for search in searches
    ]

    rank_values: dict[str, dict[int, float]] = defaultdict(dict)
    while searches:
        narrowed = [
            subrange
            for search, buckets in zip(searches, histograms)
            for subrange in _narrow_search(search, buckets)
        ]
        for search in narrowed:
            rank_values[search.column].update(dict.fromkeys(search.ranks, search.low))
        searches = [search for search in narrowed if search.low < search.high]
        histograms = _count_buckets(df, searches)

    quantiles = {
        column: [_interpolate(rank_values[column], pos) for pos in targets]
        for column, targets in positions.items()
    }
    return {
        column: quantiles.get(column, [None] * len(probabilities)) for column in columns
    }


def _count_buckets(
    df: DataFrame, searches: Sequence[_SearchRange]
) -> list[list[_Bucket]]:
    """Return the non-empty buckets of each search range in ascending order, using a single scan."""
    histograms: list[list[_Bucket]] = [[] for _ in searches]
    if not searches:
        return histograms
    values = df.select(
        F.posexplode(F.array([_value_in_range(search) for search in searches])).alias(
            "search", "value"
        )
    )
    counts = (
        values.filter(F.isnotnull("value"))
        .groupBy("search", _bucket_index(searches))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("count"),
        )
    )
    for search_index, *bucket in sorted(
        counts.select("search", "low", "high", "count").collect()
    ):
        histograms[search_index].append(_Bucket(*bucket))
    return histograms


def _value_in_range(search: _SearchRange) -> Column:
    value = number(search.column)
    return (
        value
        if math.isinf(search.low)
        else F.when(value.between(search.low, search.high), value)
    )


def _bucket_index(searches: Sequence[_SearchRange]) -> Column:
    """Return a bucket index that is monotonically non-decreasing in the value."""
    value = F.col("value")
    if math.isinf(searches[0].low):
        # The range is not known yet: use one bucket per small integer and a logarithmic scale for larger magnitudes.
        log_bucket = F.signum(value) * (
            _BUCKETS + F.rint(F.log2(F.abs(value)) * _BUCKETS_PER_DOUBLING)
        )
        return F.when(F.abs(value) < _BUCKETS, F.rint(value)).otherwise(log_bucket)
    low = F.get(F.lit([search.low for search in searches]), "search")
    width = F.get(F.lit([search.high - search.low for search in searches]), "search")
    return F.rint((value - low) / width * _BUCKETS)


def _narrow_search(
    search: _SearchRange, buckets: Sequence[_Bucket]
) -> Iterable[_SearchRange]:
    values_below = search.values_below
    for bucket in buckets:
        if ranks := tuple(
            rank
            for rank in search.ranks
            if values_below <= rank < values_below + bucket.count
        ):
            yield _SearchRange(
                search.column, bucket.low, bucket.high, values_below, ranks
            )
        values_below += bucket.count


def _adjacent_ranks(positions: Iterable[float]) -> tuple[int, ...]:
    return tuple(
        {rank for pos in positions for rank in (math.floor(pos), math.ceil(pos))}
    )


def _interpolate(rank_values: dict[int, float], position: float) -> float:
    lower = rank_values[math.floor(position)]
    upper = rank_values[math.ceil(position)]
    return lower if lower == upper else lower + (upper - lower) * (position % 1)
