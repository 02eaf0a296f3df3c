"""Distributed sample sort for ranking fixed-width records, at a scale of one record per byte of text.

A Spark row costs several times as much as one record, so records are shuffled in packed blocks. A *page* is a row that
yields many records. Each page's records are sorted, deduplicated and range-partitioned into *buckets* by sampled
splitters. Each bucket ranks its records and returns the results to their pages. This limits skew: even a record that
makes up a third of the corpus is sent to its bucket only once per page.

Each set of splitters has at most ``fan_out`` members. If the resulting buckets are too large, each is subdivided using
its own splitters, which are never collected to the driver. Three such levels give a billion buckets.

Records are represented as the rows of a byte matrix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.llm.arrays import (
    changes,
    from_binary,
    offsets_to_row_indices,
    to_binary_array,
)
from aerolag.llm.storage import materialize, materialize_with_total
from aerolag.operators.joins import hint_sort_merge_join

BUCKET_RECORDS = 2**19
FAN_OUT = 1024

_SAMPLES_PER_BUCKET = 32
# Each bucket reserves a rank range of this many times its expected size. Exceeding it raises an error.
_HEADROOM_FACTOR = 8
_BLOCK_SCHEMA = "bucket long, page long, block binary"


class SortSpec(NamedTuple):
    """A function that extracts a page's records, the record width in bytes, and a 0-based dense ranking function."""

    records: Callable[[dict], np.ndarray]
    width: int
    rank: Callable[[np.ndarray], np.ndarray]


class _PartitionPlan(NamedTuple):
    """The first-level splitters and the fan-out of each subsequent partitioning level."""

    splitters: np.ndarray
    later_fan_outs: list[int]

    @property
    def bucket_count(self) -> int:
        return (len(self.splitters) + 1) * math.prod(self.later_fan_outs)


class LocalPageSorter(NamedTuple):
    """Sorts a single page within its task, for records that only need to be compared with each other."""

    page: dict

    def ranked(self, sorting: SortSpec) -> tuple[LocalPageSorter, int]:
        """Return a page whose ``symbols`` are the records' big-endian ranks, and the width of a rank in bytes."""
        ranks = sorting.rank(sorting.records(self.page))
        width = _min_byte_width(len(ranks))
        return (
            LocalPageSorter({"symbols": _to_big_endian(ranks, width).tobytes()}),
            width,
        )

    def with_ranks(self, ranked: LocalPageSorter) -> LocalPageSorter:
        """Return this page with the symbols of ``ranked`` added as ``ranks``."""
        return LocalPageSorter({**self.page, "ranks": ranked.page["symbols"]})

    def with_repeats(self, sorting: SortSpec) -> LocalPageSorter:
        """Return this page with ``repeats``, a packed bitmask of records equal to an adjacent one in sorted order."""
        is_duplicate = _flag_adjacent_duplicates(
            sorting.rank(sorting.records(self.page))
        )
        return LocalPageSorter(
            {**self.page, "repeats": np.packbits(is_duplicate).tobytes()}
        )


class DistributedPageSorter(NamedTuple):
    """Like `LocalPageSorter`, but sorts records across a table of pages. The ``page`` column is a non-negative id."""

    table: DataFrame
    bucket_records: int = BUCKET_RECORDS
    fan_out: int = FAN_OUT

    def ranked(self, sorting: SortSpec) -> tuple[DistributedPageSorter, int]:
        """Rank the records globally. Ranks are not dense, but they start at 0 and preserve order and equality."""
        plan = _division(self, sorting)
        capacity = _HEADROOM_FACTOR * max(self.bucket_records, _SAMPLES_PER_BUCKET)
        width = _min_byte_width(plan.bucket_count * capacity)

        def encode_global_ranks(bucket: int, ranks: np.ndarray) -> np.ndarray:
            if ranks.max() >= capacity:
                raise OverflowError(
                    f"A bucket has more than {capacity} distinct records"
                )
            return _to_big_endian(bucket * capacity + ranks, width)

        ranks = _exchange_records(
            self.table, sorting, plan, encode_global_ranks, partial(np.take, axis=0)
        )
        return self._replace(table=ranks.toDF("page", "symbols")), width

    def with_ranks(self, ranked: DistributedPageSorter) -> DistributedPageSorter:
        ranks = ranked.table.toDF("page", "ranks")
        return self._replace(
            table=materialize(self.table.join(ranks.hint("merge"), "page"))
        )

    def with_repeats(self, sorting: SortSpec) -> DistributedPageSorter:
        def pack_duplicate_flags(
            is_duplicate: np.ndarray, inverse_indices: np.ndarray
        ) -> np.ndarray:
            return np.packbits(
                (is_duplicate.ravel() | (np.bincount(inverse_indices) > 1))[
                    inverse_indices
                ]
            )

        plan = _division(self, sorting)
        flags = _exchange_records(
            self.table,
            sorting,
            plan,
            lambda _, ranks: _flag_adjacent_duplicates(ranks),
            pack_duplicate_flags,
        )
        return self._replace(
            table=self.table.join(flags.toDF("page", "repeats").hint("merge"), "page")
        )


def argsort_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicographic sort indices and a mask of the sorted records that differ from their predecessor."""
    padded = np.zeros((len(records), -(-records.shape[1] // 8) * 8), np.uint8)
    padded[:, : records.shape[1]] = records
    first_column, *other_columns = np.ascontiguousarray(padded.view(">u8").T, np.uint64)
    order = np.argsort(first_column)
    is_run_start = changes(first_column[order])
    for column in other_columns:
        # Most ties are exact duplicates, so only re-sort the runs in which this column varies.
        values = column[order]
        if (varies_in_run := changes(values) & ~is_run_start).any():
            run_ids = np.cumsum(is_run_start)
            unsorted_indices = np.flatnonzero(
                np.bincount(run_ids[varies_in_run], minlength=run_ids[-1] + 1)[run_ids]
            )
            sorted_indices = unsorted_indices[
                np.lexsort((values[unsorted_indices], run_ids[unsorted_indices]))
            ]
            order[unsorted_indices], values[unsorted_indices] = (
                order[sorted_indices],
                values[sorted_indices],
            )
            is_run_start |= changes(values)
    return order, is_run_start


def rank_rows(records: np.ndarray) -> np.ndarray:
    """Return the dense lexicographic rank of each record."""
    order, is_run_start = argsort_records(records)
    ranks = np.empty(len(records), np.int64)
    ranks[order] = np.cumsum(is_run_start) - 1
    return ranks


def to_dense_ranks(ranks: np.ndarray) -> np.ndarray:
    """Convert small non-negative integers to dense ranks, preserving their order."""
    return (np.cumsum(np.bincount(ranks) > 0) - 1)[ranks]


def iter_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of a partition as dicts, converting one row at a time."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield batch.slice(row_index, 1).to_pylist()[0]


def _min_byte_width(largest: int) -> int:
    return max((largest.bit_length() + 7) // 8, 1)


def _to_big_endian(values: np.ndarray, width: int) -> np.ndarray:
    return values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, -width:]


def _flag_adjacent_duplicates(ranks: np.ndarray) -> np.ndarray:
    order = np.argsort(ranks)
    is_run_start = changes(ranks[order])
    is_duplicate = np.empty(len(ranks), bool)
    is_duplicate[order] = ~(is_run_start & np.append(is_run_start[1:], True))
    return is_duplicate


def _division(pages: DistributedPageSorter, sorting: SortSpec) -> _PartitionPlan:
    """Plan the fewest levels that give buckets of about ``bucket_records``, collecting only the first-level sample."""
    if pages.fan_out < 2:
        raise ValueError(f"A bucket is divided into at least two, got {pages.fan_out}")
    fraction = min(_SAMPLES_PER_BUCKET / pages.bucket_records, 1.0)

    def sample_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in iter_pages(batches):
            rng = np.random.default_rng(page["page"])
            sampled = _sample_records(sorting.records(page), fraction, rng)
            records = pa.array([record.tobytes() for record in sampled], pa.binary())
            yield pa.record_batch({"block": records, "lot": rng.random(len(sampled))})

    sample, sample_count = materialize_with_total(
        pages.table.mapInArrow(sample_partition, "block binary, lot double")
    )
    num_buckets = max(math.ceil(sample_count / _SAMPLES_PER_BUCKET), 1)
    later_fan_outs = []
    while num_buckets > pages.fan_out:
        later_fan_outs.append(
            min(math.ceil(num_buckets / pages.fan_out), pages.fan_out)
        )
        num_buckets = math.ceil(num_buckets / later_fan_outs[-1])
    collected_sample = sample.filter(
        F.col("lot") * sample_count <= num_buckets * _SAMPLES_PER_BUCKET
    ).toArrow()
    return _PartitionPlan(
        _choose_splitters(
            _unpack_records(collected_sample, sorting), sorting, num_buckets
        ),
        later_fan_outs,
    )


def _sample_records(
    records: np.ndarray, fraction: float, rng: np.random.Generator
) -> np.ndarray:
    return records[
        rng.choice(len(records), rng.binomial(len(records), fraction), replace=False)
    ]


def _unpack_records(blocks: pa.Table, sorting: SortSpec) -> np.ndarray:
    return from_binary(blocks["block"].combine_chunks()).values.reshape(
        -1, sorting.width
    )


def _choose_splitters(
    sample: np.ndarray, sorting: SortSpec, num_buckets: int
) -> np.ndarray:
    """Return at most ``num_buckets - 1`` sorted records that split the sample evenly."""
    num_buckets = max(min(num_buckets, len(sample)), 1)
    return sample[
        np.argsort(sorting.rank(sample))[
            np.arange(1, num_buckets) * len(sample) // num_buckets
        ]
    ]


def _subdivide_buckets(
    bucketed: DataFrame, sorting: SortSpec, fan_out: int
) -> DataFrame:
    """Split every bucket into ``fan_out`` consecutive buckets. A task loads only one slice of a bucket, or its sample."""

    def sample_slice(blocks: pa.Table) -> pa.Table:
        bucket, slice_id, bucket_size = (
            blocks[name][0].as_py() for name in ("bucket", "slice", "size")
        )
        fraction = min(_SAMPLES_PER_BUCKET * fan_out / bucket_size, 1.0)
        rng = np.random.default_rng([bucket, slice_id])
        sampled = _sample_records(
            _unpack_records(blocks.sort_by("page"), sorting), fraction, rng
        )
        return pa.table(
            {
                "bucket": [bucket],
                "slices": blocks["slices"][:1],
                "block": [sampled.tobytes()],
            }
        )

    def choose_bucket_splitters(samples: pa.Table) -> pa.Table:
        splitters = _choose_splitters(
            _unpack_records(samples, sorting), sorting, fan_out
        )
        return samples[:1].set_column(2, "block", [[splitters.tobytes()]])

    def split_slice(blocks: pa.Table, splitters: pa.Table) -> pa.Table:
        data, offsets = from_binary(blocks["block"].combine_chunks())
        records = data.reshape(-1, sorting.width)
        row_indices = offsets_to_row_indices(offsets // sorting.width)
        ranks, splitter_ranks = np.split(
            sorting.rank(
                np.concatenate([records, _unpack_records(splitters, sorting)])
            ),
            [len(records)],
        )
        bucket_ids = blocks["bucket"].to_numpy()[
            row_indices
        ] * fan_out + np.searchsorted(splitter_ranks, ranks)
        starts = np.flatnonzero(changes(bucket_ids) | changes(row_indices))
        sub_blocks = to_binary_array(records, np.append(starts, len(records)))
        return pa.table(
            {
                "bucket": bucket_ids[starts],
                "page": blocks["page"].take(row_indices[starts]),
                "block": sub_blocks,
            }
        )

    bucketed = materialize(bucketed)
    record_count = F.sum(F.length("block")) / sorting.width
    bucket_sizes = (
        bucketed.filter("bucket >= 0").groupBy("bucket").agg(record_count.alias("size"))
    )
    bucket_sizes = materialize(
        bucket_sizes.withColumn("slices", F.ceil(F.col("size") / BUCKET_RECORDS))
    )
    sliced = bucketed.join(hint_sort_merge_join(bucket_sizes), "bucket").withColumn(
        "slice", F.pmod(F.xxhash64("page"), "slices")
    )
    # Repartition, or the groupBy would reuse the join's partitioning, which puts a whole bucket in one partition.
    sliced = sliced.repartition("bucket", "slice").groupBy("bucket", "slice")

    schema = "bucket long, slices long, block binary"
    splitters = materialize(
        sliced.applyInArrow(sample_slice, schema)
        .groupBy("bucket")
        .applyInArrow(choose_bucket_splitters, schema)
    )
    replicated_splitters = splitters.selectExpr(
        "bucket", "explode(sequence(0L, slices - 1)) AS slice", "block"
    )
    subdivided = sliced.cogroup(
        replicated_splitters.groupBy("bucket", "slice")
    ).applyInArrow(split_slice, _BLOCK_SCHEMA)
    return subdivided.union(bucketed.filter("bucket < 0"))


def _exchange_records(
    pages: DataFrame,
    sorting: SortSpec,
    plan: _PartitionPlan,
    encode_results: Callable[[int, np.ndarray], np.ndarray],
    finalize_page: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Shuffle the records to their buckets, rank them there, and gather the results by page.

    ``encode_results`` maps a bucket id and the ranks within that bucket to result bytes for each record.
    ``finalize_page`` builds a page's ``values`` from the results for its distinct records and the inverse indices that
    map each original record to its distinct record.
    """

    def rank_bucket(blocks: pa.Table) -> pa.Table:
        bucket = blocks["bucket"][0].as_py()
        if bucket < 0:
            return blocks
        data, offsets = from_binary(blocks["block"].combine_chunks())
        results = encode_results(bucket, sorting.rank(data.reshape(-1, sorting.width)))
        return blocks.set_column(
            2, "block", to_binary_array(results, offsets // sorting.width)
        )

    def gather_page(blocks: pa.Table) -> pa.Table:
        index_block, *result_blocks = blocks.sort_by("bucket")["block"].to_pylist()
        inverse_indices = np.frombuffer(index_block, np.int32)
        values = finalize_page(
            np.frombuffer(b"".join(result_blocks), np.uint8).reshape(
                inverse_indices.max() + 1, -1
            ),
            inverse_indices,
        )
        return pa.table({"page": blocks["page"][:1], "values": [values.tobytes()]})

    broadcast_splitters = pages.sparkSession.sparkContext.broadcast(plan.splitters)
    bucketed = pages.mapInArrow(
        partial(_scatter_to_buckets, sorting, broadcast_splitters), _BLOCK_SCHEMA
    )
    for fan_out in plan.later_fan_outs:
        bucketed = _subdivide_buckets(bucketed, sorting, fan_out)
    bucket_results = bucketed.groupBy("bucket").applyInArrow(rank_bucket, _BLOCK_SCHEMA)
    return materialize(
        bucket_results.groupBy("page").applyInArrow(
            gather_page, "page long, values binary"
        )
    )


def _scatter_to_buckets(
    sorting: SortSpec, splitters: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each page's distinct records by bucket, plus its inverse indices under a page-specific negative bucket."""
    for page in iter_pages(batches):
        records = sorting.records(page)
        ranks, splitter_ranks = np.split(
            sorting.rank(np.concatenate([records, splitters.value])), [len(records)]
        )
        inverse_indices = to_dense_ranks(ranks).astype(np.int32)
        unique_indices = np.empty(inverse_indices.max() + 1, np.int64)
        unique_indices[inverse_indices] = np.arange(len(records))
        bucket_ids = np.searchsorted(splitter_ranks, ranks[unique_indices])
        starts = np.flatnonzero(changes(bucket_ids))
        blocks = to_binary_array(
            records.take(unique_indices, axis=0), np.append(starts, len(unique_indices))
        )
        yield pa.record_batch(
            {
                "bucket": np.append(-1 - page["page"], bucket_ids[starts]),
                "page": np.full(len(starts) + 1, page["page"]),
                "block": pa.concat_arrays(
                    [pa.array([inverse_indices.tobytes()]), blocks]
                ),
            }
        )
