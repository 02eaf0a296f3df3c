"""Remove repeated byte substrings with a distributed suffix array.

Suffixes with a common prefix are adjacent in the suffix array, so comparing adjacent prefixes finds every repeat
(Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022).

Suffixes with equal prefixes have the same anchor, so the suffix array can be partitioned by anchor without any repeat
spanning two partitions. Partitions that fit in a page are sorted in parallel, each in a single task. Suffixes of skewed
anchors, such as those at boilerplate boundaries, use a distributed sort. Both paths produce the same result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.llm.arrays import changes, from_binary, lengths_to_offsets
from aerolag.llm.batches import ColumnBatch, add_batch_columns, flat_map_slices
from aerolag.llm.difference_cover import flag_repeated_prefixes
from aerolag.llm.record_sort import (
    BUCKET_RECORDS,
    DistributedPageSorter,
    LocalPageSorter,
    iter_pages,
)
from aerolag.llm.storage import materialize, materialize_with_total
from aerolag.llm.stretches import (
    TextUnit,
    add_repeated_spans,
    compute_anchors,
    build_span_columns,
    merge_spans,
    remove_byte_ranges,
)
from aerolag.llm.words import valid_window_mask
from aerolag.operators.joins import as_lookup

MIN_REPEAT_BYTES = 200
PAGE_BYTES = 2**18

# Computing anchors needs several 8-byte integers per byte of text, and is fastest when they fit in the CPU cache.
_ANCHOR_SLICE_BYTES = 2**16
_RANGE_SCHEMA = "stretch long, start long, end long"


def remove_repeated_bytes(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = MIN_REPEAT_BYTES,
    page_bytes: int = PAGE_BYTES,
    bucket_records: int = BUCKET_RECORDS,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once, adding the columns below.

    All occurrences of a repeat are removed, including overlapping ones within one text, and duplicate rows count as
    repeats of each other. Matches never cross text boundaries. Ids may be null or non-unique. A 20 MB text needs about
    1.1 GB of memory. Its spans are collected into a single row, whose size is bounded by the text's length.

    - ``n_bytes`` and ``n_removed``: the total and removed byte counts.
    - ``spans``: the maximal runs of removed bytes, as half-open ranges.
    - ``kept``: the remaining bytes, empty for null input. It is binary because a span may split a multibyte character.

    ``page_bytes`` and ``bucket_records`` control how much a task sorts at once and do not affect the result.
    """
    if min(length, page_bytes, bucket_records) < 1:
        raise ValueError(
            f"Lengths and sizes are positive, got {length}, {page_bytes} and {bucket_records}"
        )
    search_fn = partial(_search_by_anchor, length, page_bytes, bucket_records)
    byte_unit = TextUnit(from_binary, _extract_byte_ranges, _ANCHOR_SLICE_BYTES)
    docs_with_spans = add_repeated_spans(
        docs, doc_id, text, byte_unit, length, search_fn, one_anchor_each=True
    )
    schema = "n_bytes long, n_removed long, spans array<struct<start long, end long>>, kept binary"
    return add_batch_columns(
        docs_with_spans, [text, "spans"], schema, lambda: _remove_bytes
    )


def find_repeated_substrings(
    stretches: DataFrame,
    length: int,
    page_bytes: int = PAGE_BYTES,
    bucket_records: int = BUCKET_RECORDS,
) -> DataFrame:
    """Return the ranges ``start`` to ``end`` of each ``stretch`` that cover its repeated ``length``-byte substrings.

    ``stretches`` has an id column ``stretch`` and a binary ``text`` column. Short stretches are packed into shared
    pages. Long ones are split into chunks that overlap so that each substring falls in exactly one chunk.
    """
    chunk_offsets = F.sequence(F.lit(0), F.length("text") - length, F.lit(page_bytes))
    chunks = (
        stretches.filter(F.length("text") >= length)
        .withColumn("offset", F.explode(chunk_offsets))
        .withColumn(
            "text",
            F.substring("text", F.col("offset") + 1, F.lit(page_bytes + length - 1)),
        )
    )
    schema = "symbols binary, stretches array<long>, offsets array<long>, lengths array<long>"
    pages = flat_map_slices(
        chunks,
        schema,
        lambda rows: {key: [value] for key, value in _page(rows).items()},
        page_bytes,
    )
    pages = DistributedPageSorter(
        materialize(pages.withColumn("page", F.monotonically_increasing_id())),
        bucket_records,
    )
    flagged_pages = flag_repeated_prefixes(
        pages, length, partial(_find_substring_starts, length)
    ).table.drop("symbols", "ranks")
    return flagged_pages.mapInArrow(
        lambda batches: (_ranges(length, page) for page in iter_pages(batches)),
        _RANGE_SCHEMA,
    )


def _search_by_anchor(
    length: int, page_bytes: int, bucket_records: int, stretches: DataFrame
) -> DataFrame:
    """Like `find_repeated_substrings` for single-anchor stretches, using a distributed sort only for skewed anchors."""

    def compute_anchor_column(windows: pa.Array) -> ColumnBatch:
        return {
            "anchor": compute_anchors(from_binary(windows).values.reshape(-1, length))
        }

    def search_partition(partition: pa.Table) -> pa.Table:
        sorter = LocalPageSorter(_page(partition.combine_chunks().to_batches()[0]))
        return pa.table(
            _ranges(
                length,
                flag_repeated_prefixes(
                    sorter, length, partial(_find_substring_starts, length)
                ).page,
            )
        )

    first_window = F.substring("text", 1, length)
    anchored = add_batch_columns(
        stretches,
        [first_window],
        "anchor long",
        lambda: compute_anchor_column,
        _ANCHOR_SLICE_BYTES,
    )
    anchored, total_bytes = materialize_with_total(anchored, F.length("text"))
    anchor_sizes = anchored.groupBy("anchor").agg(
        F.sum(F.length("text")).alias("bytes")
    )
    skewed_anchors, skewed_count = materialize_with_total(
        anchor_sizes.filter(F.col("bytes") > page_bytes).select("anchor")
    )

    # Keep partitions small on average, so that even one with several large anchors is at most a few pages in size.
    partition_id = F.pmod(
        F.xxhash64("anchor"), F.lit(4 * total_bytes // page_bytes + 1)
    )
    skewed_anchors = as_lookup(skewed_anchors)
    partitioned = (
        anchored.join(skewed_anchors, "anchor", "anti")
        .withColumn("part", partition_id)
        .withColumn("offset", F.lit(0))
    )
    matches = partitioned.groupBy("part").applyInArrow(search_partition, _RANGE_SCHEMA)
    if not skewed_count:
        return matches
    return matches.union(
        find_repeated_substrings(
            anchored.join(skewed_anchors, "anchor", "semi"),
            length,
            page_bytes,
            bucket_records,
        )
    )


def _extract_byte_ranges(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    text_bytes = from_binary(texts)
    return pa.array(
        [
            text_bytes.row(row)[start:end].tobytes()
            for row, start, end in zip(rows, starts, ends)
        ],
        pa.binary(),
    )


def _page(chunks: pa.RecordBatch) -> dict:
    text_bytes = from_binary(chunks["text"])
    return {
        "symbols": text_bytes.values.tobytes(),
        "stretches": chunks["stretch"].to_numpy(),
        "offsets": chunks["offset"].to_numpy().astype(np.int64),
        "lengths": text_bytes.lengths,
    }


def _find_substring_starts(length: int, page: dict) -> np.ndarray:
    return np.flatnonzero(
        valid_window_mask(lengths_to_offsets(page["lengths"]), length)
    )


def _ranges(length: int, page: dict) -> pa.RecordBatch:
    """Return the byte range covered by each run of consecutive flagged substrings in a page."""
    starts = _find_substring_starts(length, page)
    chunk_bounds = lengths_to_offsets(page["lengths"])
    starts = starts[
        np.unpackbits(np.frombuffer(page["repeats"], np.uint8), count=len(starts)).view(
            bool
        )
    ]
    chunk_indices = np.searchsorted(chunk_bounds, starts, "right") - 1
    is_run_start = changes(starts - np.arange(len(starts))) | changes(chunk_indices)
    shifts = (np.asarray(page["offsets"]) - chunk_bounds[:-1])[
        chunk_indices[is_run_start]
    ]
    return pa.record_batch(
        {
            "stretch": np.asarray(page["stretches"])[chunk_indices[is_run_start]],
            "start": starts[is_run_start] + shifts,
            "end": starts[np.roll(is_run_start, -1)] + shifts + length,
        }
    )


def _remove_bytes(texts: pa.Array, spans: pa.Array) -> ColumnBatch:
    text_bytes = from_binary(texts)
    rows, starts, ends = merge_spans(spans, text_bytes.lengths)
    remaining = remove_byte_ranges(
        text_bytes, text_bytes.offsets[rows] + starts, text_bytes.offsets[rows] + ends
    )
    return {
        "n_bytes": text_bytes.lengths,
        **build_span_columns(len(texts), rows, starts, ends),
        "kept": remaining,
    }
