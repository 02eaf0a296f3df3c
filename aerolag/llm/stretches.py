"""Prefilter a corpus to the candidate segments (stretches) that may contain a repeated window, with no false negatives.

A window's anchor is its minimizer: the smallest hash of the shorter n-grams within it (Schleimer et al., "Winnowing",
2003). Equal windows have equal anchors, so a window whose anchor occurs nowhere else is unique. Adjacent windows
usually share an anchor, so there are far fewer anchors than windows. A hash collision only adds candidates.

The candidate stretches are deduplicated by text and passed to an exact search.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.llm.arrays import (
    Ragged,
    changes,
    slice_byte_ranges,
    from_binary,
    from_lists,
    merge_ranges,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_binary_array,
    to_list_array,
    to_struct_array,
)
from aerolag.llm.batches import ColumnBatch, flat_map_slices
from aerolag.llm.rows import (
    ROW_KEY_COLS,
    join_results_by_key,
    select_keyed_texts,
    filter_by_keys,
)
from aerolag.llm.storage import materialize, stored_for_now
from aerolag.llm.words import valid_window_mask, rolling_hashes
from aerolag.operators.joins import hint_sort_merge_join


class TextUnit(NamedTuple):
    """The unit that windows are measured in, such as words or bytes.

    ``symbols`` encodes each unit of each text as an integer. ``excerpts`` takes texts and arrays of row indices, starts
    and ends, and returns a binary column in which equal sequences of units have equal values.
    """

    symbols: Callable[[pa.Array], Ragged]
    excerpts: Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray], pa.Array]
    slice_bytes: int


def add_repeated_spans(
    docs: DataFrame,
    doc_id: str,
    text: str,
    unit: TextUnit,
    window: int,
    search_fn: Callable[[DataFrame], DataFrame],
    one_anchor_each: bool = False,
) -> DataFrame:
    """Add ``spans``, the possibly overlapping ranges of units that cover exactly the text's repeated windows.

    ``search_fn`` receives the distinct stretches as columns ``stretch`` (an id) and ``text``. It returns the ranges
    ``start`` to ``end`` within each ``stretch`` that cover the windows occurring more than once in its input. Stretches
    are maximal by default; with ``one_anchor_each`` they are split so that all windows in a stretch share one anchor.
    """
    occurrences = _places(
        select_keyed_texts(docs, doc_id, text), unit, window, one_anchor_each
    )
    deduplicated = occurrences.groupBy("digest", "length").agg(
        F.count("*").alias("copies"), F.first("text").alias("text")
    )
    stretches = materialize(
        deduplicated.withColumn("stretch", F.monotonically_increasing_id())
    )

    matches = search_fn(stretches.select("stretch", "text"))
    partial_repeats = matches.join(
        hint_sort_merge_join(
            stretches.filter("copies = 1").select("stretch", "digest")
        ),
        "stretch",
    )
    full_repeats = stretches.filter("copies > 1").selectExpr(
        "digest", "0L AS start", "length AS end"
    )
    repeats = partial_repeats.select(*full_repeats.columns).union(full_repeats)

    span = F.struct(
        (F.col("offset") + F.col("start")).alias("start"),
        (F.col("offset") + F.col("end")).alias("end"),
    )
    doc_repeats = occurrences.drop("text").join(
        hint_sort_merge_join(materialize(repeats)), "digest"
    )
    spans = materialize(
        doc_repeats.groupBy(*ROW_KEY_COLS).agg(F.collect_set(span).alias("spans"))
    )
    return join_results_by_key(docs, doc_id, text, spans)


def compute_anchors(windows: np.ndarray) -> np.ndarray:
    """Return the anchor of each row in a matrix of symbols."""
    ngram_length = _anchor_ngram_length(windows.shape[1])
    ngram_hashes = np.append(
        rolling_hashes(windows.ravel(), ngram_length),
        np.zeros(ngram_length - 1, np.uint64),
    ).reshape(windows.shape)
    return (
        ngram_hashes[:, : windows.shape[1] - ngram_length + 1]
        .min(axis=1)
        .view(np.int64)
    )


def merge_spans(
    spans: pa.Array, text_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's spans into maximal ranges and return their row indices, starts and ends in sorted order."""
    row_offsets = np.append(0, np.cumsum(text_lengths + 1))
    flat_spans = spans.flatten()
    span_offsets = np.repeat(
        row_offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = merge_ranges(
        flat_spans.field("start").to_numpy() + span_offsets,
        flat_spans.field("end").to_numpy() + span_offsets,
    )
    rows = np.searchsorted(row_offsets, starts, "right") - 1
    return rows, starts - row_offsets[rows], ends - row_offsets[rows]


def build_span_columns(
    n_rows: int, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> ColumnBatch:
    """Build the ``n_removed`` and ``spans`` columns from the output of `merge_spans`."""
    spans = to_list_array(
        to_struct_array(start=starts, end=ends),
        np.searchsorted(rows, np.arange(n_rows + 1)),
    )
    return {
        "n_removed": np.bincount(rows, ends - starts, n_rows).astype(np.int64),
        "spans": spans,
    }


def remove_byte_ranges(texts: Ragged, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the texts as a binary column without the given ranges, which must be sorted, disjoint and each in one text."""
    remaining = from_binary(
        slice_byte_ranges(
            texts.values, np.append(0, ends), np.append(starts, len(texts.values))
        )
    )
    removed_before = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, texts.offsets)
    ]
    return to_binary_array(remaining.values, texts.offsets - removed_before)


def _places(
    texts: DataFrame, unit: TextUnit, window: int, one_anchor_each: bool
) -> DataFrame:
    """Return the row key, ``offset``, ``length``, ``text`` and ``digest`` of each run of windows with repeated anchors."""
    schema = (
        "id_hash long, text_hash long, anchor long, recurs boolean, first int, end int"
    )
    anchors = flat_map_slices(
        texts, schema, partial(_find_anchor_runs, unit, window), unit.slice_bytes
    )
    starts = F.collect_set("first")
    ends = F.collect_set("end")
    if not one_anchor_each:
        # Runs within a text never overlap, so adjacent runs can be merged by dropping each matching end and start.
        starts, ends = F.array_except(starts, ends), F.array_except(ends, starts)
    with stored_for_now(anchors, "anchors") as anchors:
        anchor_counts = anchors.groupBy("anchor").agg(
            F.sum(F.col("recurs").cast("int") + 1).alias("uses")
        )
        runs_by_doc = filter_by_keys(
            anchors, anchor_counts.filter("uses > 1").select("anchor")
        ).groupBy(*ROW_KEY_COLS)
        runs = materialize(
            runs_by_doc.agg(
                F.sort_array(starts).alias("firsts"), F.sort_array(ends).alias("ends")
            )
        )

    schema = "id_hash long, text_hash long, offset long, length long, text binary"
    occurrences = flat_map_slices(
        texts.join(hint_sort_merge_join(runs), ROW_KEY_COLS),
        schema,
        partial(_extract_excerpts, unit, window),
    )
    return materialize(occurrences.withColumn("digest", F.unhex(F.sha2("text", 256))))


def _find_anchor_runs(unit: TextUnit, window: int, docs: pa.RecordBatch) -> ColumnBatch:
    """Return one row per run of consecutive windows with the same anchor, from ``first`` to ``end`` (exclusive).

    In periodic text, a single run can contain two equal windows. ``recurs`` flags an anchor that repeats within its run.
    """
    symbols, offsets = unit.symbols(docs["text"])
    ngram_length = _anchor_ngram_length(window)
    ngram_hashes = rolling_hashes(symbols, ngram_length)
    minimizers = _sliding_window_min(ngram_hashes, window - ngram_length + 1)
    is_valid = valid_window_mask(offsets, window)
    bounds = np.append(
        np.flatnonzero(changes(minimizers) | changes(is_valid)), len(minimizers)
    )
    starts = bounds[:-1][is_valid[bounds[:-1]]]
    ends = bounds[1:][is_valid[bounds[:-1]]]
    rows = np.searchsorted(offsets, starts, "right") - 1
    return {
        **{name: docs[name].take(rows) for name in ROW_KEY_COLS},
        "anchor": minimizers[starts].view(np.int64),
        "recurs": _is_repeated_in_range(
            ngram_hashes, minimizers[starts], starts, ends + window - ngram_length
        ),
        "first": starts - offsets[rows],
        "end": ends - offsets[rows],
    }


def _anchor_ngram_length(window: int) -> int:
    """Choose the n-gram length. Longer n-grams match by chance less often, but make the anchor change more often."""
    return (window + 2) // 3


def _sliding_window_min(values: np.ndarray, length: int) -> np.ndarray:
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _is_repeated_in_range(
    values: np.ndarray, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return whether each target hash occurs at least twice in its range of ``values``."""
    unique_targets = np.unique(targets)
    # Prefilter with a lookup table on 16 middle bits, which rejects nearly all values before the slower exact search.
    is_candidate = np.zeros(2**16, bool)
    is_candidate[unique_targets.view(np.uint16)[2::4]] = True
    positions = np.flatnonzero(is_candidate[values.view(np.uint16)[2::4]])
    target_ids = np.searchsorted(unique_targets, values[positions])
    keys = np.sort(
        (target_ids * len(values) + positions)[
            unique_targets.take(target_ids, mode="clip") == values[positions]
        ]
    )
    key_offsets = np.searchsorted(unique_targets, targets) * len(values)
    return (
        np.searchsorted(keys, key_offsets + ends)
        - np.searchsorted(keys, key_offsets + starts)
        > 1
    )


def _extract_excerpts(unit: TextUnit, window: int, docs: pa.RecordBatch) -> ColumnBatch:
    run_starts = from_lists(docs["firsts"])
    ends = from_lists(docs["ends"])
    rows = offsets_to_row_indices(run_starts.offsets)
    starts = run_starts.values
    ends = ends.values + window - 1
    return {
        **{name: docs[name].take(rows) for name in ROW_KEY_COLS},
        "offset": starts,
        "length": ends - starts,
        "text": unit.excerpts(docs["text"], rows, starts, ends),
    }
