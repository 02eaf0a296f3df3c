"""Detect benchmark contamination in training documents using suffix arrays.

Each task builds a suffix array over one shard of training words at a time and binary-searches it for every suffix of
every benchmark item, initially only up to the window length. Suffixes with the same window share one search. Only the
matching spans are then extended to their full length, so the cost of a long match is roughly linear in its length. The
benchmark is broadcast, so the training texts are never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. They are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.llm.arrays import (
    changes,
    expand_ranges,
    from_binary,
    from_lists,
    merge_ranges,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_binary_array,
    to_list_array,
    to_struct_array,
)
from aerolag.llm.batches import ColumnBatch, add_batch_columns, flat_map_slices
from aerolag.llm.rows import (
    ROW_KEY_COLS,
    join_results_by_key,
    select_keyed_texts,
    apply_to_columns,
)
from aerolag.llm.storage import materialize, materialize_with_total
from aerolag.llm.suffix_search import SEPARATOR, LcpIndex, PatternSet, SuffixArray
from aerolag.llm.words import ALPHANUMERIC, split_words
from aerolag.operators.joins import as_lookup

WINDOW_WORDS = 10
SHARD_BYTES = 4 * 2**20
BENCHMARK_PART_BYTES = 16 * 2**20

_CONTAMINATION_SCHEMA = """n_words long, n_hit long, hits array<struct<start long, end long>>, item_ids array<string>,
             longest_match struct<length long, start long>"""


class _TokenSequences(NamedTuple):
    """Texts as concatenated word ids. Text ``t`` starts at ``starts[t]`` and ends with a separator."""

    symbols: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, word_ids: np.ndarray, offsets: np.ndarray) -> _TokenSequences:
        return cls(
            np.insert(word_ids, offsets[1:], SEPARATOR),
            offsets + np.arange(len(offsets)),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts) - 1

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_indices = np.searchsorted(self.starts, positions, "right") - 1
        return text_indices, positions - self.starts[text_indices]

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Concatenate the symbols in the given ranges, with a separator after each range."""
        return self.of(
            self.symbols[expand_ranges(starts, ends)], lengths_to_offsets(ends - starts)
        ).symbols


class _EncodedBenchmark:
    def __init__(self, items: pa.Table):
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        encoded_words = words.column().dictionary_encode()
        self.ids = items["item_id"].combine_chunks()
        self.items = _TokenSequences.of(
            encoded_words.indices.to_numpy() + 1, words.offsets
        )
        self.vocabulary = encoded_words.dictionary

    def number(self, texts: pa.Array) -> _TokenSequences:
        """Encode a shard with the benchmark vocabulary. Out-of-vocabulary words end a match, just like a separator."""
        words = split_words(texts, ALPHANUMERIC, lower=True)
        return _TokenSequences.of(
            pc.index_in(words.column(), self.vocabulary).fill_null(-1).to_numpy() + 1,
            words.offsets,
        )


class _WindowIndex:
    """A benchmark's distinct windows as sorted ``patterns``, each mapped to the non-null ids of items containing it."""

    def __init__(self, benchmark: _EncodedBenchmark, window: int):
        self.benchmark, items = benchmark, benchmark.items
        starts = SuffixArray(items.symbols, window).order
        item_indices, word_offsets = items.locate(starts)
        is_window_start = (word_offsets == 0) | (
            word_offsets + window <= items.lengths[item_indices]
        )
        starts = starts[is_window_start]
        item_indices = item_indices[is_window_start]
        lengths = np.minimum(items.lengths[item_indices], window)
        is_new = np.zeros(len(starts), bool)
        for depth in range(lengths.max(initial=0)):
            is_new |= changes(items.symbols[starts + np.minimum(depth, lengths)])
        self.patterns = PatternSet(
            items.symbols, starts[is_new], lengths[is_new], len(benchmark.vocabulary)
        )
        self._starts = starts
        self._ends = starts + lengths
        self._firsts = np.flatnonzero(np.append(is_new, True))

        # Windows that occur in the same items share one posting list, so each document expands that list only once.
        encoded_ids = benchmark.ids.dictionary_encode()
        id_codes = encoded_ids.indices.fill_null(-1).to_numpy()[item_indices]
        windows, id_codes = _distinct_pairs(
            np.cumsum(is_new)[id_codes >= 0] - 1, id_codes[id_codes >= 0]
        )
        posting_lists = to_binary_array(
            id_codes, np.searchsorted(windows, np.arange(is_new.sum() + 1))
        ).dictionary_encode()
        packed_codes, offsets = from_binary(posting_lists.dictionary)
        self._ids = encoded_ids.dictionary
        self._list_of = posting_lists.indices.to_numpy()
        self._names = packed_codes.view(np.int64)
        self._offsets = offsets // 8

    def in_items(self, windows: np.ndarray) -> np.ndarray:
        """Return the item spans covered by any occurrence of the given windows, with a separator after each span."""
        occurrences = expand_ranges(self._firsts[windows], self._firsts[windows + 1])
        return self.benchmark.items.excerpts(
            *merge_ranges(self._starts[occurrences], self._ends[occurrences])
        )

    def item_ids(
        self, rows: np.ndarray, windows: np.ndarray, row_count: int
    ) -> pa.Array:
        """Return the sorted item ids for each row, given matching (row, window) pairs."""
        rows, list_indices = _distinct_pairs(rows, self._list_of[windows])
        starts = self._offsets[list_indices]
        ends = self._offsets[list_indices + 1]
        rows, id_codes = _distinct_pairs(
            np.repeat(rows, ends - starts), self._names[expand_ranges(starts, ends)]
        )
        return to_list_array(
            self._ids.take(id_codes), np.searchsorted(rows, np.arange(row_count + 1))
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Add columns showing where each text matches ``window`` consecutive words of an item, or an entire shorter item.

    - ``n_words`` and ``n_hit``: the total word count and the number of words inside a match.
    - ``hits``: the matched words as half-open ranges.
    - ``item_ids``: the distinct ids of the matched items as sorted strings. Items with null ids match but are unlisted.
    - ``longest_match``: the ``length`` and ``start`` of the longest verbatim match (the last one on ties), or null.

    ``benchmark`` has the columns ``item_id`` and ``text``. Items without words never match, and duplicate items count
    once. Documents are checked independently. A benchmark larger than ``part_bytes`` is broadcast and searched one part
    at a time, and only the rows that match a part are materialized. A 20 MB text forms its own shard and needs about
    250 MB of memory.
    """
    parts = _partition_benchmark(benchmark, part_bytes)
    if len(parts) == 1:
        return _add_contamination_columns(
            docs, text, window, shard_bytes, _broadcast_benchmark_part(parts[0])
        )
    merged_hits_df = (
        _find_contaminated_rows(
            select_keyed_texts(docs, doc_id, text), parts, window, shard_bytes
        )
        .groupBy(*ROW_KEY_COLS)
        .agg(
            F.flatten(F.collect_set("hits")).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
            F.max("longest_match").alias("longest_match"),
        )
    )
    # n_hit is computed below; add a placeholder here to keep the column order consistent.
    word_counts_df = add_batch_columns(
        docs, [text], "n_words long, n_hit long", lambda: _count_words
    )
    result_df = join_results_by_key(
        word_counts_df, doc_id, text, materialize(merged_hits_df)
    )
    schema = "n_hit long, hits array<struct<start long, end long>>"
    result_df = add_batch_columns(
        result_df,
        [F.lit(""), "n_words", "hits.start", "hits.end"],
        schema,
        lambda: _merge_hits,
    )
    return result_df.withColumn("item_ids", F.coalesce("item_ids", F.array()))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = WINDOW_WORDS,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged. Null and empty texts are kept.

    For a multi-part benchmark, the contaminated row keys are size-checked and broadcast if they are small enough.
    """
    parts = _partition_benchmark(benchmark, part_bytes)

    def filter_clean_rows(rows: DataFrame) -> DataFrame:
        if len(parts) == 1:
            return _add_contamination_columns(
                rows, text, window, SHARD_BYTES, _broadcast_benchmark_part(parts[0])
            ).filter("n_hit = 0")
        hit_keys_df = as_lookup(
            _find_contaminated_rows(
                select_keyed_texts(rows, doc_id, text), parts, window, SHARD_BYTES
            )
            .select(*ROW_KEY_COLS)
            .distinct()
        )
        return rows.join(
            hit_keys_df,
            [
                F.xxhash64(rows[source_col]) == hit_keys_df[key_col]
                for source_col, key_col in zip((doc_id, text), ROW_KEY_COLS)
            ],
            "anti",
        )

    return apply_to_columns(docs, [doc_id, text], filter_clean_rows)


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Return the longest verbatim match across all documents for each ``item_id`` that shares a word with them.

    Each match has a ``length``, an integer ``doc_id``, a word offset ``start`` in the document and a word offset
    ``item_start`` in the item. Ties are broken by the smallest ``doc_id``, ``start`` and ``item_start``, in that order.
    Documents with a null id are skipped.
    """
    texts_df = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")
    ).dropna(subset="doc_id")
    schema = "item_id string, length long, doc_id long, start long, item_start long"

    def search_part(items: Broadcast) -> DataFrame:
        return flat_map_slices(
            texts_df,
            schema,
            lambda shard: _longest_match_per_item(
                _EncodedBenchmark(items.value), shard
            ),
            shard_bytes,
        )

    best_match = F.min(
        F.struct(-F.col("length"), "doc_id", "start", "item_start", "length")
    ).alias("best")
    part_matches_df = _search_parts_sequentially(
        _partition_benchmark(benchmark, part_bytes),
        lambda items: search_part(items).groupBy("item_id").agg(best_match),
    )
    best_matches_df = part_matches_df.groupBy("item_id").agg(
        F.min("best").alias("best")
    )
    return best_matches_df.select(
        "item_id", "best.length", "best.doc_id", "best.start", "best.item_start"
    )


def _partition_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    items, total_bytes = materialize_with_total(
        items, F.octet_length(F.concat_ws(" ", "item_id", "text"))
    )
    num_parts = max(math.ceil(total_bytes / part_bytes), 1)
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts)) == part)
        for part in range(num_parts)
    ]


def _broadcast_benchmark_part(part: DataFrame) -> Broadcast:
    return part.sparkSession.sparkContext.broadcast(part.toArrow().sort_by("item_id"))


def _search_parts_sequentially(
    parts: list[DataFrame], search_fn: Callable[[Broadcast], DataFrame]
) -> DataFrame:
    """Search each benchmark part and union the results, keeping only one part broadcast at a time."""
    results = []
    for part in parts:
        items = _broadcast_benchmark_part(part)
        results.append(materialize(search_fn(items)))
        items.unpersist()
    return reduce(DataFrame.union, results)


def _add_contamination_columns(
    rows: DataFrame, text: str, window: int, shard_bytes: int, items: Broadcast
) -> DataFrame:
    if window < 1:
        raise ValueError(f"A window needs at least one word, got {window}")
    return add_batch_columns(
        rows,
        [text],
        _CONTAMINATION_SCHEMA,
        lambda: partial(
            _find_batch_hits,
            _WindowIndex(_EncodedBenchmark(items.value), window),
            window,
        ),
        shard_bytes,
    )


def _find_contaminated_rows(
    keyed_df: DataFrame, parts: list[DataFrame], window: int, shard_bytes: int
) -> DataFrame:
    def search_part(items: Broadcast) -> DataFrame:
        # Drop clean rows with inline(): a filter would be pushed below the projection and run the search twice.
        hit_details = F.when(
            F.col("n_hit") > 0, F.array(F.struct("hits", "item_ids", "longest_match"))
        )
        return _add_contamination_columns(
            keyed_df, "text", window, shard_bytes, items
        ).select(*ROW_KEY_COLS, F.inline(hit_details))

    return _search_parts_sequentially(parts, search_part)


def _find_batch_hits(
    windows: _WindowIndex, window: int, texts: pa.Array
) -> ColumnBatch:
    shard = windows.benchmark.number(texts)
    patterns = windows.patterns
    suffix_array = SuffixArray(shard.symbols, window)
    matched_windows, lower_bounds, upper_bounds = suffix_array.search(patterns)
    hit_positions = suffix_array.order[expand_ranges(lower_bounds, upper_bounds)]
    hit_windows = np.repeat(matched_windows, upper_bounds - lower_bounds)
    hit_ranges = merge_ranges(
        hit_positions, hit_positions + patterns.lengths[hit_windows]
    )

    # A match longer than one window consists of matched windows, so it lies within these spans on both sides.
    shard_spans = shard.excerpts(*hit_ranges)
    item_spans = windows.in_items(matched_windows)
    lcp_index = LcpIndex(np.concatenate([shard_spans, item_spans]))
    lcp_lengths = lcp_index.longest(
        np.flatnonzero(shard_spans),
        lcp_index.in_order(len(shard_spans) + np.flatnonzero(item_spans)),
    )
    match_lengths = np.zeros(len(shard.symbols), np.int64)
    match_lengths[expand_ranges(*hit_ranges)] = np.where(
        lcp_lengths >= window, lcp_lengths, 0
    )
    np.maximum.at(match_lengths, hit_positions, patterns.lengths[hit_windows])
    return {
        "n_words": shard.lengths,
        **_compute_hit_coverage(shard, *hit_ranges),
        "item_ids": windows.item_ids(
            shard.locate(hit_positions)[0], hit_windows, len(texts)
        ),
        "longest_match": _longest_match_per_text(shard, match_lengths),
    }


def _longest_match_per_text(
    shard: _TokenSequences, match_lengths: np.ndarray
) -> pa.Array:
    size = len(match_lengths)
    lengths, positions = np.divmod(
        np.maximum.reduceat(match_lengths * size + np.arange(size), shard.starts[:-1]),
        size,
    )
    fields = [lengths, positions - shard.starts[:-1]]
    return pa.StructArray.from_arrays(
        fields, ["length", "start"], mask=pa.array(lengths == 0)
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right)
    return np.divmod(pairs[changes(pairs)], 2**32)


def _compute_hit_coverage(
    shard: _TokenSequences, starts: np.ndarray, ends: np.ndarray
) -> ColumnBatch:
    starts, ends = merge_ranges(starts, ends)
    rows, word_offsets = shard.locate(starts)
    hits = to_list_array(
        to_struct_array(start=word_offsets, end=word_offsets + ends - starts),
        np.searchsorted(starts, shard.starts),
    )
    return {
        "n_hit": np.bincount(rows, ends - starts, len(hits)).astype(np.int64),
        "hits": hits,
    }


def _count_words(texts: pa.Array) -> ColumnBatch:
    return {
        "n_words": split_words(texts, ALPHANUMERIC).counts,
        "n_hit": np.zeros(len(texts), np.int64),
    }


def _merge_hits(
    _: pa.Array, n_words: pa.Array, starts: pa.Array, ends: pa.Array
) -> ColumnBatch:
    layout = _TokenSequences(np.empty(0), lengths_to_offsets(n_words.to_numpy() + 1))
    starts = from_lists(starts)
    ends = from_lists(ends)
    text_offsets = layout.starts[offsets_to_row_indices(starts.offsets)]
    return _compute_hit_coverage(
        layout, starts.values + text_offsets, ends.values + text_offsets
    )


def _longest_match_per_item(
    benchmark: _EncodedBenchmark, docs: pa.RecordBatch
) -> ColumnBatch:
    docs = docs.sort_by("doc_id")
    shard = benchmark.number(docs["text"])
    lcp_index = LcpIndex(np.concatenate([benchmark.items.symbols, shard.symbols]))
    item_suffixes = np.flatnonzero(benchmark.items.symbols)
    shard_offset = len(benchmark.items.symbols)
    shard_suffixes = lcp_index.in_order(shard_offset + np.flatnonzero(shard.symbols))
    lengths = lcp_index.longest(item_suffixes, shard_suffixes)

    item_indices, item_starts = benchmark.items.locate(item_suffixes)
    max_lengths = np.ones(len(benchmark.ids), np.int64)
    np.maximum.at(max_lengths, item_indices, lengths)
    best_indices = np.flatnonzero(lengths == max_lengths[item_indices])
    first_positions = [
        shard_suffixes[low:high].min()
        for low, high in zip(
            *lcp_index.ranges(
                item_suffixes[best_indices], lengths[best_indices], shard_suffixes
            )
        )
    ]
    rows, starts = shard.locate(np.array(first_positions, np.int64) - shard_offset)
    return {
        "item_id": benchmark.ids.take(item_indices[best_indices]),
        "length": lengths[best_indices],
        "doc_id": docs["doc_id"].take(rows),
        "start": starts,
        "item_start": item_starts[best_indices],
    }
