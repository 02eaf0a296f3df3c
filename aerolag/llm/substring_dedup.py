"""Remove repeated word sequences by compacting the corpus's De Bruijn graph.

Every window of ``k`` words is an edge between two nodes: its first and its last ``k - 1`` words. A node is branching if
it has more than one incoming or outgoing edge, counting the start or end of a text as an edge. Between two branching
nodes the graph is a single path, and any text that enters that path follows it to the end. Joining the branching nodes
back to their source positions therefore splits the texts into complete compacted paths in one step, without iterating
(Minkin et al., "TwoPaCo", 2017). An edge is repeated if and only if its path is.

Nodes are compared by hash. A collision makes a node appear to branch, which only splits a path in two, because paths
are compared by the SHA-256 of the words at their source positions.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.llm.arrays import (
    Ragged,
    expand_ranges,
    from_binary,
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_list_array,
)
from aerolag.llm.batches import (
    SLICE_BYTES,
    ColumnBatch,
    add_batch_columns,
    flat_map_slices,
)
from aerolag.llm.rows import filter_by_keys
from aerolag.llm.storage import materialize, stored_for_now
from aerolag.llm.stretches import (
    TextUnit,
    add_repeated_spans,
    build_span_columns,
    merge_spans,
    remove_byte_ranges,
)
from aerolag.llm.words import (
    NON_SPACE,
    mix64,
    split_words,
    valid_window_mask,
    rolling_hashes,
)
from aerolag.operators.joins import hint_sort_merge_join

WINDOW_WORDS = 35


def remove_repeated_words(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = WINDOW_WORDS,
    single_spaces: bool = False,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus, adding the columns below.

    Texts are tokenized on ASCII whitespace and words are compared without normalization. All occurrences of a repeat
    are removed, including those within one text, and duplicate rows count as repeats of each other. Ids may be null or
    non-unique. A 20 MB text needs about 250 MB of memory, or more if it is highly repetitive. Its spans are collected
    into a single row, whose size is bounded by the text's length.

    - ``n_words`` and ``n_removed``: the total and removed word counts.
    - ``spans``: the maximal runs of removed words, as half-open ranges.
    - ``kept``: the text without the removed words and their trailing whitespace. It is the original text if nothing is
      removed, and empty for null input. With ``single_spaces``, the remaining words are joined by single spaces.
    """
    if window < 2:
        raise ValueError(f"An edge needs at least two words, got {window}")
    word_unit = TextUnit(_hash_words, _join_word_ranges, SLICE_BYTES)
    docs_with_spans = add_repeated_spans(
        docs, doc_id, text, word_unit, window, partial(repeated_paths, window=window)
    )
    schema = "n_words long, n_removed long, spans array<struct<start long, end long>>, kept string"
    return add_batch_columns(
        docs_with_spans,
        [text, "spans"],
        schema,
        lambda: partial(_remove_words, single_spaces),
    )


def repeated_paths(stretches: DataFrame, window: int) -> DataFrame:
    """Return the ``stretch``, ``start`` and ``end`` of every occurrence of a repeated compacted path.

    ``stretches`` has an id column ``stretch`` and a ``text`` column of at least ``window`` words.
    """
    schema = "stretch long, position int, node long, context long"
    with stored_for_now(
        flat_map_slices(
            stretches, schema, partial(_extract_node_occurrences, window - 1)
        ),
        "graph",
    ) as occurrences:
        nodes = occurrences.groupBy("node").agg(
            (F.min("context") != F.max("context")).alias("branches")
        )
        branch_points = filter_by_keys(
            occurrences, nodes.filter("branches").select("node")
        )
        split_points = materialize(
            branch_points.groupBy("stretch").agg(
                F.collect_list("position").alias("cuts")
            )
        )

    schema = "stretch long, start long, end long, words binary"
    paths = flat_map_slices(
        stretches.join(hint_sort_merge_join(split_points), "stretch", "left"),
        schema,
        partial(_extract_paths, window - 1),
    )
    paths = materialize(
        paths.select(
            "stretch", "start", "end", F.unhex(F.sha2("words", 256)).alias("path")
        )
    )
    return filter_by_keys(
        paths, paths.groupBy("path").count().filter("count > 1").select("path")
    ).drop("path")


def _hash_words(texts: pa.Array) -> Ragged:
    words = split_words(texts, NON_SPACE)
    return Ragged(words.hashes(), words.offsets)


def _join_word_ranges(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    words = split_words(texts, NON_SPACE)
    selected_words = words.column().take(
        expand_ranges(words.offsets[rows] + starts, words.offsets[rows] + ends)
    )
    return pc.binary_join(
        to_list_array(selected_words, lengths_to_offsets(ends - starts)), b" "
    )


def _extract_node_occurrences(
    node_words: int, stretches: pa.RecordBatch
) -> ColumnBatch:
    """Return one row per node occurrence, with ``context`` hashing its incoming and outgoing edges."""
    word_hashes, offsets = _hash_words(stretches["text"])
    positions = np.flatnonzero(valid_window_mask(offsets, node_words))
    rows = offsets_to_row_indices(offsets)[positions]
    prev_hashes = np.where(positions > offsets[rows], word_hashes[positions - 1], 0)
    next_hashes = np.where(
        positions + node_words < offsets[rows + 1],
        word_hashes.take(positions + node_words, mode="clip"),
        0,
    )
    return {
        "stretch": stretches["stretch"].take(rows),
        "position": positions - offsets[rows],
        "node": rolling_hashes(word_hashes, node_words)[positions].view(np.int64),
        "context": (mix64(prev_hashes) + next_hashes).view(np.int64),
    }


def _extract_paths(node_words: int, stretches: pa.RecordBatch) -> ColumnBatch:
    """Split each stretch into paths at its first, last and branching nodes. Each path includes both endpoints."""
    last_nodes = split_words(stretches["text"], NON_SPACE).counts - node_words
    split_points = from_lists(stretches["cuts"])
    all_rows = np.arange(len(stretches))
    keys = [
        offsets_to_row_indices(split_points.offsets) << 32 | split_points.values,
        all_rows << 32,
        all_rows << 32 | last_nodes,
    ]
    rows, positions = np.divmod(np.unique(np.concatenate(keys)), 2**32)
    is_same_row = rows[:-1] == rows[1:]
    rows = rows[1:][is_same_row]
    starts = positions[:-1][is_same_row]
    ends = positions[1:][is_same_row] + node_words
    words = _join_word_ranges(stretches["text"], rows, starts, ends)
    return {
        "stretch": stretches["stretch"].take(rows),
        "start": starts,
        "end": ends,
        "words": words,
    }


def _remove_words(single_spaces: bool, texts: pa.Array, spans: pa.Array) -> ColumnBatch:
    words = split_words(texts, NON_SPACE)
    text_bytes = from_binary(texts)
    rows, starts, ends = merge_spans(spans, words.counts)
    word_starts = np.append(words.starts, len(text_bytes.values))
    byte_ends = np.minimum(
        word_starts[words.offsets[rows] + ends], text_bytes.offsets[rows + 1]
    )
    remaining = remove_byte_ranges(
        text_bytes, word_starts[words.offsets[rows] + starts], byte_ends
    )
    if single_spaces:
        remaining = split_words(remaining, NON_SPACE).joined()
    return {
        "n_words": words.counts,
        **build_span_columns(len(texts), rows, starts, ends),
        "kept": remaining.view(pa.string()),
    }
