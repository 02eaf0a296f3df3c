"""Suffix sorting with the difference cover {1, 2} modulo 3.

Implements the DC3 algorithm of Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006):

1. Sort the triples at the *sampled* positions (those not divisible by 3) and replace each triple with its rank.
2. Recurse on the resulting reduced text to rank the sampled suffixes.
3. Merge in the remaining suffixes. For any two positions, a common shift of at most 2 moves both to sampled positions,
   so they can be compared using two symbols and one rank.

Suffixes are ordered by exactly their first ``depth`` symbols and tie if those are equal. Each level divides the depth
by three, so the recursion ends after a few levels regardless of repeat length. No step relies on hashing.

The text is stored in pages of ``symbols``, which are fixed-width big-endian integers. With multiple pages, every sort
is a shuffle; a single page runs the same steps locally in its task. Every page is implicitly zero-padded at the end.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import TypeVar

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from aerolag.llm.record_sort import (
    DistributedPageSorter,
    LocalPageSorter,
    SortSpec,
    to_dense_ranks,
    rank_rows,
    argsort_records,
)

Pages = TypeVar("Pages", LocalPageSorter, DistributedPageSorter)

# Prefixes up to this length are sorted directly, since they are no longer than the equivalent merge record.
_MAX_DIRECT_SORT_DEPTH = 7


def rank_suffixes(pages: Pages, width: int, depth: int) -> tuple[Pages, int]:
    """Return the inverse suffix array, as pages whose symbols are each position's rank, and the rank width in bytes."""
    pages, sort_spec = _prepare_suffix_sort(pages, width, depth)
    return pages.ranked(sort_spec)


def flag_repeated_prefixes(
    pages: Pages, depth: int, get_positions: Callable[[dict], np.ndarray]
) -> Pages:
    """Flag repeated prefixes in byte pages by sorting the suffixes from ``get_positions`` and comparing adjacent ones.

    Adds ``repeats`` to each page: a packed bitmask with one bit per selected position, set if that suffix shares its
    first ``depth`` bytes with another.
    """
    pages, sort_spec = _prepare_suffix_sort(pages, 1, depth)
    filtered_spec = sort_spec._replace(
        records=lambda page: sort_spec.records(page).take(get_positions(page), axis=0)
    )
    return pages.with_repeats(filtered_spec)


def _prepare_suffix_sort(
    pages: Pages, width: int, depth: int
) -> tuple[Pages, SortSpec]:
    """Rank the sampled suffixes and return the pages with the spec for sorting all suffixes."""
    if depth <= _MAX_DIRECT_SORT_DEPTH:
        return pages, SortSpec(
            lambda page: _sliding_windows(page["symbols"], width, 0, depth),
            depth * width,
            rank_rows,
        )

    reduced_depth = (depth - 2) // 3
    reduced_pages, reduced_width = pages.ranked(
        SortSpec(
            partial(_build_sampled_triples, width, reduced_depth), 3 * width, rank_rows
        )
    )
    ranks, rank_width = rank_suffixes(reduced_pages, reduced_width, reduced_depth)

    tail = depth - 3 * reduced_depth
    build_records = partial(_build_merge_records, width, rank_width, depth, tail)
    sort_spec = SortSpec(
        build_records,
        1 + (2 + tail) * width + 2 * rank_width,
        partial(_rank_merge_records, width, rank_width),
    )
    return pages.with_ranks(ranks), sort_spec


def _sliding_windows(
    symbols: bytes, width: int, offset: int, length: int
) -> np.ndarray:
    """Return the ``length`` symbols starting ``offset`` after each position, zero-padded past the end."""
    padded = np.frombuffer(symbols + bytes((offset + length) * width), np.uint8)
    return sliding_window_view(padded[offset * width :], length * width)[
        : len(symbols) : width
    ]


def _build_sampled_triples(width: int, gap: int, page: dict) -> np.ndarray:
    """Return the triples at 1, 4, 7, ... then at 2, 5, 8, ..., so consecutive triples are adjacent in the reduced text.

    A gap of zeros stops comparisons in the first half from running into the second. As the smallest record, the zero
    triple also gets rank 0, so 0 represents a page's zero padding at every recursion level.
    """
    triples = _sliding_windows(page["symbols"], width, 0, 3)
    return np.concatenate(
        [triples[1::3], np.zeros((gap, 3 * width), np.uint8), triples[2::3]]
    )


def _build_merge_records(
    width: int, rank_width: int, depth: int, tail: int, page: dict
) -> np.ndarray:
    """Build a merge record for each position i: its residue, its first two symbols, the ranks of the two sampled
    positions in i..i+2, and the last ``tail`` symbols within ``depth``, which those ranks may not cover.
    """
    num_symbols = len(page["symbols"]) // width
    ranks = np.zeros(num_symbols + 2, f"V{rank_width}")
    sampled_ranks = np.frombuffer(page["ranks"], ranks.dtype)
    ranks[1:num_symbols:3], ranks[2:num_symbols:3] = (
        sampled_ranks[: (num_symbols + 1) // 3],
        sampled_ranks[len(sampled_ranks) - num_symbols // 3 :],
    )
    positions = np.arange(num_symbols)
    residues = (positions % 3).astype(np.uint8)
    sampled_positions = np.column_stack(
        [positions + (residues == 0), positions + 2 - (residues == 1)]
    )
    head_symbols = _sliding_windows(page["symbols"], width, 0, 2)
    tail_symbols = _sliding_windows(page["symbols"], width, depth - tail, tail)
    return np.hstack(
        [
            residues[:, None],
            head_symbols,
            ranks[sampled_positions].view(np.uint8),
            tail_symbols,
        ]
    )


def _rank_merge_records(width: int, rank_width: int, records: np.ndarray) -> np.ndarray:
    """Rank the records from `_build_merge_records` by counting the smaller records in each residue class.

    Each shift sorts two of the three residue classes together. Every record appears in two of these sorts and is
    compared with its own class in both.
    """
    residues, head, first_rank, second_rank, tail = np.hsplit(
        records, np.cumsum([1, 2 * width, rank_width, rank_width])
    )
    residues = residues.ravel()
    sort_keys = np.concatenate(
        [np.hstack([head, first_rank, tail]), np.hstack([head, second_rank, tail])]
    )
    doubled_ranks = np.zeros(len(records), np.int64)
    # For shifts 0, 1 and 2: the two residues that land on sampled positions, each with the rank field to compare.
    for (left_residue, left_field), (right_residue, right_field) in (
        ((1, 0), (2, 0)),
        ((0, 0), (1, 1)),
        ((0, 1), (2, 1)),
    ):
        left_indices = np.flatnonzero(residues == left_residue)
        right_indices = np.flatnonzero(residues == right_residue)
        key_indices = np.concatenate(
            [
                left_indices + left_field * len(records),
                right_indices + right_field * len(records),
            ]
        )
        order, is_new_key = argsort_records(sort_keys.take(key_indices, axis=0))
        is_left = order < len(left_indices)
        num_smaller = np.maximum.accumulate(np.arange(len(order)) * is_new_key)
        num_smaller_left = (np.cumsum(is_left) - is_left)[num_smaller]
        num_smaller_other_class = np.where(
            is_left, num_smaller - num_smaller_left, num_smaller_left
        )
        doubled_ranks[np.concatenate([left_indices, right_indices])[order]] += (
            num_smaller + num_smaller_other_class
        )
    return to_dense_ranks(doubled_ranks // 2)
