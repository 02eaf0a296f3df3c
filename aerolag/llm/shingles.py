"""Word shingling and exact Jaccard similarity between shingle sets.

Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size yields a single
shingle, and a text with no words yields none.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from aerolag.llm.arrays import (
    Ragged,
    changes,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from aerolag.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    mix64,
    split_words,
    valid_window_mask,
    rolling_hashes,
)

_MAX_BLOCK_CELLS = 2**22


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent`` percent."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                f"Expected at least one word and 1 to 100 percent, got {self.words} and {self.percent}"
            )

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text."""
        tokens = split_words(texts, NON_SPACE, lower=True)
        symbols = self._filled(tokens, tokens.hashes())
        hashes = mix64(rolling_hashes(symbols.values, self.words))
        shingle_counts = np.maximum(symbols.lengths - self.words + 1, 0)
        sorted_hashes = (
            np.sort(hashes[start : start + count])
            for start, count in zip(symbols.offsets, shingle_counts)
        )
        return [text_hashes[changes(text_hashes)] for text_hashes in sorted_hashes]

    def alike_pairs(
        self, texts: pa.Array, left_mask: np.ndarray, right_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all similar pairs with one text in ``left_mask`` and the other in ``right_mask``.

        Shingles are compared by their words rather than by hash, so the result is exact.
        """
        shingle_ids, rows = self._numbered_sets(texts)
        set_sizes = np.bincount(rows, minlength=len(texts))
        intersections = _count_intersections(shingle_ids, rows, left_mask, right_mask)
        unions = set_sizes[left_mask][:, None] + set_sizes[right_mask] - intersections
        left_indices, right_indices = np.nonzero(
            (100 * intersections >= self.percent * unions) & (intersections > 0)
        )
        return (
            np.flatnonzero(left_mask)[left_indices],
            np.flatnonzero(right_mask)[right_indices],
        )

    def _filled(self, tokens: TokenizedTexts, symbols: np.ndarray) -> Ragged:
        """Group the per-word symbols by text, zero-padding short non-empty texts to the shingle size."""
        padding = np.where(
            tokens.counts > 0, np.maximum(self.words - tokens.counts, 0), 0
        )
        return Ragged(
            np.insert(symbols, np.repeat(tokens.offsets[1:], padding), 0),
            lengths_to_offsets(tokens.counts + padding),
        )

    def _numbered_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (shingle id, text index) pairs, sorted by shingle id."""
        tokens = split_words(texts, NON_SPACE, lower=True)
        symbols = self._filled(tokens, _dictionary_encode(tokens.column()) + 1)
        shingle_ids = symbols.values
        for length in range(1, self.words):
            shingle_ids = _dictionary_encode(
                pa.array(shingle_ids[:-1] << 32 | symbols.values[length:])
            )
        starts = np.flatnonzero(valid_window_mask(symbols.offsets, self.words))
        pair_keys = np.sort(
            shingle_ids[starts] * len(texts)
            + offsets_to_row_indices(symbols.offsets)[starts]
        )
        return np.divmod(pair_keys[changes(pair_keys)], len(texts))


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_intersections(
    shingle_ids: np.ndarray,
    rows: np.ndarray,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
) -> np.ndarray:
    """Count the shingles each left text shares with every other right text by multiplying 0/1 incidence matrices."""
    in_left, in_right = (
        np.bincount(shingle_ids, mask[rows]) > 0 for mask in (left_mask, right_mask)
    )
    is_shared = (in_left & in_right & (np.bincount(shingle_ids) > 1))[shingle_ids]
    columns, rows = np.cumsum(changes(shingle_ids[is_shared])) - 1, rows[is_shared]
    intersections = np.zeros((left_mask.sum(), right_mask.sum()), np.int64)
    block_starts = np.flatnonzero(
        changes(columns // max(_MAX_BLOCK_CELLS // len(left_mask), 1))
    )
    for start, end in zip(block_starts, [*block_starts[1:], len(columns)]):
        incidence = np.zeros(
            (len(left_mask), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersections += (incidence[left_mask] @ incidence[right_mask].T).astype(
            np.int64
        )
    return intersections
