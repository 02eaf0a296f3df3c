"""Per-shard suffix array with vectorised multi-pattern search."""

from __future__ import annotations

import numpy as np

from aerolag.llm.arrays import changes

SEPARATOR = 0


class PatternSet:
    """Patterns of positive symbols, preprocessed once for reuse across searches. Sorted patterns are fastest to search.

    Any pattern shorter than the longest one must be followed by a separator. No symbol in the patterns or the searched
    text may exceed ``largest``.
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, largest: int
    ):
        self.symbols = symbols
        self.starts = starts
        self.lengths = lengths
        self.bits = max(largest, 1).bit_length()
        self.head_length = min(62 // self.bits, int(lengths.max(initial=1)))
        self.least_heads = pack_prefixes(symbols, starts, self.bits, self.head_length)
        self.greatest_heads = (
            self.least_heads
            + (1 << self.bits * np.maximum(self.head_length - lengths, 0))
            - 1
        )


def pack_prefixes(
    symbols: np.ndarray, starts: np.ndarray, bits: int, length: int
) -> np.ndarray:
    """Bit-pack the first ``length`` symbols of each suffix into an integer sort key, zero-padded after a separator."""
    packed = np.zeros(len(starts), np.int64)
    for _ in range(length):
        next_symbols = symbols[starts]
        packed = packed << bits | next_symbols
        starts = starts + (next_symbols != SEPARATOR)
    return packed


class SuffixArray:
    """Suffix array over a separator-terminated sequence of positive symbols, sorted to at least ``depth`` symbols.

    Separators never match, so suffixes that start with one are excluded and comparisons stop at the first one.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self._symbols = symbols
        self.order = np.flatnonzero(symbols != SEPARATOR)
        # Prefix doubling, re-sorting only the suffixes that are still tied. Each separator gets a unique rank below
        # all suffixes.
        ranks = np.arange(len(symbols))
        tied = np.arange(len(self.order))
        keys = symbols[self.order].astype(np.int64)
        sorted_depth = 1
        while len(tied):
            key_order = np.argsort(keys)
            self.order[tied] = suffixes = self.order[tied][key_order]
            is_group_start = changes(keys[key_order])
            ranks[suffixes] = len(symbols) + np.maximum.accumulate(
                np.where(is_group_start, tied, 0)
            )
            if sorted_depth >= depth:
                break
            tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
            keys = (
                ranks[self.order[tied]] * 2 * len(symbols)
                + ranks[self.order[tied] + sorted_depth]
            )
            sorted_depth *= 2

    def search(self, patterns: PatternSet) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the matching patterns and each one's half-open range of matches in `order`.

        A single binary search on packed prefixes prunes most patterns. The rest are narrowed one symbol at a time.
        """
        prefixes = pack_prefixes(
            self._symbols, self.order, patterns.bits, patterns.head_length
        )
        lows = np.searchsorted(prefixes, patterns.least_heads)
        matched = np.flatnonzero(
            np.append(prefixes, np.iinfo(np.int64).max)[lows] <= patterns.greatest_heads
        )
        lows = lows[matched]
        highs = np.searchsorted(prefixes, patterns.greatest_heads[matched], "right")
        for depth in range(patterns.head_length, patterns.lengths.max(initial=0)):
            active = np.flatnonzero(patterns.lengths[matched] > depth)
            targets = patterns.symbols[patterns.starts[matched[active]] + depth]
            lows[active] = self._first_at_least(
                targets, depth, lows[active], highs[active]
            )
            highs[active] = self._first_at_least(
                targets + 1, depth, lows[active], highs[active]
            )
            has_match = lows < highs
            matched = matched[has_match]
            lows = lows[has_match]
            highs = highs[has_match]
        return matched, lows, highs

    def _first_at_least(
        self, targets: np.ndarray, depth: int, lows: np.ndarray, highs: np.ndarray
    ) -> np.ndarray:
        """Run a lower-bound search on the symbol at ``depth``. Suffixes in a range must share all earlier symbols."""
        lows, highs = lows.copy(), highs.copy()
        while len(active := np.flatnonzero(lows < highs)):
            mids = (lows[active] + highs[active]) // 2
            is_below = self._symbols[self.order[mids] + depth] < targets[active]
            lows[active[is_below]] = mids[is_below] + 1
            highs[active[~is_below]] = mids[~is_below]
        return lows


class LcpIndex:
    """Longest common prefix (LCP) queries on pairs of suffixes, logarithmic in the LCP length even for periodic text.

    Stores the ranks of all substrings of length 1, 2, 4, ... The last symbol must be a separator, which never matches.
    """

    def __init__(self, symbols: np.ndarray):
        self._ranks: list[np.ndarray] = []
        keys = np.where(symbols == SEPARATOR, -np.arange(len(symbols)), symbols)
        while True:
            unique_keys, ranks = np.unique(keys, return_inverse=True)
            keys = ranks * len(symbols) + np.roll(ranks, -(2 ** len(self._ranks)))
            self._ranks.append(ranks.astype(np.int32))
            if len(unique_keys) == len(symbols):
                break

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of distinct suffixes."""
        lengths = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._ranks))):
            lengths += (ranks[left + lengths] == ranks[right + lengths]) * 2**level
        return lengths

    def in_order(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort the given suffixes into a suffix array."""
        return suffixes[np.argsort(self._ranks[-1][suffixes])]

    def longest(self, suffixes: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
        """Return the length of each suffix's longest match in a sorted array of other suffixes.

        The longest match is always adjacent to the suffix's insertion point.
        """
        if not len(suffix_array):
            return np.zeros(len(suffixes), np.int64)
        positions = self._places(suffixes, suffix_array)
        return np.maximum(
            *(
                self.between(suffixes, suffix_array.take(idx, mode="clip"))
                for idx in (positions - 1, positions)
            )
        )

    def ranges(
        self, suffixes: np.ndarray, lengths: np.ndarray, suffix_array: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's half-open range in a sorted array of other suffixes where the LCP is >= ``lengths``."""
        lows = self._places(suffixes, suffix_array)
        highs = lows.copy()
        for step in 2 ** np.arange(len(suffix_array).bit_length())[::-1]:
            for bounds, delta, idx in (
                (lows, -step, lows - step),
                (highs, step, highs + step - 1),
            ):
                matches = (
                    self.between(suffixes, suffix_array.take(idx, mode="clip"))
                    >= lengths
                )
                bounds[matches & (idx >= 0) & (idx < len(suffix_array))] += delta
        return lows, highs

    def _places(self, suffixes: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._ranks[-1][suffix_array], self._ranks[-1][suffixes])
