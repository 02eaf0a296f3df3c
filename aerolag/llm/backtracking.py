"""Linear-time byte-pair encoding (BPE) of a single word, using backtracking instead of applying merges in order.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that the pair's
concatenated text encodes to exactly those two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). This sequence is unique for a given text, so it can be found by a left-to-right, longest-match-first search.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import ahocorasick

_NO_TOKEN = -1
_MAX_CACHED_PAIRS = 500_000


class BacktrackingEncoder:
    """BPE word encoder built from a token-to-ID mapping and a list of merges in rank order."""

    def __init__(self, ids: Mapping[str, int], merges: Sequence[tuple[str, str]]):
        self._size = max(ids.values()) + 1
        self._never = len(merges)
        self._ranks = {
            ids[left] * self._size + ids[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._made_at = [-1] * self._size
        self._halves = [(_NO_TOKEN, _NO_TOKEN)] * self._size
        self._compatible: dict[int, bool] = {}

        # The vocabulary may contain tokens that the merges can never produce.
        reachable = {
            token: token_id for token, token_id in ids.items() if len(token) == 1
        }
        for rank, (left, right) in enumerate(merges):
            is_effective_rank = self._ranks[ids[left] * self._size + ids[right]] == rank
            if (
                is_effective_rank
                and left in reachable
                and right in reachable
                and self._meet(ids[left], ids[right], rank)
            ):
                reachable[left + right] = merged_id = ids[left + right]
                self._made_at[merged_id], self._halves[merged_id] = rank, (
                    ids[left],
                    ids[right],
                )

        self._lengths, self._shorter = [0] * self._size, [_NO_TOKEN] * self._size
        self._automaton = ahocorasick.Automaton()
        for token, token_id in reachable.items():
            prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
            self._shorter[token_id] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable),
                _NO_TOKEN,
            )
            self._lengths[token_id] = len(token)
            self._automaton.add_word(token, (len(token) - 1, token_id))
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Encode a word as BPE token IDs. Every character in the word must be in the vocabulary."""
        longest_match = [_NO_TOKEN] * (len(word) + 1)
        for end_index, (offset, token) in self._automaton.iter(word):
            longest_match[end_index - offset] = token

        lengths = self._lengths
        longest_prefix = self._shorter
        pair_cache = self._compatible
        vocab_size = self._size
        tokens = []
        dead_ends = set()
        position = 0
        token = longest_match[0]
        while position < len(word):
            if token == _NO_TOKEN:
                # Backtrack. Only one valid sequence reaches this position, so it never needs to be revisited.
                dead_ends.add(position)
                token = tokens.pop()
                position -= lengths[token]
            elif position + lengths[token] not in dead_ends:
                is_compatible = (
                    pair_cache.get(tokens[-1] * vocab_size + token) if tokens else True
                )
                if (
                    is_compatible
                    or is_compatible is None
                    and self._check_pair(tokens[-1], token)
                ):
                    tokens.append(token)
                    position += lengths[token]
                    token = longest_match[position]
                    continue
            token = longest_prefix[token]
        return tokens

    def _check_pair(self, left: int, right: int) -> bool:
        """Compute and cache whether a token pair is compatible. The full table is too large to precompute."""
        if len(self._compatible) >= _MAX_CACHED_PAIRS:
            self._compatible.clear()
        is_compatible = self._compatible[left * self._size + right] = self._meet(
            left, right, self._never
        )
        return is_compatible

    def _meet(self, left: int, right: int, rank: int) -> bool:
        """Return whether applying the merges before ``rank`` to the concatenated text yields exactly these two tokens.

        Undoes each token's merges in reverse order, checking that no merge across the boundary would have applied first.
        """
        while self._ranks.get(left * self._size + right, self._never) >= rank:
            if self._made_at[left] > self._made_at[right]:
                rank = self._made_at[left]
                left = self._halves[left][1]
            elif self._made_at[right] >= 0:
                # Equal-rank merges apply left to right, so the boundary merge wins a tie with the right token's merge.
                rank = self._made_at[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False
