"""Vectorized word tokenization and hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from aerolag.llm.arrays import slice_byte_ranges, from_binary, to_list_array

# An alphabet is a 256-entry lookup table that flags the byte values that can be part of a word.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class TokenizedTexts(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words from ``offsets[t]`` to ``offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def column(self) -> pa.Array:
        """Return all words as a binary column."""
        return slice_byte_ranges(self.data, self.starts, self.ends)

    def joined(self) -> pa.Array:
        """Return each text's words joined by single spaces, as a binary column."""
        return pc.binary_join(to_list_array(self.column(), self.offsets), b" ")

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed from all of its bytes and nothing else."""
        uint64_view = self._eight_bytes_at()
        lengths = self.ends - self.starts
        hashes = mix64(lengths.astype(np.uint64))
        active = np.arange(len(lengths))
        for byte_offset in range(0, _LONG_WORD_BYTES, 8):
            remaining = lengths[active] - byte_offset
            block = (
                uint64_view[self.starts[active] + byte_offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[active] = mix64(hashes[active] ^ block)
            active = active[remaining > 8]
        for word_index in active:
            hashes[word_index] = xxhash.xxh64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer. Shorter words are zero-padded."""
        return (
            self._eight_bytes_at()[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, 8)]
        )

    def _eight_bytes_at(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))


def split_words(
    texts: pa.Array, alphabet: bytes, lower: bool = False
) -> TokenizedTexts:
    """Tokenize each text into maximal runs of bytes in ``alphabet``. ``lower`` lowercases ASCII letters only."""
    data, text_offsets = from_binary(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    in_word = np.frombuffer(raw.translate(alphabet), bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return TokenizedTexts(
        np.frombuffer(raw, np.uint8),
        starts,
        ends,
        np.searchsorted(starts, text_offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values. Each input bit affects all output bits, without collisions."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def rolling_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a polynomial hash of each window of ``length`` symbols, built by doubling in about log2(length) passes."""
    if len(symbols) < length:
        return np.empty(0, np.uint64)
    symbol_hashes = (symbols.astype(np.uint64) + 1) * _FIRST_MIX
    hashes, window_size = symbol_hashes, 1
    for bit in bin(length)[3:]:
        hashes = (
            hashes[:-window_size] * pow(_BASE, window_size, 2**64)
            + hashes[window_size:]
        )
        window_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * _BASE + symbol_hashes[window_size:]
            window_size += 1
    return hashes


def valid_window_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the `rolling_hashes` windows that do not cross a row boundary."""
    sizes = np.diff(offsets)
    valid_counts = np.maximum(sizes - length + 1, 0)
    mask = np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([valid_counts, sizes - valid_counts]).ravel(),
    )
    return mask[: max(offsets[-1] - length + 1, 0)]
