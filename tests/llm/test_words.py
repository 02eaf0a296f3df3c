"""Tests for vectorized tokenization and word hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from aerolag.llm.words import ALPHANUMERIC, NON_SPACE, split_words, rolling_hashes
from tests.llm import brute_force

TEXTS = st.lists(
    st.none() | st.text("aZ9 ,\t\x0b\x1c\x00é\u00a0𝔚", max_size=60), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_matches_regex_reference(texts):
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    for words, reference_split in (
        (split_words(column, NON_SPACE), brute_force.spaced_words),
        (split_words(column, ALPHANUMERIC, lower=True), brute_force.alphanumeric_words),
    ):
        assert words.joined().to_pylist() == [
            " ".join(reference_split(text)).encode() for text in texts
        ]
        assert list(words.counts) == [len(reference_split(text)) for text in texts]


def test_word_hash_depends_on_every_byte_and_ignores_adjacent_words():
    words = [
        "x" * i + "y" + "x" * suffix_length
        for i in range(40)
        for suffix_length in (0, 1, 9)
    ] + ["a", "a\x00"]
    hashes, reversed_hashes = (
        split_words(pa.array([" ".join(tokens)]), NON_SPACE).hashes()
        for tokens in (words, words[::-1])
    )
    assert len(set(hashes)) == len(words)
    assert list(hashes) == list(reversed_hashes[::-1])


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 1), max_size=80), st.integers(1, 12))
def test_rolling_hashes_match_iff_windows_are_equal(symbols, window_size):
    windows = [
        tuple(symbols[i : i + window_size])
        for i in range(len(symbols) - window_size + 1)
    ]
    hashes = rolling_hashes(np.array(symbols, np.uint8), window_size).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
