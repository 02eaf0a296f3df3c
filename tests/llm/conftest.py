"""Shared data directory fixtures for the corpus tests."""

import os

import pytest

from tests.llm.corpora import read_texts, make_texts_with_duplicates, write_corpus


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, small_dir):
    """Write a corpus of the sample documents plus synthetic edge cases and duplicates."""
    return write_corpus(
        tmp_path_factory.mktemp("mixed"),
        make_texts_with_duplicates() + read_texts(small_dir),
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
