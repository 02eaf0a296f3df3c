"""Text quality scoring by weighted k-nearest-neighbour voting in a latent semantic space."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerolag.llm.arrays import (
    changes,
    from_binary,
    offsets_to_row_indices,
    to_binary_array,
)
from aerolag.llm.batches import ColumnBatch, add_batch_columns
from aerolag.llm.examples import sample_labelled_docs
from aerolag.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    mix64,
    split_words,
    valid_window_mask,
    rolling_hashes,
)

MAX_EXAMPLES = 8192
LATENT_DIMENSIONS = 64
NUM_NEIGHBOURS = 9

_WORD_TERMS, _SHAPE_TERMS, _LEVELS = 512, 256, 8
_NGRAM_SIZES = (1, 2, 5)
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _LEVELS * (len(_NGRAM_SIZES) + 1)
# Votes are weighted by cosine similarity raised to this power, so one close neighbour outweighs several distant ones.
_VOTE_SHARPNESS = 8
_BLOCK_ROWS = 256
# Maps each byte to its word-shape class: a for lower case and non-ASCII, A for upper case, 0 for digits.
_BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint64)
_BYTE_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")
_BYTE_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPE_TABLE[ord("a") : ord("z") + 1] = _BYTE_SHAPE_TABLE[0x80:] = ord("a")


@dataclass(frozen=True)
class QualityModel:
    """A kNN model: the term-to-latent-space ``projection`` and the examples' unit ``vectors`` and ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(
        self, docs: DataFrame, text: str = "text", neighbours: int = NUM_NEIGHBOURS
    ) -> DataFrame:
        """Add a ``quality`` column from 0 to 1: the similarity-weighted mean label of the nearest examples.

        Each full text is compared with every example by brute force, in blocks and without a shuffle. Examples tied
        with the last neighbour also vote. Texts that are null, have no words or are similar to no example score 0. The
        score depends only on the text, so duplicate rows get equal scores. A 20 MB text needs about 300 MB of memory.
        """
        if neighbours < 1:
            raise ValueError(f"At least one neighbour must vote, got {neighbours}")
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.projection, self.vectors, self.labels)
        )
        return add_batch_columns(
            docs,
            [text],
            "quality double",
            lambda: partial(_predict_knn_scores, *broadcast_model.value, neighbours),
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = LATENT_DIMENSIONS,
) -> QualityModel:
    """Fit the model on at most ``max_examples`` documents labelled 0 or 1 in ``labels``.

    The latent space is spanned by the leading singular vectors of the examples' TF-IDF matrix. Apart from the
    projection, the model stores at most ``max_examples * dimensions`` values, which bounds its broadcast size. Examples
    with identical term vectors are merged and their labels averaged, so duplicates cannot dominate a neighbourhood.
    With no examples, the model scores every text 0.
    """
    examples = sample_labelled_docs(docs, labels, label, max_examples, doc_id, text)
    featurized = add_batch_columns(
        examples, ["text"], "terms binary", lambda: _pack_term_frequencies
    )
    deduplicated = featurized.groupBy("terms").avg("label").toArrow().sort_by("terms")
    term_freqs = (
        from_binary(deduplicated["terms"].combine_chunks())
        .values.view(np.float32)
        .reshape(-1, _NUM_TERMS)
    )

    idf = 1 + np.log((1 + len(term_freqs)) / (1 + np.count_nonzero(term_freqs, axis=0)))
    tfidf = _normalize_rows(term_freqs * idf)
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = idf[:, None] * eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]
    return QualityModel(
        projection,
        _normalize_rows(term_freqs @ projection),
        deduplicated.column(1).to_numpy(),
    )


def _compute_term_frequencies(texts: pa.Array) -> np.ndarray:
    """Compute three equally weighted feature groups: words, word shapes, and binned repetition and length metrics."""
    words = split_words(texts, NON_SPACE)
    row_indices = offsets_to_row_indices(words.offsets)
    hashes = words.hashes()

    def compute_sqrt_counts(term_hashes: np.ndarray, num_buckets: int) -> np.ndarray:
        flat_indices = row_indices * num_buckets + (
            term_hashes & (num_buckets - 1)
        ).astype(np.int64)
        return np.sqrt(
            np.bincount(flat_indices, minlength=len(texts) * num_buckets).reshape(
                -1, num_buckets
            )
        )

    metrics = [
        _repeated_ngram_fraction(hashes, row_indices, words.offsets, ngram_size)
        for ngram_size in _NGRAM_SIZES
    ]
    metrics.append(np.minimum(np.log2(words.counts + 1) / _LEVELS, 1))
    # Soft binning: each metric, from 0 to 1, is linearly interpolated between its two nearest bins.
    bin_weights = 1 - np.abs(
        np.column_stack(metrics)[:, :, None] * (_LEVELS - 1) - np.arange(_LEVELS)
    )
    structure_features = (
        np.maximum(bin_weights, 0).reshape(len(texts), -1) * (words.counts > 0)[:, None]
    )
    feature_groups = [
        compute_sqrt_counts(hashes, _WORD_TERMS),
        compute_sqrt_counts(_hash_word_shapes(words), _SHAPE_TERMS),
        structure_features,
    ]
    return np.hstack(
        [_normalize_rows(group) for group in feature_groups], dtype=np.float32
    )


def _hash_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's bucketed length and the character classes of its first, middle and last byte."""
    shapes = np.minimum((words.ends - words.starts) // 4, 3).astype(np.uint64)
    for positions in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        shapes = shapes << 8 | _BYTE_SHAPE_TABLE[words.data[positions]]
    return mix64(shapes)


def _repeated_ngram_fraction(
    hashes: np.ndarray, row_indices: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the fraction of each text's word n-grams that duplicate an earlier n-gram."""
    positions = np.flatnonzero(valid_window_mask(offsets, ngram_size))
    keys = np.sort(
        row_indices[positions] << 40
        | (rolling_hashes(hashes, ngram_size)[positions] >> 24).astype(np.int64)
    )
    duplicate_counts = np.bincount(
        keys[~changes(keys)] >> 40, minlength=len(offsets) - 1
    )
    return duplicate_counts / np.maximum(np.diff(offsets) - ngram_size + 1, 1)


def _pack_term_frequencies(texts: pa.Array) -> ColumnBatch:
    return {
        "terms": to_binary_array(
            _compute_term_frequencies(texts), np.arange(len(texts) + 1)
        )
    }


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)


def _predict_knn_scores(
    projection: np.ndarray,
    examples: np.ndarray,
    labels: np.ndarray,
    neighbours: int,
    texts: pa.Array,
) -> ColumnBatch:
    scores = np.zeros(len(texts))
    kth_index = max(len(examples) - neighbours, 0)
    for start in range(0, len(texts) if len(examples) else 0, _BLOCK_ROWS):
        similarities = (
            _normalize_rows(
                _compute_term_frequencies(texts[start : start + _BLOCK_ROWS])
                @ projection
            )
            @ examples.T
        )
        kth_similarity = np.partition(similarities, kth_index, axis=1)[:, kth_index]
        row_indices, neighbour_indices = np.divmod(
            np.flatnonzero(
                similarities > np.maximum(kth_similarity - 1e-12, 0)[:, None]
            ),
            len(examples),
        )
        weights = similarities[row_indices, neighbour_indices] ** _VOTE_SHARPNESS
        total_weight, positive_weight = (
            np.bincount(row_indices, votes, len(similarities))
            for votes in (weights, weights * labels[neighbour_indices])
        )
        scores[start : start + _BLOCK_ROWS] = positive_weight / np.maximum(
            total_weight, 1e-300
        )
    # Round because floating-point error in the matrix product depends on a row's position within its block.
    return {"quality": scores.round(9)}
