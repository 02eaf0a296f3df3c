"""Detect toxic passages as high-scoring segments of per-word log-odds.

Each word is scored by its log-odds of appearing in a toxic text, smoothed with a Dirichlet prior (Monroe et al.,
"Fightin' Words", 2008). The best segment score of a clean text of ``n`` words then follows an extreme-value (Gumbel)
distribution: about ``K n exp(-lambda S)`` segments reach score ``S`` by chance (Karlin and Altschul, 1990 and 1993).
As a result, a short insult is not diluted by a long text, and a long text is not penalised for its length.

An inflected insult has many forms, each of them rare. To handle this, stems (the first few bytes of a word) are also
counted, and each word takes the maximum of its own score and those of its stems.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.llm.arrays import Ragged, changes, offsets_to_row_indices
from aerolag.llm.batches import ColumnBatch, add_batch_columns, flat_map_slices
from aerolag.llm.examples import sample_labelled_docs
from aerolag.llm.segments import find_segments_above
from aerolag.llm.storage import materialize, materialize_with_total
from aerolag.llm.words import ALPHANUMERIC, split_words, rolling_hashes

MAX_EXAMPLES = 20_000
MAX_MODEL_BYTES = 256 * 2**20

_NUM_FOLDS = 4
_CONTEXT_WORDS = 3
# 8 bytes each for the term, its is_stem flag, and its count per fold and label.
_BYTES_PER_TERM = 8 * (2 + 2 * _NUM_FOLDS)
# Dirichlet prior pseudo-count per word, split between the classes in proportion to their sizes.
_PRIOR_COUNT = 2.0
# Differences in language and topic alone can make a word this many times as likely in toxic examples.
_TOPIC_ODDS_THRESHOLD = 2.0
# A stem aggregates many words, so it picks up those differences more reliably and needs a higher threshold.
_STEM_TOPIC_ODDS_THRESHOLD = 6.0
# Stems are the first four to eight bytes of a word.
_STEM_MASKS = [*(2 ** (8 * length) - 1 for length in range(4, 8)), -1]
# Minimum likelihood-ratio statistic for a term to significantly exceed its odds threshold (p is about 1 in 2,000).
_SIGNIFICANCE_THRESHOLD = 10.8
# Edge correction added to each text's word count, since the extreme-value distribution fails for very short texts.
_EDGE_WORDS = 50
# Latin-1 symbols, general punctuation and CJK punctuation.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"
_TOXICITY_SCHEMA = """n_words long, best_segment double, evidence double,
             passages array<struct<start long, end long, log_odds double, p_value double>>"""


class WordScores(NamedTuple):
    """Log-odds lookup table for sorted terms (word hashes and stems). The last value is the out-of-vocabulary score."""

    terms: np.ndarray
    log_odds: np.ndarray

    def of(self, hashes: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        """Return each word's score, given its hash and packed byte prefix."""
        return np.max(
            [
                self._look_up(hashes),
                *(self._look_up(prefixes & mask) for mask in _STEM_MASKS),
            ],
            axis=0,
        )

    def _look_up(self, terms: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self.terms, terms)
        return self.log_odds[
            np.where(np.append(self.terms, 0)[positions] == terms, positions, -1)
        ]


class GumbelParams(NamedTuple):
    """Parameters lambda and ln K of the Gumbel distribution of best segment scores in clean texts."""

    decay: float = 1.0
    log_rate: float = 0.0


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the null distribution of segment scores, and a logistic calibration from evidence to probability."""

    words: WordScores
    law: GumbelParams
    slope: float
    intercept: float

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Scan each full text and add its toxic passages and toxicity score, in a single pass with no shuffle.

        - ``n_words`` and ``best_segment``, the maximum sum of log-odds over consecutive words.
        - ``passages``: every maximal segment expected less than once by chance in a text of this length, as a half-open
          word range with its log-odds and p-value.
        - ``evidence``: the sum of the passages' normalised scores, or that of the best segment if there are none.
        - ``toxicity``: the probability of label 1 given the evidence, or 0 if the text is null or has no words.

        The result depends only on the text, so duplicate rows get identical results. A 20 MB text needs about 550 MB of
        memory.
        """
        scanned_df = _scan_documents(
            docs, F.make_valid_utf8(text), F.lit(0), [self.words], self.law
        )
        probability = 1 / (
            1 + F.exp(-self.slope * F.asinh("evidence") - self.intercept)
        )
        return scanned_df.withColumn(
            "toxicity", F.when(F.col("n_words") > 0, probability).otherwise(0.0)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    doc_id: str = "doc_id",
    text: str = "text",
    max_examples: int = MAX_EXAMPLES,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_examples`` documents labelled 0 or 1 in ``labels``.

    Every discriminative word and stem gets a score. The term table's size is checked before it is collected and
    broadcast, and exceeding ``max_model_bytes`` raises ``ValueError``. Calibration uses out-of-fold word scores.

    If either class is missing, the model scores every text 0. An insult only counts once it appears in several toxic
    examples, so training needs a few dozen of them. Warns if the model is too weak to give any of its own toxic
    examples a probability above 0.5.
    """
    examples = sample_labelled_docs(docs, labels, label, max_examples, doc_id, text)
    examples = examples.withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).cast("int")
    )
    terms, is_stem, counts, totals = _count_terms(examples, max_model_bytes)
    if not totals.sum(axis=0).all():
        return ToxicityModel(
            WordScores(np.empty(0, np.int64), np.zeros(1)),
            GumbelParams(),
            0.0,
            -math.inf,
        )

    def fit_word_scores(folds: np.ndarray) -> WordScores:
        return _log_odds(
            terms, is_stem, counts[:, folds].sum(axis=1), totals[folds].sum(axis=0)
        )

    out_of_fold_scores = [
        fit_word_scores(np.arange(_NUM_FOLDS) != fold) for fold in range(_NUM_FOLDS)
    ]
    gumbel = _fit_gumbel(
        _scan_documents(
            examples.filter("label = 0"),
            "text",
            "fold",
            out_of_fold_scores,
            GumbelParams(),
        )
    )
    scored_df = _scan_documents(
        examples, "text", "fold", out_of_fold_scores, gumbel
    ).select(F.asinh("evidence"), "label")
    evidence, is_toxic = np.array(sorted(scored_df.collect())).T
    slope, intercept = _fit_logistic_calibration(evidence, is_toxic)
    if (slope * evidence + intercept)[is_toxic == 1].max() <= 0:
        warnings.warn(
            f"The model flags none of its {is_toxic.sum():.0f} toxic examples; it needs more",
            stacklevel=2,
        )
    return ToxicityModel(
        fit_word_scores(np.arange(_NUM_FOLDS)), gumbel, slope, intercept
    )


def _hash_words(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Tokenise the texts and return the word hashes per text and a flat array of the words' packed byte prefixes."""
    words = split_words(
        pc.utf8_lower(
            pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " ")
        ),
        ALPHANUMERIC,
    )
    return Ragged(words.hashes().view(np.int64), words.offsets), words.heads().view(
        np.int64
    )


def _first_word_occurrences(examples: pa.RecordBatch) -> ColumnBatch:
    """Return the first occurrence of each word in each text, with a hash of its context window."""
    words, prefixes = _hash_words(examples["text"])
    row_indices = offsets_to_row_indices(words.offsets)
    first_positions = np.unique(words.values + row_indices, return_index=True)[1]
    padded = np.insert(words.values, np.repeat(words.offsets, _CONTEXT_WORDS), 0)
    context_hashes = rolling_hashes(padded, 2 * _CONTEXT_WORDS + 1)[
        first_positions + row_indices[first_positions] * _CONTEXT_WORDS
    ]
    return {
        "term": words.values[first_positions],
        "head": prefixes[first_positions],
        "context": context_hashes.astype(np.int32),
        "label": examples["label"].take(row_indices[first_positions]),
        "fold": examples["fold"].take(row_indices[first_positions]),
    }


def _count_terms(
    examples: DataFrame, max_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted candidate terms, their is-stem flags, and their counts and the word totals by fold and label.

    Each word is counted once per text, and first occurrences with the same context and label are deduplicated across
    texts. This stops duplicate texts and boilerplate from making ordinary words look toxic. A stem's count is the sum
    over its words.
    """
    occurrences_df = flat_map_slices(
        examples,
        "term long, head long, context int, label int, fold int",
        _first_word_occurrences,
    )
    deduped_df = occurrences_df.groupBy("term", "head", "context", "label").agg(
        F.min("fold").alias("fold")
    )
    count_filters = {
        f"n_{fold}_{label}": f"fold = {fold} AND label = {label}"
        for fold in range(_NUM_FOLDS)
        for label in (0, 1)
    }
    count_exprs = [
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in count_filters.items()
    ]
    words_df = materialize(deduped_df.groupBy("term", "head").agg(*count_exprs))
    totals = np.reshape(
        words_df.agg(*[F.zeroifnull(F.sum(name)) for name in count_filters]).first(),
        (_NUM_FOLDS, 2),
    )
    stem = F.explode(
        F.array_distinct(
            F.array([F.col("head").bitwiseAND(mask) for mask in _STEM_MASKS])
        )
    )
    stems_df = (
        words_df.withColumn("term", stem)
        .groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in count_filters])
    )
    counts_df = words_df.select(
        "term", F.lit(0).alias("is_stem"), *count_filters
    ).union(stems_df.select("term", F.lit(1), *count_filters))

    toxic_rate = float(totals[:, 1].sum() / max(totals.sum(), 1))
    n_clean, n_toxic = (
        sum(F.col(f"n_{fold}_{label}") for fold in range(_NUM_FOLDS))
        for label in (0, 1)
    )
    chi_squared = F.try_divide(
        (n_toxic - (n_clean + n_toxic) * toxic_rate) ** 2,
        (n_clean + n_toxic) * toxic_rate * (1 - toxic_rate),
    )
    candidates_df = counts_df.filter(
        (n_toxic > (n_clean + n_toxic) * toxic_rate)
        & (chi_squared > _SIGNIFICANCE_THRESHOLD / 2)
        & (n_toxic > 1)
    )
    candidates_df, size_bytes = materialize_with_total(
        candidates_df, F.lit(_BYTES_PER_TERM)
    )
    if size_bytes > max_bytes:
        raise ValueError(
            f"The telling terms take {size_bytes} bytes; raise max_model_bytes or lower max_examples"
        )
    table = np.column_stack(
        [
            column.to_numpy()
            for column in candidates_df.toArrow().sort_by("term").columns
        ]
    )
    return (
        table[:, 0],
        table[:, 1] == 1,
        table[:, 2:].reshape(-1, _NUM_FOLDS, 2),
        totals,
    )


def _log_odds(
    terms: np.ndarray, is_stem: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> WordScores:
    """Score the terms significantly over-represented in toxic texts, pooling all other words into a single bucket."""
    class_priors = (totals + 1) / (totals.sum() + 2)
    null_weights = class_priors * np.where(
        is_stem[:, None], [1, _STEM_TOPIC_ODDS_THRESHOLD], [1, _TOPIC_ODDS_THRESHOLD]
    )
    expected = (
        np.maximum(counts.sum(axis=1, keepdims=True), 1)
        * null_weights
        / null_weights.sum(axis=1, keepdims=True)
    )
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    is_significant = (counts[:, 1] > expected[:, 1]) & (
        g_statistic > _SIGNIFICANCE_THRESHOLD
    )
    # Stems would double-count the same occurrences, so only whole words contribute to the totals.
    word_counts = counts[is_significant & ~is_stem]
    posterior = (
        np.vstack([counts[is_significant], totals - word_counts.sum(axis=0)])
        + _PRIOR_COUNT * class_priors
    )
    log_p_clean, log_p_toxic = np.log(
        posterior / (totals + (len(word_counts) + 1) * _PRIOR_COUNT * class_priors)
    ).T
    return WordScores(terms[is_significant], log_p_toxic - log_p_clean)


def _scan_documents(
    docs: DataFrame,
    text: Column | str,
    table_index: Column | str,
    scores: list[WordScores],
    law: GumbelParams,
) -> DataFrame:
    """Scan each text for toxic passages, using the table in ``scores`` selected by the row's ``table_index``."""
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(
        [tuple(table) for table in scores]
    )
    return add_batch_columns(
        docs,
        [text, table_index],
        _TOXICITY_SCHEMA,
        lambda: partial(
            _find_toxic_passages,
            [WordScores(*table) for table in broadcast_scores.value],
            law,
        ),
    )


def _find_toxic_passages(
    scores: list[WordScores], law: GumbelParams, texts: pa.Array, choices: pa.Array
) -> ColumnBatch:
    words, prefixes = _hash_words(texts)
    row_indices = offsets_to_row_indices(words.offsets)
    # Consecutive repeats of a word add no evidence, so only the first is scored.
    is_run_start = changes(words.values) | changes(row_indices)
    log_odds = Ragged(np.zeros(len(row_indices)), words.offsets)
    for table_index, table in enumerate(scores):
        mask = is_run_start & (choices.to_numpy() == table_index)[row_indices]
        log_odds.values[mask] = table.of(words.values[mask], prefixes[mask])
    # Per-text score that one segment is expected to exceed by chance (E-value of 1).
    thresholds = (law.log_rate + np.log(words.lengths + _EDGE_WORDS)) / law.decay
    result = {
        "n_words": words.lengths,
        "best_segment": [],
        "evidence": [],
        "passages": [],
    }
    for row, threshold in enumerate(thresholds.tolist()):
        best_score, segments = find_segments_above(log_odds.row(row), threshold)
        normalized_scores = [
            law.decay * (score - threshold) for _, _, score in segments
        ]
        result["best_segment"].append(best_score)
        result["evidence"].append(
            sum(normalized_scores) if segments else law.decay * (best_score - threshold)
        )
        result["passages"].append(
            [
                (*segment, -math.expm1(-math.exp(-x)))
                for segment, x in zip(segments, normalized_scores)
            ]
        )
    return result


def _fit_gumbel(clean_df: DataFrame) -> GumbelParams:
    """Fit a Gumbel distribution by the method of moments. Lambda is 1 for exact log-odds; word dependence lowers it."""
    best_scores, n_words = np.array(
        sorted(clean_df.select("best_segment", "n_words").collect())
    ).T
    decay = 1 / max(best_scores.std() * math.sqrt(6) / math.pi, 1)
    return GumbelParams(
        float(decay),
        float(
            decay * best_scores.mean()
            - np.euler_gamma
            - np.log(n_words + _EDGE_WORDS).mean()
        ),
    )


def _fit_logistic_calibration(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Return the slope and intercept of a logistic regression. A small L2 penalty keeps them finite on separable data.

    Some texts are labelled toxic for reasons that no passage explains. Expectation-maximisation estimates this label
    noise and discounts it, so that it does not flatten the curve.
    """
    design_matrix = np.column_stack([evidence, np.ones(len(evidence))])
    weights = np.zeros(2)
    l2_penalty = 0.1
    noise_rate = labels.mean() / 10
    for _ in range(100):
        probs = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        soft_labels = (
            labels * probs / np.maximum(probs + noise_rate * (1 - probs), 1e-300)
        )
        noise_rate = (labels - soft_labels).sum() / max((1 - soft_labels).sum(), 1)
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, design_matrix.T @ (soft_labels - probs) - l2_penalty * weights
        )
        weights += step / max(np.abs(step).max(), 1)
    return float(weights[0]), float(weights[1])
