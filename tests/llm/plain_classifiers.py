"""End-to-end Python reference implementations of the toxicity and quality classifiers, independent of the library."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash


def find_maximal_segments(scores, start, end):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides of it."""
    positive_indices = [i for i in range(start, end) if scores[i] > 0]
    ranges = [
        (low, high + 1)
        for low in positive_indices
        for high in positive_indices
        if low <= high
    ]
    score, _, low, high = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in ranges), default=(0, 0, 0, 0)
    )
    if score <= 0:
        return []
    return [
        *find_maximal_segments(scores, start, low),
        (low, high, score),
        *find_maximal_segments(scores, high, end),
    ]


class ReferenceToxicityClassifier:
    """Toxicity classifier trained on (text, label) pairs. ``evidence`` holds their out-of-fold scores and labels."""

    def __init__(self, examples):
        examples = [
            (text, label, xxhash.xxh64_intdigest(text.encode(), 42) % 4)
            for text, label in examples
            if text
        ]
        self._uses = {}
        for text, label, fold in examples:
            words = self._words(text)
            padded = [None] * 3 + words + [None] * 3
            for i in map(words.index, set(words)):
                occurrence = (words[i], tuple(padded[i : i + 7]), label)
                self._uses[occurrence] = min(fold, self._uses.get(occurrence, fold))
        self._log_odds = {fold: self._learn(fold) for fold in (None, 0, 1, 2, 3)}

        negatives = [
            self._segments(text, fold) for text, label, fold in examples if not label
        ]
        max_scores = [
            max((score for *_, score in segments), default=0)
            for _, segments in negatives
        ]
        self.decay = min(math.pi / math.sqrt(6) / max(np.std(max_scores), 1e-9), 1)
        self.log_rate = (
            self.decay * np.mean(max_scores)
            - np.euler_gamma
            - np.mean([math.log(n + 50) for n, _ in negatives])
        )
        self.evidence = [
            (self.judge(text, fold)[0], label) for text, label, fold in examples
        ]

    def judge(self, text, holdout_fold=None):
        """Return the text's evidence score and its significant passages as (start, end, log-odds, p-value)."""
        word_count, segments = self._segments(text, holdout_fold)

        def e_value(score):
            return (
                math.exp(self.log_rate)
                * (word_count + 50)
                * math.exp(-self.decay * score)
            )

        significant = [segment for segment in segments if e_value(segment[2]) < 1]
        selected_scores = [score for *_, score in significant] or [
            max((score for *_, score in segments), default=0)
        ]
        passages = [
            (*segment, 1 - math.exp(-e_value(segment[2]))) for segment in significant
        ]
        return -sum(math.log(e_value(score)) for score in selected_scores), passages

    @staticmethod
    def _words(text):
        normalized = re.sub("[\x80-\xbf -⁯　-〿]", " ", text).lower()
        return re.findall(rb"[0-9a-z\x80-\xff]+", normalized.encode())

    @staticmethod
    def _terms(word):
        return {("word", word), *(("stem", word[:length]) for length in range(4, 9))}

    def _learn(self, holdout_fold):
        counts = defaultdict(lambda: np.zeros(2))
        totals = np.zeros(2)
        for (word, _, label), fold in self._uses.items():
            if fold != holdout_fold:
                totals[label] += 1
                for term in self._terms(word):
                    counts[term][label] += 1
        prior = (totals + 1) / (totals.sum() + 2)

        def passes_g_test(kind, observed):
            null_weights = prior * [1, 6 if kind == "stem" else 2]
            expected = observed.sum() * null_weights / null_weights.sum()
            return (
                observed[1] > expected[1]
                and 2
                * sum(n * math.log(n / e) for n, e in zip(observed, expected) if n)
                > 10.8
            )

        selected = {
            term: observed
            for term, observed in counts.items()
            if passes_g_test(term[0], observed)
        }
        word_counts = [
            observed for (kind, _), observed in selected.items() if kind == "word"
        ]
        selected["other"] = totals - sum(word_counts)
        likelihoods = {
            term: (observed + 2 * prior) / (totals + 2 * prior * (len(word_counts) + 1))
            for term, observed in selected.items()
        }
        return {
            term: math.log(toxic / clean)
            for term, (clean, toxic) in likelihoods.items()
        }

    def _segments(self, text, holdout_fold):
        words = self._words(text)
        log_odds = self._log_odds[holdout_fold]
        scores = [
            (
                0
                if word == prev_word
                else max(
                    log_odds.get(term, log_odds["other"]) for term in self._terms(word)
                )
            )
            for prev_word, word in zip([None, *words], words)
        ]
        return len(words), find_maximal_segments(scores, 0, len(scores))


def mixed(value):
    """Apply the SplitMix64 finalizer."""
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def word_hash(word):
    if len(word) > 32:
        return xxhash.xxh64_intdigest(word)
    value = mixed(len(word))
    for start in range(0, len(word), 8):
        value = mixed(value ^ int.from_bytes(word[start : start + 8], "little"))
    return value


def shape_hash(word):
    shape = re.sub(
        rb"[A-Z]", b"A", re.sub(rb"[0-9]", b"0", re.sub(rb"[a-z\x80-\xff]", b"a", word))
    )
    return mixed(
        int.from_bytes(
            [min(len(word) // 4, 3), shape[0], shape[len(word) // 2], shape[-1]], "big"
        )
    )


def l2_normalize(vector):
    return np.array(vector) / np.linalg.norm(vector)


def extract_quality_features(text):
    words = text.encode().split()
    feature_groups, stats = [], []
    for hash_fn, n_buckets in ((word_hash, 512), (shape_hash, 256)):
        counts = Counter(hash_fn(word) % n_buckets for word in words)
        feature_groups.append(
            l2_normalize([math.sqrt(counts[bucket]) for bucket in range(n_buckets)])
        )
    for length in (1, 2, 5):
        ngrams = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        stats.append(1 - len(set(ngrams)) / len(ngrams) if ngrams else 0)
    stats.append(min(math.log2(len(words) + 1) / 8, 1))
    return np.hstack(
        [
            *feature_groups,
            l2_normalize(
                [
                    max(1 - abs(7 * stat - knot), 0)
                    for stat in stats
                    for knot in range(8)
                ]
            ),
        ]
    )


def compute_quality_scores(examples, texts, n_components, n_neighbours):
    """Score each text by weighted k-NN in LSA space, trained on (text, label) pairs with distinct texts."""
    features = np.array([extract_quality_features(text) for text, _ in examples])
    idf = 1 + np.log((1 + len(features)) / (1 + (features > 0).sum(axis=0)))
    components = np.linalg.svd([l2_normalize(row * idf) for row in features]).Vh[
        :n_components
    ]
    train_vectors = [
        (l2_normalize(components @ (row * idf)), label)
        for row, (_, label) in zip(features, examples)
    ]
    scores = []
    for text in texts:
        latent = l2_normalize(components @ (extract_quality_features(text) * idf))
        nearest = sorted((latent @ vector, label) for vector, label in train_vectors)[
            -n_neighbours:
        ]
        scores.append(
            sum(cosine**8 * label for cosine, label in nearest)
            / sum(cosine**8 for cosine, _ in nearest)
        )
    return scores
