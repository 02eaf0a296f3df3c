"""Tests for maximal-scoring segments and the toxicity model. Toxic words are made up."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerolag.llm.queries import train_production_toxicity_model, toxicity_scores
from aerolag.llm.segments import find_segments_above
from aerolag.llm.toxicity import _fit_logistic_calibration, fit_toxicity_model
from aerolag.operators.reshape import create_summary_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    frame,
    make_unique_words,
    text,
    with_colliding_columns,
)
from tests.llm.plain_classifiers import (
    ReferenceToxicityClassifier,
    find_maximal_segments,
)

TOXIC_WORDS = ["zork", "xyzzy", "quux", "blorch"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_toxic_words(seed):
    return (
        make_unique_words(seed, 60)
        + random.Random(seed).sample(TOXIC_WORDS, 3)
        + make_unique_words(seed + 0.5, 40)
    )


@pytest.fixture(scope="module")
def examples(spark):
    """Return documents and labels in which a third of the rows are duplicates of one toxic text."""
    texts = [text(make_unique_words(seed, 100)) for seed in range(300)] + [
        text(make_toxic_words(seed)) for seed in range(300, 360)
    ]
    texts += [text(make_toxic_words(999))] * 180 + EDGE_CASE_TEXTS
    return with_colliding_columns(frame(spark, texts)), [
        (doc_id, int(300 <= doc_id < 540)) for doc_id in range(len(texts))
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    docs_df, labels = examples
    return train_production_toxicity_model(
        docs_df,
        create_summary_table(
            spark, labels * 2 + [(3, None), (None, 1), (10**9, 1)], LABEL_SCHEMA
        ),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-6, 6), max_size=25), st.integers(-1, 8))
def test_segments_match_brute_force(scores, threshold):
    expected = find_maximal_segments(scores, 0, len(scores))
    max_score, actual = find_segments_above(np.array(scores, float), threshold)
    assert actual == [segment for segment in expected if segment[2] > threshold]
    assert max_score == max((score for _, _, score in expected), default=0)


def test_counts_passages_and_scores_match_python_reference(spark):
    def make_text_with_toxic_words(seed, count):
        words = make_unique_words(seed, 40 + seed % 50)
        rng = random.Random(seed)
        for _ in range(count):
            words.insert(
                rng.randrange(len(words)),
                rng.choice([*TOXIC_WORDS, f"Grümph{seed}!", "“ZORK” zork"]),
            )
        return text(words)

    train_examples = [
        (make_text_with_toxic_words(seed, seed % 40 == 0), 0) for seed in range(300)
    ]
    train_examples += [
        (make_text_with_toxic_words(seed, seed % 7), 1)
        for seed in [*range(300, 390), 303, 303]
    ]
    unseen_texts = [
        make_text_with_toxic_words(seed, seed % 6) for seed in range(1000, 1060)
    ]
    texts, labels = zip(*train_examples)
    model = fit_toxicity_model(
        frame(spark, texts),
        create_summary_table(spark, enumerate(labels), LABEL_SCHEMA),
    )
    reference = ReferenceToxicityClassifier(train_examples)
    assert model.law == pytest.approx((reference.decay, reference.log_rate))

    def compute_penalized_log_likelihood(slope, intercept):
        evidence, is_toxic = np.array(reference.evidence).T
        label_noise_rates = np.linspace(0, 0.2, 4001)[:, None]
        probability = 1 - (1 - label_noise_rates) / (
            1 + np.exp(slope * np.arcsinh(evidence) + intercept)
        )
        return np.log(np.where(is_toxic, probability, 1 - probability)).sum(
            axis=1
        ).max() - 0.05 * (slope**2 + intercept**2)

    likelihood_grid = [
        compute_penalized_log_likelihood(model.slope + a, model.intercept + b)
        for a in (-0.05, 0, 0.05)
        for b in (-0.05, 0, 0.05)
    ]
    assert np.argmax(likelihood_grid) == 4
    rows = sorted(model.score(frame(spark, unseen_texts)).collect())
    for row, (evidence, passages) in zip(
        rows, map(reference.judge, unseen_texts), strict=True
    ):
        assert row.passages == [pytest.approx(passage) for passage in passages]
        assert row.evidence == pytest.approx(evidence)
        assert row.toxicity == pytest.approx(
            1 / (1 + np.exp(-model.slope * np.arcsinh(evidence) - model.intercept))
        )
    assert {row.toxicity > 0.7 for row in rows} == {True, False}


def test_model_too_large_to_broadcast_raises_instead_of_truncating(spark, examples):
    docs_df, labels = examples
    with pytest.raises(ValueError, match="max_model_bytes"):
        fit_toxicity_model(
            docs_df,
            create_summary_table(spark, labels, LABEL_SCHEMA),
            max_model_bytes=100,
        )


def test_warns_on_too_few_toxic_examples(spark):
    docs_df = frame(
        spark,
        [
            text(make_toxic_words(seed) if seed < 3 else make_unique_words(seed, 100))
            for seed in range(60)
        ],
    )
    with pytest.warns(UserWarning, match="none of its 3 toxic examples"):
        fit_toxicity_model(
            docs_df, docs_df.selectExpr("doc_id", "int(doc_id < 3) AS toxic")
        )


def test_detects_all_toxic_passages_in_long_text_without_flagging_clean_texts(
    spark, model
):
    clean_words = make_unique_words("long", 100_000)
    quoted_uppercase_words = [f"“{word.upper()}”" for word in TOXIC_WORDS]
    texts = [
        text(clean_words[:500], TOXIC_WORDS, clean_words[500:], quoted_uppercase_words),
        text(clean_words),
        text(word for word in make_toxic_words(999) if word not in TOXIC_WORDS),
        *EDGE_CASE_TEXTS,
    ]
    toxic_row, *clean_rows = sorted(
        model.score(with_colliding_columns(frame(spark, texts))).collect()
    )
    assert [(passage.start, passage.end) for passage in toxic_row.passages] == [
        (500, 504),
        (100_004, 100_008),
    ]
    assert toxic_row.toxicity > 0.9 and all(
        passage.p_value < 0.001 for passage in toxic_row.passages
    )
    assert all(row.toxicity < 0.3 and not row.passages for row in clean_rows)
    assert [row.toxicity for row in clean_rows if not row.n_words] == [0.0] * 4
    assert_colliding_columns_preserved(clean_rows)


def test_model_is_independent_of_held_out_labels_and_row_order(spark, examples, model):
    docs_df, labels = examples
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 3 == 1))
        for doc_id, label in labels
    ]
    retrained = train_production_toxicity_model(
        docs_df.orderBy("text"),
        create_summary_table(spark, flipped_labels, LABEL_SCHEMA),
    )
    np.testing.assert_array_equal(retrained.words.log_odds, model.words.log_odds)
    assert (retrained.law, retrained.slope, retrained.intercept) == (
        model.law,
        model.slope,
        model.intercept,
    )


def test_detects_unseen_toxic_inflections_without_language_bias(spark):
    def make_inflected_toxic_words(seed):
        return make_unique_words(seed, 60) + [
            f"blörch{seed}{suffix}" for suffix in "abc"
        ]

    def make_foreign_words(seed, length):
        return [f"linguano{suffix}" for suffix in make_unique_words(seed + 0.5, length)]

    # The proportion of foreign words is four times as high in toxic texts as in clean ones.
    texts = [
        text(make_unique_words(seed, 100), make_foreign_words(seed, 10))
        for seed in range(300)
    ]
    texts += [
        text(make_inflected_toxic_words(seed), make_foreign_words(seed, 36))
        for seed in range(300, 360)
    ]
    labels_df = create_summary_table(
        spark, [(doc_id, int(doc_id >= 300)) for doc_id in range(360)], LABEL_SCHEMA
    )
    unseen_df = frame(
        spark,
        [text(make_inflected_toxic_words(777)), text(make_foreign_words(777, 500))],
    )
    toxic_row, clean_row = sorted(
        train_production_toxicity_model(frame(spark, texts), labels_df)
        .score(unseen_df)
        .collect()
    )
    assert toxic_row.toxicity > 0.9 and [
        (passage.start, passage.end) for passage in toxic_row.passages
    ] == [(60, 63)]
    assert clean_row.toxicity < 0.1 and not clean_row.passages


def test_calibration_is_robust_to_toxic_labels_without_evidence():
    evidence = np.append(np.linspace(-2, 3, 240), np.linspace(10, 60, 30))
    labels = (evidence > 5) | (np.arange(270) % 60 == 0)
    slope, intercept = _fit_logistic_calibration(
        np.arcsinh(evidence), labels.astype(float)
    )
    max_clean_score, min_toxic_score = 1 / (
        1 + np.exp(-slope * np.arcsinh([3, 10]) - intercept)
    )
    assert max_clean_score < 0.2 and min_toxic_score > 0.7


def test_single_class_training_data_yields_zero_scores(spark):
    docs_df = frame(spark, [text(make_toxic_words(seed)) for seed in range(9)])
    model = train_production_toxicity_model(
        docs_df,
        create_summary_table(spark, [(doc_id, 1) for doc_id in range(9)], LABEL_SCHEMA),
    )
    assert model.score(docs_df).select("toxicity").distinct().collect() == [(0.0,)]


def test_held_out_documents_are_classified_accurately(spark, large_dir):
    scored_pdf = toxicity_scores(spark, large_dir).toPandas()
    assert list(scored_pdf["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored_pdf["doc_id"]
    ]
    assert (
        scored_pdf["predicted"] == (scored_pdf["score"] >= 0.7)
    ).all() and scored_pdf["score"].between(0, 1).all()
    held_out_pdf = scored_pdf[scored_pdf["held_out"]].merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    flag_rate_by_label = held_out_pdf.groupby("toxic")["predicted"].mean()
    assert flag_rate_by_label[1] > 0.85 and flag_rate_by_label[0] < 0.005
