"""Tests for the nearest-neighbour quality classifier. The low-quality texts are synthetic."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from aerolag.llm import quality
from aerolag.llm.quality import fit_quality_model
from aerolag.llm.queries import quality_scores
from aerolag.operators.reshape import create_summary_table
from tests.llm import plain_classifiers
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    frame,
    make_unique_words,
    text,
    with_colliding_columns,
)


def make_low_quality_text(seed):
    return text(f"{word.upper()}$$" for word in make_unique_words(seed, 10) * 8)


@pytest.fixture(scope="module")
def model(spark):
    texts = (
        [text(make_unique_words(seed, 80)) for seed in range(40)]
        + [make_low_quality_text(seed) for seed in range(20)]
        + [make_low_quality_text(0)] * 30
    )
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(90)] + [
        (0, 1),
        (1, None),
        (90, 1),
        (None, 0),
    ]
    docs_df = with_colliding_columns(frame(spark, [*texts, None]))
    return fit_quality_model(
        docs_df,
        create_summary_table(spark, labels, "doc_id long, quality int"),
        dimensions=16,
    )


def test_training_examples_are_deduplicated(model):
    assert model.vectors.shape == (60, 16)
    assert sorted(model.labels) == [0] * 20 + [1] * 40


def test_weighted_knn_votes_match_brute_force(spark, model):
    texts = [
        text(
            make_unique_words(seed, 100 - seed // 3),
            [make_low_quality_text(seed)[: 2 * seed]],
        )
        for seed in range(300)
    ]
    latent_vectors = (
        quality._compute_term_frequencies(pa.array(texts)) @ model.projection
    )
    expected = []
    for vector in latent_vectors:
        cosines = model.vectors @ vector / np.linalg.norm(vector)
        nearest_indices = np.argsort(cosines)[-25:]
        expected.append(
            np.average(
                model.labels[nearest_indices], weights=cosines[nearest_indices] ** 8
            )
        )
    actual = [
        row.quality
        for row in sorted(
            model.score(frame(spark, texts).coalesce(1), neighbours=25).collect()
        )
    ]
    assert actual == pytest.approx(expected, abs=1e-8)
    assert any(0.1 < score < 0.9 for score in actual)


def test_end_to_end_scores_match_python_reference(spark, model):
    examples = [(text(make_unique_words(seed, 80)), 1) for seed in range(40)] + [
        (make_low_quality_text(seed), 0) for seed in range(20)
    ]
    texts = [
        text(
            make_unique_words(seed, 90 - seed),
            [make_low_quality_text(seed)[: 7 * seed], "7x" * seed],
        )
        for seed in range(90)
    ]
    actual = [
        row.quality
        for row in sorted(model.score(frame(spark, texts), neighbours=25).collect())
    ]
    assert actual == pytest.approx(
        plain_classifiers.compute_quality_scores(examples, texts, 16, 25), abs=1e-5
    )
    assert any(0.1 < score < 0.9 for score in actual)


def test_long_repeated_and_empty_texts_have_defined_scores(spark, model):
    texts = [
        text(make_unique_words("new", 300)),
        *[make_low_quality_text("new") * 2000] * 2,
        *EDGE_CASE_TEXTS,
    ]
    rows = sorted(
        model.score(
            with_colliding_columns(frame(spark, texts)).selectExpr(
                "*", "'old' AS quality"
            )
        ).collect()
    )
    assert [row.quality for row in rows[:6]] == [1, 0, 0, 0, 0, 0]
    assert all(0 <= row.quality <= 1 for row in rows)
    assert_colliding_columns_preserved(rows)


def test_training_sample_is_capped_at_max_examples(spark):
    docs_df = frame(spark, [text(make_unique_words(seed, 30)) for seed in range(50)])
    labels_df = docs_df.selectExpr("doc_id", "doc_id % 2 AS quality")
    assert len(fit_quality_model(docs_df, labels_df, max_examples=20).vectors) == 20


def test_held_out_documents_are_classified_accurately(spark, large_dir):
    scored_pdf = quality_scores(spark, large_dir).toPandas()
    assert list(scored_pdf["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored_pdf["doc_id"]
    ]
    assert (
        scored_pdf["predicted"] == (scored_pdf["score"] >= 0.3)
    ).all() and scored_pdf["score"].between(0, 1).all()
    held_out_pdf = scored_pdf[scored_pdf["held_out"]].merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    pass_rate_by_label = held_out_pdf.groupby("quality")["predicted"].mean()
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.05
