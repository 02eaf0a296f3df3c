"""Test every operator and the pipeline on synthetic 20 MB texts, with the content to detect placed at the end."""

import struct
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from aerolag.llm import queries
from aerolag.session import run_concurrently, get_shared_folder
from aerolag.sources import files
from tests.llm.brute_force import sha256
from tests.llm.corpora import make_unique_words, text, write_corpus

SHARED_PASSAGE = [f"shared{i}" for i in range(60)]
QUESTION = [f"question{i}" for i in range(12)]
NOTICE = ["under", "the", "mit", "license"]
LONG, SHARING = 200, 201


@pytest.fixture(scope="module")
def book():
    """Generate 20 MB of words from a vocabulary large enough to make repeated n-grams unlikely."""
    vocabulary = sorted(
        {
            first + second + third
            for first, second, third in zip(
                *(make_unique_words(seed, 9000) for seed in "abc")
            )
        }
    )
    words = np.random.default_rng(5).choice(vocabulary, 1_500_000).tolist()
    assert len(text(words).encode()) > 20_000_000
    return words


def write_labelled_corpus(output_dir, *texts):
    """Write labelled clean and toxic documents with ids 0 to 199, followed by the given texts."""
    clean_texts = [text(make_unique_words(seed, 80)) for seed in range(150)]
    toxic_texts = [
        text(
            make_unique_words(seed, 40),
            ["zork", *make_unique_words(-seed - 0.5, 5), "quux"],
        )
        for seed in range(150, 200)
    ]
    return write_corpus(
        output_dir,
        [*clean_texts, *toxic_texts, *texts],
        labels=[
            {"doc_id": i, "toxic": int(i >= 150), "quality": 1} for i in range(200)
        ],
        benchmark=[{"item_id": 1, "text": text(QUESTION)}],
        pages=[{"page_id": LONG, "url": f"http://a.net/fr/{texts[0]}"}],
    )


def test_operators_do_not_truncate_long_text(spark, book, tmp_path):
    suffix = ["zork", "quux"] * 4 + QUESTION + NOTICE
    long_text = text(book, SHARED_PASSAGE, suffix)
    data_dir = write_labelled_corpus(tmp_path, long_text, text(SHARED_PASSAGE))
    n_words = len(book) + len(SHARED_PASSAGE) + len(suffix)
    expected = {
        queries.license_report: {
            "n_words": n_words,
            "first_word": n_words - len(NOTICE),
            "base_labels": "mit",
        },
        queries.url_verdicts: {"rule": "net/fr/", "verdict": "block"},
        queries.toxicity_scores: {"predicted": 1},
        queries.quality_scores: {"predicted": 1},
        queries.repeated_word_report: {
            "n_removed": len(SHARED_PASSAGE),
            "kept_sha256": sha256(text(book, suffix)),
        },
        queries.repeated_byte_report: {
            "n_spans": 1,
            "kept_sha256": sha256(long_text.replace(text(SHARED_PASSAGE), "")),
        },
        queries.contamination_report: {
            "n_hit": 12,
            "longest_match_start": n_words - len(QUESTION + NOTICE),
        },
    }

    def collect_metrics(job):
        result_df = job(spark, data_dir)
        return (
            result_df.filter(result_df[0] == LONG)
            .select(*expected[job])
            .first()
            .asDict()
        )

    assert (
        dict(
            zip(
                expected,
                run_concurrently(
                    spark,
                    *[partial(collect_metrics, job) for job in expected],
                    at_once=3,
                ),
            )
        )
        == expected
    )


def test_near_duplicate_detection_compares_full_text(spark, book, tmp_path):
    same_prefix = book[:1_200_000] + book[:-300_000:-1]
    data_dir = write_labelled_corpus(
        tmp_path, text(book), text(book, ["more"]), text(same_prefix)
    )
    for job in (queries.simhash_classes, queries.minhash_classes):
        component_ids = dict(
            job(spark, data_dir)
            .filter(f"doc_id >= {LONG}")
            .select("doc_id", "component_id")
            .collect()
        )
        assert component_ids == {200: 200, 201: 200, 202: 202}


def test_pipeline_processes_long_text_and_deletes_intermediate_tables(
    spark, book, tmp_path
):
    unique_words = make_unique_words("sharing", 300)
    duplicate_text = text(make_unique_words("copied", 100))
    texts = [
        text(book, SHARED_PASSAGE),
        text(SHARED_PASSAGE, unique_words),
        duplicate_text,
        duplicate_text,
        text(make_unique_words("leak", 50), QUESTION),
    ]
    dirs_before = set(files.glob(spark, f"{get_shared_folder(spark)}/*"))
    token_ids = dict(
        corpus_pipeline.run(spark, write_labelled_corpus(tmp_path, *texts))
        .select("doc_id", "ids")
        .collect()
    )
    assert sorted(token_ids) == [*range(150), LONG, SHARING, 202]

    tokenizer = Tokenizer.from_file(queries.resolve_vocabulary_path())
    for doc_id, words in ((LONG, book), (SHARING, unique_words)):
        # No token in this vocabulary spans whitespace, so words can be encoded independently.
        tokens_by_word = {
            word: tokenizer.encode(word, add_special_tokens=False).ids
            for word in set(words)
        }
        expected = [token for word in words for token in tokens_by_word[word]]
        assert sha256(token_ids[doc_id]) == sha256(
            struct.pack(f"<{len(expected)}I", *expected)
        )

    new_dirs = set(files.glob(spark, f"{get_shared_folder(spark)}/*")) - dirs_before
    dir_prefixes = {Path(path).name.rpartition("-")[0] for path in new_dirs}
    assert dir_prefixes & dict(corpus_pipeline.STAGES).keys() == {"bpe_encoding"}
