"""Tests for the corpus pipeline on synthetic cases and all corpus jobs on empty tables. Toxic words are made up."""

import struct
from functools import partial

from tokenizers import Tokenizer

import corpus_pipeline
from aerolag.llm import queries
from aerolag.session import run_concurrently
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_unique_words,
    text,
    with_colliding_columns,
    write_corpus,
)

EXPECTED_COLUMNS = {
    queries.license_report: "doc_id n_words n_base first_word last_word base_labels labels score",
    queries.simhash_classes: "doc_id fingerprint component_id",
    queries.url_verdicts: "page_id host path rule verdict",
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.embedding_neighbours: "query_id rank vec_id score",
    queries.quality_scores: "doc_id held_out score predicted",
    queries.repeated_word_report: "doc_id n_words n_removed kept_sha256",
    queries.token_report: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.contamination_report: "doc_id n_words n_hit n_items items_sha256 contaminated longest_match_words"
    " longest_match_start",
    queries.repeated_byte_report: "doc_id n_bytes n_removed n_spans kept_sha256",
    queries.minhash_classes: "doc_id n_shingles component_id kept",
    queries.whitening_report: "vec_id component n deviation whitened explained identity_error",
    queries.vector_code_report: "vec_id code error label_error codebooks_sha256",
    corpus_pipeline.run: "doc_id lang source n_chars n_tokens ids",
}


def test_every_job_returns_empty_result_for_empty_tables(spark, empty_corpus_dir):
    def run_job(job):
        result_df = job(spark, empty_corpus_dir)
        return " ".join(result_df.columns), result_df.collect()

    assert run_concurrently(
        spark, *[partial(run_job, job) for job in EXPECTED_COLUMNS]
    ) == [(columns, []) for columns in EXPECTED_COLUMNS.values()]


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    passage = make_unique_words("passage", 55)
    question = make_unique_words("question", 20)
    original = make_unique_words("original", 2000)
    clean_texts = [" \n".join(make_unique_words(seed, 80)) for seed in range(150)]
    toxic_texts = [
        text(
            make_unique_words(seed, 40),
            ["zork", *make_unique_words(-seed - 0.5, 5), "quux"],
        )
        for seed in range(150, 190)
    ]
    duplicate_texts = [text(original), text(original), text(original, ["more"])]
    shared_passage_texts = [
        text(make_unique_words(seed, 200), passage) for seed in (500, 501)
    ]
    texts = [
        *clean_texts,
        *toxic_texts,
        *duplicate_texts,
        *shared_passage_texts,
        text(make_unique_words(502, 100), question),
        None,
    ]
    labels = [{"doc_id": doc_id, "toxic": int(doc_id >= 150)} for doc_id in range(185)]
    data_dir = write_corpus(
        tmp_path,
        texts,
        labels=labels,
        benchmark=[{"item_id": 1, "text": text(question)}],
    )

    docs_df = with_colliding_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    docs_df = docs_df.union(docs_df.filter("doc_id = 3")).selectExpr(
        "*", "1 AS toxicity", "1 AS kept", "1 AS n_hit"
    )
    expected_dtypes, texts_before, dropped_ids, changed_texts = (
        docs_df.dtypes,
        dict(enumerate(texts)),
        [],
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.dtypes == expected_dtypes
        texts_after = dict(docs_df.select("doc_id", "text").collect())
        dropped_ids.append(sorted(texts_before.keys() - texts_after.keys()))
        changed_texts.append(
            {
                doc_id: doc_text
                for doc_id, doc_text in texts_after.items()
                if doc_text != texts_before[doc_id]
            }
        )
        texts_before = texts_after
    assert dropped_ids == [list(range(150, 190)), [191, 192], [], [195]]
    assert changed_texts == [
        {},
        {},
        {
            193: text(make_unique_words(500, 200), [""]),
            194: text(make_unique_words(501, 200), [""]),
        },
        {},
    ]

    rows = corpus_pipeline.encode(spark, docs_df, data_dir).collect()
    tokenizer = Tokenizer.from_file(queries.resolve_vocabulary_path())
    assert sorted(row.doc_id for row in rows) == sorted(texts_before)
    for row in rows:
        final_text = texts_before[row.doc_id] or ""
        assert (
            list(struct.unpack(f"<{row.n_tokens}I", row.ids))
            == tokenizer.encode(final_text).ids
        )
        assert (row.n_chars, row.toxicity, row.kept, row.n_hit) == (
            len(final_text),
            1,
            1,
            1,
        )
    assert_colliding_columns_preserved(rows)
