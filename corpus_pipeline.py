"""Corpus preprocessing: toxicity filtering, near and substring deduplication, decontamination and tokenization.

This module is part of `aerolag.llm`. Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory
containing the ``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns, regardless of
name. Every stage accepts an empty DataFrame. Each text is loaded into memory in full, with no size limit: a 20 MB text
needs about 550 MB of task memory in the first two stages, and about 300 MB in the others.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.llm.bpe import encode_texts
from aerolag.llm.decontamination import drop_contaminated
from aerolag.llm.queries import (
    TOXICITY_THRESHOLD,
    train_production_toxicity_model,
    resolve_vocabulary_path,
)
from aerolag.llm.rows import apply_to_columns
from aerolag.llm.simhash import drop_near_duplicates
from aerolag.llm.storage import materialize_as_parquet, stored_for_now
from aerolag.llm.substring_dedup import remove_repeated_words
from aerolag.session import ensure_scan_parallelism
from aerolag.sources.tables import read_with_inferred_schema


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Keep null and empty texts, and all documents if a label class is missing."""
    model = train_production_toxicity_model(
        docs, read_with_inferred_schema(spark, sf_dir, "labels")
    )
    return apply_to_columns(
        docs,
        ["text"],
        lambda df: model.score(df).filter(F.col("toxicity") < TOXICITY_THRESHOLD),
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash class, keeping one row with the smallest id. Texts without words form a single class."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated span of 35 or more words from the texts, and update ``n_chars``.

    Other rows are unchanged, including null texts. A document with all its words removed is kept with an empty text.
    """

    def remove_duplicate_spans(df: DataFrame) -> DataFrame:
        updates = {"text": F.col("kept"), "n_chars": F.length("kept")}
        changed = F.col("n_removed") > 0
        return remove_repeated_words(df).withColumns(
            {
                name: F.when(changed, expr).otherwise(F.col(name))
                for name, expr in updates.items()
                if name in df.columns
            }
        )

    return apply_to_columns(docs, ["doc_id", "text", "n_chars"], remove_duplicate_spans)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full. Keep null texts."""
    return drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize ``text``, replacing it with ``n_tokens`` and ``ids`` (little-endian uint32). Nulls yield no tokens."""
    return encode_texts(docs, resolve_vocabulary_path()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    Each intermediate table is deleted once the next one has been written, so at most two exist at a time.
    """
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with ExitStack() as stack:
        for name, stage in intermediate_stages:
            with stack.pop_all():
                docs = stack.enter_context(
                    stored_for_now(
                        stage(spark, ensure_scan_parallelism(docs, "doc_id"), sf_dir),
                        name,
                    )
                )
        return materialize_as_parquet(
            last_stage(spark, ensure_scan_parallelism(docs, "doc_id"), sf_dir),
            last_name,
        )
