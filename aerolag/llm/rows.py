"""Helpers for joining results back to their source rows, regardless of those rows' ids and other columns."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.llm.storage import materialize
from aerolag.operators.joins import hint_sort_merge_join

# Hashing the id makes the join key null-safe. Hashing the text distinguishes rows with duplicate ids.
ROW_KEY_COLS = ["id_hash", "text_hash"]


def select_keyed_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Select the `ROW_KEY_COLS` and ``text`` of every row."""
    return docs.select(*_row_key_columns(doc_id, text), F.col(text).alias("text"))


def join_results_by_key(
    docs: DataFrame, doc_id: str, text: str, results: DataFrame
) -> DataFrame:
    """Left-join ``results``, which must be unique on `ROW_KEY_COLS`, replacing any columns with the same name."""
    result_cols = [name for name in results.columns if name not in ROW_KEY_COLS]
    aliased = docs.toDF(
        *[
            name if name in (doc_id, text) else f"column_{i}"
            for i, name in enumerate(docs.columns)
        ]
    )
    joined = (
        aliased.select(*_row_key_columns(doc_id, text), "*")
        .join(hint_sort_merge_join(results), ROW_KEY_COLS, "left")
        .drop(*ROW_KEY_COLS)
    )
    retained_cols = docs.drop(*result_cols).columns
    replaced_cols = [
        alias
        for alias, name in zip(aliased.columns, docs.columns)
        if name not in retained_cols
    ]
    return joined.drop(*replaced_cols).toDF(*retained_cols, *result_cols)


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` with a table of distinct keys of any size.

    The keys are materialized first, because adaptive query execution splits a skewed key only if the join does not
    reuse the partitioning of an aggregation.
    """
    return df.join(hint_sort_merge_join(materialize(keys)), keys.columns, "semi")


def apply_to_columns(
    docs: DataFrame,
    visible_cols: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` with all but ``visible_cols`` temporarily renamed, and return the columns of ``docs``.

    The transform may filter rows and modify visible columns. Columns that it adds do not overwrite the hidden ones.
    """
    aliases = [
        name if name in visible_cols else f"hidden_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def _row_key_columns(doc_id: str, text: str) -> list[Column]:
    return [
        F.xxhash64(column).alias(name)
        for name, column in zip(ROW_KEY_COLS, (doc_id, text))
    ]
