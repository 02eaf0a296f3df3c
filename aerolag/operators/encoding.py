"""One-hot encoding with a vocabulary that is fitted once and then applied to any table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.operators.joins import as_lookup
from aerolag.operators.ordering import write_sorted
from aerolag.session import run_concurrently, new_temp_path
from aerolag.sources.commits import CommitFolder


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per distinct column value, with ``column_name``, ``value``, ``indicator`` and ``position``.

    Positions are 0-based, ordered by column and then by value. The vocabulary is never collected, so it supports
    columns whose distinct values do not fit on one machine.
    """
    spark = df.sparkSession
    values = F.posexplode(
        F.array([F.col(name).cast("string") for name in columns])
    ).alias("column", "value")
    distinct = df.select(values).dropna().distinct()
    numbered = write_sorted(
        distinct,
        ["column", "value"],
        CommitFolder(spark, new_temp_path(spark, "values")),
        "place",
    )
    column_name = F.get(F.lit(list(columns)), "column")
    return numbered.select(
        column_name.alias("column_name"),
        "value",
        F.concat_ws("_", column_name, "value").alias("indicator"),
        (F.col("place") - 1).cast("int").alias("position"),
    )


def add_category_indices(
    df: DataFrame, vocabulary: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add the vocabulary index for each column in ``output_cols``. Null and unseen values get a null index.

    This is the sparse form of one-hot encoding: row width does not depend on the number of categories.
    """
    specs = {output: (column, F.col(column)) for column, output in output_cols.items()}
    return join_category_values(
        df, vocabulary.select("column_name", "value", "position"), specs
    )


def join_category_values(
    df: DataFrame, mapping_df: DataFrame, specs: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    """Left join values from a three-column mapping table: category, category value as a string, and mapped value.

    ``specs`` maps each output column to the category and the value to look up. Each category is sized separately,
    so a high-cardinality one costs a single shuffle while the small ones are still broadcast.
    """
    entries = mapping_df.toDF("_category", "_value", "_figure")
    subsets = [
        entries.filter(F.col("_category") == category).drop("_category")
        for category, _ in specs.values()
    ]
    lookups = run_concurrently(
        df.sparkSession, *[partial(as_lookup, subset) for subset in subsets]
    )
    for (name, (_, value)), lookup in zip(specs.items(), lookups):
        joined = df.join(lookup, value.cast("string") == F.col("_value"), "left")
        df = joined.select(*df.columns, F.col("_figure").alias(name))
    return df
