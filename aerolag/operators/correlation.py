"""Correlations with pairwise deletion: each uses only the rows where both of its columns are present."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.functions.columns import number
from aerolag.operators.cleaning import drop_incomplete_rows
from aerolag.operators.joins import hint_sort_merge_join
from aerolag.operators.moments import ROUNDING_TOLERANCE, pair_moments
from aerolag.operators.reshape import (
    explode_rows,
    unpivot_numeric,
    create_summary_table,
)


def pearson(
    sum_products: Column, sum_squares_a: Column, sum_squares_b: Column
) -> Column:
    """Compute the Pearson correlation from centred sums of products and squares; null if either side is constant."""
    ratio = sum_products / (F.sqrt(sum_squares_a) * F.sqrt(sum_squares_b))
    is_defined = (sum_squares_a > 0) & (sum_squares_b > 0) & ~F.isnan(ratio)
    return F.when(is_defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))


def correlate(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Return one row per column pair, with ``column_a``, ``column_b``, ``pair_count`` and ``correlation``."""
    pairs = list(pairs)
    column_index = {
        name: i
        for i, name in enumerate(dict.fromkeys(name for pair in pairs for name in pair))
    }
    pairs_df = create_summary_table(
        df.sparkSession,
        [(*pair, *sorted(column_index[name] for name in pair)) for pair in pairs],
        "column_a string, column_b string, a int, b int",
    )
    return pairs_df.join(
        pair_moments(df, list(column_index)), ["a", "b"], "left"
    ).select(
        "column_a",
        "column_b",
        F.zeroifnull("pair_count").alias("pair_count"),
        pearson(F.col("products"), F.col("squares_a"), F.col("squares_b")).alias(
            "correlation"
        ),
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], full: bool = True
) -> DataFrame:
    """Correlate all ordered column pairs or, if ``full`` is false, each pair of distinct columns once in name order."""
    return correlate(
        df, product(columns, repeat=2) if full else combinations(sorted(columns), 2)
    )


def correlate_with(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Correlate each column with ``target``, returning ``column_name``, ``pair_count`` and ``correlation``.

    This is a single aggregation of built-in co-moments, so the cost is linear rather than quadratic in the number of
    columns, and each task shuffles one row per column. Values are unpivoted and grouped by column within each task,
    because an aggregation with buffers for fifty columns is too wide for Spark to generate efficient code.
    """
    unpivoted = unpivot_numeric(
        drop_incomplete_rows(df, [target]), columns, keep=[number(target).alias("y")]
    )
    aggregates = [
        F.expr(f"regr_{name}(y, value) AS {name}")
        for name in ("count", "avgx", "avgy", "sxx", "syy", "sxy")
    ]
    names_df = create_summary_table(
        df.sparkSession, enumerate(columns), "position int, column_name string"
    )
    moments = names_df.join(
        hint_sort_merge_join(unpivoted.groupBy("position").agg(*aggregates)),
        "position",
        "left",
    )
    # Rounding error from merging per-task means can give a constant column a tiny non-zero variance.
    sum_squares = (
        F.expr(
            f"if(s{v}{v} > count * pow({ROUNDING_TOLERANCE} * avg{v}, 2), s{v}{v}, 0)"
        )
        for v in "xy"
    )
    correlation = pearson(F.col("sxy"), *sum_squares)
    return moments.select(
        "column_name",
        F.zeroifnull("count").alias("pair_count"),
        correlation.alias("correlation"),
    )


def rank_by_correlation(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Rank columns by correlation with ``target``, adding its absolute value (``strength``) and the rank (``place``)."""
    strength = F.abs("correlation")
    # Round so that the ranking of tied columns does not depend on floating-point summation order.
    rank_window = Window.orderBy(F.round(strength, 6).desc_nulls_last(), "column_name")
    correlations = correlate_with(df, columns, target)
    return correlations.withColumns(
        {"strength": strength, "place": F.row_number().over(rank_window)}
    )


def explained_variance_by_category(
    df: DataFrame, categories: Mapping[str, Column], target: str
) -> DataFrame:
    """Compute the fraction of the variance of ``target`` explained by each categorical column.

    ``explained_share`` is the squared correlation ratio (eta squared). It increases with the number of categories even
    if they are uninformative, and ``adjusted_share`` corrects for that bias. Both are null for a constant target.
    """
    exploded = explode_rows(
        {"column_name": F.lit(name), "category": value.cast("string")}
        for name, value in categories.items()
    )
    value = F.col("value")
    group_stats = (
        drop_incomplete_rows(df, [target])
        .select(exploded, number(target).alias("value"))
        .filter(F.isnotnull("category"))
        .groupBy("column_name", "category")
        .agg(
            F.count("*").alias("size"),
            F.avg(value).alias("mean"),
            F.var_pop(value).alias("variance"),
        )
    )
    size, mean = F.col("size"), F.col("mean")
    row_count = F.sum(size)
    category_count = F.count("*")
    ss_uncentred = F.sum(size * mean * mean)
    ss_within = F.sum(size * F.col("variance"))
    ss_total = ss_within + F.greatest(
        ss_uncentred - F.pow(F.sum(size * mean), 2) / row_count, F.lit(0.0)
    )
    unexplained = F.when(
        ss_total > ROUNDING_TOLERANCE * ss_uncentred, ss_within / ss_total
    )
    return group_stats.groupBy("column_name").agg(
        row_count.alias("row_count"),
        category_count.alias("category_count"),
        (1 - unexplained).alias("explained_share"),
        (
            1 - unexplained * F.try_divide(row_count - 1, row_count - category_count)
        ).alias("adjusted_share"),
    )
