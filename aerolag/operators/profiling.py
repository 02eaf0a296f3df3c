"""Column profiling. Each profile returns one row per column and shares its scans across columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.functions.columns import (
    normalize_field_value,
    alias_columns,
    number,
    value_of,
)
from aerolag.operators.cleaning import IQR_MULTIPLIER, fit_fences
from aerolag.operators.quantiles import exact_quantiles
from aerolag.operators.reshape import unpivot_numeric, create_summary_table, union_all
from aerolag.session import run_concurrently

# 2 ** 14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **aggregates: Sequence[Column]
) -> DataFrame:
    """Compute lists of aggregates, each with one entry per column, and unpivot them to one row per column."""
    totals = df.agg(
        F.count("*").alias("row_count"),
        *[F.array(*exprs).alias(name) for name, exprs in aggregates.items()],
    )
    with_names = totals.withColumn("column_name", F.lit(list(columns)))
    return with_names.select(
        F.inline(F.arrays_zip("column_name", *aggregates)), "row_count"
    )


def column_layout(df: DataFrame) -> DataFrame:
    """Return each column's name, position and data type, with the table's row and column counts."""
    columns = [
        (field.name, i, field.dataType.simpleString())
        for i, field in enumerate(df.schema, start=1)
    ]
    schema_df = create_summary_table(
        df.sparkSession,
        columns,
        "column_name string, column_position int, data_type string",
    )
    return schema_df.withColumns(
        {
            "row_count": df.agg(F.count("*")).scalar(),
            "column_count": F.lit(len(columns)),
        }
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values in each column."""
    counts = _aggregate_per_column(
        df, df.columns, value_count=[F.count(value_of(field)) for field in df.schema]
    )
    missing = F.col("row_count") - F.col("value_count")
    percent = F.try_divide(100.0 * missing, "row_count")
    return counts.select(
        "column_name",
        "row_count",
        missing.alias("null_count"),
        percent.alias("null_percent"),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of numeric columns."""
    moments = (
        unpivot_numeric(df, columns)
        .groupBy("position")
        .agg(F.count("*"), F.avg("value"), F.std("value"))
    )
    quantiles, moment_rows = run_concurrently(
        df.sparkSession,
        lambda: exact_quantiles(df, columns, [0, 0.25, 0.5, 0.75, 1]),
        moments.collect,
    )
    stats_by_column = {columns[position]: stats for position, *stats in moment_rows}
    return create_summary_table(
        df.sparkSession,
        [
            (name, *stats_by_column.get(name, (0, None, None)), *quantiles[name])
            for name in columns
        ],
        "column_name string, value_count long, mean double, stddev double,"
        " minimum double, q1 double, median double, q3 double, maximum double",
    )


def outlier_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact IQR fences and the counts of values at or below, between, and at or above them."""
    fences = fit_fences(df, columns)
    bounds = {
        output: [F.lit(getattr(fences[name], attr)).cast("double") for name in columns]
        for output, attr in {
            "q1": "q1",
            "q3": "q3",
            "lower_fence": "lower",
            "upper_fence": "upper",
        }.items()
    }
    counts = _aggregate_per_column(
        df,
        columns,
        **bounds,
        low_count=[F.count_if(number(name) <= fences[name].lower) for name in columns],
        inside_count=[F.count_if(fences[name].enclose(name)) for name in columns],
        value_count=[F.count(number(name)) for name in columns],
    )
    high_count = F.col("value_count") - F.col("low_count") - F.col("inside_count")
    return counts.withColumn("high_count", high_count).drop("value_count", "row_count")


def estimate_fences(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles and IQR fences in one pass with a sketch, to a relative rank error of ``rank_error``."""
    # Target half the allowed error to leave headroom for the error added by merging many sketches.
    accuracy = round(2 / rank_error)
    estimates = _aggregate_per_column(
        df,
        columns,
        value_count=[F.count(number(name)) for name in columns],
        quartiles=[
            F.percentile_approx(number(name), [0.25, 0.5, 0.75], accuracy)
            for name in columns
        ],
    )
    q1, median, q3 = (F.get("quartiles", i) for i in range(3))
    return estimates.select(
        "column_name",
        "value_count",
        q1.alias("q1"),
        median.alias("median"),
        q3.alias("q3"),
        (q1 - IQR_MULTIPLIER * (q3 - q1)).alias("lower_fence"),
        (q3 + IQR_MULTIPLIER * (q3 - q1)).alias("upper_fence"),
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact number of distinct values in each column.

    Columns of the same type are unpivoted together, so each is read once and no value is cast to a string. Values
    are deduplicated map-side before the shuffle.
    """
    counts = []
    for data_type in dict.fromkeys(field.dataType for field in df.schema):
        fields = [field for field in df.schema if field.dataType == data_type]
        values = df.select(
            F.posexplode(F.array([value_of(field) for field in fields])).alias(
                "position", "value"
            )
        )
        type_counts = values.dropna().distinct().groupBy("position").count()
        name = F.get(F.lit([field.name for field in fields]), "position")
        counts.append(type_counts.select(name.alias("column_name"), "count"))
    names = create_summary_table(
        df.sparkSession, [(name,) for name in df.columns], "column_name string"
    )
    joined = names.join(union_all(counts), "column_name", "left")
    return joined.select("column_name", F.zeroifnull("count").alias("distinct_count"))


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's non-null count and a HyperLogLog estimate of its distinct count."""
    # Hash the values first, because the sketch does not support doubles or dates and ignores empty strings.
    hashes = {
        field.name: F.when(
            value_of(field).isNotNull(), F.xxhash64(normalize_field_value(field))
        )
        for field in df.schema
    }
    return _aggregate_per_column(
        df.select(alias_columns(hashes)),
        df.columns,
        value_count=[F.count(name) for name in hashes],
        distinct_estimate=[
            F.hll_sketch_estimate(F.hll_sketch_agg(name, _SKETCH_BITS))
            for name in hashes
        ],
    ).drop("row_count")
