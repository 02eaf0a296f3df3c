"""Column-level profiles of the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.columns import is_floating, alias_columns, number
from aerolag.operators import profiling
from aerolag.operators.cleaning import filled, fit_fences, inlier_mean
from aerolag.operators.reshape import tagged_union, union_all
from aerolag.session import ensure_scan_parallelism
from aerolag.sources.tables import read_with_inferred_schema, read_table

_OUTLIER_COLUMNS = (
    "arr_delay",
    "dep_delay",
    "taxi_out",
    "taxi_in",
    "air_time",
    "crs_elapsed_time",
    "flights",
)
_SKETCH_COLUMNS = {
    "flights": ("arr_delay", "dep_delay", "air_time", "distance"),
    "holdout_scores": ("predicted_delay", "late_probability"),
}


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and schema of the history and schedule tables, flagging columns known before departure."""
    tables = {
        name: read_with_inferred_schema(spark, data_dir, name)
        for name in ("flights", "flights_test")
    }
    schema_profiles = tagged_union(
        {name: profiling.column_layout(table) for name, table in tables.items()},
        "table_name",
    )
    known_in_advance = (
        F.col("column_name")
        .isin(tables["flights_test"].columns)
        .alias("known_in_advance")
    )
    return schema_profiles.select(
        "table_name",
        "column_name",
        "column_position",
        "data_type",
        known_in_advance,
        "row_count",
        "column_count",
    )


def null_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = ("flights", "flights_test", "weather"),
) -> DataFrame:
    """Report the count and percentage of missing values in each column of the given tables."""
    counts = {
        name: profiling.null_counts(read_with_inferred_schema(spark, data_dir, name))
        for name in tables
    }
    return tagged_union(counts, "table_name")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each floating-point flight column."""
    flights = read_table(spark, data_dir, "flights")
    return profiling.describe(
        flights, [field.name for field in flights.schema if is_floating(field)]
    )


def outlier_fences(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = _OUTLIER_COLUMNS
) -> DataFrame:
    """Compute exact outlier fences for delays and durations, and count the values on each side."""
    return profiling.outlier_counts(read_table(spark, data_dir, "flights"), columns)


def approx_outlier_fences(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles and outlier fences for flight measures and model scores in one pass per table."""
    return union_all(
        profiling.estimate_fences(
            read_table(spark, data_dir, table), columns, rank_error
        )
        for table, columns in _SKETCH_COLUMNS.items()
    )


def cardinality_profile(
    spark: SparkSession, data_dir: str, *, limit: int = 50
) -> DataFrame:
    """Count distinct values per flight column, flagging columns that are empty, constant or over the encoding ``limit``."""
    distinct_count = F.col("distinct_count")
    cardinality_class = (
        F.when(distinct_count == 0, "empty")
        .when(distinct_count == 1, "constant")
        .when(distinct_count <= limit, "encodable")
        .otherwise("too_many")
    )
    flights = read_table(spark, data_dir, "flights").drop("flight_id")
    return profiling.distinct_counts(flights).withColumn("verdict", cardinality_class)


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each flight column using one small sketch per column."""
    return profiling.estimate_distinct_counts(
        ensure_scan_parallelism(read_table(spark, data_dir, "flights"), "flight_id")
    )


def delay_exploration_report(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("arr_delay", "crs_elapsed_time"),
) -> DataFrame:
    """Summarize columns unmodified (``raw``), without outliers (``inliers``) and with missing values imputed (``filled``)."""
    flights = read_table(spark, data_dir, "flights")
    fences = fit_fences(flights, columns)
    flight_count, *means = flights.agg(
        F.count("*"), *[inlier_mean(name, fences[name]) for name in columns]
    ).first()
    stage_columns = {}
    for name, mean in zip(columns, means):
        stage_columns[f"{name} raw"] = number(name)
        stage_columns[f"{name} inliers"] = F.when(
            fences[name].enclose(name), number(name)
        )
        stage_columns[f"{name} filled"] = filled(name, mean)

    summary = profiling.describe(
        flights.select(alias_columns(stage_columns)), list(stage_columns)
    )
    stage = F.substring_index("column_name", " ", -1)
    row_count = F.when(stage == "inliers", F.col("value_count")).otherwise(flight_count)
    return summary.select(
        F.substring_index("column_name", " ", 1).alias("column_name"),
        stage.alias("stage"),
        row_count.alias("row_count"),
        (row_count - F.col("value_count")).alias("null_count"),
        *summary.columns[1:],
    )
