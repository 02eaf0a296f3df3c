"""Feature tables for model training and scoring. Each job writes its table as ``features``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.features import sets
from aerolag.features.labels import DELAY_COL, ROW_ID_COL
from aerolag.features.training_rows import (
    build_baseline_dataset,
    build_linear_dataset,
    build_tuned_linear_dataset,
)
from aerolag.operators.cleaning import nan_to_null
from aerolag.sources.output import JobOutput
from aerolag.sources.tables import read_table, read_tables


def baseline_feature_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write eight schedule features and the delay, imputing delays and durations with means that exclude outliers."""
    output = JobOutput(spark, output_dir)
    features, fill_values = build_baseline_dataset(
        read_table(spark, data_dir, "flights")
    )
    output.report("fill_values", fill_values)
    return output.write_table("features", features)


def linear_feature_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the 35 linear model features and the imputed delay, dropping flights with missing features."""
    flights, weather = read_tables(spark, data_dir, "flights", "weather")
    return _write_complete_rows(
        JobOutput(spark, output_dir), flights, build_linear_dataset(flights, weather)
    )


def tuned_linear_feature_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the 38 tuned linear model features and the imputed delay, dropping flights with missing features."""
    flights, weather, holidays = read_tables(
        spark, data_dir, "flights", "weather", "holidays"
    )
    return _write_complete_rows(
        JobOutput(spark, output_dir),
        flights,
        build_tuned_linear_dataset(flights, weather, holidays),
    )


def boosted_feature_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the 53 boosted model features and the delay for every flight, leaving missing values as null."""
    features = sets.boosted_features(
        *read_tables(spark, data_dir, "flights", "weather", "holidays")
    )
    return _write_features(
        JobOutput(spark, output_dir), features, [*sets.BOOSTED_FEATURES, DELAY_COL]
    )


def schedule_feature_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the 38 week-ahead features for every scheduled flight. Only history in the lookback window is read."""
    flights, schedule, holidays = read_tables(
        spark, data_dir, "flights", "flights_test", "holidays"
    )
    features = sets.week_ahead_features(schedule, holidays, history=flights)
    return _write_features(
        JobOutput(spark, output_dir), features, sets.WEEK_AHEAD_FEATURES
    )


def _write_features(
    output: JobOutput, features: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return output.write_table(
        "features", nan_to_null(features.select(ROW_ID_COL, *columns))
    )


def _write_complete_rows(
    output: JobOutput, flights: DataFrame, complete_df: DataFrame
) -> DataFrame:
    written_df, row_counts = output.write_measured(
        "features", complete_df, {"after_dropping_nulls": F.count("*")}
    )
    output.report(
        "row_counts", {"before_dropping_nulls": flights.count(), **row_counts}
    )
    return written_df
