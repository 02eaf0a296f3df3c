"""Labelled training datasets for each model: ``flight_id``, the features, and ``arr_delay``.

A missing delay (e.g. for a cancelled flight) is imputed with the mean excluding outliers; with ``drop_unlabelled``
the row is dropped instead. Both happen after the features are built, so neither affects the rolling means.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.features import sets
from aerolag.features.labels import DELAY_COL, ROW_ID_COL
from aerolag.functions.calendar import in_period
from aerolag.operators.cleaning import (
    drop_incomplete_rows,
    fill_missing,
    fit_means,
    nan_to_null,
)
from aerolag.session import run_concurrently
from aerolag.sources.tables import read_table


def validate_flight_ids(flights: DataFrame) -> DataFrame:
    """Check that flight IDs are unique and non-null, and return the input. Splits and folds are derived from the ID."""
    row_count, id_count = flights.agg(
        F.count("*"), F.count_distinct(ROW_ID_COL)
    ).first()
    if id_count < row_count:
        raise ValueError(
            f"Training needs a unique {ROW_ID_COL} on every flight, but {row_count} flights have {id_count} distinct ones;"
            " load CSV files with load_csv_tables to give them ids"
        )
    return flights


def load_training_flights(
    spark: SparkSession,
    data_dir: str,
    carrier_pattern: str | None = None,
    start: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Load the flights for training, optionally filtered by carrier and date range.

    ``carrier_pattern`` is a SQL ``LIKE`` pattern and ``until`` is exclusive. Excluded flights do not contribute to
    any feature.
    """
    flights = read_table(spark, data_dir, "flights")
    if carrier_pattern is not None:
        flights = flights.filter(F.col("mkt_carrier").like(carrier_pattern))
    if start is not None or until is not None:
        flights = flights.filter(in_period("fl_date", start, until))
    return validate_flight_ids(flights)


def build_baseline_dataset(
    flights: DataFrame, drop_unlabelled: bool = False
) -> tuple[DataFrame, dict[str, float | None]]:
    """Return the baseline dataset and the values used to impute the delay and scheduled duration."""
    fill_values = fit_means(flights, [DELAY_COL, "crs_elapsed_time"])
    filtered_flights = (
        drop_incomplete_rows(flights, [DELAY_COL]) if drop_unlabelled else flights
    )
    dataset = sets.build_baseline_features(filtered_flights).select(
        ROW_ID_COL, *sets.BASELINE_FEATURES, DELAY_COL
    )
    return fill_missing(nan_to_null(dataset), fill_values), fill_values


def build_linear_dataset(
    flights: DataFrame, weather: DataFrame, drop_unlabelled: bool = False
) -> DataFrame:
    """Build the linear model's dataset, dropping rows with missing features."""
    return drop_incomplete_rows(
        _build_labelled_dataset(
            sets.linear_features,
            sets.LINEAR_FEATURES,
            drop_unlabelled,
            flights,
            weather,
        )
    )


def build_tuned_linear_dataset(
    flights: DataFrame,
    weather: DataFrame,
    holidays: DataFrame,
    drop_unlabelled: bool = False,
) -> DataFrame:
    """Build the tuned linear model's dataset, dropping rows with missing features."""
    tables = flights, weather, holidays
    return drop_incomplete_rows(
        _build_labelled_dataset(
            sets.tuned_linear_features,
            sets.TUNED_LINEAR_FEATURES,
            drop_unlabelled,
            *tables,
        )
    )


def build_boosted_dataset(
    flights: DataFrame,
    weather: DataFrame,
    holidays: DataFrame,
    drop_unlabelled: bool = False,
) -> DataFrame:
    """Build the boosted model's dataset, leaving missing feature values as they are."""
    return _build_labelled_dataset(
        sets.boosted_features,
        sets.BOOSTED_FEATURES,
        drop_unlabelled,
        flights,
        weather,
        holidays,
    )


def build_week_ahead_dataset(
    flights: DataFrame, holidays: DataFrame, drop_unlabelled: bool = False
) -> DataFrame:
    """Build the week-ahead model's dataset, with point-in-time features as of a week before departure."""
    return _build_labelled_dataset(
        sets.week_ahead_features,
        sets.WEEK_AHEAD_FEATURES,
        drop_unlabelled,
        flights,
        holidays,
    )


def _build_labelled_dataset(
    build_features: Callable[..., DataFrame],
    feature_names: Sequence[str],
    drop_unlabelled: bool,
    flights: DataFrame,
    *other_tables: DataFrame,
) -> DataFrame:
    if drop_unlabelled:
        return drop_incomplete_rows(
            build_features(flights, *other_tables).select(
                ROW_ID_COL, *feature_names, DELAY_COL
            ),
            [DELAY_COL],
        )
    features, fill_values = run_concurrently(
        flights.sparkSession,
        lambda: build_features(flights, *other_tables),
        lambda: fit_means(flights, [DELAY_COL]),
    )
    return fill_missing(
        features.select(ROW_ID_COL, *feature_names, DELAY_COL), fill_values
    )
