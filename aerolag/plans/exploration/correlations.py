"""Correlations between features and arrival delay. Missing values are handled by pairwise deletion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.features.labels import DELAY_COL
from aerolag.features.sets import (
    BASELINE_FEATURES,
    BOOSTED_FEATURES,
    build_baseline_features,
)
from aerolag.features.training_rows import build_boosted_dataset
from aerolag.functions.calendar import clock_hour, is_clock_time
from aerolag.operators.correlation import (
    correlation_matrix,
    explained_variance_by_category,
    rank_by_correlation,
)
from aerolag.sources.tables import read_table, read_tables

# Categorical identifiers, even though several are stored as numbers.
IDENTIFIERS = (
    "mkt_carrier",
    "mkt_carrier_fl_num",
    "tail_num",
    "origin_airport_id",
    "dest_airport_id",
)


def raw_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full correlation matrix of the raw schedule columns and the delay."""
    return correlation_matrix(
        build_baseline_features(read_table(spark, data_dir, "flights")),
        [DELAY_COL, *BASELINE_FEATURES],
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the 53 boosted-model features and the imputed delay."""
    dataset = build_boosted_dataset(
        *read_tables(spark, data_dir, "flights", "weather", "holidays")
    )
    return correlation_matrix(dataset, [*BOOSTED_FEATURES, DELAY_COL], full=False)


def target_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the boosted-model features, and the imputed delay itself, by strength of correlation with the delay."""
    dataset = build_boosted_dataset(
        *read_tables(spark, data_dir, "flights", "weather", "holidays")
    )
    return rank_by_correlation(dataset, [*BOOSTED_FEATURES, DELAY_COL], DELAY_COL)


def delay_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay variance explained by airline, flight number, aircraft, airports, month, weekday and hour.

    Airport IDs and flight numbers are nominal, so a correlation matrix cannot capture their effect.
    """
    categories = {
        **{name: F.col(name) for name in IDENTIFIERS},
        "month": F.month("fl_date"),
        "weekday": F.weekday("fl_date"),
        "dep_hour": F.when(is_clock_time("crs_dep_time"), clock_hour("crs_dep_time")),
    }
    return explained_variance_by_category(
        read_table(spark, data_dir, "flights"), categories, DELAY_COL
    )
