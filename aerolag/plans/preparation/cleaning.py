"""Remove outliers, impute missing values and select the features available before departure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.features.labels import DELAY_COL, ROW_ID_COL, is_late
from aerolag.functions.columns import alias_columns, number
from aerolag.operators.cleaning import (
    drop_incomplete_rows,
    filled,
    fit_fences,
    inlier_mean,
    nan_to_null,
    remove_outliers,
    shared_columns,
)
from aerolag.sources.output import JobOutput
from aerolag.sources.tables import read_with_inferred_schema, read_table

# Known before departure but not useful as numeric features: names, codes that duplicate an ID, and constants.
NON_FEATURE_COLUMNS = (
    "flight_id",
    "mkt_unique_carrier",
    "branded_code_share",
    "mkt_carrier",
    "op_unique_carrier",
    "tail_num",
    "op_carrier_fl_num",
    "origin",
    "origin_city_name",
    "dest",
    "dest_city_name",
    "dup",
    "flights",
)


def remove_delay_outliers(
    spark: SparkSession, data_dir: str, *, column: str = DELAY_COL
) -> DataFrame:
    """Return the flights whose ``column`` value lies strictly within the interquartile range (IQR) fences."""
    inliers = remove_outliers(read_table(spark, data_dir, "flights"), column)
    return inliers.select(
        ROW_ID_COL,
        "fl_date",
        "mkt_carrier",
        "origin_airport_id",
        "dest_airport_id",
        column,
    )


def impute_missing_means(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("arr_delay", "dep_delay", "air_time"),
    output_dir: str | None = None,
) -> DataFrame:
    """Impute each column in two ways: with its overall mean (``plain``) and its mean excluding outliers (``inlier``).

    The ``null_counts`` report gives the counts before and after imputation. Nulls remain if the mean is undefined.
    """
    flights = read_table(spark, data_dir, "flights")
    stat_exprs = {
        name: F.struct(
            F.count_if(number(name).isNull()).alias("gaps"),
            F.avg(number(name)).alias("plain"),
            inlier_mean(name, fences).alias("inlier"),
        )
        for name, fences in fit_fences(flights, columns).items()
    }
    stats = flights.agg(*alias_columns(stat_exprs)).first()

    imputed_cols, null_counts = {}, {}
    for name in columns:
        for strategy in ("plain", "inlier"):
            null_count = stats[name]["gaps"]
            mean = stats[name][strategy]
            imputed_cols[f"{name}_{strategy}"] = filled(name, mean)
            null_counts[f"{name}_{strategy}"] = {
                "before": null_count,
                "after": null_count if mean is None else 0,
                "fill_value": mean,
            }
    JobOutput(spark, output_dir).report("null_counts", null_counts)
    return flights.select(ROW_ID_COL, *alias_columns(imputed_cols))


def serving_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical flights with only the features shared with the schedule, the delay and the ``late`` label.

    Flights missing a tail number or any of those features are dropped.
    """
    flights, schedule = (
        read_with_inferred_schema(spark, data_dir, name)
        for name in ("flights", "flights_test")
    )
    feature_cols = shared_columns(flights, schedule, excluding=NON_FEATURE_COLUMNS)
    complete_df = drop_incomplete_rows(flights, ["tail_num", *feature_cols])
    return nan_to_null(
        complete_df.select(
            ROW_ID_COL, *feature_cols, DELAY_COL, is_late().cast("int").alias("late")
        )
    )
