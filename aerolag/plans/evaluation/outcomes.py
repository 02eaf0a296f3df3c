"""Evaluate a stored forecast against subsequent flight reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.features.history import LAST_KNOWN_WEEK_FRAME, add_history_features
from aerolag.features.labels import DELAY_COL, ROW_ID_COL
from aerolag.functions.calendar import month_label
from aerolag.functions.columns import alias_columns, number
from aerolag.operators.cleaning import drop_incomplete_rows
from aerolag.operators.joins import hint_sort_merge_join
from aerolag.operators.metrics import regression_scores
from aerolag.sources.output import JobOutput
from aerolag.sources.tables import read_history_and_schedule, read_table

# Schedules and reports assign row IDs independently, so flights are matched on this natural key.
FLIGHT_KEY = [
    "fl_date",
    "mkt_unique_carrier",
    "mkt_carrier_fl_num",
    "origin_airport_id",
    "dest_airport_id",
    "crs_dep_time",
]
_FORECAST_COLUMN = "predicted_delay"


def match_outcomes(forecast: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one row per flight with its ``predicted_delay``, ``reported`` flag and ``outcome``.

    The outcome is the delay from the report with the highest ID, even if null, because later reports correct
    earlier ones. Multiple predictions for a flight are averaged. Rows with an incomplete key are dropped.
    The inputs are unioned and aggregated once, so partial aggregation reduces duplicates before the shuffle.
    """
    forecasts = drop_incomplete_rows(forecast.select(*FLIGHT_KEY, _FORECAST_COLUMN))
    outcomes = drop_incomplete_rows(reports, FLIGHT_KEY).select(
        *FLIGHT_KEY, ROW_ID_COL, number(DELAY_COL).alias("outcome")
    )
    return (
        forecasts.unionByName(outcomes, allowMissingColumns=True)
        .groupBy(FLIGHT_KEY)
        .agg(
            F.avg(_FORECAST_COLUMN).alias(_FORECAST_COLUMN),
            (F.count(ROW_ID_COL) > 0).alias("reported"),
            F.max_by("outcome", ROW_ID_COL).alias("outcome"),
        )
    )


def forecast_outcome_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    forecast: DataFrame | None = None,
    schedule: DataFrame | None = None,
    reports: DataFrame | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Match a forecast to flight reports and return error metrics and unmatched counts by month and airline.

    ``forecast`` must contain ``predicted_delay`` and either the `FLIGHT_KEY` columns or the row IDs of ``schedule``,
    as returned by `week_ahead_forecast`. If omitted, the job writes and scores a baseline forecast: the origin's mean
    delay over the last known week. ``schedule`` and ``reports`` default to the input tables. The ``outcomes`` table
    has one row per flight and is overwritten on each run.
    """
    output = JobOutput(spark, output_dir)
    if forecast is None:
        forecast = output.write_table(
            "forecast", _last_week_origin_forecast(spark, data_dir)
        )
    elif not set(FLIGHT_KEY) <= set(forecast.columns):
        schedule = (
            read_table(spark, data_dir, "flights_test")
            if schedule is None
            else schedule
        )
        predictions = hint_sort_merge_join(
            forecast.select(ROW_ID_COL, _FORECAST_COLUMN)
        )
        forecast = schedule.select(ROW_ID_COL, *FLIGHT_KEY).join(
            predictions, ROW_ID_COL
        )
    reports = read_table(spark, data_dir, "flights") if reports is None else reports
    flights = output.write_table("outcomes", match_outcomes(forecast, reports))

    has_forecast = F.isnotnull(_FORECAST_COLUMN)
    is_reported = F.col("reported")
    metrics = regression_scores("outcome", _FORECAST_COLUMN)
    aggregations = {
        "scored_count": metrics["row_count"],
        "no_outcome_count": F.count_if(
            has_forecast & is_reported & F.isnull("outcome")
        ),
        "pending_count": F.count_if(~is_reported),
        "unforecast_count": F.count_if(~has_forecast),
        **{name: metrics[name] for name in ("mae", "rmse", "r2")},
    }
    return flights.groupBy(
        month_label("fl_date").alias("fl_month"), "mkt_unique_carrier"
    ).agg(*alias_columns(aggregations))


def _last_week_origin_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = drop_incomplete_rows(
        read_history_and_schedule(spark, data_dir).select(FLIGHT_KEY)
    )
    forecast = add_history_features(
        flights,
        ["arr_delay_by_origin"],
        LAST_KNOWN_WEEK_FRAME,
        read_table(spark, data_dir, "flights"),
    )
    return drop_incomplete_rows(
        forecast.withColumnRenamed("arr_delay_by_origin", _FORECAST_COLUMN)
    ).distinct()
