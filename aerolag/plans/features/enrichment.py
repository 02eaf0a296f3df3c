"""Weather, holiday, calendar and airport features for every flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.features.history import (
    LAST_KNOWN_WEEK_FRAME,
    add_history_features,
    add_overall_taxi_means,
)
from aerolag.features.holidays import (
    HOLIDAY_FLAGS,
    add_holiday_flags,
    build_holiday_calendar,
)
from aerolag.features.weather import (
    WEATHER_FEATURES,
    add_weather_features,
    aggregate_daily_weather,
)
from aerolag.functions.calendar import date_ordinal, month_flags, season_flags
from aerolag.functions.columns import alias_columns
from aerolag.sources.tables import read_history_and_schedule, read_table, read_tables

# Prevents floating-point error from flagging a mean that equals the threshold.
_THRESHOLD_MARGIN = 1e-6


def flight_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wind, visibility, their ratio and weather condition flags for each flight's origin and destination."""
    flights, weather = read_tables(spark, data_dir, "flights", "weather")
    return add_weather_features(flights, aggregate_daily_weather(weather)).select(
        "flight_id", *WEATHER_FEATURES
    )


def flight_holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one indicator column per holiday type for each flight's date."""
    flights, holidays = read_tables(spark, data_dir, "flights", "holidays")
    return add_holiday_flags(flights, build_holiday_calendar(holidays)).select(
        "flight_id", "fl_date", *HOLIDAY_FLAGS
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ordinal and month and season flags, with the same schema for historical and scheduled flights."""
    features = {
        "date_ordinal": date_ordinal("fl_date"),
        **month_flags("fl_date"),
        **season_flags("fl_date"),
    }
    return read_history_and_schedule(spark, data_dir).select(
        "source", "flight_id", *alias_columns(features)
    )


def airport_overloaded(
    spark: SparkSession,
    data_dir: str,
    *,
    taxi_out_limit: float = 20,
    taxi_in_limit: float = 8,
) -> DataFrame:
    """Flag each scheduled flight's airports whose mean taxi time in the last known week exceeded a limit in minutes.

    A flag is null if the airport has insufficient data for that week.
    """
    flights, schedule = read_tables(spark, data_dir, "flights", "flights_test")
    enriched = add_history_features(
        schedule,
        ["taxi_out_by_origin", "taxi_in_by_dest"],
        LAST_KNOWN_WEEK_FRAME,
        flights,
    )
    taxi_out = F.col("taxi_out_by_origin")
    taxi_in = F.col("taxi_in_by_dest")
    return enriched.select(
        "flight_id",
        taxi_out.alias("origin_taxi_out"),
        taxi_in.alias("dest_taxi_in"),
        (taxi_out > taxi_out_limit + _THRESHOLD_MARGIN)
        .cast("int")
        .alias("origin_overloaded"),
        (taxi_in > taxi_in_limit + _THRESHOLD_MARGIN)
        .cast("int")
        .alias("dest_overloaded"),
    )


def airport_taxi_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall mean taxi-out time at each flight's origin and taxi-in time at its destination."""
    enriched = add_overall_taxi_means(read_table(spark, data_dir, "flights"))
    return enriched.select("flight_id", "origin_mean_taxi_out", "dest_mean_taxi_in")
