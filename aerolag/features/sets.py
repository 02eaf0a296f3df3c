"""Feature sets for the delay models.

Each function returns one row per flight, with the input columns plus the features in its set. No values are imputed
and no rows are dropped here. Column pruning skips any features that the caller does not select.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aerolag.features.crosses import CROSS_FEATURES, add_feature_crosses
from aerolag.features.history import (
    LAGGED_WEEK_FRAME,
    LAST_KNOWN_WEEK_FRAME,
    TRAILING_MONTH_FRAME,
    add_history_features,
)
from aerolag.features.holidays import add_holiday_flags, build_holiday_calendar
from aerolag.features.weather import (
    WEATHER_FEATURES,
    add_weather_features,
    aggregate_daily_weather,
)
from aerolag.functions.calendar import MONTH_FLAGS, date_ordinal, month_flags
from aerolag.operators.rolling import WindowFrame
from aerolag.session import run_concurrently

# Rolling features for the linear and boosted models, respectively.
_AIRPORT_HISTORY_FEATURES = (
    "taxi_out_by_origin",
    "taxi_in_by_dest",
    "traffic_by_origin",
    "traffic_by_dest",
    "dep_delay_by_origin",
)
HISTORY_FEATURES = (
    "taxi_out_by_origin",
    "taxi_in_by_dest",
    "taxi_out_by_number",
    "taxi_in_by_number",
    "traffic_by_origin",
    "traffic_by_dest",
    "dep_delay_by_origin",
    "dep_delay_by_tail",
    "arr_delay_by_origin",
    "arr_delay_by_dest",
    "arr_delay_by_tail",
    "arr_delay_by_number",
)
_AIRPORT_CROSS_FEATURES = ("date_x_origin", "date_x_dest")
_BASE_WEATHER_FEATURES = tuple(
    name for name in WEATHER_FEATURES if not name.endswith("_ratio")
)

# Features for each model, in the column order of its dataset.
BASELINE_FEATURES = (
    "date_ordinal",
    "mkt_carrier_fl_num",
    "origin_airport_id",
    "dest_airport_id",
    "crs_dep_time",
    "crs_arr_time",
    "crs_elapsed_time",
    "distance",
)
MINIMAL_FEATURES = ("date_ordinal", "crs_elapsed_time", "distance")
DURATION_FEATURES = (
    "date_ordinal",
    "taxi_out",
    "taxi_in",
    "crs_elapsed_time",
    "air_time",
    "distance",
)
LINEAR_FEATURES = (
    *DURATION_FEATURES,
    *_AIRPORT_HISTORY_FEATURES,
    *MONTH_FLAGS,
    *_BASE_WEATHER_FEATURES,
)
TUNED_LINEAR_FEATURES = (*LINEAR_FEATURES, "federal_holiday", *_AIRPORT_CROSS_FEATURES)
BOOSTED_FEATURES = (
    "date_ordinal",
    "crs_elapsed_time",
    "air_time",
    "distance",
    *HISTORY_FEATURES,
    *MONTH_FLAGS,
    *WEATHER_FEATURES,
    "federal_holiday",
    *CROSS_FEATURES,
)
WEEK_AHEAD_FEATURES = tuple(
    name for name in BOOSTED_FEATURES if name not in ("air_time", *WEATHER_FEATURES)
)

# The tuned linear features, grouped by the pipeline step that produces them.
FEATURE_GROUPS = {
    "durations": DURATION_FEATURES,
    "airport_history": _AIRPORT_HISTORY_FEATURES,
    "months": MONTH_FLAGS,
    "weather": _BASE_WEATHER_FEATURES,
    "holidays": ("federal_holiday",),
    "products": _AIRPORT_CROSS_FEATURES,
}


def build_baseline_features(flights: DataFrame) -> DataFrame:
    """Add ``date_ordinal``, the only derived column in `BASELINE_FEATURES`, `MINIMAL_FEATURES` and `DURATION_FEATURES`."""
    return flights.withColumn("date_ordinal", date_ordinal("fl_date"))


def linear_features(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Build the 35 `LINEAR_FEATURES`: durations, unlagged monthly airport aggregates, month flags and weather."""
    return _enrich_flights(
        flights, _AIRPORT_HISTORY_FEATURES, TRAILING_MONTH_FRAME, weather=weather
    )


def tuned_linear_features(
    flights: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Build the 38 `TUNED_LINEAR_FEATURES`: the linear features, the holiday flag and two date-airport crosses."""
    enriched = _enrich_flights(
        flights,
        _AIRPORT_HISTORY_FEATURES,
        TRAILING_MONTH_FRAME,
        weather=weather,
        holidays=holidays,
    )
    return add_feature_crosses(enriched, _AIRPORT_CROSS_FEATURES)


def boosted_features(
    flights: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Build the 53 `BOOSTED_FEATURES`: lagged weekly aggregates by four keys, months, weather, holidays and crosses."""
    return add_feature_crosses(
        _enrich_flights(
            flights,
            HISTORY_FEATURES,
            LAGGED_WEEK_FRAME,
            weather=weather,
            holidays=holidays,
        )
    )


def week_ahead_features(
    flights: DataFrame, holidays: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Build the 38 `WEEK_AHEAD_FEATURES`, using only data available a week before departure.

    Training and scoring share this definition. For training, rolling features are computed from ``flights`` itself.
    To score scheduled flights, pass the past flights as ``history``.
    """
    return add_feature_crosses(
        _enrich_flights(
            flights,
            HISTORY_FEATURES,
            LAST_KNOWN_WEEK_FRAME,
            history=history,
            holidays=holidays,
        )
    )


def _enrich_flights(
    flights: DataFrame,
    rolling_features: Sequence[str],
    frame: WindowFrame,
    history: DataFrame | None = None,
    weather: DataFrame | None = None,
    holidays: DataFrame | None = None,
) -> DataFrame:
    """Add rolling and calendar features, plus weather and holidays if given. Lookup tables are built concurrently."""
    enriched, daily_weather, holiday_calendar = run_concurrently(
        flights.sparkSession,
        lambda: add_history_features(flights, rolling_features, frame, history),
        lambda: None if weather is None else aggregate_daily_weather(weather),
        lambda: None if holidays is None else build_holiday_calendar(holidays),
    )
    if daily_weather is not None:
        enriched = add_weather_features(enriched, daily_weather)
    if holiday_calendar is not None:
        enriched = add_holiday_flags(enriched, holiday_calendar)
    return enriched.withColumns(
        {"date_ordinal": date_ordinal("fl_date"), **month_flags("fl_date")}
    )
