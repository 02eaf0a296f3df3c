"""Weather features for a flight's origin and destination."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.functions.columns import number
from aerolag.functions.labels import indicator_name, multi_hot
from aerolag.functions.numeric import smoothed_ratio
from aerolag.operators.joins import as_lookup, left_join_lookup
from aerolag.operators.reshape import explode_rows
from aerolag.operators.rolling import aggregate_by_key_and_date

AIRPORT_ROLES = ("origin", "dest")

# Condition labels from the weather service. "Clear" has no flag because it is implied when no other flag is set.
CLEAR_CONDITION = "Clear"
WEATHER_CONDITIONS = ("Overcast", "Partially cloudy", "Rain", "Snow")

CONDITION_FLAGS = tuple(map(indicator_name, WEATHER_CONDITIONS))
WEATHER_MEASURES = ("wspd", "visibility", "ratio", *CONDITION_FLAGS)
WEATHER_FEATURES = tuple(
    f"{role}_{measure}" for role in AIRPORT_ROLES for measure in WEATHER_MEASURES
)


def explode_flight_cities(
    flights: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each flight into an origin row and a destination row, with ``role`` and ``city_name`` columns."""
    cities = explode_rows(
        {"role": F.lit(role), "city_name": F.col(f"{role}_city_name")}
        for role in AIRPORT_ROLES
    )
    return flights.select("fl_date", cities, *extra_cols)


def get_distinct_city_dates(flights: DataFrame) -> DataFrame:
    """Return the distinct ``fl_date`` and ``city_name`` pairs that need weather data."""
    return (
        explode_flight_cities(flights)
        .select("fl_date", "city_name")
        .dropna()
        .distinct()
    )


def aggregate_daily_weather(weather: DataFrame) -> DataFrame:
    """Build a lookup table with one row per city and date, so multiple readings cannot fan out the join.

    Numeric readings are averaged, and a condition flag is set if any reading reports it. ``ratio`` is the smoothed
    ratio of wind speed to visibility.
    """
    wspd = F.avg(number("wspd"))
    visibility = F.avg(number("visibility"))
    flags = {
        name: F.max(indicator)
        for name, indicator in multi_hot("conditions", WEATHER_CONDITIONS).items()
    }
    measures = {
        "wspd": wspd,
        "visibility": visibility,
        "ratio": smoothed_ratio(wspd, visibility),
        **flags,
    }
    return as_lookup(
        aggregate_by_key_and_date(weather, ["city_name"], "fl_date", **measures)
    )


def add_weather_features(flights: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Add the `WEATHER_FEATURES` by joining the output of `aggregate_daily_weather`.

    Where no reading matches, numeric features are null and flags are 0. ``flights`` may be a streaming DataFrame.
    """
    for role in AIRPORT_ROLES:
        flights = left_join_lookup(
            flights,
            daily_weather,
            {"fl_date": "fl_date", "city_name": f"{role}_city_name"},
            f"{role}_",
        )
    return flights.fillna(
        0, [f"{role}_{name}" for role in AIRPORT_ROLES for name in CONDITION_FLAGS]
    )
