"""Holiday indicator features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.functions.labels import indicator_name, one_hot
from aerolag.operators.joins import as_lookup, left_join_lookup
from aerolag.operators.rolling import aggregate_by_key_and_date

# Values of the holiday_type column.
HOLIDAY_TYPES = ("Federal holiday", "Observance", "State holiday", "Local holiday")
HOLIDAY_FLAGS = tuple(map(indicator_name, HOLIDAY_TYPES))


def build_holiday_calendar(holidays: DataFrame) -> DataFrame:
    """Build a lookup table with one row of flags per date, so holidays sharing a date cannot fan out the join."""
    flags = {
        name: F.max(indicator)
        for name, indicator in one_hot("holiday_type", HOLIDAY_TYPES).items()
    }
    return as_lookup(aggregate_by_key_and_date(holidays, [], "holiday_date", **flags))


def add_holiday_flags(flights: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the `HOLIDAY_FLAGS` by joining the output of `build_holiday_calendar`.

    The flags are not mutually exclusive. ``flights`` may be a streaming DataFrame.
    """
    return left_join_lookup(flights, calendar, {"holiday_date": "fl_date"}).fillna(
        0, list(HOLIDAY_FLAGS)
    )
