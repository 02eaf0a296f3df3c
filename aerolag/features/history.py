"""Rolling-window features by airport, aircraft and flight number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.functions.columns import number
from aerolag.operators.joins import as_lookup
from aerolag.operators.rolling import (
    WindowFrame,
    RollingKey,
    RollingFeature,
    add_rolling_features,
    filter_history_to_frame,
)
from aerolag.session import run_concurrently

GROUPING_KEYS = {
    "origin": RollingKey(("origin_airport_id",), few_values=True),
    "dest": RollingKey(("dest_airport_id",), few_values=True),
    "tail": RollingKey(("tail_num",)),
    "number": RollingKey(("mkt_carrier_fl_num",)),
    "service": RollingKey(("mkt_carrier", "mkt_carrier_fl_num")),
}

# Seven-day window with a seven-day lag, counting only dates that have flights.
LAGGED_WEEK_FRAME = WindowFrame(span=7, lag=7)
# Seven calendar days ending a week before departure: the latest data available to a week-ahead forecast.
LAST_KNOWN_WEEK_FRAME = WindowFrame(span=7, lag=7, calendar=True)
# The last 30 dates that have flights, including the flight's own date. This leaks same-day data, so it is suitable
# for explaining delays but not for forecasting them.
TRAILING_MONTH_FRAME = WindowFrame(span=30, lag=0)


def parse_history_feature(name: str, frame: WindowFrame) -> RollingFeature:
    """Parse a ``<measure>_by_<key>`` name into a `RollingFeature`. The key must be in `GROUPING_KEYS`.

    The measure is a numeric column to average, or ``traffic`` to count flights with a non-null ``mkt_carrier``.
    """
    measure, _, key = name.rpartition("_by_")
    if not measure or key not in GROUPING_KEYS:
        raise ValueError(
            f"Expected <measure>_by_<key> with a key among {sorted(GROUPING_KEYS)}, got {name!r}"
        )
    if measure == "traffic":
        return RollingFeature(name, GROUPING_KEYS[key], "mkt_carrier", "count", frame)
    return RollingFeature(name, GROUPING_KEYS[key], measure, "mean", frame)


def add_history_features(
    flights: DataFrame,
    feature_names: Sequence[str],
    frame: WindowFrame = LAGGED_WEEK_FRAME,
    history: DataFrame | None = None,
) -> DataFrame:
    """Add rolling features such as ``dep_delay_by_origin``, computed from ``history`` if given, else ``flights``."""
    if history is not None:
        history = filter_history_to_frame(history, flights, "fl_date", frame)
    return add_rolling_features(
        flights,
        [parse_history_feature(name, frame) for name in feature_names],
        "fl_date",
        history,
    )


def add_overall_taxi_means(flights: DataFrame) -> DataFrame:
    """Add the mean taxi-out time per origin and the mean taxi-in time per destination, computed over all flights."""

    def compute_airport_means(role: str, measure: str) -> DataFrame:
        by_airport = flights.groupBy(f"{role}_airport_id")
        return as_lookup(
            by_airport.agg(F.avg(number(measure)).alias(f"{role}_mean_{measure}"))
        )

    origin_means, dest_means = run_concurrently(
        flights.sparkSession,
        lambda: compute_airport_means("origin", "taxi_out"),
        lambda: compute_airport_means("dest", "taxi_in"),
    )
    return flights.join(origin_means, "origin_airport_id", "left").join(
        dest_means, "dest_airport_id", "left"
    )
