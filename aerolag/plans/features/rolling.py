"""Rolling features for every flight or event.

Unless noted otherwise, a feature averages its key's daily means over a window of ``span`` dates ending ``lag`` dates
before the flight, counting only dates with flights. It is null if the window has fewer than two daily values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.features.history import (
    TRAILING_MONTH_FRAME,
    add_history_features,
    parse_history_feature,
)
from aerolag.functions.columns import number
from aerolag.operators.rolling import (
    WindowFrame,
    RollingKey,
    RollingFeature,
    add_rolling_features,
    aggregate_by_key_and_date,
)
from aerolag.sources.tables import read_table


def rolling_taxi(
    spark: SparkSession, data_dir: str, *, span: int = 7, lag: int = 7
) -> DataFrame:
    """Compute lagged mean taxi times by airport and by flight number, pooled across airlines."""
    feature_names = [
        "taxi_out_by_origin",
        "taxi_in_by_dest",
        "taxi_out_by_number",
        "taxi_in_by_number",
    ]
    return _build_flight_features(
        spark, data_dir, feature_names, WindowFrame(span, lag)
    )


def rolling_traffic(
    spark: SparkSession, data_dir: str, *, span: int = 7, lag: int = 7
) -> DataFrame:
    """Compute the lagged mean daily flight count at each flight's origin and destination."""
    return _build_flight_features(
        spark,
        data_dir,
        ["traffic_by_origin", "traffic_by_dest"],
        WindowFrame(span, lag),
    )


def rolling_dep_delay_origin(
    spark: SparkSession, data_dir: str, *, span: int = 7, lag: int = 7
) -> DataFrame:
    """Compute the lagged mean departure delay at each flight's origin."""
    return _build_flight_features(
        spark,
        data_dir,
        ["dep_delay_by_origin"],
        WindowFrame(span, lag),
        ["fl_date", "origin_airport_id"],
    )


def rolling_dep_delay_tail(
    spark: SparkSession, data_dir: str, *, span: int = 7, lag: int = 7
) -> DataFrame:
    """Compute the lagged mean departure delay of each flight's aircraft, regardless of gaps between its flights."""
    return _build_flight_features(
        spark,
        data_dir,
        ["dep_delay_by_tail"],
        WindowFrame(span, lag),
        ["fl_date", "tail_num"],
    )


def rolling_arr_delay(
    spark: SparkSession,
    data_dir: str,
    *,
    span: int = 7,
    lag: int = 7,
    keys: Sequence[str] = ("origin", "dest", "tail", "number"),
) -> DataFrame:
    """Compute the lagged mean arrival delay for each grouping key (see `aerolag.features.history.GROUPING_KEYS`)."""
    return _build_flight_features(
        spark, data_dir, [f"arr_delay_by_{key}" for key in keys], WindowFrame(span, lag)
    )


def rolling_taxi_carrier_flight(
    spark: SparkSession, data_dir: str, *, span: int = 7, lag: int = 7
) -> DataFrame:
    """Compute lagged mean taxi times by airline and flight number, keeping airlines that share a number separate."""
    return _build_flight_features(
        spark,
        data_dir,
        ["taxi_out_by_service", "taxi_in_by_service"],
        WindowFrame(span, lag),
    )


def rolling_calendar_delay(
    spark: SparkSession, data_dir: str, *, span: int = 7, lag: int = 7
) -> DataFrame:
    """Compute lagged mean departure delays and observed-day counts by origin and aircraft over calendar-day windows.

    Unlike a row-based frame over flight dates, this never looks back months for an aircraft that rarely flies.
    """
    frame = WindowFrame(span, lag, calendar=True)
    features = [
        replace(
            parse_history_feature(f"dep_delay_by_{key}", frame),
            count_name=f"{key}_days",
        )
        for key in ("origin", "tail")
    ]
    enriched = add_rolling_features(
        read_table(spark, data_dir, "flights"), features, "fl_date"
    )
    return enriched.select(
        "flight_id",
        "origin_days",
        "dep_delay_by_origin",
        "tail_days",
        "dep_delay_by_tail",
    )


def airport_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each origin's daily traffic, departure delay and taxi-out time, with rolling means over its last 30 dates."""
    airport_key = ["origin_airport_id"]
    daily = aggregate_by_key_and_date(
        read_table(spark, data_dir, "flights"),
        airport_key,
        "fl_date",
        traffic=F.count("mkt_carrier"),
        mean_dep_delay=F.avg(number("dep_delay")),
        mean_taxi_out=F.avg(number("taxi_out")),
    )
    source_columns = {
        "traffic_30": "traffic",
        "dep_delay_30": "mean_dep_delay",
        "taxi_out_30": "mean_taxi_out",
    }
    return daily.withColumns(
        {
            name: TRAILING_MONTH_FRAME.mean(column, airport_key, "fl_date")
            for name, column in source_columns.items()
        }
    )


def rolling_event_value(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str = "user_id",
    time: str = "ts",
    measure: str = "value",
    span: int = 7,
    lag: int = 7,
) -> DataFrame:
    """Compute rolling features on a generic events table: each user's lagged mean value and daily event count."""
    events = read_table(spark, data_dir, "events").withColumn(
        "event_date", F.col(time).cast("date")
    )
    grouping_key = RollingKey((key,))
    frame = WindowFrame(span, lag)
    suffix = key.removesuffix("_id")
    features = [
        RollingFeature(f"{measure}_by_{suffix}", grouping_key, measure, "mean", frame),
        RollingFeature(f"traffic_by_{suffix}", grouping_key, None, "rows", frame),
    ]
    enriched = add_rolling_features(events, features, "event_date")
    return enriched.select(
        "event_id", key, "event_date", *[feature.name for feature in features]
    )


def _build_flight_features(
    spark: SparkSession,
    data_dir: str,
    feature_names: Sequence[str],
    frame: WindowFrame,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    return add_history_features(
        read_table(spark, data_dir, "flights"), feature_names, frame
    ).select("flight_id", *extra_columns, *feature_names)
