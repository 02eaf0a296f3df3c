"""Evaluate the standalone predictive power and schedule coverage of rolling mean features."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.features.history import (
    GROUPING_KEYS,
    LAST_KNOWN_WEEK_FRAME,
    add_history_features,
)
from aerolag.features.labels import DELAY_COL
from aerolag.features.sets import HISTORY_FEATURES
from aerolag.functions.columns import number
from aerolag.operators.correlation import pearson
from aerolag.operators.metrics import regression_scores
from aerolag.operators.moments import ROUNDING_TOLERANCE
from aerolag.operators.reshape import (
    aggregate_rows,
    explode_rows,
    create_summary_table,
    union_all,
)
from aerolag.operators.rolling import WindowFrame, aggregate_by_key_and_date
from aerolag.sources.tables import read_table, read_tables


def rolling_baseline_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[str] = ("origin", "dest", "tail", "number"),
) -> DataFrame:
    """Compute baseline error metrics, using each key's lagged weekly mean as the predicted delay."""
    forecasts = add_history_features(
        read_table(spark, data_dir, "flights"), [f"arr_delay_by_{key}" for key in keys]
    )
    metrics = [
        {
            "key_name": F.lit(_key_name(key)),
            **regression_scores(DELAY_COL, f"arr_delay_by_{key}"),
        }
        for key in keys
    ]
    return aggregate_rows(forecasts, metrics).drop("mse")


def rolling_window_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[str] = ("origin", "tail"),
    spans: Sequence[int] = (7, 30),
    lags: Sequence[int] = (0, 7),
) -> DataFrame:
    """Correlate arrival delay with rolling mean departure delay for each key, span and lag.

    Flights with the same key and date share a feature value, so the flight-level correlation can be computed from
    daily arrival delay sums without joining back to the flights.
    """
    flights = read_table(spark, data_dir, "flights")
    frames = [WindowFrame(span, lag) for span, lag in product(spans, lags)]
    param_grid = create_summary_table(
        spark,
        [
            (_key_name(key), frame.span, frame.lag)
            for key, frame in product(keys, frames)
        ],
        "key_name string, span_days int, lag_days int",
    )
    daily_pairs = union_all(_daily_pairs(flights, key, frames) for key in keys)

    feature = F.col("feature")
    flight_count = F.col("delay_count")
    pair_count = F.sum(flight_count)
    feature_sum = F.sum(flight_count * feature)
    delay_sum = F.sum("delay_sum")
    correlation = pearson(
        F.sum(feature * F.col("delay_sum")) - feature_sum * delay_sum / pair_count,
        F.sum(flight_count * feature * feature)
        - feature_sum * feature_sum / pair_count,
        F.sum("delay_squares") - delay_sum * delay_sum / pair_count,
    )
    feature_varies = F.max(feature) - F.min(feature) > ROUNDING_TOLERANCE * F.abs(
        F.max(feature)
    )
    both_vary = feature_varies & (F.min("delay_min") < F.max("delay_max"))
    correlations = daily_pairs.groupBy(param_grid.columns).agg(
        pair_count.alias("pair_count"),
        F.when(both_vary, correlation).alias("correlation"),
    )
    return param_grid.join(correlations, param_grid.columns, "left").fillna(
        0, ["pair_count"]
    )


def schedule_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of flights with a non-null value for each scheduled date and rolling feature.

    Coverage shows the usable forecast horizon. It is zero more than twelve days after the history ends.
    """
    flights, schedule = read_tables(spark, data_dir, "flights", "flights_test")
    enriched = add_history_features(
        schedule, HISTORY_FEATURES, LAST_KNOWN_WEEK_FRAME, flights
    )
    non_null_counts = {name: F.count(name) for name in HISTORY_FEATURES}
    daily = aggregate_by_key_and_date(
        enriched, [], "fl_date", flight_count=F.count("*"), **non_null_counts
    )
    counts = daily.unpivot(
        ["fl_date", "flight_count"], list(non_null_counts), "feature", "known_count"
    )
    coverage = (F.col("known_count") / F.col("flight_count")).alias("known_share")
    return counts.select("fl_date", "feature", "flight_count", "known_count", coverage)


def _daily_pairs(
    flights: DataFrame, key: str, frames: Sequence[WindowFrame]
) -> DataFrame:
    """Return the rolling ``feature`` and arrival delay aggregates per frame, key and date, where both are available."""
    key_columns = GROUPING_KEYS[key].columns
    delay = number(DELAY_COL)
    daily = aggregate_by_key_and_date(
        flights,
        key_columns,
        "fl_date",
        dep_delay=F.avg(number("dep_delay")),
        delay_count=F.count(delay),
        delay_sum=F.sum(delay),
        delay_squares=F.sum(delay * delay),
        delay_min=F.min(delay),
        delay_max=F.max(delay),
    )
    features = {
        f"feature_{index}": frame.mean("dep_delay", key_columns, "fl_date")
        for index, frame in enumerate(frames)
    }
    exploded_frames = explode_rows(
        {
            "span_days": F.lit(frame.span),
            "lag_days": F.lit(frame.lag),
            "feature": F.col(name),
        }
        for name, frame in zip(features, frames)
    )
    delay_columns = [name for name in daily.columns if name.startswith("delay_")]
    pairs = daily.withColumns(features).select(
        F.lit(_key_name(key)).alias("key_name"), exploded_frames, *delay_columns
    )
    return pairs.filter("feature is not null and delay_count > 0")


def _key_name(key: str) -> str:
    return ", ".join(GROUPING_KEYS[key].columns)
