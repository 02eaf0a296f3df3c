"""Streaming enrichment of flight records with weather features and a holiday flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerolag.features.holidays import add_holiday_flags, build_holiday_calendar
from aerolag.features.weather import (
    WEATHER_FEATURES,
    add_weather_features,
    aggregate_daily_weather,
)
from aerolag.sources.output import JobOutput
from aerolag.sources.tables import read_tables
from aerolag.streaming.runner import Trigger, start_append_stream
from aerolag.streaming.source import DEFAULT_BATCHES, stream_table


def start_flight_enrichment(
    flights: DataFrame,
    weather: DataFrame,
    holidays: DataFrame,
    output: JobOutput,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Enrich the flights with the same transforms as the batch jobs, and append them to ``enriched``.

    Weather and holidays are static snapshots as of query start. The query is stateless.
    """
    enriched_df = add_holiday_flags(
        add_weather_features(flights, aggregate_daily_weather(weather)),
        build_holiday_calendar(holidays),
    )
    features_df = enriched_df.select("flight_id", *WEATHER_FEATURES, "federal_holiday")
    return start_append_stream(features_df, output, "enriched", trigger)


def stream_flight_enrichment(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the flights, join them to the weather and holiday tables, and return the enriched table."""
    output = JobOutput(spark, output_dir)
    columns = ["flight_id", "fl_date", "origin_city_name", "dest_city_name"]
    flights = stream_table(output, data_dir, "flights", columns, batches)
    start_flight_enrichment(
        flights, *read_tables(spark, data_dir, "weather", "holidays"), output
    ).awaitTermination()
    return spark.read.parquet(output.path("enriched"))
