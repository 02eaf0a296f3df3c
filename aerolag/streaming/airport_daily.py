"""Streaming aggregation of daily traffic, delays and taxi times per airport."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolag.functions.columns import number
from aerolag.operators.reshape import explode_rows
from aerolag.operators.rolling import aggregate_by_key_and_date
from aerolag.schemas import DATE, DOUBLE, LONG, schema_of
from aerolag.session import using_settings
from aerolag.sources.keyed_table import KeyedTable
from aerolag.sources.output import JobOutput
from aerolag.streaming.runner import Trigger, start_upsert_stream
from aerolag.streaming.source import DEFAULT_BATCHES, stream_table

_MEASURES = ("dep_delay", "taxi_out", "arr_delay", "taxi_in")

AIRPORT_DAYS_SCHEMA = schema_of(
    airport_id=LONG,
    fl_date=DATE,
    departures=LONG,
    arrivals=LONG,
    **{f"mean_{name}": DOUBLE for name in _MEASURES},
)


def airport_days(flights: DataFrame) -> DataFrame:
    """Aggregate departures and arrivals by airport and date. Accepts batch and streaming DataFrames."""
    endpoints = explode_rows(
        [
            {"airport_id": F.col("origin_airport_id"), "leaves": F.lit(True)},
            {"airport_id": F.col("dest_airport_id"), "leaves": F.lit(False)},
        ]
    )
    is_departure = F.col("leaves")
    carrier = F.col("mkt_carrier")
    return aggregate_by_key_and_date(
        flights.select(endpoints, "fl_date", "mkt_carrier", *_MEASURES),
        ["airport_id"],
        "fl_date",
        departures=F.count(F.when(is_departure, carrier)),
        arrivals=F.count(F.when(~is_departure, carrier)),
        mean_dep_delay=F.avg(F.when(is_departure, number("dep_delay"))),
        mean_taxi_out=F.avg(F.when(is_departure, number("taxi_out"))),
        mean_arr_delay=F.avg(F.when(~is_departure, number("arr_delay"))),
        mean_taxi_in=F.avg(F.when(~is_departure, number("taxi_in"))),
    )


def airport_days_table(output: JobOutput) -> KeyedTable:
    """Return the table of daily aggregates, keyed by airport and date."""
    return KeyedTable(
        output.spark,
        output.path("airport_days"),
        AIRPORT_DAYS_SCHEMA,
        ["airport_id", "fl_date"],
    )


def start_airport_daily(
    flights: DataFrame, output: JobOutput, trigger: Trigger = None
) -> StreamingQuery:
    """Upsert the aggregates updated by each micro-batch. The state holds one row of sums per airport and date."""
    # Every micro-batch processes every state store partition, and the partition count is fixed on the first start.
    spark = output.spark
    conf_key = "spark.sql.shuffle.partitions"
    num_state_partitions = min(
        int(spark.conf.get(conf_key)), spark.sparkContext.defaultParallelism
    )
    with using_settings(spark, {conf_key: str(num_state_partitions)}):
        return start_upsert_stream(
            airport_days(flights), output, airport_days_table(output), trigger=trigger
        )


def stream_airport_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the flights into the daily airport table, and return that table."""
    output = JobOutput(spark, output_dir)
    columns = [
        "fl_date",
        "mkt_carrier",
        "origin_airport_id",
        "dest_airport_id",
        *_MEASURES,
    ]
    start_airport_daily(
        stream_table(output, data_dir, "flights", columns, batches), output
    ).awaitTermination()
    return airport_days_table(output).read()
