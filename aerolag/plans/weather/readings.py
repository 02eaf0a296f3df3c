"""The weather readings table: one row per city and day, upserted from weather service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from aerolag.features.weather import CLEAR_CONDITION, WEATHER_CONDITIONS
from aerolag.functions.columns import number
from aerolag.functions.labels import split_labels
from aerolag.operators.rolling import aggregate_by_key_and_date
from aerolag.schemas import DATE, DOUBLE, LONG, TEXT, schema_of
from aerolag.session import ensure_scan_parallelism
from aerolag.sources.keyed_table import KeyedTable
from aerolag.sources.output import JobOutput
from aerolag.sources.tables import read_table, read_tables
from aerolag.sources.weather_service import (
    CITY_DAY_KEY,
    select_best_responses,
    flatten_responses,
)

STORED_READINGS_SCHEMA = schema_of(
    fl_date=DATE,
    city_name=TEXT,
    wspd=DOUBLE,
    visibility=DOUBLE,
    conditions=TEXT,
    action=TEXT,
    response_id=LONG,
    fetched_at=TimestampType(),
)


def readings_table(output: JobOutput) -> KeyedTable:
    """Return the weather readings table in a job's output location."""
    return KeyedTable(
        output.spark, output.path("readings"), STORED_READINGS_SCHEMA, CITY_DAY_KEY
    )


def build_initial_readings(weather: DataFrame) -> DataFrame:
    """Build the initial load: the mean readings and the maximum non-empty ``conditions`` string per city-day."""
    return aggregate_by_key_and_date(
        weather,
        ["city_name"],
        "fl_date",
        wspd=F.avg(number("wspd")),
        visibility=F.avg(number("visibility")),
        conditions=F.max(F.nullif("conditions", F.lit(""))),
        action=F.lit("kept"),
    )


def merge_responses(
    table: KeyedTable, flattened_responses: DataFrame, load_name: str
) -> None:
    """Upsert each city-day's latest usable response, unless the stored reading is from the same or a later response.

    This makes the merge idempotent and independent of the order in which responses arrive.
    """
    existing = table.read().select(
        *CITY_DAY_KEY,
        F.col("action").alias("stored_action"),
        F.struct("fetched_at", "response_id").alias("stored_from"),
    )
    joined = select_best_responses(flattened_responses.filter("usable")).join(
        existing, CITY_DAY_KEY, "left"
    )
    is_newer = F.isnull("stored_from.response_id") | (
        F.struct("fetched_at", "response_id") > F.col("stored_from")
    )
    action = F.when(
        F.col("stored_action").isin("kept", "updated"), "updated"
    ).otherwise("inserted")
    table.upsert(load_name, joined.filter(is_newer).withColumn("action", action))


def weather_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the logged responses into the weather readings table and return the full table.

    ``action`` indicates whether a city-day was ``kept`` from the initial load, ``updated`` or ``inserted``.
    """
    weather, responses = read_tables(spark, data_dir, "weather", "weather_responses")
    table = readings_table(JobOutput(spark, output_dir))
    if not table.loads():
        table.upsert("weather", build_initial_readings(weather))
    merge_responses(
        table, flatten_responses(ensure_scan_parallelism(responses)), "responses"
    )
    return table.read().drop("fetched_at")


def weather_condition_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weather rows per condition label, in total and as the only label, and flag the known labels."""
    condition_counts = (
        read_table(spark, data_dir, "weather").groupBy("conditions").count()
    )
    labels = condition_counts.withColumn(
        "label", F.explode(F.array_distinct(split_labels("conditions")))
    )
    label = F.col("label")
    return (
        labels.filter(label != "")
        .groupBy(label)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(
                F.when(F.col("conditions") == label, F.col("count")).otherwise(0)
            ).alias("alone_count"),
        )
        .withColumn("known", label.isin(CLEAR_CONDITION, *WEATHER_CONDITIONS))
    )
