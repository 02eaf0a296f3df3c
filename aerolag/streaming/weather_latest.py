"""Maintain the latest usable weather reading per city and date, handling late and duplicate responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aerolag.plans.weather.readings import merge_responses, readings_table
from aerolag.schemas import TEXT, WEATHER_RESPONSES, schema_of
from aerolag.session import cached, ensure_parallelism
from aerolag.sources.output import JobOutput
from aerolag.sources.weather_service import flatten_responses
from aerolag.streaming.runner import Trigger, start_foreach_batch
from aerolag.streaming.source import DEFAULT_BATCHES, stream_table

REJECTED_RESPONSES_SCHEMA = StructType(
    WEATHER_RESPONSES.fields + schema_of(error=TEXT).fields
)


def read_rejected_responses(output: JobOutput) -> DataFrame:
    """Read the quarantined responses, with their bodies and rejection reasons."""
    return output.folder("unusable").read_parquet(REJECTED_RESPONSES_SCHEMA)


def start_latest_weather_query(
    responses: DataFrame, output: JobOutput, trigger: Trigger = None
) -> StreamingQuery:
    """Merge each micro-batch into the readings table and quarantine unusable responses. Both writes are idempotent."""
    table = readings_table(output)
    quarantine = output.folder("unusable").hold()
    table.folder.hold()

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        body_if_unusable = F.when(~F.col("usable"), F.col("body"))
        with cached(
            flatten_responses(ensure_parallelism(batch_df)).withColumn(
                "body", body_if_unusable
            )
        ) as parsed_df:
            rejected_df = parsed_df.filter("not usable").select(
                REJECTED_RESPONSES_SCHEMA.names
            )
            quarantine.commit(rejected_df.write.parquet, batch_name)
            merge_responses(table, parsed_df, batch_name)

    return start_foreach_batch(responses, output, process_batch, trigger)


def stream_latest_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the response log, and return the latest usable reading per city and date."""
    output = JobOutput(spark, output_dir)
    responses = stream_table(
        output, data_dir, "weather_responses", WEATHER_RESPONSES.names, batches
    )
    start_latest_weather_query(responses, output).awaitTermination()
    latest_df = readings_table(output).read()
    return latest_df.select(
        "fl_date", "city_name", "response_id", "wspd", "visibility", "conditions"
    )
