"""Streaming ingestion of CSV extracts, deduplicating lines from overlapping pages and reruns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, StructType

from aerolag.functions.calendar import month_label
from aerolag.plans.ingest.csv_loads import FLIGHT_CSV
from aerolag.schemas import FLIGHT_EXTRACT, TEXT, schema_of
from aerolag.session import cached
from aerolag.sources.csv_lines import GOOD, prepare_lines_for_storage, parse_lines
from aerolag.sources.keyed_table import KeyedTable
from aerolag.sources.output import JobOutput
from aerolag.streaming.runner import Trigger, start_foreach_batch
from aerolag.streaming.source import DEFAULT_BATCHES, stream_table

STORED_LINES_SCHEMA = StructType(
    schema_of(file_name=TEXT, line_text=TEXT, digest=BinaryType(), status=TEXT).fields
    + FLIGHT_EXTRACT.fields
)
_FILES_BY_BATCH_SCHEMA = schema_of(file_name=TEXT, batch=TEXT)


def read_ingested_lines(output: JobOutput) -> DataFrame:
    """Read the ingested lines: parsed rows where ``status`` is good, and raw text where it is bad."""
    return output.folder("lines").read_parquet(STORED_LINES_SCHEMA)


def start_csv_ingest(
    lines: DataFrame, output: JobOutput, trigger: Trigger = None
) -> StreamingQuery:
    """Append incoming lines, deduplicated on ``file_name`` and ``line_text`` across all micro-batches.

    Lines are deduplicated against the output table itself. Streaming ``dropDuplicates`` would keep a second copy of
    it as unbounded state, and would shuffle all duplicates of a line to one task. A small index maps files to
    batches, so each batch reads only the earlier batches that share a file with it.
    """
    folder = output.folder("lines").hold()
    file_index = KeyedTable(
        output.spark,
        output.path("files"),
        _FILES_BY_BATCH_SCHEMA,
        _FILES_BY_BATCH_SCHEMA.names,
    )
    file_index.folder.hold()

    def ingest_batch(batch_df: DataFrame, batch_name: str) -> None:
        committed = folder.current()
        if batch_name in committed:
            return
        with cached(batch_df.select("file_name").distinct()) as files_df:
            # Collects at most one row per earlier batch.
            related = [
                name
                for (name,) in file_index.read(matching=files_df)
                .select("batch")
                .distinct()
                .collect()
            ]
            file_index.upsert(
                batch_name, files_df.withColumn("batch", F.lit(batch_name))
            )
        seen_df = folder.read_parquet(
            STORED_LINES_SCHEMA,
            [committed[name] for name in related if name in committed],
        )
        distinct_df = batch_df.select("file_name", "line_text").distinct()
        hashed_df = distinct_df.withColumn("digest", F.unhex(F.sha2("line_text", 256)))
        new_df = hashed_df.join(seen_df, ["file_name", "digest"], "anti")
        parsed_df = prepare_lines_for_storage(
            parse_lines(new_df.sortWithinPartitions("file_name"), FLIGHT_CSV)
        )
        folder.commit(parsed_df.write.partitionBy("status").parquet, batch_name)

    return start_foreach_batch(lines, output, ingest_batch, trigger)


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the CSV lines into a deduplicated table, and return flight counts and total delay by file and month."""
    output = JobOutput(spark, output_dir)
    lines = stream_table(
        output, data_dir, "flight_csv_lines", ["file_name", "line_text"], batches
    )
    start_csv_ingest(lines, output).awaitTermination()
    return (
        read_ingested_lines(output)
        .filter(F.col("status") == GOOD)
        .groupBy("file_name", month_label("fl_date").alias("fl_month"))
        .agg(F.count("*").alias("flight_count"), F.sum("arr_delay").alias("delay_sum"))
    )
