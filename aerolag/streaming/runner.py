"""Streaming sinks for exactly-once processing of micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aerolag.sources.keyed_table import KeyedTable
from aerolag.sources.output import JobOutput

# Keyword arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "1 minute"}``. None means
# ``availableNow``: process all available data, then stop.
Trigger = Mapping[str, Any] | None


def _build_stream_writer(
    stream: DataFrame, output: JobOutput, trigger: Trigger
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", output.path("checkpoint"))
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_append_stream(
    stream: DataFrame, output: JobOutput, name: str, trigger: Trigger = None
) -> StreamingQuery:
    """Append a stream to the Parquet table ``name``."""
    return (
        _build_stream_writer(stream, output, trigger)
        .format("parquet")
        .start(output.path(name))
    )


def start_foreach_batch(
    stream: DataFrame,
    output: JobOutput,
    process_batch: Callable[[DataFrame, str], None],
    trigger: Trigger = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its name. A restart may replay a batch under the same name."""
    writer = _build_stream_writer(stream, output, trigger).outputMode("update")
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"batch{batch_id}")
    ).start()


def start_upsert_stream(
    stream: DataFrame,
    output: JobOutput,
    table: KeyedTable,
    compute_updates: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Upsert the result of ``compute_updates`` for each micro-batch into ``table``, skipping committed batches."""
    table.folder.hold()

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        if batch_name in table.loads():
            # A stateful query only commits its state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_name, compute_updates(batch_df))

    return start_foreach_batch(stream, output, upsert_batch, trigger)
