"""Read a stored table as a stream of size-limited micro-batches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.session import stored_bytes
from aerolag.sources.output import JobOutput
from aerolag.sources.tables import read_table, table_path

DEFAULT_BATCHES = 3
BATCH_LIMIT_SETTING = "spark.aerolag.batchBytes"
DEFAULT_BATCH_LIMIT = 16 * 2**30


def stream_table(
    output: JobOutput, data_dir: str, name: str, columns: Sequence[str], batches: int
) -> DataFrame:
    """Stream the given columns of an input table in about ``batches`` micro-batches.

    More batches are used if needed to stay within ``spark.aerolag.batchBytes``.

    A later run with the same output picks up newly added files. It raises ``ValueError`` if a file was modified or
    deleted, since a stream cannot retract rows. A micro-batch contains at least one file, so a table whose files are
    too few or too large is first staged as smaller files. Staging affects batching only, not the rows or these rules.
    """
    spark = output.spark
    df = read_table(spark, data_dir, name).select(*columns)
    max_batch_bytes = int(spark.conf.get(BATCH_LIMIT_SETTING, str(DEFAULT_BATCH_LIMIT)))
    file_count, max_file_bytes = _record_files(output, table_path(data_dir, name))
    if not output.has("layout"):
        output.report(
            "layout",
            {"in_pieces": file_count < batches or max_file_bytes > max_batch_bytes},
        )

    # Spark can stream a single file only if its path is a glob pattern.
    path = f"{str(data_dir).rstrip('/')}/{{{name}.parquet}}"
    if output.read_report("layout")["in_pieces"]:
        rows_per_file = math.ceil(
            df.count() / max(batches, stored_bytes(df) / max_batch_bytes)
        )
        source = spark.readStream.schema(df.schema).parquet(path)
        path = output.path("pieces")
        writer = source.writeStream.options(
            checkpointLocation=f"{path}_checkpoint", maxRecordsPerFile=rows_per_file
        )
        writer.trigger(availableNow=True).start(path, "parquet").awaitTermination()
        df = spark.read.schema(df.schema).parquet(path)
    batch_bytes = max(min(math.ceil(stored_bytes(df) / batches), max_batch_bytes), 1)
    return (
        spark.readStream.schema(df.schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def _record_files(output: JobOutput, path: str) -> tuple[int, int]:
    """Validate the file manifest against the previous run's, save it, and return the file count and maximum size."""
    manifest_df = output.spark.read.load(path, "binaryFile").select(
        "path", "length", "modificationTime"
    )
    if output.has("source_files") and (
        changed_file := output.read_table("source_files").subtract(manifest_df).first()
    ):
        raise ValueError(
            f"{changed_file.path} has changed or gone since it was streamed into {output.root};"
            " add new rows as new files, or start again with a new output folder"
        )
    aggregates = {"files": F.count("*"), "largest": F.zeroifnull(F.max("length"))}
    _, metrics = output.write_measured("source_files", manifest_df, aggregates)
    return metrics["files"], metrics["largest"]
