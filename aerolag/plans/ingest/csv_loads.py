"""Load flight and weather CSV files into typed tables and quarantine malformed lines.

Each job reads a table of raw lines or, if ``csv_dir`` is set, the files in that directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.schemas import FLIGHT_EXTRACT, WEATHER_READINGS
from aerolag.session import ensure_scan_parallelism
from aerolag.sources.csv_lines import (
    BAD,
    GOOD,
    SKIPPED,
    CsvLayout,
    prepare_lines_for_storage,
    parse_lines,
    read_lines,
)
from aerolag.sources.output import JobOutput
from aerolag.sources.tables import read_table

FLIGHT_CSV = CsvLayout(FLIGHT_EXTRACT)
WEATHER_CSV = CsvLayout(WEATHER_READINGS, row_number=True)


def load_lines(
    lines: DataFrame, layout: CsvLayout, output: JobOutput, keep: Sequence[str] = ()
) -> DataFrame:
    """Write valid rows to ``lines/.../status=good`` and malformed lines to ``status=bad``; return the valid rows.

    Both partitions are written in one pass, so they are always consistent. ``keep`` lists extra passthrough columns.
    """
    parsed_df = prepare_lines_for_storage(
        parse_lines(lines.select("file_name", *keep, "line_text"), layout)
    )
    path = output.folder("lines").commit(parsed_df.write.partitionBy("status").parquet)
    written_df = output.spark.read.schema(parsed_df.schema).parquet(path)
    return written_df.filter(F.col("status") == GOOD).select(
        "file_name", *keep, *layout.schema.names
    )


def read_bad_lines(output: JobOutput) -> DataFrame:
    """Return the file name and text of each line quarantined by the latest load."""
    reader = output.spark.read.schema(
        "file_name string, line_text string, status string"
    )
    return (
        reader.parquet(output.folder("lines").latest())
        .filter(F.col("status") == BAD)
        .drop("status")
    )


def flight_csv_load(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load flight CSV extracts as one typed row per valid line, keeping duplicates."""
    lines = _read_input_lines(spark, data_dir, "flight_csv_lines", csv_dir)
    return load_lines(lines, FLIGHT_CSV, JobOutput(spark, output_dir))


def weather_csv_load(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the weather lookup's CSV batches as one typed row per valid line, dropping the row number."""
    lines = _read_input_lines(spark, data_dir, "weather_csv_lines", csv_dir)
    return load_lines(lines, WEATHER_CSV, JobOutput(spark, output_dir))


def flight_csv_audit(
    spark: SparkSession, data_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """Return the skipped, valid, malformed and duplicate line counts and the date range of each extract.

    Duplicates indicate overlapping pages or an extract that ran twice. Lines are compared by SHA-256 hash, which is
    much cheaper to shuffle than the full text.
    """
    parsed_df = parse_lines(
        _read_input_lines(spark, data_dir, "flight_csv_lines", csv_dir), FLIGHT_CSV
    )
    is_valid = F.col("status") == GOOD
    line_counts = parsed_df.groupBy(
        "file_name",
        "status",
        F.when(is_valid, F.col("fl_date")).alias("fl_date"),
        F.when(is_valid, F.unhex(F.sha2("line_text", 256))),
    ).count()

    def count_lines(status: str) -> Column:
        return F.sum(F.when(F.col("status") == status, F.col("count")).otherwise(0))

    return line_counts.groupBy("file_name").agg(
        F.sum("count").alias("line_count"),
        *[
            count_lines(status).alias(f"{status}_count")
            for status in (SKIPPED, GOOD, BAD)
        ],
        (count_lines(GOOD) - F.count_if(is_valid)).alias("repeated_count"),
        F.min("fl_date").alias("first_date"),
        F.max("fl_date").alias("last_date"),
    )


def _read_input_lines(
    spark: SparkSession, data_dir: str, table_name: str, csv_dir: str | None
) -> DataFrame:
    return ensure_scan_parallelism(
        read_lines(spark, csv_dir)
        if csv_dir
        else read_table(spark, data_dir, table_name)
    )
