"""Convert CSV files into an input data directory for the feature and model jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.features.labels import ROW_ID_COL
from aerolag.operators.joins import as_lookup
from aerolag.operators.ordering import write_sorted
from aerolag.plans.ingest.csv_loads import FLIGHT_CSV, WEATHER_CSV, load_lines
from aerolag.schemas import HOLIDAYS
from aerolag.session import run_concurrently, ensure_scan_parallelism
from aerolag.sources.csv_lines import (
    CsvLayout,
    read_lines,
    read_numbered_lines,
    read_records,
)
from aerolag.sources.output import JobOutput
from aerolag.sources.tables import read_table, table_path

HOLIDAY_CSV = CsvLayout(HOLIDAYS, named_headers=False)


def write_data_folder(output: JobOutput, tables: Mapping[str, DataFrame]) -> str:
    """Write input tables to the ``tables`` output, replacing the previous version, and return the data directory."""

    def write_tables(data_dir: str) -> None:
        for name, df in tables.items():
            df.write.parquet(table_path(data_dir, name))

    return output.folder("tables").commit(write_tables)


def load_holidays(csv_path: str, output: JobOutput) -> DataFrame:
    """Load holidays from a CSV file or directory, skipping one header line and reading date, type and name by position.

    Quoted values may span lines. Malformed records are quarantined and can be read with `read_bad_lines`.
    """
    return load_lines(read_records(output.spark, csv_path), HOLIDAY_CSV, output)


def holiday_csv_load(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the holiday calendar from CSV (by default ``holidays.csv`` in ``data_dir``) into an input table.

    The table is written to the ``tables`` data directory and replaced on each run.
    """
    output = JobOutput(spark, output_dir)
    holidays = load_holidays(csv_path or f"{data_dir}/holidays.csv", output)
    return read_table(
        spark, write_data_folder(output, {"holidays": holidays}), "holidays"
    )


def load_csv_tables(
    output: JobOutput,
    data_dir: str,
    flight_csv: str | None = None,
    weather_csv: str | None = None,
    holiday_csv: str | None = None,
) -> str:
    """Load flights, weather and holidays into a new data directory and return its path.

    Each is read from its CSV file or directory if given, otherwise from the tables in ``data_dir``. Malformed lines are
    quarantined under the ``flights``, ``weather`` and ``holidays`` outputs. Flights keep ``file_name`` and ``line_no``
    and get a deterministic ID that depends only on those columns and on the other files' names and lengths.
    """
    spark = output.spark
    outputs = {
        name: JobOutput(spark, output.path(name))
        for name in ("flights", "weather", "holidays")
    }

    def ingest_flights() -> DataFrame:
        if flight_csv:
            lines = read_numbered_lines(spark, flight_csv)
        else:
            lines = read_table(spark, data_dir, "flight_csv_lines")
        return _add_row_ids(
            load_lines(
                ensure_scan_parallelism(lines),
                FLIGHT_CSV,
                outputs["flights"],
                keep=["line_no"],
            ),
            outputs["flights"],
        )

    def ingest_weather() -> DataFrame:
        lines = (
            read_lines(spark, weather_csv)
            if weather_csv
            else read_table(spark, data_dir, "weather_csv_lines")
        )
        return load_lines(
            ensure_scan_parallelism(lines), WEATHER_CSV, outputs["weather"]
        )

    def ingest_holidays() -> DataFrame:
        return (
            load_holidays(holiday_csv, outputs["holidays"])
            if holiday_csv
            else read_table(spark, data_dir, "holidays")
        )

    return write_data_folder(
        output,
        dict(
            zip(
                outputs,
                run_concurrently(
                    spark, ingest_flights, ingest_weather, ingest_holidays
                ),
            )
        ),
    )


def _add_row_ids(df: DataFrame, output: JobOutput) -> DataFrame:
    """Assign each file, in name order, an ID range sized to the longest file. Unlike hashes, the IDs cannot collide."""
    line_bounds = df.groupBy("file_name").agg(
        F.min("line_no").alias("first"), F.max("line_no").alias("last")
    )
    ranked_files = write_sorted(
        line_bounds, ["file_name"], output.folder("files"), "rank"
    )
    (range_size,) = ranked_files.agg(F.max(F.col("last") - F.col("first") + 1)).first()
    offsets = ranked_files.select(
        "file_name",
        ((F.col("rank") - 1) * (range_size or 1) - F.col("first")).alias("shift"),
    )
    return df.join(as_lookup(offsets), "file_name").select(
        F.expr(f"shift + line_no AS {ROW_ID_COL}"), *df.columns
    )
