"""CSV reader and writer that preserve values on a round trip.

For files that may be malformed, see `aerolag.sources.csv_lines`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerolag.operators.cleaning import nan_to_null

# RFC 4180: quotes are escaped by doubling, whitespace is preserved, and an empty field is null.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\n",
}

# Multiline CSV files are not splittable (one task reads each file), so cap the file size.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files, each with a header. Null, NaN and empty strings become empty fields."""
    nan_to_null(df).write.options(
        **CSV_DIALECT, header=True, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType
) -> DataFrame:
    """Read folders written by `write_csv`, failing on any row that does not match the schema."""
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, header=True, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(paths if isinstance(paths, str) else list(paths))
