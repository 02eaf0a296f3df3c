"""Strict, line-by-line parsing of CSV files that may be malformed.

Spark's CSV reader pads short lines, accepts unclosed quotes and parses ``1d`` as a number. Here each line must first
match a regex derived from the schema, so Spark's parser only sees well-formed lines. Each line is
validated independently, so a truncated line cannot corrupt the next record.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from aerolag.functions.numeric import DECIMAL_PATTERN
from aerolag.operators.joins import as_lookup
from aerolag.session import checkpoint
from aerolag.sources import files
from aerolag.sources.csv_files import CSV_DIALECT

GOOD, BAD, SKIPPED = "good", "bad", "skipped"

# Possessive quantifiers keep matching time linear in the line length, even for long quoted fields.
_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_TEXT_PATTERN = rf'(?:{_QUOTED_PATTERN}|[^",]*+)'
_INTEGER_PATTERN = r"[+-]?[0-9]++(?:\.0)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


@dataclass(frozen=True)
class CsvLayout:
    """The field layout of a CSV file format.

    If ``row_number`` is set, each line starts with an unnamed index field that is ignored. If ``named_headers`` is set,
    a header may appear on any line and is detected by its first column name.
    """

    schema: StructType
    row_number: bool = False
    named_headers: bool = True

    @property
    def fields(self) -> list[StructField]:
        """The fields of a line, in order."""
        return [
            StructField("_row_number", StringType())
        ] * self.row_number + self.schema.fields

    @property
    def header_start(self) -> str:
        """The prefix that identifies a header line."""
        return "," * self.row_number + self.schema.names[0] + ","

    @property
    def line_pattern(self) -> str:
        """A regex that matches lines with the expected field count and field formats."""
        return (
            r"\A"
            + ",".join(_field_pattern(field.dataType) for field in self.fields)
            + r"\z"
        )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files in a folder recursively, as ``file_name`` (the relative path) and ``line_text``."""
    return _read_text(spark, folder).select(
        "file_name", F.col("value").alias("line_text")
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_lines`, with a 1-based ``line_no`` within each file.

    Large files are still read in parallel. Each task numbers its own block, then cumulative line counts give the offsets.
    """
    block_columns = {
        "block": F.col("_metadata.file_block_start"),
        "serial": F.monotonically_increasing_id(),
    }
    lines = checkpoint(_read_text(spark, folder).withColumns(block_columns))
    blocks = lines.groupBy("file_name", "block").agg(
        F.count("*").alias("length"), F.max("serial").alias("last")
    )
    offset = F.sum("length").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - F.col("last")
    joined = lines.join(
        as_lookup(blocks.select("file_name", "block", offset.alias("shift"))),
        ["file_name", "block"],
    )
    return joined.selectExpr(
        "file_name", "serial + shift AS line_no", "value AS line_text"
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_lines`, but skip each file's first line and allow multiline quoted values. Intended for small files.

    Each file is read in full by one task. A line with improperly closed quotes becomes its own record.
    """
    field_pattern = rf'(?:{_QUOTED_PATTERN}|[^",\r\n]*+)'
    record_pattern = (
        rf"({field_pattern}(?:,{field_pattern})*+(?![^\r\n])|[^\r\n]*+)(?:[\r\n]++|\z)"
    )
    body = F.regexp_replace("value", r"\A[^\r\n]*+", "")
    records = F.explode(F.regexp_extract_all(body, F.lit(record_pattern))).alias(
        "line_text"
    )
    return _read_text(spark, folder, whole_files=True).select("file_name", records)


def parse_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse the ``line_text`` column, adding ``status`` and the typed fields.

    Empty lines and headers are ``skipped`` wherever they appear. A line is ``good`` if every field is empty or valid
    for its type, and ``bad`` otherwise. The parsed fields are only meaningful for good lines.
    """
    line_text = F.col("line_text")
    cast_fields = [
        field
        for field in layout.schema
        if isinstance(field.dataType, (DateType, IntegralType))
    ]
    raw_schema = ", ".join(
        f"`{field.name}` {'string' if field in cast_fields else field.dataType.simpleString()}"
        for field in layout.fields
    )
    record = F.when(
        F.col("_well_formed"), F.from_csv(line_text, raw_schema, CSV_DIALECT)
    )
    # The inline generator ensures each line is parsed once; a downstream filter would otherwise reparse it per field.
    parsed = lines.withColumn(
        "_well_formed", line_text.rlike(layout.line_pattern)
    ).select("*", F.inline(F.array(record)))

    typed_columns = {field.name: _try_cast_field(field) for field in cast_fields}
    cast_checks = [
        F.isnull(name) | value.isNotNull() for name, value in typed_columns.items()
    ]
    status = (
        F.when(
            (line_text == "")
            | (line_text.startswith(layout.header_start) & layout.named_headers),
            SKIPPED,
        )
        .when(reduce(operator.and_, cast_checks, F.col("_well_formed")), GOOD)
        .otherwise(BAD)
    )
    return parsed.withColumns({"status": status, **typed_columns}).select(
        *lines.columns, "status", *layout.schema.names
    )


def prepare_lines_for_storage(parsed: DataFrame) -> DataFrame:
    """Drop skipped lines and keep ``line_text`` only for bad lines."""
    status = F.col("status")
    return parsed.filter(status != SKIPPED).withColumn(
        "line_text", F.when(status == BAD, F.col("line_text"))
    )


def _read_text(
    spark: SparkSession, folder: str, whole_files: bool = False
) -> DataFrame:
    df = spark.read.text(str(folder), wholetext=whole_files, recursiveFileLookup=True)
    prefix_pattern = (
        rf"^[^/]*(?://[^/]*)?/(?:[^/]+/){{0,{files.depth(spark, str(folder))}}}"
    )
    # The path is a URI, where "+" is literal. Escape it so that url_decode does not turn it into a space.
    relative_path = F.replace(
        F.regexp_replace("_metadata.file_path", prefix_pattern, ""),
        F.lit("+"),
        F.lit("%2B"),
    )
    return df.withColumn("file_name", F.url_decode(relative_path))


def _try_cast_field(field: StructField) -> Column:
    """Cast a field to its date or integer type, returning null for an invalid date or on overflow."""
    return F.substring_index(field.name, ".", 1).try_cast(field.dataType.simpleString())


def _field_pattern(data_type: DataType) -> str:
    match data_type:
        case StringType():
            return _TEXT_PATTERN
        case DateType():
            pattern = _DATE_PATTERN
        case IntegralType():
            pattern = _INTEGER_PATTERN
        case DoubleType():
            pattern = DECIMAL_PATTERN
        case _:
            raise TypeError(
                f"CSV fields of type {data_type.simpleString()} are not supported"
            )
    return f'(?:{pattern}|"(?:{pattern})?")?+'
