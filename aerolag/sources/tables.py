"""Readers for the input tables, stored as ``<name>.parquet`` files or directories under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolag import schemas
from aerolag.operators.reshape import tagged_union
from aerolag.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids opening files for schema inference."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_history_and_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union past and scheduled flights on the columns known in advance, with each row's table name in ``source``."""
    return tagged_union(
        {
            name: read_table(spark, data_dir, name)
            for name in ("flights", "flights_test")
        },
        "source",
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that profile arbitrary columns."""
    return spark.read.parquet(table_path(data_dir, name))


def available_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the known input tables that exist in ``data_dir``."""
    return [
        name for name in schemas.TABLES if files.glob(spark, table_path(data_dir, name))
    ]
