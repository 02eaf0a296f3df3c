"""Reshaping helpers that unpivot columns into rows, so one scan and one aggregation cover many columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerolag.functions.columns import alias_columns, number


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that emits one row per mapping. All mappings must have the same schema."""
    rows = list(rows)
    values = [column for row in rows for column in row.values()]
    return F.stack(F.lit(len(rows)), *values).alias(*rows[0])


def aggregate_rows(
    df: DataFrame, aggregates: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute several sets of aggregates in one pass and return one row per set, even if ``df`` is empty."""
    return df.agg(
        F.array([F.struct(alias_columns(exprs)) for exprs in aggregates]).alias("sets")
    ).select(F.inline("sets"))


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[Column] = ()
) -> DataFrame:
    """Unpivot numeric ``columns`` into ``position`` (the index in ``columns``) and ``value``, dropping nulls."""
    values = F.posexplode(F.array([number(name) for name in columns])).alias(
        "position", "value"
    )
    return df.select(values, *keep).where(F.isnotnull("value"))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def tagged_union(tables: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union the tables on their common columns, recording each row's source table name in ``tag_col``."""
    first, *others = tables.values()
    common_cols = [
        name for name in first.columns if all(name in other.columns for other in others)
    ]
    return union_all(
        table.select(*alias_columns({tag_col: F.lit(name)}), *common_cols)
        for name, table in tables.items()
    )


def create_summary_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local results, such as coefficients, via Arrow so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
