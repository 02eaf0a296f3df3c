"""Helpers for joining lookup tables (one row per key) to a large table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from aerolag.session import checkpoint

BROADCAST_LIMIT_SETTING = "spark.aerolag.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 32


def as_lookup(table: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint only if its measured size is within the limit.

    Spark estimates an aggregate to be nearly as large as its input, so by default it would shuffle all flights by
    airport to join a few thousand airport statistics. A table over the limit (``spark.aerolag.broadcastBytes``)
    uses a sort-merge join, where adaptive query execution (AQE) splits skewed partitions.
    """
    materialized, is_small = materialize_lookup(table)
    return F.broadcast(materialized) if is_small else hint_sort_merge_join(materialized)


def materialize_lookup(table: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint a lookup table and return it with a flag for whether it is small enough to broadcast."""
    row_bytes = sum(map(_estimate_field_bytes, table.schema), F.lit(_BYTES_PER_ROW))
    observation = Observation()
    materialized = checkpoint(
        table.observe(observation, F.sum(row_bytes).alias("bytes"))
    )
    limit = int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    return materialized, (observation.get["bytes"] or 0) <= limit


def hint_sort_merge_join(table: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a table that grows with the data, so AQE can split skewed partitions.

    Spark estimates sizes from compressed files and would otherwise broadcast millions of rows that compress well.
    """
    return table.hint("merge")


def left_join_lookup(
    df: DataFrame, lookup: DataFrame, on: Mapping[str, str], prefix: str = ""
) -> DataFrame:
    """Left join the non-key columns of ``lookup``, which has one row per key, to ``df``.

    ``on`` maps the join keys of ``lookup`` to those of ``df``. ``prefix`` is prepended to the added columns, so the
    same lookup table can be joined more than once.
    """
    renamed = lookup.toDF(*[on.get(name, prefix + name) for name in lookup.columns])
    return df.join(renamed, list(on.values()), "left")


def _estimate_field_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return _BYTES_PER_FIELD + F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, ArrayType):
        return _BYTES_PER_ROW + F.zeroifnull(
            F.array_size(field.name)
        ) * _fixed_width_bytes(field.dataType.elementType)
    return _fixed_width_bytes(field.dataType)


def _fixed_width_bytes(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return 2 * _BYTES_PER_FIELD + sum(
            _fixed_width_bytes(field.dataType) for field in data_type
        )
    if isinstance(data_type, AtomicType) and not isinstance(
        data_type, (StringType, BinaryType)
    ):
        return _BYTES_PER_FIELD
    raise TypeError(
        f"Values of type {data_type.simpleString()} cannot be measured for broadcast"
    )
