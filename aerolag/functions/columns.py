"""Helpers for resolving and aliasing columns and for treating NaN as null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def number(column: ColumnOrName) -> Column:
    """Cast a numeric column to double, replacing NaN with null.

    Spark treats NaN as non-null and greater than every number, so use this before aggregating or comparing.
    """
    if isinstance(column, str) and column.isidentifier():
        # One Py4J call instead of four, which matters when a plan has hundreds of these expressions.
        return F.expr(f"nanvl(double(`{column}`), NULL)")
    return F.nanvl(as_column(column).cast("double"), F.lit(None))


def is_floating(field: StructField) -> bool:
    """Return whether the field has a floating-point type and can therefore hold NaN."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def value_of(field: StructField) -> Column:
    """Return the column for a field of any type, replacing NaN with null."""
    return F.expr(
        f"nanvl(`{field.name}`, NULL)" if is_floating(field) else f"`{field.name}`"
    )


def normalize_field_value(field: StructField) -> Column:
    """Like `value_of`, but also normalize -0.0 to 0.0 so equal numbers have the same hash and string form."""
    return value_of(field) + 0.0 if is_floating(field) else value_of(field)


def as_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def sql_double(value: float | None) -> str:
    """Format a fitted value as a SQL double expression without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"
