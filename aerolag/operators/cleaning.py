"""Outlier removal, missing value imputation and column selection.

Statistics are fitted first and then applied as literals. This lets them be saved and reused on other tables, and
allows filters on them to be pushed down to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.functions.columns import is_floating, number, value_of
from aerolag.operators.quantiles import exact_quantiles

# Distance from the quartiles to the Tukey fences, in interquartile ranges (IQR).
IQR_MULTIPLIER = 1.5


class Fences(NamedTuple):
    """A column's quartiles and Tukey fences (outlier bounds). All fields are None if the column has no values."""

    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    @classmethod
    def around(cls, q1: float | None, q3: float | None) -> Fences:
        """Create fences 1.5 IQR below ``q1`` and above ``q3``."""
        if q1 is None:
            return cls()
        return cls(
            q1, q3, q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)
        )

    def enclose(self, column: str) -> Column:
        """Return a predicate for values strictly between the fences. Nothing matches if the quartiles are equal."""
        return (F.col(column) > self.lower) & (F.col(column) < self.upper)


def fit_fences(df: DataFrame, columns: Sequence[str]) -> dict[str, Fences]:
    """Compute the fences of each column from its exact quartiles."""
    return {
        name: Fences.around(*quartiles)
        for name, quartiles in exact_quantiles(df, columns, [0.25, 0.75]).items()
    }


def remove_outliers(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose value is strictly between the column's fences. Rows with a missing value are also dropped."""
    return df.filter(fit_fences(df, [column])[column].enclose(column))


def inlier_mean(column: str, fences: Fences) -> Column:
    """Return an aggregate expression for the mean of the values between the fences."""
    return F.avg(F.when(fences.enclose(column), number(column)))


def fit_means(
    df: DataFrame, columns: Sequence[str], include_outliers: bool = False
) -> dict[str, float | None]:
    """Compute each column's mean for imputation, excluding outliers by default. An undefined mean is None."""
    if include_outliers:
        means = [F.avg(number(name)) for name in columns]
    else:
        means = [
            inlier_mean(name, fences)
            for name, fences in fit_fences(df, columns).items()
        ]
    return dict(zip(columns, df.agg(*means).first()))


def filled(column: str, value: float | None) -> Column:
    """Cast the column to double and replace null or NaN with ``value``."""
    return F.coalesce(number(column), F.lit(value))


def fill_missing(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Impute missing values in the given columns, leaving existing values unchanged."""
    return df.withColumns({name: filled(name, value) for name, value in values.items()})


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default).

    ``dropna`` is equivalent, but its single multi-column predicate cannot be pushed down to the scan, and the
    optimizer's work on that predicate doubles for each of those columns that is renamed later.
    """
    schema = df.schema
    fields = [schema[name] for name in columns or schema.names]
    conditions = [f"`{field.name}` is not null" for field in fields]
    conditions += [
        f"not isnan(`{field.name}`)" for field in fields if is_floating(field)
    ]
    return df.filter(" and ".join(conditions))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return df.withColumns(
        {field.name: value_of(field) for field in df.schema if is_floating(field)}
    )


def shared_columns(
    history: DataFrame, future: DataFrame, excluding: Iterable[str] = ()
) -> list[str]:
    """Return the columns of ``history`` that also exist in ``future`` and are therefore available for forecasting."""
    available = set(future.columns) - set(excluding)
    return [name for name in history.columns if name in available]
