"""Ratios, products, binning and strict numeric parsing."""

from __future__ import annotations

import operator
import sys
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolag.functions.columns import ColumnOrName, as_column, number

# Stricter than a cast, which also accepts "NaN", "Infinity", "1d" and hexadecimal numbers.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, returning null if it is malformed or not finite."""
    text = as_column(text)
    value = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A\s*{DECIMAL_PATTERN}\s*\z")
        & (F.abs(value) <= sys.float_info.max),
        value,
    )


def smoothed_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, offset: float = 0.01
) -> Column:
    """Divide after adding ``offset`` to both operands, so a zero denominator gives a large finite value."""
    return F.try_divide(number(numerator) + offset, number(denominator) + offset)


def share(part: Column, total: Column) -> Column:
    """Return ``part / total``, or 0 if the total is 0 or either value is null."""
    return F.coalesce(F.try_divide(part, total), F.lit(0.0))


def product(*factors: ColumnOrName) -> Column:
    """Multiply the factors as doubles to avoid integer overflow. The result is null if any factor is null or NaN."""
    return reduce(operator.mul, map(number, factors))


def bin_start(value: ColumnOrName, width: Column | float) -> Column:
    """Round the value down to a multiple of ``width``, giving the lower bound of its bin."""
    return F.floor(number(value) / width) * width
