"""One-hot and multi-hot encoding of categorical columns and delimited label strings."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolag.functions.columns import ColumnOrName, as_column, as_indicator


def indicator_name(label: str) -> str:
    """The column name for a label: ``Partially cloudy`` becomes ``partially_cloudy``."""
    return re.sub(r"\W+", "_", label.lower())


def split_labels(text: ColumnOrName, separator: str = ", ") -> Column:
    """The labels of a text such as ``Rain, Overcast``, exactly as written."""
    return F.split(text, re.escape(separator))


def one_hot(category: ColumnOrName, vocabulary: Iterable[str]) -> dict[str, Column]:
    """One-hot encode a column against a fixed vocabulary. Null and out-of-vocabulary values give all zeros."""
    category = as_column(category)
    return {
        indicator_name(label): as_indicator(category == label) for label in vocabulary
    }


def multi_hot(
    text: ColumnOrName, vocabulary: Iterable[str], separator: str = ", "
) -> dict[str, Column]:
    """Multi-hot encode a delimited string against a fixed vocabulary. Labels must match exactly."""
    labels = split_labels(text, separator)
    return {
        indicator_name(label): as_indicator(F.array_contains(labels, label))
        for label in vocabulary
    }
