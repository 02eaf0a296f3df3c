"""Helpers for dates, months, seasons and hhmm clock times."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolag.functions.columns import ColumnOrName, as_column, as_indicator

# Meteorological seasons of three months each, starting with December to February.
SEASONS = ("winter", "spring", "summer", "autumn")
MONTH_FLAGS = tuple(f"month_{month}" for month in range(1, 13))

_EPOCH_ORDINAL = dt.date(1970, 1, 1).toordinal()


def parse_date(value: str | dt.date) -> dt.date:
    """Parse a job parameter as a date, rejecting anything but a valid ``yyyy-MM-dd`` date."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(value)):
        raise ValueError(f"Expected a date as yyyy-MM-dd, got {value!r}")
    return dt.date.fromisoformat(str(value))


def in_period(
    date: ColumnOrName, start: str | dt.date | None, until: str | dt.date | None
) -> Column:
    """Return whether ``start <= date < until``. The range is half-open so consecutive periods do not overlap.

    A bound of None leaves that side unbounded. Null dates never match.
    """
    date = as_column(date)
    start_condition = date.isNotNull() if start is None else date >= parse_date(start)
    return (
        start_condition
        if until is None
        else start_condition & (date < parse_date(until))
    )


def date_ordinal(date: ColumnOrName) -> Column:
    """Convert a date to its ordinal day number, where 0001-01-01 is 1."""
    return F.unix_date(date).cast("long") + _EPOCH_ORDINAL


def month_label(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``, or return ``unknown`` if it is null."""
    return F.coalesce(
        F.substring(as_column(date).cast("string"), 1, 7), F.lit("unknown")
    )


def month_flags(date: ColumnOrName) -> dict[str, Column]:
    """One-hot encode the month, always as twelve indicators. A null date gives all zeros."""
    month = F.month(date)
    return {
        name: as_indicator(month == month_number)
        for month_number, name in enumerate(MONTH_FLAGS, start=1)
    }


def _season_index(date: ColumnOrName) -> Column:
    return (F.month(date) % 12 / 3).cast("int")


def season(date: ColumnOrName) -> Column:
    """Return the season name for a date."""
    return F.get(F.lit(list(SEASONS)), _season_index(date))


def season_flags(date: ColumnOrName) -> dict[str, Column]:
    """One-hot encode the season. A null date gives all zeros."""
    season_index = _season_index(date)
    return {name: as_indicator(season_index == i) for i, name in enumerate(SEASONS)}


def is_clock_time(hhmm: ColumnOrName) -> Column:
    """Return whether the value is a valid hhmm time. Both 0 and 2400 are accepted for midnight."""
    hhmm = as_column(hhmm)
    return hhmm.between(0, 2400) & (hhmm % 100 < 60)


def clock_hour(hhmm: ColumnOrName) -> Column:
    """Extract the hour (0 to 23) from an hhmm time."""
    return (as_column(hhmm) / 100).cast("int") % 24
