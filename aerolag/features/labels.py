"""Label definitions for the delay models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolag.functions.columns import number

ROW_ID_COL = "flight_id"
DELAY_COL = "arr_delay"


def is_late(delay_col: str = DELAY_COL) -> Column:
    """Return whether the flight arrived after its scheduled time. A null or NaN delay counts as on time."""
    return F.coalesce(number(delay_col) > 0, F.lit(False))
