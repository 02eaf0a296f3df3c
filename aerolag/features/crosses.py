"""Feature crosses: products of two or three factors that capture interactions such as airport and date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.functions.calendar import date_ordinal
from aerolag.functions.hashing import stable_text_hash
from aerolag.functions.numeric import product

# Feature crosses used by the boosted models.
CROSS_FEATURES = (
    "date_x_origin",
    "date_x_dest",
    "date_x_number",
    "date_x_tail",
    "date_x_origin_x_tail",
    "date_x_dest_x_tail",
    "number_x_origin",
    "number_x_dest",
    "taxi_out_by_origin_x_tail",
    "taxi_in_by_dest_x_tail",
)


def add_feature_crosses(
    flights: DataFrame, feature_names: Sequence[str] = CROSS_FEATURES
) -> DataFrame:
    """Add feature crosses named ``<factor>_x_<factor>``, each the product of its factors.

    A factor is a numeric column or one of the aliases ``date`` (date ordinal), ``origin`` and ``dest`` (airport IDs),
    ``number`` (flight number) and ``tail`` (stable hash of the tail number).
    """
    aliases = {
        "date": date_ordinal("fl_date"),
        "origin": F.col("origin_airport_id"),
        "dest": F.col("dest_airport_id"),
        "number": F.col("mkt_carrier_fl_num"),
        "tail": stable_text_hash("tail_num"),
    }
    # Add the factors as temporary columns so the tail number is hashed once rather than once per cross.
    factors = {
        f"_{factor}": aliases.get(factor, F.col(factor))
        for name in feature_names
        for factor in name.split("_x_")
    }
    crosses = {
        name: product(*[f"_{factor}" for factor in name.split("_x_")])
        for name in feature_names
    }
    return flights.withColumns(factors).withColumns(crosses).drop(*factors)
