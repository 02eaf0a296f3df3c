"""Summary tables of the arrival delay distribution, used instead of plotting individual flights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.features.labels import DELAY_COL
from aerolag.functions.columns import alias_columns
from aerolag.operators.distributions import (
    histogram,
    joint_histograms,
    normal_quantiles,
    normality_test,
)
from aerolag.operators.reshape import explode_rows
from aerolag.sources.tables import read_table

_BIN_WIDTHS = {"distance": 100, "crs_elapsed_time": 15, "dep_delay": 10}


def delay_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = DELAY_COL,
    cutoffs: Sequence[int] = (100, 300),
    width: int = 5,
) -> DataFrame:
    """Count flights per delay bin below each cutoff. The cutoffs exclude the long tail."""
    bins = histogram(read_table(spark, data_dir, "flights"), column, width, cutoffs)
    return bins.withColumnRenamed("count", "flight_count")


def delay_density_2d(
    spark: SparkSession,
    data_dir: str,
    *,
    widths: Mapping[str, int] | None = None,
    delay_width: int = 10,
) -> DataFrame:
    """Compute 2D histograms of delay against other columns. ``widths`` maps each column to its bin width."""
    bins = joint_histograms(
        read_table(spark, data_dir, "flights"),
        widths or _BIN_WIDTHS,
        DELAY_COL,
        delay_width,
    )
    return bins.withColumnsRenamed({"target_bin": "delay_bin", "count": "flight_count"})


def delay_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Jarque-Bera normality test on arrival delay, overall and per airline."""
    exploded_scopes = explode_rows(
        [
            {"scope": F.lit("all"), "mkt_carrier": F.lit("*")},
            {"scope": F.lit("carrier"), "mkt_carrier": F.col("mkt_carrier")},
        ]
    )
    delays = (
        read_table(spark, data_dir, "flights")
        .select(exploded_scopes, DELAY_COL)
        .dropna()
    )
    return delays.groupBy("scope", "mkt_carrier").agg(
        *alias_columns(normality_test(DELAY_COL))
    )


def delay_normal_quantiles(
    spark: SparkSession, data_dir: str, *, column: str = DELAY_COL, steps: int = 100
) -> DataFrame:
    """Compare exact delay quantiles with those of a normal distribution with the same mean and standard deviation.

    With millions of flights, every test rejects normality. This Q-Q table shows where and how much the delay deviates.
    """
    return normal_quantiles(read_table(spark, data_dir, "flights"), column, steps)
