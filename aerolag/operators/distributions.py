"""Summaries of a column's distribution, as small tables for plotting or inspection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.functions.columns import ColumnOrName, number
from aerolag.functions.numeric import bin_start
from aerolag.operators.quantiles import exact_quantiles
from aerolag.operators.reshape import explode_rows, create_summary_table

# Chi-squared critical value for two degrees of freedom at the 5% significance level.
JARQUE_BERA_CRITICAL_VALUE = 5.991465


def histogram(
    df: DataFrame, column: str, bin_width: float, cutoffs: Sequence[float]
) -> DataFrame:
    """Bin the values below each ``cutoff``, returning each bin's ``bin_start``, ``count`` and ``share``."""
    values = df.filter(F.col(column) < max(cutoffs)).withColumn(
        "cutoff", F.explode(F.lit(sorted(set(cutoffs))))
    )
    below_cutoff = values.filter(F.col(column) < F.col("cutoff"))
    bins = below_cutoff.groupBy(
        "cutoff", bin_start(column, bin_width).alias("bin_start")
    ).count()
    totals = bins.groupBy("cutoff").agg(F.sum("count").alias("total"))
    return (
        bins.join(totals, "cutoff")
        .withColumn("share", F.col("count") / F.col("total"))
        .drop("total")
    )


def joint_histograms(
    df: DataFrame, widths: Mapping[str, float], target: str, target_width: float
) -> DataFrame:
    """Compute a 2D histogram of each column in ``widths`` against ``target``, using rows where both are present."""
    feature_bins = explode_rows(
        {"feature": F.lit(name), "feature_bin": bin_start(name, width)}
        for name, width in widths.items()
    )
    binned = df.filter(F.isnotnull(target)).select(
        feature_bins, bin_start(target, target_width).alias("target_bin")
    )
    return binned.dropna().groupBy("feature", "feature_bin", "target_bin").count()


def normal_quantiles(df: DataFrame, column: str, steps: int) -> DataFrame:
    """Return normal Q-Q plot points: each exact ``quantile`` paired with that of the fitted normal distribution."""
    probabilities = [step / steps for step in range(1, steps)]
    observed = exact_quantiles(df, [column], probabilities)[column]
    mean, stddev = df.agg(F.avg(number(column)), F.std(number(column))).first()
    theoretical = [
        NormalDist(mean, stddev).inv_cdf(p) if stddev else mean for p in probabilities
    ]
    rows = zip(probabilities, observed, theoretical)
    return create_summary_table(
        df.sparkSession,
        rows,
        "probability double, quantile double, normal_quantile double",
    )


def normality_test(column: ColumnOrName) -> dict[str, Column]:
    """Return aggregates for the moment-based Jarque-Bera test. The statistics are null if all values are equal."""
    value = number(column)
    has_variance = F.min(value) < F.max(value)
    skewness = F.when(has_variance, F.skewness(value))
    kurtosis = F.when(has_variance, F.kurtosis(value))
    statistic = F.count(value) / 6 * (skewness**2 + kurtosis**2 / 4)
    return {
        "value_count": F.count(value),
        "skewness": skewness,
        "excess_kurtosis": kurtosis,
        "jarque_bera": statistic,
        "is_normal": statistic <= JARQUE_BERA_CRITICAL_VALUE,
    }
