"""Regression and classification metrics.

The metrics are plain aggregate expressions, so one pass scores any number of runs or segments, and a job can
compute them while writing its predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.functions.columns import ColumnOrName, as_indicator, alias_columns, number
from aerolag.functions.numeric import share


def regression_scores(
    label: ColumnOrName, prediction: ColumnOrName
) -> dict[str, Column]:
    """Return ``row_count``, ``mae``, ``mse``, ``rmse`` and ``r2`` aggregates over rows with a label and a prediction.

    ``r2`` uses the mean label as its baseline. It can be negative, and is null for a constant label.
    """
    error = number(label) - number(prediction)
    scored_label = F.when(error.isNotNull(), number(label))
    mse = F.avg(error * error)
    return {
        "row_count": F.count(error),
        "mae": F.avg(F.abs(error)),
        "mse": mse,
        "rmse": F.sqrt(mse),
        "r2": F.when(
            F.min(scored_label) < F.max(scored_label),
            1 - F.try_divide(mse, F.var_pop(scored_label)),
        ),
    }


def classification_scores(
    actual: Column, predicted: Column, weight: Column | int = 1
) -> dict[str, Column]:
    """Return confusion matrix, accuracy, precision and recall aggregates for two boolean columns.

    Rows where either column is null are ignored. A metric with a zero denominator is 0.
    """
    conditions = [
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    ]
    tp, fp, fn, tn = (
        F.zeroifnull(F.sum(F.when(condition, weight))) for condition in conditions
    )
    return {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "accuracy": share(tp + tn, tp + fp + fn + tn),
        "precision": share(tp, tp + fp),
        "recall": share(tp, tp + fn),
    }


def sweep_thresholds(
    df: DataFrame, actual: Column, score: str, by: Sequence[str] = (), steps: int = 20
) -> DataFrame:
    """Compute classification metrics at each ``threshold`` of ``step / steps`` strictly between 0 and 1.

    A row is predicted positive if its score exceeds the threshold. Rows are pre-aggregated by the number of
    thresholds they exceed, so only those counts are exploded per step.
    """
    num_exceeded = _count_thresholds_exceeded(score, steps)
    counts = (
        df.dropna(subset=[score])
        .groupBy(*by, actual.alias("_actual"), num_exceeded.alias("_passed"))
        .count()
    )
    exploded = counts.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(steps - 1)))
    )
    metrics = classification_scores(
        F.col("_actual"), F.col("_passed") >= F.col("step"), F.col("count")
    )
    return exploded.groupBy(*by, "step").agg(
        (F.col("step") / steps).alias("threshold"), *alias_columns(metrics)
    )


def calibration_table(
    df: DataFrame,
    actual: Column,
    probability: str,
    by: Sequence[str] = (),
    steps: int = 10,
) -> DataFrame:
    """Compare the mean predicted probability with the observed positive rate in ``steps`` equal-width bins.

    Bin ``step`` is 1-based and has an inclusive upper bound of ``step / steps``. ``brier`` is its mean squared error.
    """
    prob = F.col(probability)
    label = actual.cast("double")
    binned = df.dropna(subset=[probability]).groupBy(
        *by, (_count_thresholds_exceeded(probability, steps) + 1).alias("step")
    )
    return binned.agg(
        F.count("*").alias("row_count"),
        F.avg(prob).alias("mean_probability"),
        F.avg(label).alias("positive_share"),
        F.avg(F.pow(prob - label, 2)).alias("brier"),
    )


def _count_thresholds_exceeded(score: str, steps: int) -> Column:
    return sum(
        (as_indicator(F.col(score) > step / steps) for step in range(1, steps)),
        F.lit(0),
    )
