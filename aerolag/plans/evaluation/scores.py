"""Evaluate the stored holdout predictions of all previous model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.features.labels import DELAY_COL, is_late
from aerolag.functions.calendar import month_label
from aerolag.functions.columns import alias_columns
from aerolag.operators.metrics import (
    calibration_table,
    classification_scores,
    regression_scores,
    sweep_thresholds,
)
from aerolag.operators.reshape import explode_rows
from aerolag.operators.roc import estimate_auc, exact_auc
from aerolag.sources.tables import read_table

_PREDICTION = "predicted_delay"
_PROBABILITY = "late_probability"
_CLASS_METRIC_ALIASES = {
    "positives": "late_count",
    "negatives": "on_time_count",
    "precision": "late_precision",
    "recall": "late_recall",
    "positive_share": "late_share",
}


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MSE, RMSE and R2 for each run, and count the rows that could not be scored."""
    metrics = regression_scores(DELAY_COL, _PREDICTION)
    counts = {
        "row_count": metrics["row_count"],
        "skipped_count": F.count("*") - metrics["row_count"],
    }
    return (
        read_table(spark, data_dir, "holdout_scores")
        .groupBy("run_name")
        .agg(*alias_columns(counts | metrics))
    )


def regression_metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error metrics by airline, by origin and by month to compare performance across segments."""
    segments = {
        "carrier": F.col("mkt_carrier"),
        "origin": F.col("origin_airport_id"),
        "month": month_label("fl_date"),
    }
    exploded_segments = explode_rows(
        {
            "segment_type": F.lit(segment_type),
            "segment": F.coalesce(value.cast("string"), F.lit("unknown")),
        }
        for segment_type, value in segments.items()
    )
    return (
        read_table(spark, data_dir, "holdout_scores")
        .dropna(subset=[DELAY_COL, _PREDICTION])
        .select("run_name", exploded_segments, DELAY_COL, _PREDICTION)
        .groupBy("run_name", "segment_type", "segment")
        .agg(*alias_columns(regression_scores(DELAY_COL, _PREDICTION)))
        .drop("mse")
    )


def classification_metrics(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Compute each run's confusion matrix, accuracy, precision and recall, predicting late above ``threshold``."""
    predictions = read_table(spark, data_dir, "holdout_scores").dropna(
        subset=[_PROBABILITY]
    )
    metrics = classification_scores(is_late(), F.col(_PROBABILITY) > threshold)
    return (
        predictions.groupBy("run_name")
        .agg(*alias_columns(metrics))
        .withColumnsRenamed(_CLASS_METRIC_ALIASES)
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, *, steps: int = 20
) -> DataFrame:
    """Compute each run's accuracy and recall at evenly spaced thresholds from 0 to 1."""
    predictions = read_table(spark, data_dir, "holdout_scores")
    metrics = sweep_thresholds(
        predictions, is_late(), _PROBABILITY, ["run_name"], steps
    ).withColumnsRenamed(_CLASS_METRIC_ALIASES)
    predicted_late = (F.col("tp") + F.col("fp")).alias("predicted_late")
    return metrics.select(
        "run_name", "step", "threshold", predicted_late, "accuracy", "late_recall"
    )


def probability_calibration(
    spark: SparkSession, data_dir: str, *, steps: int = 10
) -> DataFrame:
    """Build a calibration table comparing each run's predicted probabilities with observed late-arrival rates."""
    predictions = read_table(spark, data_dir, "holdout_scores")
    return calibration_table(
        predictions, is_late(), _PROBABILITY, ["run_name"], steps
    ).withColumnsRenamed(_CLASS_METRIC_ALIASES)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    auc_scores = exact_auc(
        read_table(spark, data_dir, "holdout_scores"),
        is_late(),
        _PROBABILITY,
        ["run_name"],
    )
    return auc_scores.withColumnsRenamed(_CLASS_METRIC_ALIASES)


def approx_roc_auc(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.005
) -> DataFrame:
    """Estimate ROC AUC for each run and airline to within ``tolerance``, without sorting."""
    predictions = read_table(spark, data_dir, "holdout_scores").filter(
        F.isnotnull("mkt_carrier")
    )
    auc_scores = estimate_auc(
        predictions, is_late(), _PROBABILITY, ["run_name", "mkt_carrier"], tolerance
    )
    return auc_scores.withColumnsRenamed(
        {**_CLASS_METRIC_ALIASES, "auc": "auc_estimate"}
    )
