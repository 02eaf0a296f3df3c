"""Fit encodings on historical flights and apply them to both historical and scheduled flights."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.features.sets import BASELINE_FEATURES, build_baseline_features
from aerolag.functions.columns import alias_columns
from aerolag.operators.encoding import add_category_indices, fit_vocabulary
from aerolag.operators.scaling import Scaler
from aerolag.sources.output import JobOutput
from aerolag.sources.tables import read_history_and_schedule, read_table

_INDEX_COLUMNS = {
    "mkt_carrier": "carrier_position",
    "origin": "origin_position",
    "dest": "dest_position",
}


def one_hot_categories(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the carrier and airports as the active indices of a vector of size ``width``.

    The ``vocabulary`` is fitted on historical flights and saved. Unseen values have no active index.
    """
    fitted_vocab = fit_vocabulary(
        read_table(spark, data_dir, "flights"), list(_INDEX_COLUMNS)
    )
    vocabulary, metrics = JobOutput(spark, output_dir).write_measured(
        "vocabulary", fitted_vocab, {"width": F.count("*")}
    )
    encoded_df = add_category_indices(
        read_history_and_schedule(spark, data_dir), vocabulary, _INDEX_COLUMNS
    )
    return encoded_df.select(
        "source",
        "flight_id",
        *_INDEX_COLUMNS.values(),
        F.lit(metrics["width"]).alias("width"),
    )


def standardize_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Standardize the baseline features to z-scores. The scaler is fitted on historical flights and saved."""
    scaler = Scaler.fit(
        build_baseline_features(read_table(spark, data_dir, "flights")),
        BASELINE_FEATURES,
    )
    JobOutput(spark, output_dir).report("scaler", asdict(scaler))
    features = build_baseline_features(read_history_and_schedule(spark, data_dir))
    return features.select("source", "flight_id", *alias_columns(scaler.z_scores("z_")))
