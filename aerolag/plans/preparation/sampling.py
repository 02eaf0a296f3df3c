"""Reproducible sampling and train/test splitting of flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.features.labels import DELAY_COL, ROW_ID_COL
from aerolag.operators.sampling import DEFAULT_SEED, add_split_and_fold, sample_exactly
from aerolag.sources.tables import read_table


def delay_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: float = 100,
    size: int = 100_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a random sample of exactly ``size`` flights with a delay below ``cutoff``, for plotting."""
    eligible_df = read_table(spark, data_dir, "flights").filter(
        F.col(DELAY_COL) < cutoff
    )
    return sample_exactly(
        eligible_df.select(ROW_ID_COL, "fl_date", DELAY_COL), size, ROW_ID_COL, seed
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = 0.8,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each flight to ``train`` or ``test``, and each training flight to a cross-validation fold."""
    split_df = add_split_and_fold(
        read_table(spark, data_dir, "flights"), ROW_ID_COL, train_share, folds, seed
    )
    return split_df.select(ROW_ID_COL, "split", "fold")
