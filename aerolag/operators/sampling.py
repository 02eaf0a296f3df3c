"""Deterministic samples, splits and folds, based only on the row id and the seed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.functions.hashing import uniform
from aerolag.operators.ordering import first_rows

DEFAULT_SEED = 17
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

_BUCKETS_PER_HALVING = 16


def split(
    row_id: str,
    train_share: float,
    seed: int = DEFAULT_SEED,
    validation_share: float = 0.0,
) -> Column:
    """Assign each row to ``train`` with probability ``train_share``, and otherwise to ``test``.

    A fraction ``validation_share`` of the training rows is held out as ``validation``. The test set does not depend
    on ``validation_share``, so models with and without validation can be compared.
    """
    if not (0 <= train_share <= 1 and 0 <= validation_share <= 1):
        raise ValueError(
            f"Shares lie between 0 and 1, got {train_share} and {validation_share}"
        )
    rand = uniform(row_id, seed, "split")
    return (
        F.when(rand >= train_share, TEST)
        .when(rand < train_share * validation_share, VALIDATION)
        .otherwise(TRAIN)
    )


def add_split_and_fold(
    df: DataFrame,
    row_id: str,
    train_share: float,
    num_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column and, for training rows, a 0-based cross-validation ``fold``."""
    fold = (uniform(row_id, seed, "fold") * num_folds).cast("int")
    with_split = df.withColumn("split", split(row_id, train_share, seed))
    return with_split.withColumn("fold", F.when(F.col("split") == TRAIN, fold))


def sample_exactly(
    df: DataFrame, size: int, row_id: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    The sample is the rows with the lowest random values. A first pass builds a log-scale histogram of those values
    to find a cutoff that keeps just over ``size`` rows, so only those need to be sorted.
    """
    with_rand = df.withColumn("_draw", 1 - uniform(row_id, seed, "sample"))
    bucket = F.floor(F.log2("_draw") * _BUCKETS_PER_HALVING)
    num_candidates = 0
    for cutoff, count in sorted(with_rand.groupBy(bucket).count().collect()):
        num_candidates += count
        if num_candidates > size:
            return first_rows(
                with_rand.filter(bucket <= cutoff), ["_draw", row_id], size
            ).drop("_draw")
    return df
