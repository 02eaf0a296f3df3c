"""Truncate lineage by writing to shared storage, so that losing an executor reruns one step, not the whole job."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from aerolag.session import checkpoint, new_temp_path, using_settings
from aerolag.sources.files import scratch_folder

# Once a result is in shared storage, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_CONF_LOCK = threading.Lock()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and let Spark clean up its shuffle files immediately."""
    # A DataFrame reads this setting at creation time. The lock prevents concurrent jobs from leaving it enabled.
    with _CONF_LOCK, using_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df_with_cleanup = df.select("*")
    return checkpoint(df_with_cleanup)


def materialize_with_total(
    df: DataFrame, amount: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and, in the same pass, compute the sum of ``amount`` (the row count by default)."""
    observation = Observation()
    result = materialize(
        df.observe(
            observation, F.sum(F.lit(1) if amount is None else amount).alias("total")
        )
    )
    return result, observation.get["total"] or 0


def materialize_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. For many narrow rows this is far smaller than a checkpoint."""
    return _write_and_read(df, new_temp_path(df.sparkSession, label))


@contextmanager
def stored_for_now(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize_as_parquet`, but delete the files on exit. Materialize anything needed later inside the block."""
    with scratch_folder(df.sparkSession, label) as folder:
        yield _write_and_read(df, f"{folder}/table")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
