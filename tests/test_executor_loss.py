"""Tests that results are unaffected by losing an executor's cached blocks and shuffle output."""

import pytest

from aerolag.catalog import discover_jobs
from aerolag.session import cached


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle output held by a local session's single executor."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def simulate_executor_loss_after(spark, monkeypatch, module, function_name):
    """Patch ``function_name`` in ``module`` to simulate executor loss after each call."""
    original = getattr(module, function_name)

    def wrapper(*args):
        result = original(*args)
        simulate_executor_loss(spark)
        return result

    monkeypatch.setattr(module, function_name, wrapper)


def test_executor_loss_forces_recomputation_of_cached_and_shuffled_rows(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    with cached(
        spark.range(0, 100, 1, 2).mapInArrow(count_rows, "id long").repartition(2, "id")
    ) as df:
        assert (df.count(), df.count(), rows_computed.value) == (100, 100, 100)
        simulate_executor_loss(spark)
        assert (df.count(), rows_computed.value) == (100, 200)
