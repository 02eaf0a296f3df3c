"""Spark session setup and helpers for configuration, checkpointing, caching and parallelism."""

from __future__ import annotations

import os
import re
import sys
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import RDD, StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHARED_FOLDER_VARIABLE = "AEROLAG_SHARED_FOLDER"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of every column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_FOLDER_LOCK = threading.Lock()

Rows = TypeVar("Rows", DataFrame, RDD)


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("aerolag").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out. It then uses the folder that the environment variable
    ``AEROLAG_SHARED_FOLDER`` names, or else one in its warehouse.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
            if not configured_dir and not re.fullmatch(r"local(\[.*])?", sc.master):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
                )
            fallback_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_aerolag"
            sc.setCheckpointDir(
                configured_dir or os.environ.get(SHARED_FOLDER_VARIABLE) or fallback_dir
            )
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: Rows) -> Iterator[Rows]:
    """Persist ``df`` for repeated reads in an iterative job, and unpersist it on exit."""
    df.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield df
    finally:
        df.unpersist()


def collect_and_release_shuffles(rdd: RDD) -> list:
    """Collect an RDD and clean up its shuffle files, which would otherwise accumulate over hundreds of iterations."""
    results = rdd.collect()
    rdd.cleanShuffleDependencies()
    return results


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def file_count(df: DataFrame) -> int:
    """Return the number of input files. Avoids ``DataFrame.inputFiles``, which makes one JVM call per file name."""
    return len(df._jdf.inputFiles())


def stored_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of a table's input files, according to Spark's file listing."""
    return int(
        df._jdf.queryExecution().analyzed().collectLeaves().head().stats().sizeInBytes()
    )


def ensure_scan_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a table with too few input files and partitions across all cores, before expensive per-row work.

    ``partition_cols`` should have high cardinality; without them, round-robin partitioning is used. All other
    tables, including every large one, are returned unchanged.
    """
    has_few_files = (
        0 < file_count(df) * 2 <= df.sparkSession.sparkContext.defaultParallelism
    )
    return ensure_parallelism(df, *partition_cols) if has_few_files else df


def ensure_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Like `ensure_scan_parallelism`, for DataFrames that are not file-backed, such as a streaming micro-batch."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *partition_cols)
        if 0 < df.rdd.getNumPartitions() * 2 <= num_cores
        else df
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent steps in a thread pool, so that small Spark jobs share the cluster, and return their results."""
    with ThreadPoolExecutor(max_workers=at_once or max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
