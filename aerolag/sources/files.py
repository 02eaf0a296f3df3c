"""File listing and small-file I/O on any Hadoop-compatible file system.

These helpers never overwrite files. Only scratch folders and checkpoints are deleted, by their own context managers.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aerolag.session import checkpoint, new_temp_path

MAX_CONCURRENT_MOVES_SETTING = "spark.aerolag.movesAtOnce"
DEFAULT_MAX_CONCURRENT_MOVES = 64


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    # Concatenate the paths in the JVM; fetching them individually would take three Py4J calls each.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(hadoop_path)
    )
    return (
        sorted(
            spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
        )
        if paths
        else []
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move_files(spark: SparkSession, folder: str, new_names: Mapping[str, str]) -> None:
    """Move files into ``folder`` on the same file system, failing on any target name collision.

    ``new_names`` maps source paths to target names. On object stores every move is a copy, so up to
    ``spark.aerolag.movesAtOnce`` moves run concurrently, each as a single call. A failure cancels the pending moves.
    """
    if not new_names:
        return
    names = set(new_names.values())
    if len(names) < len(new_names) or names.intersection(
        map(posixpath.basename, glob(spark, f"{folder}/*"))
    ):
        raise FileExistsError(f"Moving these files into {folder} would overwrite one")
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)
    move_file = partial(move, fs, spark._jvm.org.apache.hadoop.fs.Path)
    with ThreadPoolExecutor(
        int(
            spark.conf.get(
                MAX_CONCURRENT_MOVES_SETTING, str(DEFAULT_MAX_CONCURRENT_MOVES)
            )
        )
    ) as pool:
        list(
            pool.map(
                move_file,
                new_names,
                [f"{folder}/{name}" for name in new_names.values()],
            )
        )


def move(system, as_location, path: str, new_path: str) -> None:
    """Move one file for `move_files`. ``system`` is a Hadoop ``FileSystem`` and ``as_location`` the ``Path`` class."""
    if not system.rename(as_location(path), as_location(new_path)):
        raise OSError(f"Cannot move {path} to {new_path}")


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).depth()


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it on exit."""
    path = new_temp_path(spark, label)
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot make the new folder {path}")
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def checkpoint_for_now(df: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``df`` and delete the checkpoint files on exit."""
    checkpointed = checkpoint(df)
    fs, hadoop_path = _locate(
        df.sparkSession,
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )
    try:
        yield checkpointed
    finally:
        fs.delete(hadoop_path, True)
