"""Publish a flat folder of CSV files for downstream consumers, without duplicating rows on reruns or failures.

A write consists of chunks, such as date ranges. Each chunk is staged outside the folder and committed separately,
so an interrupted write resumes with the remaining chunks. Once all are committed, their files are moved into the
folder concurrently. Files from superseded writes are first moved out and archived::

    extracts/part-00000002-all-a41b8f02_00000-....csv                   published
    extracts_writes/commit=00000001-all-5c1f09aa/part-...               superseded
    extracts_writes/commit=00000003-all-0d93c6e4/commit=.../part-...    staged chunk of a write in progress

While files are being moved, readers may see missing rows but never duplicates. Rerunning the job completes the move.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerolag.session import run_concurrently
from aerolag.sources import files
from aerolag.sources.commits import CommitFolder
from aerolag.sources.csv_files import read_csv, write_csv

MAX_CONCURRENT_WRITES = 4

_FULL_WRITE_NAME = "all"


class CsvFolder:
    """A published CSV folder at ``path``. Files from other writers are left untouched."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_concurrent_writes: int = MAX_CONCURRENT_WRITES,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._pieces_at_once = max_concurrent_writes
        self._writes = CommitFolder(spark, f"{self.path}_writes")

    def replace(
        self, chunks: Mapping[str, DataFrame], idempotency_key: str | None = None
    ) -> None:
        """Publish the named chunks, replacing all earlier writes. See `append` for ``idempotency_key``."""
        self.append(chunks, _FULL_WRITE_NAME, idempotency_key)

    def append(
        self,
        chunks: Mapping[str, DataFrame],
        name: str,
        idempotency_key: str | None = None,
    ) -> None:
        """Publish the named chunks alongside existing data, replacing only an earlier write with the same ``name``.

        ``idempotency_key`` identifies the content. A retry with the same key and names computes only the
        chunks that the earlier call did not commit. Without a key, every chunk is rewritten.
        """
        token = hashlib.sha256(
            repr((idempotency_key or uuid.uuid4(), list(chunks))).encode()
        ).hexdigest()[:8]
        if not self._published_writes().get(name, "").endswith(token):
            self._writes.commit(partial(self._write_pieces, chunks), name, token)
        self._publish()

    def read(self, schema: StructType) -> DataFrame:
        """Read the CSV files in the published folder."""
        return read_csv(self.spark, self.path, schema)

    def _write_pieces(self, chunks: Mapping[str, DataFrame], path: str) -> None:
        # Chunk names are unique and their commit order is never compared, so concurrent commits are safe.
        folder = CommitFolder(self.spark, path)
        committed = folder.current()
        steps = [
            partial(folder.commit, partial(write_csv, chunks[name]), name)
            for name in chunks
            if name not in committed
        ]
        run_concurrently(self.spark, *steps, at_once=self._pieces_at_once)

    def _published_writes(self) -> dict[str, str]:
        """Return the commit path of each write that should be published, keyed by name."""
        history = self._writes.history()
        last_full_index = max(
            (i for i, commit in enumerate(history) if commit.name == _FULL_WRITE_NAME),
            default=0,
        )
        return {commit.name: commit.path for commit in history[last_full_index:]}

    def _publish(self) -> None:
        current_paths = set(self._published_writes().values())
        superseded = {
            _file_label(path): path
            for _, _, path in self._writes.history()
            if path not in current_paths
        }
        files_to_archive: dict[str, dict[str, str]] = defaultdict(dict)
        for path in files.glob(self.spark, f"{self.path}/part-*"):
            name = posixpath.basename(path)
            if commit_path := superseded.get(
                name.removeprefix("part-").rpartition("_")[0]
            ):
                files_to_archive[commit_path][path] = name
        for commit_path, names in files_to_archive.items():
            files.move_files(self.spark, commit_path, names)

        files_to_publish = {
            path: posixpath.basename(path).replace(
                "part-", f"part-{_file_label(commit_path)}_", 1
            )
            for commit_path in current_paths
            for chunk_path in CommitFolder(self.spark, commit_path).current().values()
            for path in files.glob(self.spark, f"{chunk_path}/part-*")
        }
        files.move_files(self.spark, self.path, files_to_publish)


def _file_label(commit_path: str) -> str:
    """Return the commit identifier embedded in the names of its published files."""
    return commit_path.rpartition("commit=")[2]
