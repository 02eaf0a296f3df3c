"""A commit protocol for crash-safe, idempotent writes.

Spark's ``append`` mode duplicates rows when a job is rerun, and its ``overwrite`` mode deletes the old table
before the new one exists. Instead, each write goes to a new subfolder and is committed by a marker file written last::

    flights/commit=00000000-extract2018-5c1f09aa/   committed, but superseded by commit 2
    flights/commit=00000001-extract2019-77be2d10/   committed
    flights/commit=00000002-extract2018-0d93c6e4/   no marker: interrupted, never read
    flights/commit=00000002-extract2018-a41b8f02/   committed

No atomic rename is needed, so this also works on object stores. Each folder supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolag.sources import files

_COMMIT_MARKER = "_COMMITTED"
_NAME_PATTERN = r"[A-Za-z0-9_.-]+"
_COMMIT_MARKER_PATTERN = re.compile(
    rf"(?P<path>.*/commit=(?P<sequence>[0-9]+)-(?P<name>{_NAME_PATTERN})-[0-9a-f]{{8}})/{_COMMIT_MARKER}"
)


class Commit(NamedTuple):
    """A committed write."""

    sequence: int
    name: str
    path: str


class CommitFolder:
    """A folder of named commits, where each commit supersedes earlier ones with the same name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._known: list[Commit] | None = None

    def hold(self) -> CommitFolder:
        """Cache the commit history and track new commits in memory, for a stream that is the folder's only writer."""
        self._known = self.history()
        return self

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        if self._known is not None:
            return self._known
        matches = map(
            _COMMIT_MARKER_PATTERN.fullmatch,
            files.glob(self.spark, f"{self.root}/commit=*/{_COMMIT_MARKER}"),
        )
        return sorted(
            Commit(int(match["sequence"]), match["name"], match["path"])
            for match in matches
            if match
        )

    def current(self) -> dict[str, str]:
        """Return the path of the latest commit for each name."""
        return {commit.name: commit.path for commit in self.history()}

    def latest(self) -> str:
        """Return the path of the latest commit."""
        history = self.history()
        if not history:
            raise FileNotFoundError(f"Nothing has been written to {self.root}")
        return history[-1].path

    def commit(
        self,
        write_fn: Callable[[str], object],
        name: str = "all",
        token: str | None = None,
    ) -> str:
        """Call ``write_fn`` with a new subfolder path, write the commit marker and return the path.

        A retry of an interrupted write reuses its subfolder if it passes the same ``token`` (eight hex digits) and
        nothing has been committed since.
        """
        if not re.fullmatch(_NAME_PATTERN, name):
            raise ValueError(
                f"A commit name may only hold letters, digits, '_', '.' and '-', got {name!r}"
            )
        if token is not None and not re.fullmatch("[0-9a-f]{8}", token):
            raise ValueError(f"A token has eight hex digits, got {token!r}")
        sequence = max((commit.sequence + 1 for commit in self.history()), default=0)
        path = (
            f"{self.root}/commit={sequence:08d}-{name}-{token or uuid.uuid4().hex[:8]}"
        )
        write_fn(path)
        files.write_text(self.spark, f"{path}/{_COMMIT_MARKER}", "")
        if self._known is not None:
            self._known.append(Commit(sequence, name, path))
        return path

    def read_parquet(
        self, schema: StructType, paths: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the current commits, or the given ``paths`` under this folder, as one DataFrame.

        Include a string field ``commit`` in the schema to get each row's source commit. Its values sort in commit order.
        """
        paths = list(self.current().values() if paths is None else paths)
        if not paths:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.root)
            .parquet(*paths)
            .select(schema.names)
        )
