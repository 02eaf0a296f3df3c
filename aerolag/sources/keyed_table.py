"""Upserts into a Parquet table, for jobs that keep one row per key up to date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolag.operators.duplicates import split_unique_key_rows
from aerolag.sources import files
from aerolag.sources.commits import Commit, CommitFolder

_WHOLE, _CHANGES = "whole", "changes."


class KeyedTable:
    """A merge-on-read table with one row per key.

    An upsert writes only the changed rows, and reads return the latest row per key. After ``max_changes``
    upserts the table is compacted into a full snapshot, which bounds both the folders read and the versions per key.
    With ``divisions > 1``, rows are partitioned into hash buckets by key, so key lookups read only the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        max_changes: int = 16,
        divisions: int = 1,
    ):
        self.schema = schema
        self.key = list(key)
        self.max_changes = max_changes
        self.divisions = divisions
        self.folder = CommitFolder(spark, root)

    def loads(self) -> list[str]:
        """Return the load names of all applied upserts, oldest first."""
        return [
            commit.name.removeprefix(_CHANGES)
            for commit in self.folder.history()
            if commit.name != _WHOLE
        ]

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``matching`` on the key columns it contains."""
        commits = self._live_commits()
        paths = [commit.path for commit in commits]
        if (
            self.divisions > 1
            and paths
            and matching is not None
            and set(self.key) <= set(matching.columns)
        ):
            bucket_ids = ",".join(
                str(bucket)
                for (bucket,) in matching.select(self._division()).distinct().collect()
            )
            patterns = [f"{path}/division={{{bucket_ids}}}" for path in paths]
            paths = [
                bucket_path
                for pattern in patterns
                for bucket_path in files.glob(self.folder.spark, pattern)
            ]
        versions = self._versions(paths)
        if matching is not None:
            versions = versions.join(
                matching,
                [name for name in self.key if name in matching.columns],
                "semi",
            )
        return (self._newest(versions) if len(commits) > 1 else versions).select(
            self.schema.names
        )

    def read_whole(self) -> DataFrame:
        """Like `read`, for full scans of wide tables: an extra pass over the keys avoids shuffling single-version rows."""
        paths = [commit.path for commit in self._live_commits()]
        if len(paths) <= 1:
            return self.read()
        single_version, multi_version = split_unique_key_rows(
            self._versions(paths), self.key
        )
        return single_version.select(self.schema.names).union(
            self._newest(multi_version).select(self.schema.names)
        )

    def stored_keys(self) -> DataFrame:
        """Return the key of every stored row version. Keys are not deduplicated, which avoids a shuffle."""
        return self._versions([commit.path for commit in self._live_commits()]).select(
            self.key
        )

    def upsert(self, load_name: str, df: DataFrame) -> None:
        """Insert or replace the rows of ``df``, which must have unique keys, and record ``load_name`` in the commit."""
        num_live_commits = len(self._live_commits())
        self._write(df.to(self.schema), _CHANGES + load_name)
        if num_live_commits >= self.max_changes:
            self._write(self.read(), _WHOLE)

    def _versions(self, paths: Sequence[str]) -> DataFrame:
        return self.folder.read_parquet(
            StructType([*self.schema]).add("commit", "string"), paths
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("commit"))
        )
        return versions.withColumn("_age", version_rank).filter(F.col("_age") == 1)

    def _write(self, df: DataFrame, commit_name: str) -> None:
        writer = df.write
        if self.divisions > 1:
            bucketed = df.withColumn("division", self._division()).hint(
                "rebalance", "division"
            )
            writer = bucketed.write.partitionBy("division")
        self.folder.commit(writer.parquet, commit_name)

    def _division(self) -> Column:
        return F.pmod(
            F.xxhash64(
                *[F.col(name).cast(self.schema[name].dataType) for name in self.key]
            ),
            self.divisions,
        )

    def _live_commits(self) -> list[Commit]:
        history = self.folder.history()
        last_snapshot_index = max(
            (i for i, commit in enumerate(history) if commit.name == _WHOLE), default=0
        )
        return history[last_snapshot_index:]
