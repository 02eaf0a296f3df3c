"""The output directory for a job's tables, models and reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from aerolag.functions.columns import alias_columns
from aerolag.session import new_temp_path
from aerolag.sources import files
from aerolag.sources.commits import CommitFolder

log = logging.getLogger(__name__)

_DOCUMENT_FILE = "document.json"


def write_document(spark: SparkSession, root: str, document: Any) -> None:
    """Write fitted parameters or a report as JSON, superseding any previous version under ``root``."""
    text = json.dumps(document, indent=2, default=str)
    CommitFolder(spark, root).commit(
        lambda path: files.write_text(spark, f"{path}/{_DOCUMENT_FILE}", text)
    )


def read_document(spark: SparkSession, root: str) -> Any:
    """Read the latest JSON document written by `write_document`."""
    return json.loads(
        files.read_text(spark, f"{CommitFolder(spark, root).latest()}/{_DOCUMENT_FILE}")
    )


class JobOutput:
    """Reads and writes the named outputs of a job.

    If ``root`` is omitted, the job gets a new directory under ``spark.checkpoint.dir``. Pass the same ``root`` again
    to rerun or resume a job.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_temp_path(spark, "job")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def folder(self, name: str) -> CommitFolder:
        """Return the `CommitFolder` of the named output, for jobs that manage their own writes."""
        return CommitFolder(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether any run has committed the named output."""
        return bool(self.folder(name).history())

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named Parquet table with ``df`` and return a DataFrame backed by the written files."""
        path = self.folder(name).commit(df.write.parquet)
        log.info("Wrote %s to %s", name, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_measured(
        self, name: str, df: DataFrame, aggregates: Mapping[str, Column]
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write a table with `write_table` and collect aggregate metrics in the same pass."""
        observation = Observation()
        written_df = self.write_table(
            name, df.observe(observation, *alias_columns(aggregates))
        )
        return written_df, observation.get

    def read_table(self, name: str) -> DataFrame:
        """Read the latest version of a table written by `write_table`."""
        return self.spark.read.parquet(self.folder(name).latest())

    def report(self, name: str, metrics: Any) -> None:
        """Log a small set of metrics and save them as JSON."""
        log.info("%s: %s", name, metrics)
        write_document(self.spark, self.path(name), metrics)

    def read_report(self, name: str) -> Any:
        """Read the latest metrics saved by `report`."""
        return read_document(self.spark, self.path(name))
