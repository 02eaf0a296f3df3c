"""A Parquet table partitioned by year and month, with support for reloading individual months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolag.schemas import INT, schema_of
from aerolag.sources import files
from aerolag.sources.commits import CommitFolder

_ALL_MONTHS = "all"
_PARTITION_SCHEMA = schema_of(year=INT, month=INT)


class MonthlyTable:
    """A staging table partitioned by the month of a date column. Rows with a null date get their own partition.

    Overwrites are atomic: readers see a month's old rows until the new rows are committed, and never both.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, date: str):
        self.spark = spark
        self.date = date
        self.schema = StructType(schema.fields + _PARTITION_SCHEMA.fields)
        self._folder = CommitFolder(spark, root)

    def load(self, source_df: DataFrame) -> None:
        """Overwrite the whole table with ``source_df``."""
        self._write(_ALL_MONTHS, source_df)

    def load_month(self, source_df: DataFrame, year: int, month: int) -> None:
        """Overwrite one month with its rows in ``source_df``, even if there are none. Other months are unchanged."""
        if not 1 <= month <= 12:
            raise ValueError(f"There is no month {month}")
        month_start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
        date = F.col(self.date)
        self._write(
            f"{year}.{month}",
            source_df.filter(
                (date >= month_start) & (date < F.add_months(month_start, 1))
            ),
        )

    def read(self) -> DataFrame:
        """Read the current rows, including the ``year`` and ``month`` columns for partition pruning."""
        partitions: dict[str, list[str]] = {}
        for commit in self._folder.history():
            paths = files.glob(self.spark, f"{commit.path}/year=*/month=*")
            if commit.name == _ALL_MONTHS:
                partitions = {_partition_name(path): [path] for path in paths}
            else:
                partitions[commit.name] = paths
        return self._folder.read_parquet(
            self.schema, [path for paths in partitions.values() for path in paths]
        )

    def _write(self, commit_name: str, df: DataFrame) -> None:
        monthly_df = df.withColumns(
            {"year": F.year(self.date), "month": F.month(self.date)}
        )
        # Rebalance to avoid small files while still splitting any month that is too large for one task.
        writer = monthly_df.hint(
            "rebalance", *_PARTITION_SCHEMA.names
        ).write.partitionBy(*_PARTITION_SCHEMA.names)
        self._folder.commit(writer.parquet, commit_name)


def _partition_name(path: str) -> str:
    return ".".join(segment.partition("=")[2] for segment in path.split("/")[-2:])
