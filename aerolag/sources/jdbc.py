"""Read flights from a relational database over JDBC."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from aerolag.functions.calendar import in_period, parse_date


@dataclass(frozen=True)
class Database:
    """A JDBC source with caller-supplied connection settings.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. They are passed to Spark and never
    persisted or printed.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    fetch_size: int = 10_000

    def query(self, statement: str) -> DataFrame:
        """Run a query in the database. The result is read over a single connection, so keep it small."""
        return self._reader().option("query", statement).load()

    def schema(self, table: str) -> StructType:
        """Return a table's schema without reading any rows."""
        return self._reader().option("dbtable", table).load().schema

    def read_period(
        self,
        table: str,
        date_col: str,
        start: str | dt.date,
        end: str | dt.date,
        num_partitions: int = 16,
    ) -> DataFrame:
        """Read the rows with ``start <= date_col < end``, partitioned by date range over parallel connections.

        Unlike paginating a query ordered by date, range partitioning cannot duplicate or skip rows. Additional filters
        and column pruning are pushed down to the database.
        """
        reader = self._reader().options(
            dbtable=table,
            partitionColumn=date_col,
            lowerBound=parse_date(start).isoformat(),
            upperBound=parse_date(end).isoformat(),
            numPartitions=num_partitions,
        )
        return reader.load().filter(in_period(date_col, start, end))

    def _reader(self) -> DataFrameReader:
        options = {"fetchsize": self.fetch_size, **self.options, "url": self.url}
        return self.spark.read.format("jdbc").options(**options)
