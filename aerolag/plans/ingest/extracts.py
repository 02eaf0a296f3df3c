"""Export date ranges from the flight database to CSV so that downstream jobs need no database access.

An extract is split into date ranges, each marked complete once its files are written. An interrupted job that is
restarted with the same parameters and ``output_dir`` skips the completed ranges. Once a job has finished, as recorded
by its ``extracted`` report, the next run performs a full reload.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.calendar import in_period, month_label, parse_date
from aerolag.functions.columns import number
from aerolag.schemas import FLIGHT_EXTRACT
from aerolag.sources.csv_folder import MAX_CONCURRENT_WRITES, CsvFolder
from aerolag.sources.output import JobOutput
from aerolag.sources.tables import read_table

RANGE_MONTHS = 3

# A flights DataFrame, or a function that reads flights from a start date (inclusive) to an end date (exclusive).
Source = DataFrame | Callable[[str, str], DataFrame]


class Extract(NamedTuple):
    """A selection of flights with ``start <= fl_date < until`` whose carrier matches a SQL ``LIKE`` pattern.

    None leaves that end of the date range unbounded. Flights with a null date or carrier are always excluded.
    """

    start: str | None
    until: str | None
    carrier_pattern: str = "%"

    @property
    def name(self) -> str:
        """The unique identifier of this extract within a directory."""
        return f"{self.start}_{self.until}_{hashlib.sha256(self.carrier_pattern.encode()).hexdigest()[:16]}"

    def rows_of(self, source: Source) -> DataFrame:
        """Return the matching rows from a table or database, cast to the extract schema."""
        predicate = in_period("fl_date", self.start, self.until) & F.col(
            "mkt_carrier"
        ).like(self.carrier_pattern)
        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in FLIGHT_EXTRACT
        ]
        flights = (
            source if isinstance(source, DataFrame) else source(self.start, self.until)
        )
        return flights.filter(predicate).selectExpr(cast_exprs)

    def ranges(self, source: Source, months: int = RANGE_MONTHS) -> list[Extract]:
        """Split this extract into consecutive extracts, each containing at most ``months`` months of flights.

        An unbounded range is split only where the source has flights, so an outlier date adds one range instead of
        centuries of empty ones.
        """
        if months < 1:
            raise ValueError(f"A range covers at least one month, got {months}")
        if self.start is None or self.until is None:
            distinct_months = (
                self.rows_of(source)
                .select(F.trunc("fl_date", "month"))
                .distinct()
                .collect()
            )
            month_numbers = [_month_number(date) for (date,) in distinct_months]
        else:
            last_date = parse_date(self.until) - dt.timedelta(days=1)
            month_numbers = range(
                _month_number(parse_date(self.start)), _month_number(last_date) + 1
            )
        start_months = sorted({month - month % months for month in month_numbers})
        split_dates = [
            dt.date(month // 12, month % 12 + 1, 1).isoformat()
            for month in start_months[1:]
        ]
        return [
            Extract(*period, self.carrier_pattern)
            for period in pairwise([self.start, *split_dates, self.until])
        ]

    def pieces_of(
        self, source: Source, months: int = RANGE_MONTHS
    ) -> dict[str, DataFrame]:
        """Map the name of each of the `ranges` to its rows. Date filters are pushed down to the database or scan."""
        return {
            date_range.name: date_range.rows_of(source)
            for date_range in self.ranges(source, months)
        }


CARRIER_EXTRACTS = (
    Extract("2018-01-01", "2019-01-01", "Q%"),
    Extract("2019-01-01", "2020-01-01", "Q%"),
    Extract("2019-07-01", "2020-01-01", "_1"),
)


def flights_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str | None = "2019-01-01",
    until: str | None = "2019-12-31",
    carrier_pattern: str = "%",
    source: Source | None = None,
    range_months: int = RANGE_MONTHS,
    ranges_at_once: int = MAX_CONCURRENT_WRITES,
    output_dir: str | None = None,
) -> DataFrame:
    """Export a date range of flights to the ``extracts`` CSV directory and return the directory's contents.

    ``until`` is exclusive. ``source`` overrides the flights table and must be the same when a run is resumed. If it is
    a function such as `Database.read_period`, each range is partitioned across its own connections. A later run with
    the same ``output_dir`` overwrites this one, regardless of its date range.
    """
    output = JobOutput(spark, output_dir)
    flights = read_table(spark, data_dir, "flights") if source is None else source
    extract = Extract(start, until, carrier_pattern)
    folder = CsvFolder(spark, output.path("extracts"), ranges_at_once)
    folder.replace(
        extract.pieces_of(flights, range_months), _current_run_id(output, data_dir)
    )
    output.report("extracted", [extract._asdict()])
    return folder.read(FLIGHT_EXTRACT)


def carrier_extract_append(
    spark: SparkSession,
    data_dir: str,
    *,
    extracts: Sequence[Extract] = CARRIER_EXTRACTS,
    source: Source | None = None,
    range_months: int = RANGE_MONTHS,
    ranges_at_once: int = MAX_CONCURRENT_WRITES,
    output_dir: str | None = None,
) -> DataFrame:
    """Append several extracts to one CSV directory and aggregate its row counts and delays by carrier and month.

    A flight that matches two extracts appears twice. Rerunning an extract overwrites its previous output and leaves
    the other extracts unchanged. See `flights_extract` for ``source``.
    """
    output = JobOutput(spark, output_dir)
    flights = read_table(spark, data_dir, "flights") if source is None else source
    folder = CsvFolder(spark, output.path("extracts"), ranges_at_once)
    run_id = _current_run_id(output, data_dir)
    extracts = [Extract(*fields) for fields in extracts]
    for extract in extracts:
        folder.append(extract.pieces_of(flights, range_months), extract.name, run_id)
    output.report("extracted", [extract._asdict() for extract in extracts])
    return (
        folder.read(FLIGHT_EXTRACT)
        .groupBy("mkt_carrier", month_label("fl_date").alias("fl_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.count(number("arr_delay")).alias("delay_count"),
            F.sum(number("arr_delay")).alias("delay_sum"),
        )
    )


def _current_run_id(output: JobOutput, data_dir: str) -> str:
    """Return a run ID that is stable across restarts until a run on this input completes."""
    return f"{len(output.folder('extracted').history())} {data_dir}"


def _month_number(date: dt.date) -> int:
    return 12 * date.year + date.month - 1
