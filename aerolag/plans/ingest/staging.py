"""Stage copies of the flights table, partitioned or sorted by date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.calendar import month_label
from aerolag.functions.columns import number
from aerolag.operators.cleaning import nan_to_null
from aerolag.operators.ordering import write_sorted
from aerolag.schemas import DATE_ORDER, FLIGHT_SUMMARY
from aerolag.sources.monthly_table import MonthlyTable
from aerolag.sources.output import JobOutput
from aerolag.sources.tables import read_table


def flights_stage(
    spark: SparkSession,
    data_dir: str,
    *,
    reload_months: Sequence[tuple[int, int]] = ((2019, 12),),
    output_dir: str | None = None,
) -> DataFrame:
    """Stage flights partitioned by year and month, reload the given months and summarize each partition.

    The first run stages all flights. Later runs with the same ``output_dir`` overwrite only ``reload_months``.
    """
    output = JobOutput(spark, output_dir)
    flights = read_table(spark, data_dir, "flights")
    staging_table = MonthlyTable(
        spark, output.path("flights"), flights.schema, "fl_date"
    )
    if not output.has("flights"):
        staging_table.load(flights)
    for year, month in reload_months:
        staging_table.load_month(flights, year, month)
    return (
        staging_table.read()
        .groupBy(month_label(F.make_date("year", "month", F.lit(1))).alias("fl_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("flight_id").alias("first_flight_id"),
            F.max("flight_id").alias("last_flight_id"),
            F.count(number("arr_delay")).alias("delay_count"),
            F.sum(number("arr_delay")).alias("delay_sum"),
        )
    )


def flights_sorted_by_date(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all flights sorted by date, nulls last, and return each flight's sort position."""
    target = JobOutput(spark, output_dir).folder("flights_by_date")
    sorted_df = write_sorted(
        read_table(spark, data_dir, "flights"), DATE_ORDER, target, "sort_position"
    )
    return nan_to_null(sorted_df.select("flight_id", "sort_position", *FLIGHT_SUMMARY))
