"""Browse the data with previews, pagination and ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.calendar import in_period
from aerolag.operators.cleaning import nan_to_null
from aerolag.operators.ordering import head_and_tail, page
from aerolag.schemas import DATE_ORDER, FLIGHT_SUMMARY
from aerolag.sources.tables import available_tables, read_table

SCHEDULE_VS_HISTORY_SQL = """
WITH scheduled AS (
    SELECT mkt_carrier, count(*) AS scheduled_count
    FROM flights_test
    WHERE mkt_carrier IS NOT NULL
    GROUP BY mkt_carrier
), flown AS (
    SELECT mkt_carrier, count(*) AS flown_count, avg(arr_delay) AS mean_arr_delay, max(fl_date) AS last_flown
    FROM flights
    GROUP BY mkt_carrier
)
SELECT mkt_carrier, scheduled_count, coalesce(flown_count, 0) AS flown_count, mean_arr_delay, last_flown
FROM scheduled LEFT JOIN flown USING (mkt_carrier)
"""


def flights_head_tail(
    spark: SparkSession, data_dir: str, *, head: int = 5, tail: int = 3
) -> DataFrame:
    """Return the earliest and latest flights, with null dates sorted last."""
    return head_and_tail(
        _select_summary_columns(read_table(spark, data_dir, "flights")),
        DATE_ORDER,
        head,
        tail,
    )


def flights_page(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2018-01-01",
    until: str = "2020-01-01",
    size: int = 500,
    offset: int = 1000,
) -> DataFrame:
    """Return one page of flights in a date range, excluding those with a null carrier.

    Ties on date are broken by ID, so pagination never repeats or skips rows.
    """
    predicate = in_period("fl_date", start, until) & F.isnotnull("mkt_carrier")
    flights = _select_summary_columns(
        read_table(spark, data_dir, "flights").filter(predicate)
    )
    return page(flights, DATE_ORDER, size, offset, "sort_position").select(
        "sort_position", *flights.columns
    )


def adhoc_sql_query(
    spark: SparkSession, data_dir: str, *, statement: str = SCHEDULE_VS_HISTORY_SQL
) -> DataFrame:
    """Run a Spark SQL query on the input tables; by default, compare each airline's schedule with its history.

    NaN values are read as null. The statement runs unmodified in an isolated session with the caller's configuration,
    so it does not affect the caller's temp views or concurrent queries on other data directories.
    """
    session = spark.newSession()
    for config_key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(config_key):
            session.conf.set(config_key, value)
    for name in available_tables(spark, data_dir):
        nan_to_null(read_table(session, data_dir, name)).createTempView(name)
    return session.sql(statement)


def _select_summary_columns(flights: DataFrame) -> DataFrame:
    return nan_to_null(flights.select("flight_id", *FLIGHT_SUMMARY))
