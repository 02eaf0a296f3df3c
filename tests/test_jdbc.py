"""Tests for JDBC reads, using an embedded Derby database that runs in Spark's JVM and opens no port."""

import pytest

from aerolag import schemas
from aerolag.sources.jdbc import Database
from aerolag.sources.tables import read_table
from tests.support import get_final_plan, read_pandas


@pytest.fixture(scope="module")
def database(spark, small_dir):
    url = "jdbc:derby:memory:flights"
    column_types = ", ".join(
        f"{field.name} VARCHAR(8000)"
        for field in schemas.FLIGHTS
        if field.dataType == schemas.TEXT
    )
    # Spark cannot write null to a Derby VARCHAR. Extracts treat nulls and empty strings as equivalent.
    flights_df = (
        read_table(spark, small_dir, "flights").dropna(subset="mkt_carrier").fillna("")
    )
    flights_df.write.option("createTableColumnTypes", column_types).jdbc(
        f"{url};create=true", "flights"
    )
    return Database(spark, url)


def test_schema_is_resolved_without_reading_rows(database):
    assert database.schema("flights").names == schemas.FLIGHTS.names


def test_query_runs_in_database(database, small_dir):
    count = database.query("SELECT count(*) AS n FROM flights").first()[0]
    assert count == read_pandas(small_dir, "flights")["mkt_carrier"].count()


def test_filters_are_pushed_down(database):
    period_df = database.read_period("flights", "fl_date", "2019-01-01", "2019-02-01")
    plan = get_final_plan(period_df.where("mkt_carrier LIKE 'Q%'").select("flight_id"))
    assert "*GreaterThanOrEqual(fl_date" in plan
    assert " Filter " not in plan


def test_repr_does_not_expose_credentials(spark):
    # The URL and password are dummy test values.
    assert "hidden" not in repr(
        Database(
            spark, "jdbc:example://host/db?password=hidden", {"password": "hidden"}
        )
    )
