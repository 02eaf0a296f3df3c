"""Schema definitions for the input tables and CSV files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()


def schema_of(**field_types: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def drop_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return the schema without the named fields."""
    names_to_drop = set(names)
    return StructType([field for field in schema if field.name not in names_to_drop])


# Flight report columns, in storage order.
FLIGHTS = schema_of(
    flight_id=LONG,
    fl_date=DATE,
    mkt_unique_carrier=TEXT,
    branded_code_share=TEXT,
    mkt_carrier=TEXT,
    mkt_carrier_fl_num=LONG,
    op_unique_carrier=TEXT,
    tail_num=TEXT,
    op_carrier_fl_num=LONG,
    origin_airport_id=LONG,
    origin=TEXT,
    origin_city_name=TEXT,
    dest_airport_id=LONG,
    dest=TEXT,
    dest_city_name=TEXT,
    crs_dep_time=INT,
    dep_time=INT,
    dep_delay=DOUBLE,
    taxi_out=DOUBLE,
    wheels_off=INT,
    wheels_on=INT,
    taxi_in=DOUBLE,
    crs_arr_time=INT,
    arr_time=INT,
    arr_delay=DOUBLE,
    cancelled=INT,
    cancellation_code=TEXT,
    diverted=INT,
    dup=TEXT,
    crs_elapsed_time=DOUBLE,
    actual_elapsed_time=DOUBLE,
    air_time=DOUBLE,
    flights=DOUBLE,
    distance=DOUBLE,
    carrier_delay=DOUBLE,
    weather_delay=DOUBLE,
    nas_delay=DOUBLE,
    security_delay=DOUBLE,
    late_aircraft_delay=DOUBLE,
    first_dep_time=INT,
    total_add_gtime=DOUBLE,
    longest_add_gtime=DOUBLE,
    no_name=TEXT,
)

# Columns that are only known after departure.
OUTCOME_COLUMNS = (
    "dep_time",
    "dep_delay",
    "taxi_out",
    "wheels_off",
    "wheels_on",
    "taxi_in",
    "arr_time",
    "arr_delay",
    "cancelled",
    "cancellation_code",
    "diverted",
    "actual_elapsed_time",
    "air_time",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
    "first_dep_time",
    "total_add_gtime",
    "longest_add_gtime",
    "no_name",
)

# Output columns and deterministic sort order for flight listings.
FLIGHT_SUMMARY = (
    "fl_date",
    "mkt_carrier",
    "mkt_carrier_fl_num",
    "origin_airport_id",
    "dest_airport_id",
    "arr_delay",
)
DATE_ORDER = ("fl_date", "flight_id")

SCHEDULE = drop_fields(FLIGHTS, OUTCOME_COLUMNS)

# The 39 fields of a CSV extract.
FLIGHT_EXTRACT = drop_fields(
    FLIGHTS,
    ["flight_id", "mkt_unique_carrier", "branded_code_share", "op_unique_carrier"],
)

CSV_LINES = schema_of(file_name=TEXT, line_no=LONG, line_text=TEXT)

WEATHER = schema_of(
    row_idx=LONG,
    fl_date=DATE,
    city_name=TEXT,
    wspd=DOUBLE,
    visibility=DOUBLE,
    weathertype=TEXT,
    conditions=TEXT,
)

WEATHER_READINGS = drop_fields(WEATHER, ["row_idx"])

WEATHER_RESPONSES = schema_of(
    response_id=LONG,
    fl_date=DATE,
    city_name=TEXT,
    fetched_at=TimestampType(),
    body=TEXT,
)

HOLIDAYS = schema_of(holiday_date=DATE, holiday_type=TEXT, holiday_name=TEXT)

HOLDOUT_SCORES = schema_of(
    run_name=TEXT,
    fl_date=DATE,
    mkt_carrier=TEXT,
    origin_airport_id=LONG,
    arr_delay=DOUBLE,
    predicted_delay=DOUBLE,
    late_probability=DOUBLE,
)

EVENTS = schema_of(
    event_id=LONG,
    ts=TimestampNTZType(),
    user_id=LONG,
    event_type=TEXT,
    value=DOUBLE,
    props=TEXT,
)

TABLES = {
    "flights": FLIGHTS,
    "flights_test": SCHEDULE,
    "flight_csv_lines": CSV_LINES,
    "weather": WEATHER,
    "weather_responses": WEATHER_RESPONSES,
    "weather_csv_lines": CSV_LINES,
    "holidays": HOLIDAYS,
    "holdout_scores": HOLDOUT_SCORES,
    "events": EVENTS,
}
