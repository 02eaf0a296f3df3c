"""Incrementally update each aircraft's rolling mean departure delay from a flight stream, for use in forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, MapType

from aerolag.features.history import LAGGED_WEEK_FRAME
from aerolag.functions.columns import number
from aerolag.operators.rolling import WindowFrame, aggregate_by_key_and_date
from aerolag.schemas import DATE, DOUBLE, INT, LONG, TEXT, schema_of
from aerolag.sources.keyed_table import KeyedTable
from aerolag.sources.output import JobOutput
from aerolag.streaming.runner import Trigger, start_upsert_stream
from aerolag.streaming.source import DEFAULT_BATCHES, stream_table

LATEST_WEEK = WindowFrame(span=7, lag=0)

# Dates are never removed, so a date that has left the window frames cannot re-enter them. ``days`` therefore keeps
# sums for only the most recent dates, in descending order. ``calendar`` is a bitmap of all dates flown, in 64-day
# blocks, used to determine whether a late-arriving record adds a new date.
AIRCRAFT_SCHEMA = schema_of(
    tail_num=TEXT,
    last_date=DATE,
    observed_days=LONG,
    recent_mean=DOUBLE,
    lagged_mean=DOUBLE,
    days=ArrayType(schema_of(fl_date=DATE, delay_sum=DOUBLE, delay_count=LONG)),
    calendar=MapType(INT, LONG),
)
_NUM_BUCKETS = 16

_MERGE_DAYS_INTO_CALENDAR_SQL = """
    aggregate(
        days,
        coalesce(calendar, CAST(map() AS map<int, bigint>)),
        (flown, day) -> map_zip_with(
            flown,
            map(shiftright(unix_date(day.fl_date), 6), shiftleft(1L, unix_date(day.fl_date) & 63)),
            (block, known, added) -> coalesce(known | added, known, added)
        )
    )
"""


def aircraft_table(output: JobOutput) -> KeyedTable:
    """Return the aircraft state table, keyed by tail number."""
    return KeyedTable(
        output.spark,
        output.path("aircraft"),
        AIRCRAFT_SCHEMA,
        ["tail_num"],
        divisions=_NUM_BUCKETS,
    )


def compute_aircraft_updates(table: KeyedTable, flights: DataFrame) -> DataFrame:
    """Compute the updated row for each aircraft in ``flights``. Delays are pre-aggregated by day before the shuffle."""
    delay = number("dep_delay")
    new_df = flights.withColumns(
        {"delay_sum": delay, "delay_count": delay.isNotNull().cast("long")}
    )
    state_df = table.read(matching=flights.select("tail_num").distinct())
    history_df = state_df.select("tail_num", F.inline("days"))
    sums = {name: F.sum(name) for name in ("delay_sum", "delay_count")}
    daily_df = aggregate_by_key_and_date(
        new_df.select(history_df.columns).unionByName(history_df),
        ["tail_num"],
        "fl_date",
        **sums,
    )
    days = F.sort_array(
        F.collect_list(F.struct("fl_date", "delay_sum", "delay_count")), asc=False
    )
    aircraft_df = daily_df.groupBy("tail_num").agg(
        F.max("fl_date").alias("last_date"), days.alias("days")
    )
    with_calendar_df = aircraft_df.join(
        state_df.select("tail_num", "calendar"), "tail_num", "left"
    )
    return with_calendar_df.withColumn(
        "calendar", F.expr(_MERGE_DAYS_INTO_CALENDAR_SQL)
    ).withColumns(
        {
            "observed_days": F.expr(
                "aggregate(map_values(calendar), 0L, (total, bits) -> total + bit_count(bits))"
            ),
            "recent_mean": _latest_rolling_mean(LATEST_WEEK),
            "lagged_mean": _latest_rolling_mean(LAGGED_WEEK_FRAME),
            "days": F.slice("days", 1, LAGGED_WEEK_FRAME.reach + 1),
        }
    )


def start_tail_delay(
    flights: DataFrame, output: JobOutput, trigger: Trigger = None
) -> StreamingQuery:
    """Upsert the updated rows for the aircraft in each micro-batch."""
    table = aircraft_table(output)
    return start_upsert_stream(
        flights, output, table, lambda df: compute_aircraft_updates(table, df), trigger
    )


def stream_rolling_tail_delay(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the flights, and return each aircraft's mean delay over its last seven dates and the previous seven."""
    output = JobOutput(spark, output_dir)
    flights = stream_table(
        output, data_dir, "flights", ["tail_num", "fl_date", "dep_delay"], batches
    )
    start_tail_delay(flights, output).awaitTermination()
    return aircraft_table(output).read().drop("days", "calendar")


def _latest_rolling_mean(frame: WindowFrame) -> Column:
    """Average the daily mean delays over ``frame``, as of the aircraft's latest date."""
    days = F.filter(
        F.slice("days", frame.lag + 1, frame.span), lambda day: day["delay_count"] > 0
    )
    total = F.aggregate(
        days, F.lit(0.0), lambda acc, day: acc + day["delay_sum"] / day["delay_count"]
    )
    return F.when(F.size(days) >= frame.min_values, total / F.size(days))
