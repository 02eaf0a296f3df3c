"""Reports on the factors that affect delays and taxi times, used to guide feature engineering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolag.features.holidays import add_holiday_flags, build_holiday_calendar
from aerolag.features.labels import DELAY_COL
from aerolag.features.weather import explode_flight_cities
from aerolag.functions.calendar import clock_hour, is_clock_time, season
from aerolag.functions.columns import alias_columns, number
from aerolag.functions.labels import split_labels
from aerolag.functions.numeric import bin_start
from aerolag.operators.reshape import explode_rows
from aerolag.operators.rolling import aggregate_by_key_and_date
from aerolag.sources.tables import read_table, read_tables

# Weather condition labels, ordered from most to least severe.
WEATHER_CONDITIONS = ("Snow", "Rain", "Overcast", "Partially cloudy", "Clear")

# Flight reports break delay down by these causes, each in a ``<cause>_delay`` column.
DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")


def delay_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delays and cancellations by the day's most severe weather (``sky``) at the origin and destination.

    Flights are pre-aggregated by city and date to avoid joining weather to every flight.
    """
    flights, weather = read_tables(spark, data_dir, "flights", "weather")
    cancelled_count = F.count_if(F.col("cancelled") == 1).alias("cancelled_count")
    flight_cities = explode_flight_cities(flights, [DELAY_COL, "cancelled"])
    daily = flight_cities.groupBy("fl_date", "city_name", "role").agg(
        *alias_columns(_delay_sums()), cancelled_count
    )

    labels = split_labels("conditions")
    severity_rank = F.coalesce(
        *[
            F.when(F.array_contains(labels, label), rank)
            for rank, label in enumerate(WEATHER_CONDITIONS)
        ]
    )
    daily_weather = aggregate_by_key_and_date(
        weather,
        ["city_name"],
        "fl_date",
        sky=F.get(F.lit(list(WEATHER_CONDITIONS)), F.min(severity_rank)),
    )
    return (
        daily.join(daily_weather, ["fl_date", "city_name"], "left")
        .groupBy("role", F.coalesce("sky", F.lit("unknown")).alias("sky"))
        .agg(
            F.sum("flight_count").alias("flight_count"),
            F.sum("cancelled_count").alias("cancelled_count"),
            *_per_flight_means(),
        )
    )


def delay_by_season_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each origin's days, flights and delays by season, on federal holidays and on other days."""
    flights, holidays = read_tables(spark, data_dir, "flights", "holidays")
    daily = aggregate_by_key_and_date(
        flights, ["origin_airport_id"], "fl_date", **_delay_sums()
    )
    return (
        add_holiday_flags(daily, build_holiday_calendar(holidays))
        .groupBy(
            "origin_airport_id", season("fl_date").alias("season"), "federal_holiday"
        )
        .agg(
            F.count("*").alias("day_count"),
            F.sum("flight_count").alias("flight_count"),
            *_per_flight_means(),
        )
    )


def taxi_by_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean taxi-out time by hour of day and the airport's departure count in that hour."""
    flights = read_table(spark, data_dir, "flights").filter(
        is_clock_time("crs_dep_time")
    )
    hourly_traffic = aggregate_by_key_and_date(
        flights.withColumn("dep_hour", clock_hour("crs_dep_time")),
        ["origin_airport_id", "dep_hour"],
        "fl_date",
        slot_departures=F.count("*"),
        taxi_count=F.count(number("taxi_out")),
        taxi_sum=F.sum(number("taxi_out")),
    )
    return hourly_traffic.groupBy("dep_hour", "slot_departures").agg(
        F.count("*").alias("slot_count"),
        F.sum("slot_departures").alias("flight_count"),
        F.try_divide(F.sum("taxi_sum"), F.sum("taxi_count")).alias("mean_taxi_out"),
    )


def recurring_late_flights(
    spark: SparkSession, data_dir: str, *, top: int = 10, min_flights: int = 10
) -> DataFrame:
    """Return each airline's ``top`` flight numbers by late-arrival rate, requiring at least ``min_flights`` flights."""
    service_key = ["mkt_carrier", "mkt_carrier_fl_num"]
    delay = F.col(DELAY_COL)
    service_stats = (
        read_table(spark, data_dir, "flights")
        .dropna(subset=[*service_key, DELAY_COL])
        .groupBy(service_key)
        .agg(
            F.count("*").alias("flight_count"),
            (F.count_if(delay > 0) / F.count("*")).alias("late_share"),
            F.avg(delay).alias("mean_arr_delay"),
        )
        .filter(F.col("flight_count") >= min_flights)
    )
    sort_order = [F.desc("late_share"), F.desc("flight_count"), "mkt_carrier_fl_num"]
    rank = F.row_number().over(Window.partitionBy("mkt_carrier").orderBy(sort_order))
    ranked = service_stats.select(
        "mkt_carrier", rank.alias("place"), *service_stats.columns[1:]
    )
    return ranked.filter(F.col("place") <= top)


def delay_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's flight count, delay minutes and share of delay minutes by reported cause.

    The shares give an upper bound on what weather, airport or aircraft features can contribute to a model.
    """
    minutes_by_cause = {
        cause: F.when(number(f"{cause}_delay") > 0, F.col(f"{cause}_delay"))
        for cause in DELAY_CAUSES
    }
    carrier_totals = (
        read_table(spark, data_dir, "flights")
        .filter(F.isnotnull("mkt_carrier"))
        .groupBy("mkt_carrier")
        .agg(
            *[
                F.count(value).alias(f"{cause}_count")
                for cause, value in minutes_by_cause.items()
            ],
            *[
                F.zeroifnull(F.sum(value)).alias(cause)
                for cause, value in minutes_by_cause.items()
            ],
        )
    )
    exploded_causes = explode_rows(
        {
            "cause": F.lit(cause),
            "flight_count": F.col(f"{cause}_count"),
            "minutes": F.col(cause),
            "minutes_share": F.try_divide(cause, sum(map(F.col, DELAY_CAUSES))),
        }
        for cause in DELAY_CAUSES
    )
    return carrier_totals.select("mkt_carrier", exploded_causes)


def delay_by_inbound_delay(
    spark: SparkSession, data_dir: str, *, width: int = 15
) -> DataFrame:
    """Summarize delays by the arrival delay of the aircraft's previous leg that day, in bins of ``width`` minutes.

    This measures delay propagation, which the per-aircraft rolling features rely on. Reports with the same aircraft,
    date and scheduled time are aggregated into one leg, so each window partition has at most one row per minute.
    """
    flights = read_table(spark, data_dir, "flights").filter(
        (F.col("tail_num") != "") & is_clock_time("crs_dep_time")
    )
    legs = aggregate_by_key_and_date(
        flights, ["tail_num", "crs_dep_time"], "fl_date", **_delay_sums()
    )
    window = Window.partitionBy("tail_num", "fl_date").orderBy("crs_dep_time")
    with_inbound_delay = legs.withColumn(
        "inbound_delay", F.lag(F.try_divide("delay_sum", "delay_count")).over(window)
    )
    return (
        with_inbound_delay.filter(F.isnotnull("inbound_delay"))
        .groupBy(bin_start("inbound_delay", width).alias("inbound_bin"))
        .agg(F.sum("flight_count").alias("flight_count"), *_per_flight_means())
    )


def _delay_sums() -> dict[str, Column]:
    delay = number(DELAY_COL)
    return {
        "flight_count": F.count("*"),
        "delay_count": F.count(delay),
        "delay_sum": F.sum(delay),
        "late_count": F.count_if(delay > 0),
    }


def _per_flight_means() -> list[Column]:
    """Return expressions that combine `_delay_sums` partial aggregates into mean delay and late-arrival rate."""
    return [
        F.try_divide(F.sum("delay_sum"), F.sum("delay_count")).alias("mean_arr_delay"),
        F.try_divide(F.sum("late_count"), F.sum("delay_count")).alias("late_share"),
    ]
