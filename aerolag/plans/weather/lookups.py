"""Jobs that determine the weather data flights need and fetch it from the weather service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.features.weather import get_distinct_city_dates, explode_flight_cities
from aerolag.functions.columns import number
from aerolag.schemas import WEATHER_RESPONSES
from aerolag.session import checkpoint, ensure_scan_parallelism
from aerolag.sources.commits import CommitFolder
from aerolag.sources.csv_folder import CsvFolder
from aerolag.sources.output import JobOutput
from aerolag.sources.tables import read_table, read_tables
from aerolag.sources.weather_service import (
    CITY_DAY_KEY,
    READING_COLUMNS,
    Lookup,
    select_best_responses,
    build_requests,
    flatten_responses,
    make_replay_lookup,
)


def weather_requests(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write one weather request per distinct city and flight date, covering both origins and destinations."""
    requests = build_requests(
        get_distinct_city_dates(read_table(spark, data_dir, "flights"))
    )
    return JobOutput(spark, output_dir).write_table("requests", requests)


def weather_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    lookup: Lookup | None = None,
    instalments: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Fetch the weather for every city-day with a flight and write it as CSV with a ``status`` column.

    The status is ``ok``, ``failed`` (only unusable responses) or ``unanswered``. If ``lookup`` is omitted, the response
    log is replayed. Requests are sent in ``instalments`` batches and raw responses are committed after each batch,
    so a restart with the same ``output_dir`` requests only the city-days that have no usable response yet.
    """
    output = JobOutput(spark, output_dir)
    lookup = lookup or make_replay_lookup(
        read_table(spark, data_dir, "weather_responses")
    )
    responses_folder = output.folder("responses")
    city_days = checkpoint(
        get_distinct_city_dates(read_table(spark, data_dir, "flights"))
    )

    pending = city_days.join(
        _read_best_responses(responses_folder).filter("usable"), CITY_DAY_KEY, "anti"
    )
    for batch in _split_city_days(pending, instalments):
        responses = lookup(build_requests(batch)).to(WEATHER_RESPONSES)
        responses_folder.commit(
            responses.write.parquet, f"lookup{len(responses_folder.history())}"
        )

    status = (
        F.when(F.col("usable"), "ok")
        .when(~F.col("usable"), "failed")
        .otherwise("unanswered")
    )
    weather = city_days.join(
        _read_best_responses(responses_folder), CITY_DAY_KEY, "left"
    ).select(*CITY_DAY_KEY, status.alias("status"), *READING_COLUMNS)
    csv_folder = CsvFolder(spark, output.path("weather"))
    csv_folder.replace({"weather": weather})
    # The CSV reader turns empty strings into nulls. city_name is never null here, so restore the empty string.
    return csv_folder.read(weather.schema).fillna("", ["city_name"])


def weather_response_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged JSON response into typed readings, or report why it is unusable.

    Responses are deduplicated after flattening, when the rows are smaller.
    """
    responses = ensure_scan_parallelism(
        read_table(spark, data_dir, "weather_responses")
    )
    return flatten_responses(responses).drop("fetched_at", "body").distinct()


def weather_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city-days that have flights but no reading with both wind speed and visibility.

    Each row includes its departure, arrival and logged response counts, so that the most important lookups
    can be prioritized.
    """
    flights, weather, responses = read_tables(
        spark, data_dir, "flights", "weather", "weather_responses"
    )
    is_departure = F.col("role") == "origin"
    flight_counts = (
        explode_flight_cities(flights)
        .dropna()
        .groupBy(CITY_DAY_KEY)
        .agg(
            F.count_if(is_departure).alias("departures"),
            F.count_if(~is_departure).alias("arrivals"),
        )
    )
    is_complete = number("wspd").isNotNull() & number("visibility").isNotNull()
    coverage = weather.groupBy(CITY_DAY_KEY).agg(
        F.bool_or(is_complete).alias("covered")
    )
    response_counts = responses.groupBy(CITY_DAY_KEY).agg(
        F.count_distinct("response_id").alias("response_count")
    )
    backlog = (
        flight_counts.join(coverage, CITY_DAY_KEY, "left")
        .filter("covered is not true")
        .join(response_counts, CITY_DAY_KEY, "left")
    )
    return backlog.select(
        *CITY_DAY_KEY,
        F.when(F.isnull("covered"), "absent").otherwise("incomplete").alias("reason"),
        "departures",
        "arrivals",
        F.zeroifnull("response_count").alias("response_count"),
    )


def _split_city_days(city_days: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split city-days by key hash into disjoint batches of roughly equal size."""
    if num_batches <= 1:
        return [city_days]
    return [
        city_days.filter(F.pmod(F.xxhash64(*CITY_DAY_KEY), num_batches) == i)
        for i in range(num_batches)
    ]


def _read_best_responses(folder: CommitFolder) -> DataFrame:
    return select_best_responses(
        flatten_responses(
            ensure_scan_parallelism(folder.read_parquet(WEATHER_RESPONSES))
        )
    )
