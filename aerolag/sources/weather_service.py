"""Build requests for a daily weather API, fetch or replay the responses, and parse them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag import schemas
from aerolag.functions.numeric import parse_decimal
from aerolag.operators.joins import as_lookup
from aerolag.session import register_pickle_by_value

register_pickle_by_value(__name__)

CITY_DAY_KEY = ["fl_date", "city_name"]
_TEXT_READING_COLUMNS = ["weathertype", "conditions"]
READING_COLUMNS = ["wspd", "visibility", *_TEXT_READING_COLUMNS]

# Parameters shared by every request: a single full-day summary in metric units, as JSON.
FIXED_PARAMETERS = {
    "aggregate_hours": 24,
    "unit_group": "metric",
    "content_type": "json",
    "day_start_time": "0:0:00",
    "day_end_time": "0:0:00",
}

# A lookup maps a DataFrame of requests to a DataFrame of responses (`schemas.WEATHER_RESPONSES`).
Lookup = Callable[[DataFrame], DataFrame]

# Parse readings as strings, because the API returns numeric values as either JSON numbers or strings.
_READING_SCHEMA = (
    "struct<wspd: string, visibility: string, weathertype: string, conditions: string>"
)
_LOCATION_SCHEMA = "struct<values: array<{}>>"
_ENVELOPE_SCHEMA = (
    "parts array<struct<locations: map<string, {}>, seal: string>>, misfit string"
)
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def build_requests(city_dates: DataFrame) -> DataFrame:
    """Add the request parameters to each (date, city) row. The lookup is responsible for supplying API keys."""
    date_str = F.col("fl_date").cast("string")
    return city_dates.select(
        *CITY_DAY_KEY,
        F.concat(date_str, F.lit("T00:00:00")).alias("start_date_time"),
        F.concat(date_str, F.lit("T23:59:00")).alias("end_date_time"),
        *[F.lit(value).alias(name) for name, value in FIXED_PARAMETERS.items()],
    )


def make_replay_lookup(response_log: DataFrame) -> Lookup:
    """Create a lookup that replays previously logged responses."""
    return lambda requests: response_log.join(
        as_lookup(requests.select(CITY_DAY_KEY)), CITY_DAY_KEY, "semi"
    )


def make_fetch_lookup(
    fetch: Callable[[Mapping[str, Any]], str | None], connections: int = 8
) -> Lookup:
    """Create a lookup that calls ``fetch(request)`` on the executors to get each response body.

    At most ``connections`` calls run concurrently, to respect the API's limits. A call that raises produces a response
    with a null body. Spark may retry a task, so ``fetch`` must be idempotent.
    """

    def try_fetch(request: Mapping[str, Any]) -> str | None:
        try:
            return fetch(request)
        except Exception:
            # Discard the message, since HTTP errors often include the request URL and its API key.
            return None

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for requests in batches:
            bodies = [try_fetch(request) for request in requests.to_dict("records")]
            yield requests[CITY_DAY_KEY].assign(
                body=pd.Series(bodies, index=requests.index, dtype=object)
            )

    def fetch_responses(requests: DataFrame) -> DataFrame:
        bodies_df = requests.repartition(connections, *CITY_DAY_KEY).mapInPandas(
            fetch_partition, "fl_date date, city_name string, body string"
        )
        timestamped_df = bodies_df.withColumn("fetched_at", F.current_timestamp())
        responses_df = timestamped_df.withColumn(
            "response_id", F.xxhash64(*CITY_DAY_KEY, "fetched_at")
        )
        return responses_df.select(schemas.WEATHER_RESPONSES.names)

    return fetch_responses


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Parse the JSON ``body`` of each response into ``usable``, the four reading columns and ``error``.

    Readings come from the first ``values`` entry of the first location. A missing, empty or unparseable reading is
    null and does not affect the others. A body with no such entry is unusable, and ``error`` gives the reason.
    """
    envelope = F.from_json(
        _parse_envelope(),
        _ENVELOPE_SCHEMA.format(_LOCATION_SCHEMA.format(_READING_SCHEMA)),
        _JSON_OPTIONS,
    )
    matches_schema = F.isnull("_typed.misfit") & (
        F.get("_typed.parts", 1)["seal"] == F.col("_seal")
    )
    reading = F.when(
        matches_schema,
        F.get(_first_map_value(F.get("_typed.parts", 0)["locations"])["values"], 0),
    )
    may_be_nested = F.concat_ws(
        "", *[reading[name] for name in _TEXT_READING_COLUMNS]
    ).rlike(r"[\[{]")
    # If the full schema yields no flat reading, fall back to parsing one level at a time, keeping nested JSON as
    # strings. This identifies the error and stops a schema mismatch in an unused field from invalidating the reading.
    sentinel = F.get(
        F.from_json(_parse_envelope(), "parts array<string>", _JSON_OPTIONS)["parts"], 1
    )
    is_valid_json = F.when(F.isnull("_fitting"), F.contains(sentinel, F.col("_seal")))
    locations = F.when(
        F.col("_whole"),
        F.from_json("body", "locations map<string, string>")["locations"],
    )
    values = F.from_json(
        _first_map_value(F.col("_locations")), _LOCATION_SCHEMA.format("string")
    )["values"]
    parsed_df = (
        responses.withColumn("_seal", _evaluate_once(F.xxhash64("body").cast("string")))
        .withColumn("_typed", _evaluate_once(envelope))
        .withColumn("_fitting", F.when(~may_be_nested, reading))
        .withColumn("_whole", _evaluate_once(is_valid_json.eqNullSafe(True)))
        .withColumn("_locations", _evaluate_once(locations))
        .withColumn("_values", _evaluate_once(values))
        .withColumn(
            "_reading",
            _evaluate_once(
                F.coalesce(
                    "_fitting", F.from_json(F.get("_values", 0), _READING_SCHEMA)
                )
            ),
        )
    )
    is_usable = F.isnotnull("_fitting") | _has_entries("_values")
    error = (
        F.when(is_usable, None)
        .when(F.isnull("body"), "no body")
        .when(~F.col("_whole"), "not a whole JSON document")
        .when(~_has_entries("_locations"), "no location")
        .otherwise("no values")
    )
    return parsed_df.select(
        *responses.columns,
        is_usable.alias("usable"),
        parse_decimal("_reading.wspd").alias("wspd"),
        parse_decimal("_reading.visibility").alias("visibility"),
        *[_parse_text_reading(name).alias(name) for name in _TEXT_READING_COLUMNS],
        error.alias("error"),
    )


def select_best_responses(flattened_df: DataFrame) -> DataFrame:
    """Return the latest usable response per city and date, falling back to the latest one if none is usable."""
    sort_key = F.struct("usable", "fetched_at", "response_id", *READING_COLUMNS)
    best_df = (
        flattened_df.dropna(subset=CITY_DAY_KEY)
        .groupBy(CITY_DAY_KEY)
        .agg(F.max(sort_key).alias("best"))
    )
    return best_df.select(*CITY_DAY_KEY, "best.*")


def _parse_envelope() -> Column:
    """Wrap the body in a JSON array to detect trailing content, which Spark ignores after the first JSON value.

    The second element is a sentinel with the body's hash, which the body cannot forge. Trailing content displaces it.
    """
    return F.concat(
        F.lit('{"parts":['),
        F.col("body"),
        F.lit(',{"seal":"'),
        F.col("_seal"),
        F.lit('"}]}'),
    )


def _first_map_value(map_col: Column) -> Column:
    return F.get(F.map_values(map_col), 0)


def _parse_text_reading(name: str) -> Column:
    """Return a text reading, or null if it is empty, an object or an array.

    Spark parses an object or array into a string field as raw JSON, so the field is also parsed as each of those types.
    """
    as_map, as_array = (
        F.from_json(F.get("_values", 0), f"{name} {dtype}")[name]
        for dtype in ("map<string, string>", "array<string>")
    )
    return F.when(
        F.isnull(as_map) & F.isnull(as_array), F.nullif(f"_reading.{name}", F.lit(""))
    )


def _has_entries(col_name: str) -> Column:
    return F.zeroifnull(F.size(col_name)) > 0


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters reuse its value instead of recomputing it."""
    return F.explode(F.array(expr))
