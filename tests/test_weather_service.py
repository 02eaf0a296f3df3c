"""Test weather lookups and response parsing with a fake service and synthetic responses."""

import datetime as dt
import json
from pathlib import Path

import pytest

from aerolag.plans.weather.lookups import weather_lookup
from aerolag.sources.weather_service import (
    READING_COLUMNS,
    make_fetch_lookup,
    flatten_responses,
)
from tests.awkward_tables import JSON_BODIES
from tests.support import collect_sorted_tuples, stop_before_commit, write_tables

DAY = dt.date(2019, 5, 4)


@pytest.fixture
def data_dir(tmp_path):
    routes = [("Ash", "Birch"), ("Birch", "Cedar"), ("Ash", "Down"), ("Elm", None)]
    flights = [
        {
            "flight_id": i,
            "fl_date": DAY,
            "origin_city_name": origin,
            "dest_city_name": dest,
        }
        for i, (origin, dest) in enumerate(routes)
    ]
    return write_tables(tmp_path / "data", flights=flights)


def make_spy_service(log_path, failing_cities=()):
    """Build a lookup that logs each requested city to ``log_path`` and returns its name's length as the wind speed."""

    def fetch(request):
        with open(log_path, "a") as log_file:
            log_file.write(request["city_name"] + "\n")
        if request["city_name"] in failing_cities:
            raise ConnectionError("no answer")
        reading = {
            "wspd": len(request["city_name"]),
            "conditions": request["start_date_time"],
        }
        return json.dumps({"locations": {request["city_name"]: {"values": [reading]}}})

    return make_fetch_lookup(fetch, connections=2)


def test_parses_only_first_reading_of_first_location(spark):
    responses_df = spark.createDataFrame(
        [(body,) for body in JSON_BODIES], "body string"
    )
    rows = flatten_responses(responses_df).collect()
    assert [tuple(row[name] for name in READING_COLUMNS) for row in rows[:4]] == [
        (3.0, None, None, "Rain"),
        (4.5, None, None, " Clear "),
        (10.0, None, None, 'Snow, "deep"'),
        (None, None, None, "Fog"),
    ]
    assert [row.usable for row in rows] == [True] * 9 + [False] * (len(rows) - 9)
    assert all(row.usable == (row.error is None) for row in rows)
    assert not any(
        row[name] is not None for row in rows[4:] for name in READING_COLUMNS
    )


def test_rejects_trailing_content_and_nulls_non_scalar_text_fields(spark):
    def make_body(**reading):
        return json.dumps({"locations": {"A": {"values": [reading]}}})

    suffixes = [',"x":1', ',{"seal":"1"}', '],"x":[1', "]}", "}", " 1"]
    bodies = [make_body(wspd=1) + suffix for suffix in suffixes] + [
        make_body(wspd=1, weathertype="Fog", conditions={"a": 1}),
        make_body(wspd=1, weathertype=[], conditions=["Rain", {}]),
        make_body(wspd=1, weathertype={}, conditions='{"a":1}'),
    ]
    flattened_df = flatten_responses(
        spark.createDataFrame([(body,) for body in bodies], "body string")
    )
    assert flattened_df.select(
        "usable", "wspd", "weathertype", "conditions"
    ).collect() == [
        *[(False, None, None, None)] * len(suffixes),
        (True, 1.0, "Fog", None),
        (True, 1.0, None, None),
        (True, 1.0, None, '{"a":1}'),
    ]


def test_records_failures_and_retries_only_failed_requests(spark, data_dir, tmp_path):
    first_log = tmp_path / "first"
    second_log = tmp_path / "second"
    output_dir = tmp_path / "out"
    result_df = weather_lookup(
        spark,
        data_dir,
        lookup=make_spy_service(first_log, ["Down"]),
        output_dir=output_dir,
    )
    assert sorted(first_log.read_text().split()) == [
        "Ash",
        "Birch",
        "Cedar",
        "Down",
        "Elm",
    ]
    assert collect_sorted_tuples(result_df.filter("city_name in ('Ash', 'Down')")) == [
        (DAY, "Ash", "ok", 3.0, None, None, "2019-05-04T00:00:00"),
        (DAY, "Down", "failed", None, None, None, None),
    ]
    assert all(
        path.read_text().startswith("fl_date,city_name,status,")
        for path in Path(output_dir).rglob("*.csv")
    )

    result_df = weather_lookup(
        spark, data_dir, lookup=make_spy_service(second_log), output_dir=output_dir
    )
    assert second_log.read_text().split() == ["Down"]
    assert spark.read.csv(str(output_dir / "weather"), header=True).count() == 5
    assert collect_sorted_tuples(result_df.groupBy("status").count()) == [("ok", 5)]


def test_restart_skips_committed_batches(spark, data_dir, tmp_path):
    first_log = tmp_path / "first"
    second_log = tmp_path / "second"
    output_dir = tmp_path / "out"
    with stop_before_commit("lookup2"):
        weather_lookup(
            spark,
            data_dir,
            lookup=make_spy_service(first_log),
            instalments=3,
            output_dir=output_dir,
        )
    result_df = weather_lookup(
        spark,
        data_dir,
        lookup=make_spy_service(second_log),
        instalments=3,
        output_dir=output_dir,
    )
    assert 0 < len(second_log.read_text().split()) < 5
    assert collect_sorted_tuples(result_df.groupBy("status").count()) == [("ok", 5)]
