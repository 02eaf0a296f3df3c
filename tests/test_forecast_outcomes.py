"""Tests for matching a saved forecast to later outcome reports, using synthetic flights."""

import datetime as dt

import pytest

from aerolag.plans.evaluation.outcomes import forecast_outcome_scoring
from aerolag.sources.output import JobOutput
from aerolag.sources.tables import read_table
from tests.support import collect_sorted_tuples, write_tables


def make_flight(flight_id, flight_num, **overrides):
    route = {
        "mkt_unique_carrier": "A",
        "origin_airport_id": 1,
        "dest_airport_id": 2,
        "crs_dep_time": 900,
    }
    return {
        "flight_id": flight_id,
        "fl_date": dt.date(2020, 1, 5),
        "mkt_carrier_fl_num": flight_num,
        **route,
        **overrides,
    }


def test_later_reports_override_earlier_ones_without_double_counting(spark, tmp_path):
    schedule = [
        make_flight(i, flight_num) for i, flight_num in enumerate([1, 1, 2, 3, 4, None])
    ]
    reported_delays = [
        (1, 50.0),
        (2, 20.0),
        (3, 7.0),
        (5, 1.0),
        (None, 1.0),
        (1, 10.0),
        (3, None),
    ]
    reports = [
        make_flight(i, flight_num, arr_delay=delay)
        for i, (flight_num, delay) in enumerate(reported_delays)
    ]
    data_dir = write_tables(tmp_path / "data", flights=reports, flights_test=schedule)
    kwargs = {
        "forecast": spark.range(6).selectExpr(
            "id AS flight_id", "13D AS predicted_delay"
        ),
        "output_dir": tmp_path,
    }

    early_reports_df = read_table(spark, data_dir, "flights").filter("flight_id < 1")
    assert collect_sorted_tuples(
        forecast_outcome_scoring(spark, data_dir, reports=early_reports_df, **kwargs)
    ) == [("2020-01", "A", 1, 0, 3, 0, 37.0, 37.0, None)]
    assert collect_sorted_tuples(
        forecast_outcome_scoring(spark, data_dir, **kwargs)
    ) == [pytest.approx(("2020-01", "A", 2, 1, 1, 1, 5.0, 29**0.5, 1 - 29 / 25))]
    assert JobOutput(spark, tmp_path).read_table("outcomes").count() == 5
