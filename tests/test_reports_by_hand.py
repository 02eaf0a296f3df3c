"""Test reports on small synthetic datasets against expected values computed by hand or with pandas."""

import datetime as dt
import math

import numpy as np
import pytest

from aerolag.catalog import discover_jobs
from tests.support import collect_sorted_tuples, read_pandas, write_tables

NAN = math.nan
MAY_1 = dt.date(2019, 5, 1)
MAY_2 = dt.date(2019, 5, 2)
NEW_YEAR = dt.date(2019, 1, 1)


def table(columns, *rows):
    """Build row dicts from space-separated column names, adding a sequential ``flight_id``."""
    return [
        {"flight_id": i, **dict(zip(columns.split(), row, strict=True))}
        for i, row in enumerate(rows)
    ]


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: discover_jobs()[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def test_delay_normality(run):
    flights = table(
        "mkt_carrier arr_delay",
        *[("A", 0)] * 3,
        ("A", 4),
        ("A", NAN),
        ("B", 1),
        (None, 1),
    )
    # The six delays deviate from the mean by -1, -1, -1, 3, 0, 0. The 2nd, 3rd and 4th powers of these deviations
    # sum to 12, 24 and 84. The first four belong to carrier A.
    assert collect_sorted_tuples(
        run("delay_normality", flights=flights)
    ) == approx_rows(
        ("all", "*", 6, 4 / 2**1.5, 0.5, 2 + 0.25 / 4, True),
        ("carrier", "A", 4, 6 / 3**1.5, -2 / 3, 4 / 6 * (4 / 3 + 1 / 9), True),
        ("carrier", "B", 1, None, None, None, None),
    )


def test_delay_histogram(run):
    flights = table(
        "arr_delay", (-1,), (0,), (4.9,), (99,), (100,), (300,), (NAN,), (None,)
    )
    assert collect_sorted_tuples(run("delay_histogram", flights=flights)) == [
        *[(100, -5, 1, 0.25), (100, 0, 2, 0.5), (100, 95, 1, 0.25)],
        *[(300, -5, 1, 0.2), (300, 0, 2, 0.4), (300, 95, 1, 0.2), (300, 100, 1, 0.2)],
    ]


def test_delay_density_2d(run):
    columns = "distance crs_elapsed_time dep_delay arr_delay"
    flights = table(
        columns,
        (199, 30, -1, -10),
        (100, NAN, None, -0.5),
        (5000, 29, 10, 10),
        (1, 1, 1, None),
    )
    assert collect_sorted_tuples(run("delay_density_2d", flights=flights)) == [
        *[("crs_elapsed_time", 15, 10, 1), ("crs_elapsed_time", 30, -10, 1)],
        *[("dep_delay", -10, -10, 1), ("dep_delay", 10, 10, 1)],
        *[("distance", 100, -10, 2), ("distance", 5000, 10, 1)],
    ]


def test_null_profile(run):
    flights = table(
        "tail_num arr_delay", ("", NAN), (None, None), ("A", None), (" ", 0)
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(run("null_profile", flights=flights))
    }
    assert len(actual) == 43 + 21 + 7
    assert actual["flights", "flight_id"] == (4, 0, 0.0)
    assert actual["flights", "tail_num"] == (4, 1, 25.0)
    assert actual["flights", "arr_delay"] == (4, 3, 75.0)
    assert actual["weather", "wspd"] == (0, 0, None)


def test_table_profile(run):
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            run("table_profile", flights=table("dup", ("N",), ("N",)))
        )
    }
    assert len(actual) == 43 + 21
    assert actual["flights", "fl_date"] == (2, "date", True, 2, 43)
    assert actual["flights", "arr_delay"] == (25, "double", False, 2, 43)
    assert actual["flights_test", "crs_dep_time"] == (16, "int", True, 0, 21)


def test_cardinality_profile(run):
    rows = [
        (["a", "A", "a ", ""][i % 4], [0.0, -0.0, NAN][i % 3], i, i % 50)
        for i in range(51)
    ]
    profile_df = run(
        "cardinality_profile",
        flights=table("tail_num arr_delay dep_time arr_time", *rows),
    )
    actual = {name: stats for name, *stats in collect_sorted_tuples(profile_df)}
    assert [
        actual[name]
        for name in ("tail_num", "arr_delay", "dep_time", "arr_time", "dup")
    ] == [
        [4, "encodable"],
        [1, "constant"],
        [51, "too_many"],
        [50, "encodable"],
        [0, "empty"],
    ]


def test_target_correlations_match_pandas(spark, small_dir):
    features = (
        discover_jobs()["boosted_feature_table"](spark, small_dir)
        .toPandas()
        .drop(columns="flight_id")
        .astype(float)
    )
    delay = features["arr_delay"]
    q1, q3 = delay.quantile([0.25, 0.75])
    is_inlier = delay.between(
        q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1), inclusive="neither"
    )
    features["arr_delay"] = delay.fillna(delay[is_inlier].mean())
    expected = features.corr()["arr_delay"]
    ranked_columns = (
        expected.abs()
        .round(6)
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index
    )

    actual = (
        discover_jobs()["target_correlation_ranking"](spark, small_dir)
        .toPandas()
        .sort_values("place")
    )
    assert list(actual["column_name"]) == list(ranked_columns)
    assert list(actual["pair_count"]) == list(features.count()[ranked_columns])
    np.testing.assert_allclose(
        actual["correlation"], expected[ranked_columns], atol=1e-9
    )


def test_rolling_window_comparison_matches_pandas(spark, small_dir):
    flights = read_pandas(small_dir, "flights")
    actual = collect_sorted_tuples(
        discover_jobs()["rolling_window_comparison"](spark, small_dir)
    )
    assert len(actual) == 8
    for key, span, lag, pair_count, correlation in actual:
        daily_means = flights.groupby([key, "fl_date"])["dep_delay"].mean()
        rolling_means = (
            daily_means.groupby(key)
            .rolling(span, min_periods=2)
            .mean()
            .droplevel(0)
            .groupby(key)
            .shift(lag)
        )
        pairs = flights.join(rolling_means.rename("feature"), on=[key, "fl_date"])[
            ["feature", "arr_delay"]
        ].dropna()
        assert (pair_count, correlation) == pytest.approx(
            (len(pairs), pairs["feature"].corr(pairs["arr_delay"]))
        )


def test_overloaded_airports(run):
    def days_ago(days):
        return MAY_1 - dt.timedelta(days)

    columns = "fl_date origin_airport_id dest_airport_id"
    taxi_times = [(14, 99, 99), (13, 10, 7), (13, 20, None), (7, 27, 9), (6, 99, 99)]
    flights = table(
        f"{columns} taxi_out taxi_in",
        *[
            (days_ago(n), 1, 2, taxi_out, taxi_in)
            for n, taxi_out, taxi_in in taxi_times
        ],
    )
    schedule = table(columns, (MAY_1, 1, 2), (MAY_1, 2, 1), (days_ago(7), 1, 2))
    assert collect_sorted_tuples(
        run("airport_overloaded", flights=flights, flights_test=schedule)
    ) == [
        (0, 21.0, 8.0, 1, 0),
        (1, None, None, None, None),
        (2, None, None, None, None),
    ]


def test_holiday_flags(run):
    types = [
        "Federal holiday",
        "Federal holiday",
        "Local holiday",
        "observance",
        "State holiday ",
        None,
    ]
    holidays = table(
        "holiday_date holiday_type",
        *[(MAY_1, holiday_type) for holiday_type in types],
        (None, "Observance"),
    )
    flagged_df = run(
        "flight_holiday_features",
        flights=table("fl_date", (MAY_1,), (MAY_2,), (None,)),
        holidays=holidays,
    )
    assert collect_sorted_tuples(flagged_df) == [
        (0, MAY_1, 1, 0, 0, 1),
        (1, MAY_2, 0, 0, 0, 0),
        (2, None, 0, 0, 0, 0),
    ]


def test_weather_backlog(run):
    routes = [
        (MAY_1, "Ash", "Birch"),
        (MAY_1, "Birch", "Cedar"),
        (MAY_1, "Birch", None),
        (None, "Elm", "Elm"),
    ]
    readings = [
        (MAY_1, "Ash", 1, None),
        (MAY_1, "Ash", 1, 0),
        (MAY_1, "Birch", NAN, 5),
        (MAY_1, "Birch", 5, None),
    ]
    backlog_df = run(
        "weather_backlog",
        flights=table("fl_date origin_city_name dest_city_name", *routes),
        weather=table(
            "fl_date city_name wspd visibility", *readings, (MAY_2, "Cedar", 1, 1)
        ),
        weather_responses=table(
            "response_id fl_date city_name",
            *[(response_id, MAY_1, "Cedar") for response_id in (7, 7, 8)],
        ),
    )
    assert collect_sorted_tuples(backlog_df) == [
        (MAY_1, "Birch", "incomplete", 2, 1, 0),
        (MAY_1, "Cedar", "absent", 0, 1, 2),
    ]


def test_weather_condition_vocabulary(run):
    weather = table(
        "conditions",
        ("Rain",),
        ("Rain, Rain, Snow",),
        ("rain, ",),
        ("Rain,Snow",),
        ("",),
        (None,),
    )
    assert collect_sorted_tuples(
        run("weather_condition_vocabulary", weather=weather)
    ) == [
        ("Rain", 2, 1, True),
        ("Rain,Snow", 1, 1, False),
        ("Snow", 1, 0, True),
        ("rain", 1, 0, False),
    ]


def test_delay_by_weather(run):
    columns = "fl_date origin_city_name dest_city_name arr_delay cancelled"
    flights = table(
        columns,
        (MAY_1, "Ash", "Birch", 10, 0),
        (MAY_1, "Ash", "Birch", 0, 0),
        (MAY_1, "Ash", "ash", NAN, 1),
    )
    readings = [("Ash", "Clear"), ("Ash", "Rain, Snow"), ("Birch", "Clear, Overcast")]
    weather = table(
        "fl_date city_name conditions", *[(MAY_1, *reading) for reading in readings]
    )
    assert collect_sorted_tuples(
        run("delay_by_weather", flights=flights, weather=weather)
    ) == [
        ("dest", "Overcast", 2, 0, 5.0, 0.5),
        ("dest", "unknown", 1, 1, None, None),
        ("origin", "Snow", 3, 1, 5.0, 0.5),
    ]


def test_delay_by_season_and_holiday(run):
    rows = [
        (NEW_YEAR, 30),
        (dt.date(2018, 12, 1), None),
        (MAY_1, 9),
        (MAY_1, 0),
        (MAY_2, -3),
        (None, 50),
    ]
    result_df = run(
        "delay_by_season_holiday",
        flights=table(
            "origin_airport_id fl_date arr_delay", *[(1, *row) for row in rows]
        ),
        holidays=table(
            "holiday_date holiday_type",
            *[(NEW_YEAR, "Federal holiday")] * 2,
            (MAY_1, "Observance"),
        ),
    )
    assert collect_sorted_tuples(result_df) == approx_rows(
        (1, "spring", 0, 2, 3, 2.0, 1 / 3),
        (1, "winter", 0, 1, 1, None, None),
        (1, "winter", 1, 1, 1, 30.0, 1.0),
    )


def test_taxi_by_hourly_traffic(run):
    rows = [
        (1, 2400, 10),
        (1, 59, 20),
        (2, 0, 60),
        (2, 1, NAN),
        (1, 100, None),
        (1, 160, 99),
        (None, 5, 99),
    ]
    flights = table(
        "fl_date origin_airport_id crs_dep_time taxi_out",
        *[(MAY_1, *row) for row in rows],
    )
    assert collect_sorted_tuples(run("taxi_by_hourly_traffic", flights=flights)) == [
        (0, 2, 2, 4, 30.0),
        (1, 1, 1, 1, None),
    ]


def test_delay_by_category(run):
    flights = table(
        "tail_num origin_airport_id arr_delay",
        ("A", 1, 0),
        ("A", 1, 2),
        ("B", 1, 4),
        ("B", 1, 6),
    )
    # The total sum of squares around the mean of 3 is 20; the within-aircraft sum of squares is 4.
    assert collect_sorted_tuples(
        run("delay_by_category", flights=flights)
    ) == approx_rows(
        ("origin_airport_id", 4, 1, 0.0, 0.0),
        ("tail_num", 4, 2, 1 - 4 / 20, 1 - 4 / 20 * 3 / 2),
    )


def test_delay_by_cause(run):
    columns = "mkt_carrier carrier_delay weather_delay"
    flights = table(columns, ("A", 10, 0), ("A", 20, 10), ("A", NAN, -5), (None, 9, 9))
    assert collect_sorted_tuples(run("delay_by_cause", flights=flights)) == [
        ("A", "carrier", 2, 30.0, 0.75),
        *[("A", cause, 0, 0.0, 0.0) for cause in ("late_aircraft", "nas", "security")],
        ("A", "weather", 1, 10.0, 0.25),
    ]


def test_delay_by_inbound_delay(run):
    legs = [
        ("A", MAY_1, 600, -1),
        ("A", MAY_1, 900, 10),
        ("A", MAY_1, 900, 30),
        ("A", MAY_1, 1200, 0),
    ]
    flights = table(
        "tail_num fl_date crs_dep_time arr_delay",
        *legs,
        ("A", MAY_2, 600, 99),
        ("B", MAY_1, 1300, 99),
    )
    assert collect_sorted_tuples(run("delay_by_inbound_delay", flights=flights)) == [
        (-15, 2, 20.0, 1.0),
        (15, 1, 0.0, 0.0),
    ]


def test_probability_calibration(run):
    scores = table(
        "run_name late_probability arr_delay",
        ("r", 0.1, 5),
        ("r", 0.0, 0),
        ("r", 0.75, 1),
        ("r", NAN, 1),
    )
    assert collect_sorted_tuples(
        run("probability_calibration", holdout_scores=scores)
    ) == approx_rows(("r", 1, 2, 0.05, 0.5, 0.81 / 2), ("r", 8, 1, 0.75, 1.0, 0.0625))


def test_schedule_feature_coverage(run):
    flights = table("fl_date tail_num dep_delay", (MAY_1, "A", 1), (MAY_2, "A", 2))
    covered_date = MAY_1 + dt.timedelta(13)
    uncovered_date = MAY_1 + dt.timedelta(14)
    schedule = table(
        "fl_date tail_num",
        (covered_date, "A"),
        (covered_date, "B"),
        (uncovered_date, "A"),
        (None, "A"),
    )
    actual = collect_sorted_tuples(
        run("schedule_feature_coverage", flights=flights, flights_test=schedule)
    )
    assert len(actual) == 2 * 12
    assert [row for row in actual if row[3]] == [
        (covered_date, "dep_delay_by_tail", 2, 1, 0.5)
    ]


def test_weather_features(run):
    weather = table(
        "fl_date city_name wspd visibility conditions",
        (MAY_1, "Twice", 9.99, 0.99, "Rain"),
        (MAY_1, "Twice", 19.99, NAN, "Clear"),
        (MAY_1, "Twice", None, 2.99, None),
        (MAY_1, "Three", 3.0, -0.01, "Snow, Partially cloudy, Overcast"),
        (MAY_2, "Three", None, 4.0, "rain, Snow,Overcast, Hail"),
        *[(MAY_1, None, 1.0, 1.0, "Rain"), (None, "Twice", 1.0, 1.0, "Rain")],
    )
    routes = [
        (MAY_1, "Twice", "Three"),
        (MAY_2, "Three", "Twice"),
        (MAY_1, "twice", None),
        (None, "Twice", "Twice"),
    ]
    flights = table("fl_date origin_city_name dest_city_name", *routes)
    # Each tuple holds wind speed, visibility and their ratio, then the overcast, partially cloudy, rain and snow flags.
    aggregated = (14.99, 1.99, 15 / 2, 0, 0, 1, 0)
    zero_divisor = (3.0, -0.01, None, 1, 1, 0, 1)
    unrecognized = (None, 4.0, None, 0, 0, 0, 0)
    unmatched = (None, None, None, 0, 0, 0, 0)
    assert collect_sorted_tuples(
        run("flight_weather_features", flights=flights, weather=weather)
    ) == approx_rows(
        (0, *aggregated, *zero_divisor),
        (1, *unrecognized, *unmatched),
        (2, *unmatched * 2),
        (3, *unmatched * 2),
    )


def test_describe_numeric(run):
    flights = table(
        "arr_delay distance",
        (9, None),
        (-1, NAN),
        (1, None),
        (3, None),
        (NAN, 500),
        (None, None),
    )
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(run("describe_numeric", flights=flights))
    }
    # The quartiles of -1, 1, 3, 9 are interpolated at indices 0.75, 1.5 and 2.25.
    assert actual.pop("arr_delay") == pytest.approx(
        (4, 3, math.sqrt((16 + 4 + 0 + 36) / 3), -1, 0.5, 2, 4.5, 9)
    )
    assert actual.pop("distance") == (1, 500, None, 500, 500, 500, 500, 500)
    assert list(actual.values()) == [(0, *[None] * 7)] * 14


def test_flights_head_tail(run):
    dates = [MAY_2, None, MAY_1, NEW_YEAR, MAY_1, None]
    flights = table(
        "fl_date arr_delay", *[(date, 10.0 * i) for i, date in enumerate(dates)]
    )
    result_df = run("flights_head_tail", flights=flights).select(
        "side", "place", "flight_id", "fl_date", "arr_delay"
    )
    assert collect_sorted_tuples(result_df) == [
        (side, position, flight_id, dates[flight_id], 10.0 * flight_id)
        for side, flight_ids in [("head", [3, 2, 4, 0, 1]), ("tail", [0, 1, 5])]
        for position, flight_id in enumerate(flight_ids, start=1)
    ]


def test_serving_training_rows(run):
    columns = "fl_date mkt_carrier_fl_num origin_airport_id dest_airport_id crs_dep_time crs_arr_time crs_elapsed_time"
    features = dict(
        zip([*columns.split(), "distance"], (MAY_1, 7, 1, 2, 900, 1030, 90.0, 400.0))
    )
    overrides = [
        *[{"arr_delay": 0.5}, {"arr_delay": 0.0, "tail_num": ""}, {"arr_delay": NAN}],
        *[{"tail_num": None}, {"distance": NAN}, {"fl_date": None}],
    ]
    flights = [
        {"flight_id": i, "tail_num": "N1", "air_time": 60.0, **features, **override}
        for i, override in enumerate(overrides)
    ]
    result_df = run("serving_training_rows", flights=flights)
    assert result_df.columns == ["flight_id", *features, "arr_delay", "late"]
    assert collect_sorted_tuples(result_df) == [
        (0, *features.values(), 0.5, 1),
        (1, *features.values(), 0, 0),
        (2, *features.values(), None, 0),
    ]


def test_airport_taxi_means(run):
    columns = "origin_airport_id dest_airport_id taxi_out taxi_in"
    flights = table(
        columns,
        (1, 2, 10, 4),
        (1, 2, 10, 8),
        (1, 3, 40, NAN),
        (1, 1, None, 5),
        (None, 2, 99, None),
    )
    assert collect_sorted_tuples(run("airport_taxi_means", flights=flights)) == [
        *[(0, 20, 6), (1, 20, 6)],
        *[(2, 20, None), (3, 20, 5), (4, None, 6)],
    ]


def test_weather_requests(run):
    routes = [
        (MAY_1, "A", "B"),
        (MAY_1, "B", "a"),
        (MAY_2, None, "A"),
        (None, "C", "C"),
    ]
    result_df = run(
        "weather_requests",
        flights=table("fl_date origin_city_name dest_city_name", *routes),
    )
    assert collect_sorted_tuples(result_df) == [
        (
            date,
            city,
            f"{date}T00:00:00",
            f"{date}T23:59:00",
            24,
            "metric",
            "json",
            "0:0:00",
            "0:0:00",
        )
        for date, city in [(MAY_1, "A"), (MAY_1, "B"), (MAY_1, "a"), (MAY_2, "A")]
    ]


def test_recurring_late_flights(run):
    def make_rows(carrier, flight_num, n_late, n_on_time):
        return (
            [(carrier, flight_num, 8.0)] * n_late
            + [(carrier, flight_num, 0.0)] * n_on_time
            + [(carrier, flight_num, NAN)]
        )

    rows = (
        make_rows("A", 1, 5, 5)
        + make_rows("A", 2, 10, 10)
        + make_rows("A", 3, 9, 3)
        + make_rows("A", 4, 9, 0)
    )
    rows += make_rows(None, 1, 10, 0) + [
        row
        for flight_num in range(11, 0, -1)
        for row in make_rows("B", flight_num, 0, 10)
    ]
    result_df = run(
        "recurring_late_flights",
        flights=table("mkt_carrier mkt_carrier_fl_num arr_delay", *rows),
    )
    assert collect_sorted_tuples(result_df) == [
        *[("A", 1, 3, 12, 0.75, 6), ("A", 2, 2, 20, 0.5, 4), ("A", 3, 1, 10, 0.5, 4)],
        *[("B", flight_num, flight_num, 10, 0, 0) for flight_num in range(1, 11)],
    ]


def test_delay_exploration_report(run):
    flights = table(
        "arr_delay crs_elapsed_time",
        *[(delay, 60) for delay in (0, 2, 4, 6, 88)],
        (NAN, None),
    )
    # The IQR fences for arr_delay are -4 and 12. For crs_elapsed_time both are 60, so it has no inliers or fill value.
    assert collect_sorted_tuples(
        run("delay_exploration_report", flights=flights)
    ) == approx_rows(
        (
            "arr_delay",
            "filled",
            6,
            0,
            6,
            103 / 6,
            math.sqrt((7809 - 103**2 / 6) / 5),
            0,
            2.25,
            3.5,
            5.5,
            88,
        ),
        ("arr_delay", "inliers", 4, 0, 4, 3, math.sqrt(20 / 3), 0, 1.5, 3, 4.5, 6),
        ("arr_delay", "raw", 6, 1, 5, 20, math.sqrt(5800 / 4), 0, 2, 4, 6, 88),
        ("crs_elapsed_time", "filled", 6, 1, 5, 60, 0, *[60] * 5),
        ("crs_elapsed_time", "inliers", 0, 0, 0, *[None] * 7),
        ("crs_elapsed_time", "raw", 6, 1, 5, 60, 0, *[60] * 5),
    )


def test_rolling_baseline_backtest(run):
    # One flight every third day, with two on the first date. Only the ninth and tenth dates have at least two daily
    # means after the seven-date lag. They predict (2 + 6) / 2 = 4 (actual 1) and (2 + 6 + 10) / 3 = 6 (actual 10).
    rows = [
        (0, 0.0),
        (0, 4.0),
        (1, 6.0),
        (2, 10.0),
        *[(day, 50.0) for day in range(3, 8)],
        (8, 1.0),
        (9, 10.0),
    ]
    flights = table(
        "fl_date tail_num arr_delay",
        *[(MAY_1 + dt.timedelta(3 * day), "N1", delay) for day, delay in rows],
    )
    assert collect_sorted_tuples(
        run("rolling_baseline_backtest", flights=flights)
    ) == approx_rows(
        *[
            (key, 0, None, None, None)
            for key in ("dest_airport_id", "mkt_carrier_fl_num", "origin_airport_id")
        ],
        ("tail_num", 2, 3.5, math.sqrt(25 / 2), 1 - 25 / 40.5),
    )


def test_regression_metrics_by_segment(run):
    columns = "run_name fl_date mkt_carrier origin_airport_id arr_delay predicted_delay"
    scores = table(
        columns,
        ("r", MAY_1, "A", 7, 0, 3),
        ("r", MAY_2, None, 7, 10, 6),
        ("r", None, "A", None, 5, NAN),
    )
    combined_metrics = (2, 3.5, math.sqrt(25 / 2), 1 - 25 / 50)
    assert collect_sorted_tuples(
        run("regression_metrics_by_segment", holdout_scores=scores)
    ) == approx_rows(
        *[
            ("r", "carrier", "A", 1, 3, 3, None),
            ("r", "carrier", "unknown", 1, 4, 4, None),
        ],
        *[
            ("r", "month", "2019-05", *combined_metrics),
            ("r", "origin", "7", *combined_metrics),
        ],
    )
