"""Test lagged rolling means with worked examples and property-based checks against a pure Python reference."""

import datetime as dt
import math
from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerolag.features.history import add_history_features, parse_history_feature
from aerolag.operators.rolling import (
    WindowFrame,
    RollingKey,
    RollingFeature,
    add_rolling_features,
)
from aerolag.sources.tables import read_table
from tests.support import collect_sorted_tuples

EVENTS = [
    *[
        ("A", day, value)
        for day, value in [
            (1, 10.0),
            (1, 20.0),
            (2, 30.0),
            (3, None),
            (6, 60.0),
            (7, 90.0),
        ]
    ],
    *[("B", day, value) for day, value in [(1, 100.0), (2, 200.0), (3, 300.0)]],
    (None, 3, 5.0),
    ("A", None, 5.0),
]


def make_events_df(spark, events):
    rows = [
        (i, key, day and dt.date(2019, 1, day), value)
        for i, (key, day, value) in enumerate(events)
    ]
    return spark.createDataFrame(rows, "id int, key string, day date, value double")


def compute_rolling_feature(
    spark, events, frame, daily_agg="mean", low_cardinality=False, history=None
):
    feature = RollingFeature(
        "feature", RollingKey(("key",), low_cardinality), "value", daily_agg, frame
    )
    enriched_df = add_rolling_features(
        make_events_df(spark, events), [feature], "day", history
    )
    return [row.feature for row in enriched_df.orderBy("id").collect()]


def compute_expected_mean(events, frame, key, day):
    if key is None or day is None:
        return None
    days = sorted(
        {
            event_day
            for event_key, event_day, _ in events
            if event_key == key and event_day is not None
        }
    )
    daily_means = []
    for event_day in days:
        offset = (
            day - event_day
            if frame.calendar
            else days.index(day) - days.index(event_day)
        )
        values = [
            value
            for *group_key, value in events
            if group_key == [key, event_day] and value is not None
        ]
        values = [value for value in values if not math.isnan(value)]
        if frame.lag <= offset < frame.lag + frame.span and values:
            daily_means.append(fmean(values))
    return fmean(daily_means) if len(daily_means) >= frame.min_values else None


@pytest.mark.parametrize("few_values", [False, True])
@pytest.mark.parametrize(
    ("frame", "daily", "expected"),
    [
        (WindowFrame(3, 0), "mean", [None, None, 22.5, 22.5, 45, 75, None, 150, 200]),
        (
            WindowFrame(3, 1),
            "mean",
            [None, None, None, 22.5, 22.5, 45, None, None, 150],
        ),
        (
            WindowFrame(3, 1, calendar=True),
            "mean",
            [None, None, None, 22.5, None, None, None, None, 150],
        ),
        (WindowFrame(3, 1), "rows", [None, None, None, 1.5, 4 / 3, 1, None, None, 1]),
        (WindowFrame(3, 1), "count", [None, None, None, 1.5, 1, 2 / 3, None, None, 1]),
    ],
)
def test_rolling_feature_matches_worked_example(
    spark, frame, daily, expected, few_values
):
    assert compute_rolling_feature(
        spark, EVENTS, frame, daily, few_values
    ) == pytest.approx([*expected, None, None])


@settings(max_examples=15, deadline=None, database=None)
@given(
    events=st.lists(
        st.tuples(
            st.sampled_from(["A", "A", "a", "", None]),
            st.integers(1, 14) | st.none(),
            st.floats(-100, 100) | st.sampled_from([None, math.nan]),
        ),
        min_size=20,
        max_size=60,
    ),
    frame=st.builds(
        WindowFrame,
        st.integers(1, 6),
        st.integers(0, 3),
        st.booleans(),
        st.integers(1, 2),
    ),
)
def test_rolling_mean_matches_python_reference(spark, events, frame):
    expected = [
        compute_expected_mean(events, frame, key, day) for key, day, _ in events
    ]
    assert compute_rolling_feature(spark, events, frame) == pytest.approx(
        expected, abs=1e-9
    )


def test_features_for_future_events_use_only_history(spark):
    future_events = [
        ("A", 8, 999.0),
        ("A", 9, 999.0),
        ("A", 10, 999.0),
        ("new", 8, 1.0),
    ]
    frame = WindowFrame(3, 1, calendar=True)
    history_df = make_events_df(spark, EVENTS)
    assert compute_rolling_feature(spark, future_events, frame, history=history_df) == [
        75,
        75,
        None,
        None,
    ]
    assert compute_rolling_feature(
        spark, future_events, frame, "rows", history=history_df
    ) == [1, 1, None, None]


def test_separate_history_requires_calendar_frame(spark):
    with pytest.raises(ValueError, match="calendar"):
        compute_rolling_feature(
            spark, EVENTS, WindowFrame(), history=make_events_df(spark, EVENTS)
        )


@pytest.mark.parametrize("calendar", [False, True])
def test_lag_prevents_leakage_from_last_seven_days(spark, awkward_dir, calendar):
    flights_df = read_table(spark, awkward_dir, "flights")
    target_date = dt.date(2019, 12, 28)
    feature_names = ["arr_delay_by_origin", "arr_delay_by_tail"]

    def compute_perturbed_features(days_back):
        perturbed_delay = F.when(
            F.col("fl_date") >= target_date - dt.timedelta(days_back), 1e6
        ).otherwise(F.col("arr_delay"))
        enriched_df = add_history_features(
            flights_df.withColumn("arr_delay", perturbed_delay),
            feature_names,
            WindowFrame(7, 7, calendar),
        )
        rows = collect_sorted_tuples(
            enriched_df.filter(F.col("fl_date") == target_date).select(
                "flight_id", *feature_names
            )
        )
        return [value for row in rows for value in row]

    baseline = compute_perturbed_features(-100)
    assert compute_perturbed_features(6) == pytest.approx(baseline)
    assert compute_perturbed_features(7) != pytest.approx(baseline)


def test_rejects_invalid_frames_and_feature_names():
    with pytest.raises(ValueError):
        WindowFrame(span=0)
    with pytest.raises(ValueError):
        WindowFrame(lag=-1)
    with pytest.raises(ValueError):
        parse_history_feature("dep_delay_by_pilot", WindowFrame())
