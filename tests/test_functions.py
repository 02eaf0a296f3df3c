"""Tests for scalar column expressions."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from aerolag.features.labels import is_late
from aerolag.functions import calendar, hashing, labels, numeric
from aerolag.functions.columns import alias_columns, number, sql_double


def evaluate_expression(spark, values, data_type, expression):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_date_ordinal_matches_python_toordinal(spark):
    dates = [dt.date(1, 1, 1), dt.date(1582, 10, 10), dt.date(2019, 1, 1), None]
    assert evaluate_expression(spark, dates, "date", calendar.date_ordinal("x")) == [
        1,
        dates[1].toordinal(),
        737060,
        None,
    ]


def test_each_date_maps_to_one_month_and_one_season(spark):
    dates = [*[dt.date(2019, month, 1) for month in range(1, 13)], None]
    months = evaluate_expression(
        spark, dates, "date", F.array(alias_columns(calendar.month_flags("x")))
    )
    assert months == [[int(row == column) for column in range(12)] for row in range(13)]
    seasons = (
        ["winter"] * 2
        + ["spring"] * 3
        + ["summer"] * 3
        + ["autumn"] * 3
        + ["winter", None]
    )
    assert evaluate_expression(spark, dates, "date", calendar.season("x")) == seasons


@pytest.mark.parametrize(
    "text",
    [
        "2019-1-1",
        "20190101",
        "2019-02-30",
        "01/02/2019",
        "2019-01-01 ",
        "2019-W01-1",
        "",
    ],
)
def test_parse_date_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        calendar.parse_date(text)


def test_clock_time_validation_and_hour_extraction(spark):
    is_valid = evaluate_expression(
        spark,
        [0, 59, 60, 2359, 2400, 2401, -1, None],
        "int",
        calendar.is_clock_time("x"),
    )
    assert is_valid == [True, True, False, True, True, False, False, None]
    assert evaluate_expression(
        spark, [5, 100, 2359, 2400], "int", calendar.clock_hour("x")
    ) == [0, 1, 23, 0]


def test_text_hash_is_stable(spark):
    assert evaluate_expression(
        spark, ["N101", None], "string", hashing.stable_text_hash("x")
    ) == [3908350394 % 2**20, None]


def test_product_of_integers_does_not_overflow(spark):
    assert evaluate_expression(
        spark, [737060, None], "int", numeric.product("x", "x", "x", "x")
    ) == [
        pytest.approx(737060**4),
        None,
    ]


def test_smoothed_ratio_is_finite_at_zero_visibility(spark):
    ratios = evaluate_expression(
        spark, [0.0, -0.01, math.nan], "double", numeric.smoothed_ratio(F.lit(10), "x")
    )
    assert ratios == [pytest.approx(1001), None, None]


def test_bin_start_rounds_down(spark):
    starts = evaluate_expression(
        spark,
        [-5.0, -1.0, 0.0, 4.999, 5.0, math.nan],
        "double",
        numeric.bin_start("x", 5),
    )
    assert starts == [-5, -5, 0, 0, 5, None]


def test_parse_decimal_accepts_only_finite_decimal_numbers(spark):
    texts = [
        "9.5",
        " -3 ",
        "1e2",
        ".5",
        "NaN",
        "Infinity",
        "1e999",
        "7d",
        "0x1p3",
        "",
        None,
    ]
    assert (
        evaluate_expression(spark, texts, "string", numeric.parse_decimal("x"))
        == [9.5, -3.0, 100.0, 0.5] + [None] * 7
    )


def test_multi_hot_requires_exact_label_match(spark):
    texts = ["Snow, Rain, Overcast", "Freezing Rain", "Rain,Overcast", "rain", None]
    flags = F.array(alias_columns(labels.multi_hot("x", ["Overcast", "Rain"])))
    assert evaluate_expression(spark, texts, "string", flags) == [
        [1, 1],
        [0, 0],
        [0, 0],
        [0, 0],
        [0, 0],
    ]


def test_missing_delays_count_as_on_time(spark):
    late_flags = evaluate_expression(
        spark, [-5.0, 0.0, 1.0, None, math.nan], "double", is_late("x")
    )
    assert late_flags == [False, False, True, False, False]


def test_number_accepts_column_name_or_column(spark):
    expression = F.array(number("x"), number(F.col("x")))
    assert evaluate_expression(spark, [1.5, math.nan], "float", expression) == [
        [1.5, 1.5],
        [None, None],
    ]


def test_sql_double_literals_round_trip(spark):
    values = [0.1 + 0.2, -1e100, 5e-324, None]
    assert list(spark.range(1).selectExpr(*map(sql_double, values)).first()) == values
