"""Tests for CSV extracts and loading malformed CSV files. The malformed lines are synthetic."""

import datetime as dt
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from aerolag.plans.ingest.csv_loads import (
    FLIGHT_CSV,
    flight_csv_audit,
    flight_csv_load,
)
from aerolag.plans.ingest.extracts import flights_extract
from aerolag.schemas import DOUBLE, FLIGHT_EXTRACT, INT, TEXT, schema_of
from aerolag.sources import files
from aerolag.sources.csv_files import read_csv, write_csv
from aerolag.sources.csv_lines import parse_lines
from tests.awkward_tables import make_flight_csv_line
from tests.support import collect_sorted_tuples

SPECIAL_CHAR_TEXT = st.text(
    st.sampled_from(" ,\"\\\n\r\t#'aØ𝔚﻿"), min_size=1, max_size=8
)


def read_with_spark_csv(spark, csv_dir):
    return spark.read.csv(str(csv_dir), header=True, multiLine=True, escape='"')


def count_rows_by_reader(spark, csv_dir):
    """Return the set of row counts from Spark's built-in CSV reader and the strict loader."""
    return {
        read_with_spark_csv(spark, csv_dir).count(),
        flight_csv_load(spark, "unused", csv_dir=csv_dir).count(),
    }


@settings(max_examples=8, deadline=None, database=None)
@given(
    values=st.lists(
        st.tuples(SPECIAL_CHAR_TEXT, st.floats(allow_nan=False), SPECIAL_CHAR_TEXT),
        min_size=30,
        max_size=60,
    )
)
@example(
    values=[
        (text, 1e-7, text)
        for text in (
            '"',
            '""',
            '"a"',
            "\\",
            "\r",
            "\r\n",
            " ",
            "null",
            "NaN",
            "#",
            "\0",
        )
    ]
)
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, values):
    schema = schema_of(first=TEXT, number=DOUBLE, last=TEXT, id=INT)
    path = str(tmp_path_factory.mktemp("csv") / "out")
    rows = [(*row, i) for i, row in enumerate(values)]
    write_csv(spark.createDataFrame(rows, schema), path)
    assert collect_sorted_tuples(read_csv(spark, path, schema)) == sorted(rows)


@pytest.mark.parametrize(
    ("field", "good", "bad"),
    [
        (
            "fl_date",
            {"2020-02-29": dt.date(2020, 2, 29), "": None},
            ["2019-02-29", "0000-01-01", "2019-3-1"],
        ),
        (
            "dep_time",
            {"1230.0": 1230, '"7"': 7, "-0": 0},
            ["12.5", "2147483648", "1e3", " 7"],
        ),
        (
            "origin_airport_id",
            {"9007199254740993.0": 9007199254740993},
            ["9223372036854775808"],
        ),
        ("arr_delay", {"-4.0": -4.0, "1.0E7": 1e7, '""': None}, ["NaN", "4d", "--4.0"]),
        (
            "no_name",
            {'"a, ""b"""': 'a, "b"', " x\\ ": " x\\ ", '""': None},
            ['"open', '"a""', "a,b"],
        ),
    ],
)
def test_parse_lines_validates_field_types(spark, field, good, bad):
    lines_df = spark.createDataFrame(
        [(make_flight_csv_line(**{field: text}),) for text in [*good, *bad]],
        "line_text string",
    )
    parsed = parse_lines(lines_df, FLIGHT_CSV).collect()
    assert [row.status for row in parsed] == ["good"] * len(good) + ["bad"] * len(bad)
    assert [row[field] for row in parsed[: len(good)]] == list(good.values())


def test_same_named_files_in_different_directories_are_audited_separately(
    spark, empty_dir, tmp_path
):
    names = ["a/f.csv", "b c+é/f.csv", "f.csv"]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(make_flight_csv_line())
    audit_df = flight_csv_audit(spark, empty_dir, csv_dir=tmp_path).select(
        "file_name", "good_count", "repeated_count"
    )
    assert collect_sorted_tuples(audit_df) == [(name, 1, 0) for name in names]


def test_extract_with_invalid_date_writes_nothing(spark, small_dir, tmp_path):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        flights_extract(spark, small_dir, start="1/1/2019", output_dir=tmp_path)
    assert not list(tmp_path.iterdir())
