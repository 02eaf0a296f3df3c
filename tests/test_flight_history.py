"""Tests for the flight history table: corrections, overlapping loads, interrupted runs, and downstream jobs."""

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from aerolag.catalog import discover_jobs
from aerolag.plans.ingest import history as merging
from aerolag.plans.ingest.history import FLIGHT_KEY, FlightHistory, flight_history_merge
from aerolag.sources.keyed_table import KeyedTable
from aerolag.sources.output import JobOutput
from aerolag.sources.tables import read_table
from tests.support import collect_sorted_tuples, write_tables

FLIGHT = dict(zip(FLIGHT_KEY, (dt.date(2019, 5, 1), "A", 1, 10, 20, 900)))


def test_latest_report_replaces_entire_row_and_only_changes_count_as_corrections(
    spark, tmp_path
):
    changes = [
        {"arr_delay": 5.0, "tail_num": "N1"},
        {"mkt_carrier_fl_num": 2, "arr_delay": math.nan, "dep_delay": 0.0},
        {"mkt_carrier_fl_num": 3, "arr_delay": 7.0},
        {"mkt_carrier_fl_num": 3, "dep_delay": 7.0},
        {"mkt_unique_carrier": "a"},
        {"crs_dep_time": None},
        {"mkt_carrier_fl_num": 3, "arr_delay": 7.0},
        {"mkt_carrier_fl_num": 2, "dep_delay": -0.0},
        {"arr_delay": 9.0},
    ]
    flights = [
        {"flight_id": i, **FLIGHT, **overrides} for i, overrides in enumerate(changes)
    ]
    data_dir = write_tables(tmp_path / "in", flights=flights)
    output = JobOutput(spark, tmp_path / "job")
    merged_df = flight_history_merge(spark, data_dir, output_dir=output.root)
    assert collect_sorted_tuples(
        merged_df.select(
            "flight_id", "arr_delay", "tail_num", "report_count", "corrected"
        )
    ) == [
        (4, None, None, 1, False),
        (6, 7.0, None, 3, True),
        (7, None, None, 2, False),
        (8, 9.0, None, 2, True),
    ]
    assert collect_sorted_tuples(
        FlightHistory(output).set_aside().select("flight_id")
    ) == [(5,)]
    assert output.read_report("counts") == {
        "flights": 4,
        "corrected": 2,
        "merged_reports": 8,
        "reports_set_aside": 1,
    }


def test_incremental_merge_writes_one_row_per_affected_flight(
    spark, small_dir, tmp_path
):
    output = JobOutput(spark, tmp_path)
    reports_df = read_table(spark, small_dir, "flights")
    history = FlightHistory(output)
    first_df = reports_df.dropna(subset=FLIGHT_KEY).orderBy("flight_id").limit(1)
    history.merge(reports_df)
    history.merge(
        first_df.selectExpr(
            f"explode(sequence({2**60 + 1}, {2**60 + 5000})) flight_id",
            "* EXCEPT (flight_id)",
        )
    )
    (written,) = output.read_table("history").collect()
    assert (written.flight_id, written.report_count, written.corrected) == (
        2**60 + 5000,
        5001,
        False,
    )


def test_merge_rejects_duplicate_ids(spark, small_dir):
    reports_df = read_table(spark, small_dir, "flights")
    with pytest.raises(ValueError, match="flight_id of its own"):
        FlightHistory(JobOutput(spark)).merge(reports_df.union(reports_df))


def test_merge_shuffles_full_rows_only_for_flights_with_multiple_reports(
    spark, tmp_path, monkeypatch
):
    grouped_counts = []
    ranked_counts = []
    original_combined = merging._combined
    original_newest = KeyedTable._newest
    monkeypatch.setattr(
        merging,
        "_combined",
        lambda df: grouped_counts.append(df.count()) or original_combined(df),
    )
    monkeypatch.setattr(
        KeyedTable,
        "_newest",
        lambda table, df: ranked_counts.append(df.count())
        or original_newest(table, df),
    )
    flights = [
        {"flight_id": i, **FLIGHT, "mkt_carrier_fl_num": i % 98} for i in range(100)
    ]
    merged_df = flight_history_merge(
        spark, write_tables(tmp_path, flights=flights), loads=2
    )
    assert collect_sorted_tuples(merged_df.select("flight_id", "report_count")) == [
        (i, 1 + (i >= 98)) for i in range(2, 100)
    ]
    assert (grouped_counts, ranked_counts) == ([0, 4], [4])
