"""Test that streams are independent of micro-batch boundaries and restart without losing or duplicating rows."""

import datetime as dt
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerolag import schemas
from aerolag.catalog import discover_jobs
from aerolag.sources.output import JobOutput
from aerolag.streaming.airport_daily import stream_airport_daily
from aerolag.streaming.csv_ingest import read_ingested_lines, stream_csv_ingest
from aerolag.streaming.scoring import stream_schedule_scoring
from aerolag.streaming.tail_delay import aircraft_table, stream_rolling_tail_delay
from tests.awkward_tables import make_flight_csv_line
from tests.support import (
    collect_sorted_tuples,
    fit_and_predict,
    read_pandas,
    write_tables,
)


def count_committed_batches(output_dir):
    return len(list((output_dir / "checkpoint" / "commits").glob("[0-9]*")))


def test_new_source_files_update_only_affected_aircraft(spark, tmp_path):
    def append_flights(tail_num, delays):
        rows = [
            {"tail_num": tail_num, "fl_date": dt.date(2019, 1, day), "dep_delay": delay}
            for day, delay in delays
        ]
        spark.createDataFrame(rows, schemas.FLIGHTS).coalesce(1).write.parquet(
            f"{tmp_path}/flights.parquet", "append"
        )

    def run_stream():
        return collect_sorted_tuples(
            stream_rolling_tail_delay(
                spark, tmp_path, batches=1, output_dir=tmp_path / "out"
            )
        )

    append_flights("A", [(day, float(day)) for day in range(2, 10)])
    append_flights("B", [(1, 5.0)])
    assert run_stream() == [
        ("A", dt.date(2019, 1, 9), 8, 6.0, None),
        ("B", dt.date(2019, 1, 1), 1, None, None),
    ]
    append_flights("A", [(1, 10.0), (9, 23.0)])
    assert run_stream() == [
        ("A", dt.date(2019, 1, 9), 9, 7.0, 6.0),
        ("B", dt.date(2019, 1, 1), 1, None, None),
    ]
    assert collect_sorted_tuples(
        JobOutput(spark, tmp_path / "out").read_table("aircraft").select("tail_num")
    ) == [("A",)]


def departures(count):
    day = dt.date(2019, 1, 1)
    return [
        {"flight_id": i, "fl_date": day, "mkt_carrier": "A", "origin_airport_id": i % 7}
        for i in range(count)
    ]


def test_rejects_modified_source_file(spark, tmp_path):
    stream_airport_daily(
        spark,
        write_tables(tmp_path, flights=departures(100)),
        batches=2,
        output_dir=tmp_path / "out",
    )
    with pytest.raises(ValueError, match="flights.parquet has changed"):
        stream_airport_daily(
            spark,
            write_tables(tmp_path, flights=departures(200)),
            output_dir=tmp_path / "out",
        )


def test_single_file_directory_splits_into_batches_and_accepts_new_files(
    spark, tmp_path
):
    arrow_table = pq.read_table(
        f"{write_tables(tmp_path / 'rows', flights=departures(90))}/flights.parquet"
    )
    (tmp_path / "flights.parquet").mkdir()
    for file_count in (1, 2):
        pq.write_table(
            arrow_table, tmp_path / "flights.parquet" / f"part-{file_count}.parquet"
        )
        daily_df = stream_airport_daily(spark, tmp_path, output_dir=tmp_path / "out")
        assert daily_df.groupBy().sum("departures").first() == (90 * file_count,)
        assert count_committed_batches(tmp_path / "out") >= 2 + file_count


def test_aircraft_table_prunes_files_on_lookup_and_retains_only_latest_days(
    spark, small_dir, tmp_path
):
    stream_rolling_tail_delay(spark, small_dir, batches=1, output_dir=tmp_path)
    table = aircraft_table(JobOutput(spark, tmp_path))
    busiest_aircraft = table.read().orderBy(F.desc("observed_days")).first()
    assert busiest_aircraft.observed_days > len(busiest_aircraft.days) == 14
    matched_df = table.read(
        matching=spark.createDataFrame(
            [(busiest_aircraft.tail_num,)], "tail_num string"
        )
    )
    assert matched_df.collect() == [busiest_aircraft]
    assert len(matched_df.inputFiles()) == 1 < len(table.read().inputFiles())


def test_deduplication_reads_only_batches_from_same_source_file(spark, tmp_path):
    def ingest(file_name, *delays):
        lines = [
            (file_name, 1, make_flight_csv_line(arr_delay=delay)) for delay in delays
        ]
        lines_df = spark.createDataFrame(lines, schemas.CSV_LINES).coalesce(1)
        lines_df.write.parquet(f"{tmp_path}/flight_csv_lines.parquet", "append")
        return stream_csv_ingest(
            spark, tmp_path, batches=1, output_dir=tmp_path / "out"
        )

    ingest("a.csv", "1")
    original_contents = {
        path: path.read_bytes()
        for path in (tmp_path / "out" / "lines").rglob("*.parquet")
    }
    # Temporarily corrupt the first file's ingested lines so that any batch that reads them fails.
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    ingest("b.csv", "1", "2")
    summary_df = ingest("b.csv", "2", "4")
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert collect_sorted_tuples(summary_df) == [
        ("a.csv", "2019-03", 1, 1.0),
        ("b.csv", "2019-03", 3, 7.0),
    ]


def test_quarantines_malformed_lines(spark, awkward_dir, tmp_path):
    stream_csv_ingest(spark, awkward_dir, output_dir=tmp_path)
    bad_lines = collect_sorted_tuples(
        read_ingested_lines(JobOutput(spark, tmp_path))
        .where("status = 'bad'")
        .select("file_name", "line_text")
    )
    assert ("a.csv", " ") in bad_lines
    assert len(bad_lines) == len(set(bad_lines))


def test_streaming_scoring_matches_numpy_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    features = ["date_ordinal", "crs_elapsed_time", "distance"]
    flights, schedule = (
        read_pandas(awkward_dir, name, with_ordinal=True)
        for name in ("flights", "flights_test")
    )
    expected = fit_and_predict(
        flights.dropna(subset=[*features, "arr_delay"]), schedule, features
    )
    for _ in range(2):
        actual = (
            stream_schedule_scoring(spark, awkward_dir, output_dir=tmp_path)
            .toPandas()
            .sort_values("flight_id")
        )
        assert list(actual["flight_id"]) == list(schedule["flight_id"])
        np.testing.assert_allclose(actual["predicted_delay"], expected, atol=1e-7)
    assert count_committed_batches(tmp_path) == 3
