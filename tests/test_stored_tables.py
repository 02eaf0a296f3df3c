"""Test atomic writes across interruptions and reruns, and incremental table updates."""

import datetime as dt

import pytest
from aerolag.schemas import DATE, LONG, TEXT, schema_of
from aerolag.sources import files
from aerolag.sources.commits import CommitFolder
from aerolag.sources.keyed_table import KeyedTable
from aerolag.sources.monthly_table import MonthlyTable
from aerolag.sources.output import JobOutput
from aerolag.sources.tables import read_table
from tests.support import collect_sorted_tuples, stop_before_commit


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    output = JobOutput(spark, tmp_path / "with space")
    assert not output.has("numbers")
    output.write_table("numbers", spark.range(3))
    with stop_before_commit("numbers"):
        output.write_table("numbers", spark.range(50))
    assert output.read_table("numbers").count() == 3
    output.write_table("numbers", spark.range(7))
    assert output.read_table("numbers").count() == 7


def test_reading_missing_report_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        JobOutput(spark, tmp_path).read_report("missing")


def test_commit_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError):
        CommitFolder(spark, tmp_path).commit(spark.range(1).write.parquet, "../outside")


def test_hold_caches_directory_listing(spark, tmp_path, monkeypatch):
    CommitFolder(spark, tmp_path).commit(lambda path: None, "first")
    cached_folder = CommitFolder(spark, tmp_path).hold()
    with monkeypatch.context() as patch:
        patch.delattr(files, "glob")
        cached_folder.commit(lambda path: None, "second")
        assert [commit[:2] for commit in cached_folder.history()] == [
            (0, "first"),
            (1, "second"),
        ]
    assert list(CommitFolder(spark, tmp_path).current()) == ["first", "second"]


def test_upsert_keeps_latest_row_per_key_and_compacts_files(spark, tmp_path):
    schema = schema_of(key=LONG, value=TEXT)
    table = KeyedTable(spark, tmp_path, schema, ["key"], max_changes=2)
    expected = {}
    for load_id in range(6):
        changes = {load_id: f"new in {load_id}", load_id // 2: f"changed in {load_id}"}
        table.upsert(
            str(load_id), spark.createDataFrame(changes.items(), schema).coalesce(1)
        )
        expected |= changes
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())
        assert len(table.read().inputFiles()) <= 2
    assert table.loads() == ["0", "1", "2", "3", "4", "5"]
    assert collect_sorted_tuples(
        table.read(matching=spark.createDataFrame([(1,)], "key long"))
    ) == [(1, "changed in 3")]


def test_month_partition_overwrite_is_atomic(spark, tmp_path):
    schema = schema_of(day=DATE, value=TEXT)
    days = [
        dt.date(2019, 11, 30),
        dt.date(2019, 12, 1),
        dt.date(2019, 12, 31),
        dt.date(2020, 1, 1),
        None,
    ]
    old_df, new_df = (
        spark.createDataFrame([(day, value) for day in days], schema)
        for value in ("old", "new")
    )
    table = MonthlyTable(spark, tmp_path, schema, "day")

    def read_values():
        return [row[1] for row in collect_sorted_tuples(table.read())]

    table.load(old_df)
    with stop_before_commit("2019.12"):
        table.load_month(new_df, 2019, 12)
    assert read_values() == ["old"] * 5
    table.load_month(new_df, 2019, 12)
    assert read_values() == ["old", "new", "new", "old", "old"]
    table.load_month(new_df.limit(0), 2019, 12)
    assert read_values() == ["old"] * 3
    table.load(new_df)
    assert read_values() == ["new"] * 5
