"""Tests for sorted output, pagination, sampling and train/test splits."""

import math
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerolag import schemas
from aerolag.operators import ordering
from aerolag.operators.sampling import sample_exactly, split
from aerolag.plans.exploration.browsing import flights_page
from aerolag.plans.ingest.staging import flights_sorted_by_date
from aerolag.plans.preparation.sampling import delay_sample, train_test_split
from aerolag.session import using_settings
from tests.support import collect_sorted_tuples, read_pandas


def assert_proportion_close(mask, expected):
    assert abs(mask.mean() - expected) <= 5 * math.sqrt(
        expected * (1 - expected) / len(mask)
    )


def test_output_is_globally_sorted_and_splits_skewed_date_across_files(
    spark, awkward_dir, tmp_path
):
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        positions = flights_sorted_by_date(
            spark, awkward_dir, output_dir=tmp_path
        ).toPandas()
    part_files = [
        pd.read_parquet(path) for path in sorted(Path(tmp_path).rglob("part-*.parquet"))
    ]
    stored = pd.concat(part_files)
    assert list(stored) == schemas.FLIGHTS.names
    assert list(stored["flight_id"]) == list(
        positions.sort_values("sort_position")["flight_id"]
    )
    assert max(map(len, part_files)) < len(stored) / 4


@pytest.mark.parametrize("top_k_limit", [ordering.TOP_K_LIMIT, 10])
def test_pagination_returns_each_flight_exactly_once(
    spark, awkward_dir, monkeypatch, top_k_limit
):
    monkeypatch.setattr(ordering, "TOP_K_LIMIT", top_k_limit)
    flights = read_pandas(awkward_dir, "flights").dropna(
        subset=["fl_date", "mkt_carrier"]
    )
    expected = flights.sort_values(["fl_date", "flight_id"])["flight_id"]
    pages = [
        flights_page(spark, awkward_dir, start="2000-01-01", size=700, offset=i)
        for i in range(0, 2800, 700)
    ]
    assert [row[:2] for page in pages for row in collect_sorted_tuples(page)] == list(
        enumerate(expected, start=1)
    )


@pytest.mark.parametrize(
    ("partitions", "offset"), [(2, 0), (40, 150_000), (9, 299_800)]
)
def test_pagination_bounds_final_task_input_regardless_of_offset_and_skew(
    spark, partitions, offset
):
    df = spark.range(0, 300_000, 1, partitions).selectExpr(
        "if(id % 3 = 0, 50, nullif(id % 101, 7)) AS day", "id"
    )
    candidates_df, _ = ordering.narrow_to_page_range(df, ["day", "id"], 500, offset)
    assert candidates_df.count() <= 11_000

    sorted_ids = sorted(
        range(300_000),
        key=lambda i: 50 if i % 3 == 0 else math.inf if i % 101 == 7 else i % 101,
    )
    page_df = ordering.page(df, ["day", "id"], 500, offset, "place").select(
        "place", "id"
    )
    assert (
        collect_sorted_tuples(page_df)
        == list(enumerate(sorted_ids, start=1))[offset : offset + 500]
    )


def test_sample_depends_only_on_ids_and_seed(spark, monkeypatch):
    df = spark.range(5000)
    sample = collect_sorted_tuples(sample_exactly(df, 300, "id", seed=1))
    assert len(set(sample)) == 300
    assert (
        collect_sorted_tuples(
            sample_exactly(df.orderBy(F.desc("id")).repartition(3), 300, "id", seed=1)
        )
        == sample
    )
    assert collect_sorted_tuples(sample_exactly(df, 300, "id", seed=2)) != sample
    monkeypatch.setattr(ordering, "TOP_K_LIMIT", 10)
    assert collect_sorted_tuples(sample_exactly(df, 300, "id", seed=1)) == sample


@pytest.mark.parametrize(
    ("size", "expected"), [(0, 0), (1, 1), (99, 99), (100, 100), (101, 100)]
)
def test_sample_size_is_exact(spark, size, expected):
    assert sample_exactly(spark.range(100), size, "id").count() == expected


def test_delay_sample_is_representative(spark, medium_dir):
    flights = read_pandas(medium_dir, "flights")
    eligible = flights[flights["arr_delay"] < 100]
    sample = delay_sample(spark, medium_dir, size=4000).toPandas()
    assert sample["flight_id"].nunique() == 4000
    assert sample["flight_id"].isin(eligible["flight_id"]).all()
    assert (
        abs(sample["arr_delay"].mean() - eligible["arr_delay"].mean())
        < 5 * sample["arr_delay"].sem()
    )
    for month, proportion in (
        pd.to_datetime(eligible["fl_date"])
        .dt.month.value_counts(normalize=True)
        .items()
    ):
        assert_proportion_close(
            pd.to_datetime(sample["fl_date"]).dt.month == month, proportion
        )


def test_delay_sample_returns_all_eligible_rows_when_size_exceeds_population(
    spark, awkward_dir
):
    assert (
        delay_sample(spark, awkward_dir).count()
        == (read_pandas(awkward_dir, "flights")["arr_delay"] < 100).sum()
    )


def test_split_and_folds_have_expected_proportions(spark, medium_dir):
    flights = read_pandas(medium_dir, "flights")
    assignments = flights.merge(
        train_test_split(spark, medium_dir).toPandas(),
        on="flight_id",
        validate="one_to_one",
    )
    is_train = assignments["split"] == "train"
    assert len(assignments) == len(flights)
    assert (assignments["fold"].notna() == is_train).all()
    assert_proportion_close(is_train, 0.8)
    for _, is_train_in_month in is_train.groupby(
        pd.to_datetime(assignments["fl_date"]).dt.to_period("M")
    ):
        assert_proportion_close(is_train_in_month, 0.8)
    for fold in range(5):
        assert_proportion_close(assignments["fold"][is_train] == fold, 0.2)


def test_validation_rows_are_drawn_from_train_split(spark):
    splits_df = spark.range(4000).select(
        split("id", 0.75).alias("plain"), split("id", 0.75, validation_share=0.2)
    )
    assert collect_sorted_tuples(splits_df.distinct()) == [
        ("test", "test"),
        ("train", "train"),
        ("train", "validation"),
    ]
