"""Tests for distributed record ranking with a bounded number of splitters."""

import numpy as np
from pyspark import SparkContext

from aerolag.llm import record_sort
from aerolag.llm.record_sort import DistributedPageSorter, SortSpec, rank_rows
from aerolag.operators.reshape import create_summary_table


def test_multilevel_ranking_matches_global_sort_and_broadcasts_few_splitters(
    spark, monkeypatch
):
    records = np.random.default_rng(3).integers(0, 20, (12, 500, 3), np.uint8)
    records[:, ::3] = 7
    pages_df = create_summary_table(
        spark,
        enumerate(page.tobytes() for page in records),
        "page long, symbols binary",
    )
    sort_spec = SortSpec(
        lambda page: np.frombuffer(page["symbols"], np.uint8).reshape(-1, 3),
        3,
        rank_rows,
    )

    broadcast_values = []
    original_broadcast = SparkContext.broadcast
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda self, value: broadcast_values.append(value)
        or original_broadcast(self, value),
    )
    monkeypatch.setattr(record_sort, "BUCKET_RECORDS", 100)
    ranked, rank_width = DistributedPageSorter(
        pages_df, bucket_records=200, fan_out=4
    ).ranked(sort_spec)

    rank_bytes = np.frombuffer(
        b"".join(symbols for _, symbols in sorted(ranked.table.collect())), np.uint8
    )
    actual = np.unique(rank_bytes.reshape(-1, rank_width), axis=0, return_inverse=True)[
        1
    ]
    np.testing.assert_array_equal(
        actual, np.unique(records.reshape(-1, 3), axis=0, return_inverse=True)[1]
    )
    assert [len(splitters) < 4 for splitters in broadcast_values] == [True]
