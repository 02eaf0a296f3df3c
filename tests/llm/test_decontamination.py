"""Tests for suffix-array benchmark decontamination. The benchmark items are synthetic."""

import random
import time
from itertools import product
from os.path import commonprefix

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerolag.llm import decontamination
from aerolag.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from aerolag.llm.queries import contamination_report
from aerolag.llm.suffix_search import LcpIndex, PatternSet, SuffixArray
from aerolag.operators.reshape import create_summary_table
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    frame,
    make_unique_words,
    read_texts,
    text,
    with_colliding_columns,
    write_corpus,
)
from tests.support import get_final_plan

TOKEN_SEQUENCES = st.lists(st.sampled_from([0, 1, 1, 1, 2]), max_size=60)
QUESTION = make_unique_words("question", 30)
UNNAMED = make_unique_words("unnamed", 12)
BENCHMARK_ITEMS = [
    *[(10, text(QUESTION))] * 2,
    (9, text(QUESTION[15:], make_unique_words("answer", 5))),
    (2, "Short, ITEM!"),
    (3, "la " * 40),
    (None, text(UNNAMED)),
    (4, None),
    (5, "?!"),
]
TEXTS = [
    text(["before"], QUESTION, ["after"]),
    *["-".join(QUESTION[:10]).upper().replace("Ö", "ö")] * 2,
    text(QUESTION[:9]),
    text(QUESTION[9:18]),
    text(QUESTION[:12], ["gap"], QUESTION[12:], ["short item"]),
    "short\nitem short items",
    text(UNNAMED),
    "la " * 20_000,
    text(make_unique_words("long", 50_000), QUESTION[-10:]),
    *EDGE_CASE_TEXTS,
]


@pytest.fixture
def benchmark(spark):
    return create_summary_table(spark, BENCHMARK_ITEMS, "item_id long, text string")


@settings(deadline=None, database=None, max_examples=200)
@given(
    TOKEN_SEQUENCES,
    st.lists(st.integers(1, 2), min_size=1, max_size=9),
    st.sampled_from([1, 2**14, 2**29]),
)
def test_search_finds_all_occurrences_of_each_prefix(tokens, pattern, scale):
    index = SuffixArray(np.array([*tokens, 0]) * scale, len(pattern))
    lengths = np.arange(1, len(pattern) + 1)
    prefixes = np.concatenate([[*pattern[:length], 0] for length in lengths]) * scale
    ranges = zip(
        *index.search(
            PatternSet(
                prefixes, np.cumsum(lengths + 1) - lengths - 1, lengths, 2 * scale
            )
        )
    )
    positions_by_length = {
        lengths[i]: sorted(index.order[low:high]) for i, low, high in ranges
    }
    for length in range(1, len(pattern) + 1):
        expected = [
            i for i in range(len(tokens)) if tokens[i : i + length] == pattern[:length]
        ]
        assert positions_by_length.get(length, []) == expected


@settings(deadline=None, database=None, max_examples=200)
@given(TOKEN_SEQUENCES, TOKEN_SEQUENCES)
def test_lcp_lengths_and_ranges_match_brute_force(query, target):
    tokens = [*query, 0, *target, 0]
    lcp_index = LcpIndex(np.array(tokens))
    query_suffixes = np.arange(len(query))
    suffix_array = lcp_index.in_order(len(query) + 1 + np.arange(len(target)))
    lcp_matrix = [
        [[*commonprefix([tokens[a:], tokens[b:]]), 0].index(0) for b in suffix_array]
        for a in query_suffixes
    ]
    lengths = lcp_index.longest(query_suffixes, suffix_array)
    assert lengths.tolist() == [max(row, default=0) for row in lcp_matrix]
    for row, low, high in zip(
        lcp_matrix, *lcp_index.ranges(query_suffixes, lengths, suffix_array)
    ):
        assert list(range(low, high)) == [
            i for i, length in enumerate(row) if length == max(row)
        ]


def test_longest_match_per_document_matches_brute_force(spark):
    rng = random.Random(8)
    docs, items = (
        [rng.choices("ab", k=rng.randint(4, 40)) for _ in range(count)]
        for count in (150, 12)
    )
    benchmark = create_summary_table(
        spark, enumerate(map(text, items)), "item_id long, text string"
    )

    def find_expected_match(doc):
        starts = product(range(len(doc)), items, range(40))
        matches = [
            (len(commonprefix([doc[start:], item[item_start:]])), start, item)
            for start, item, item_start in starts
        ]
        return max(
            (
                (length, start)
                for length, start, item in matches
                if length >= min(len(item), 10)
            ),
            default=None,
        )

    result_df = find_contamination(
        frame(spark, list(map(text, docs))), benchmark, shard_bytes=2000
    )
    assert collect_sorted_by_id(result_df.select("doc_id", "longest_match")) == [
        (find_expected_match(doc),) for doc in docs
    ]


def test_long_and_periodic_matches_are_measured_within_time_limit(spark):
    items = [make_unique_words("book", 50_000), ["la", "di"] * 25_000]
    docs_df = frame(spark, [text(["before"], item, item[:777]) for item in items])
    benchmark = create_summary_table(
        spark, enumerate(map(text, items)), "item_id long, text string"
    )
    start_time = time.monotonic()
    rows = collect_sorted_by_id(
        find_contamination(docs_df, benchmark).select(
            "doc_id", "n_hit", "item_ids", "longest_match"
        )
    )
    assert rows == [(50_777, ["0"], (50_000, 1)), (50_777, ["1"], (50_000, 777))]
    assert collect_sorted_by_id(find_longest_matches(docs_df, benchmark)) == [
        (50_000, 0, 1, 0),
        (50_000, 1, 1, 0),
    ]
    assert time.monotonic() - start_time < 60


def test_contamination_report_matches_brute_force(spark, medium_dir, tmp_path):
    items = BENCHMARK_ITEMS + list(
        pd.read_parquet(f"{medium_dir}/benchmark.parquet").itertuples(index=False)
    )
    texts = TEXTS + read_texts(medium_dir)
    data_dir = write_corpus(
        tmp_path,
        texts,
        benchmark=[
            {"item_id": item_id, "text": item_text} for item_id, item_text in items
        ],
    )
    rows = collect_sorted_by_id(contamination_report(spark, data_dir))
    assert [row[:5] for row in rows] == brute_force.contamination_report(texts, items)
    assert [row[5:] for row in rows[:6]] == [
        (30, 1),
        (10, 0),
        (10, 0),
        (None, None),
        (None, None),
        (18, 13),
    ]


def test_small_shards_and_chunked_benchmark_give_same_hits(spark, benchmark):
    docs_df = with_colliding_columns(
        frame(spark, TEXTS, ids=[i // 3 or None for i in range(len(TEXTS))])
    )
    rows = find_contamination(
        docs_df, benchmark, shard_bytes=300, part_bytes=200
    ).collect()
    expected = [
        (sum(flags), brute_force.find_true_runs(flags), ids)
        for flags, ids in brute_force.contamination(TEXTS, BENCHMARK_ITEMS)
    ]
    assert len(rows) == len(TEXTS)
    assert {row.text: (row.n_hit, row.hits, row.item_ids) for row in rows} == dict(
        zip(TEXTS, expected)
    )
    assert_colliding_columns_preserved(rows)


def test_chunked_benchmark_materializes_only_hits_without_shuffling_text(
    spark, benchmark, monkeypatch
):
    materialized = []
    materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    clean_texts = [text(make_unique_words(seed, 20)) for seed in range(500)]
    clean_df = drop_contaminated(
        frame(spark, TEXTS + clean_texts), benchmark, part_bytes=200
    )
    assert collect_sorted_by_id(clean_df) == [
        (doc,) for doc in TEXTS[3:5] + EDGE_CASE_TEXTS + clean_texts
    ]
    assert len(materialized) > 1 and all(df.count() <= 8 for df in materialized)
    assert "Exchange hashpartitioning" not in get_final_plan(clean_df)


def test_drop_contaminated_preserves_clean_rows(spark, benchmark):
    docs_df = frame(spark, TEXTS).selectExpr("*", "7 AS n_hit")
    assert collect_sorted_by_id(drop_contaminated(docs_df, benchmark)) == [
        (doc, 7) for doc in TEXTS[3:5] + EDGE_CASE_TEXTS
    ]
    assert drop_contaminated(docs_df, benchmark.limit(0)).count() == len(TEXTS)


def test_finds_longest_match_per_item_across_shards(spark):
    rng = random.Random(6)
    docs, items = (
        [rng.choices("abc", k=size) for _ in range(count)]
        for size, count in ((30, 25), (12, 8))
    )
    expected = [
        min(
            (
                -len(commonprefix([doc[start:], item[item_start:]])),
                doc_id,
                start,
                item_start,
            )
            for doc_id, doc in enumerate(docs)
            for start in range(len(doc))
            for item_start in range(len(item))
        )
        for item in items
    ]
    benchmark = create_summary_table(
        spark, enumerate(map(text, [*items, ["unseen"]])), "item_id long, text string"
    )
    result_df = find_longest_matches(
        frame(spark, list(map(text, docs))), benchmark, shard_bytes=500
    )
    assert collect_sorted_by_id(result_df) == [
        (-length, *location) for length, *location in expected
    ]
