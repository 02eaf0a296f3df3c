"""Tests for duplicate row detection."""

import math

from aerolag.functions.columns import alias_columns
from aerolag.operators.duplicates import content_digest, find_duplicate_ids
from aerolag.schemas import drop_fields


def test_rows_are_duplicates_only_if_all_content_columns_match(spark):
    unique_rows = [
        (5.0, None, "ab", "c"),
        (None, 5.0, "ab", "c"),
        (5.0, None, "a", "bc"),
        (0.0, None, "", None),
        (0.0, None, None, ""),
        (None, None, None, None),
    ]
    duplicates = [
        (5.0, math.nan, "ab", "c"),
        (-0.0, None, "", None),
        (None, None, None, None),
        (None, 5.0, "ab", "c"),
    ]
    rows_with_ids = [(i, *values) for i, values in enumerate(unique_rows + duplicates)]
    df = spark.createDataFrame(
        rows_with_ids, "id long, a double, b double, c string, d string"
    )
    digest = content_digest(drop_fields(df.schema, ["id"]))
    duplicate_ids_df = find_duplicate_ids(
        df.select("id", *alias_columns(digest)), "id", list(digest)
    )
    assert sorted(row.id for row in duplicate_ids_df.collect()) == [6, 7, 8, 9]
