"""Detection of rows that duplicate an earlier row under a different id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolag.functions.columns import normalize_field_value
from aerolag.operators.joins import as_lookup, materialize_lookup


def content_digest(fields: StructType) -> dict[str, Column]:
    """Return two differently seeded hashes of the field values, forming a 128-bit digest for comparing wide rows.

    Null and NaN are treated as equal. ``xxhash64`` skips nulls, so a null flag for each field is hashed as well.
    """
    values = [normalize_field_value(field) for field in fields]
    null_flags = [value.isNull() for value in values]
    return {
        name: F.xxhash64(F.lit(name), *null_flags, *values)
        for name in ("digest_high", "digest_low")
    }


def find_duplicate_ids(
    digests: DataFrame, id_col: str, digest_cols: Sequence[str]
) -> DataFrame:
    """Return the ids of rows whose digest also occurs with a lower id.

    A window function would sort all duplicates of a row in one task. Instead, partial aggregation reduces them to
    their minimum id before the shuffle, and only duplicated digests are joined back.
    """
    groups = digests.groupBy(*digest_cols).agg(
        F.min(id_col).alias("_first_id"), F.count("*").alias("_copies")
    )
    duplicate_digests = as_lookup(groups.filter(F.col("_copies") > 1).drop("_copies"))
    return (
        digests.join(duplicate_digests, list(digest_cols))
        .filter(F.col(id_col) > F.col("_first_id"))
        .select(id_col)
    )


def split_unique_key_rows(
    df: DataFrame, key_cols: Sequence[str], other_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is guaranteed unique across ``df`` and ``other_df``, and the remaining rows.

    Only key hashes are shuffled, so rows with a unique key can avoid a full-row shuffle. If there are too many
    duplicate hashes to broadcast, all rows are returned as remaining rows.
    """
    key_hash = F.xxhash64(*key_cols)
    hashes = df.select(key_hash.alias("_code"), F.lit(True).alias("_own"))
    if other_df is not None:
        other_keys = other_df.select(
            [F.col(name).cast(df.schema[name].dataType) for name in key_cols]
        )
        hashes = hashes.union(other_keys.select(key_hash, F.lit(False)))
    flagged_hashes = hashes.groupBy("_code").agg(
        ((F.count("*") > 1) & F.bool_or("_own")).alias("_shared")
    )
    duplicate_hashes, can_broadcast = materialize_lookup(
        flagged_hashes.filter("_shared").select("_code")
    )
    if not can_broadcast:
        return df.limit(0), df
    unique_df, remaining_df = (
        df.join(F.broadcast(duplicate_hashes), key_hash == F.col("_code"), how)
        for how in ("anti", "semi")
    )
    return unique_df, remaining_df
