"""Sorted output, global row numbering and pagination."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.functions.hashing import uniform
from aerolag.operators.reshape import create_summary_table, tagged_union
from aerolag.session import new_temp_path
from aerolag.sources.commits import CommitFolder

# Maximum rows a top-k may return. Its final task receives up to this many rows from every upstream task.
TOP_K_LIMIT = 1_000_000

# A page is selected from at most 2 * size + _MAX_EXTRA_ROWS candidate rows.
_MAX_EXTRA_ROWS = 10_000
_KEY_SAMPLE_SIZE = 4096

# Spark pads part file numbers to five digits; with more tasks, file name order would no longer match sort order.
_MAX_SORTED_FILES = 100_000


def _ascending(order_by: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(name) for name in order_by]


def write_sorted(
    df: DataFrame, order_by: Sequence[str], target: CommitFolder, position: str
) -> DataFrame:
    """Write ``df`` sorted by ``order_by`` (nulls last) and return it with a 1-based row number in ``position``.

    File name order matches sort order. Row numbers come from the index within each file plus the row count of all
    preceding files, which avoids moving all rows to a single partition.
    """
    spark = df.sparkSession
    if int(spark.conf.get("spark.sql.shuffle.partitions")) <= _MAX_SORTED_FILES:
        sorted_df = df.orderBy(_ascending(order_by))
    else:
        sorted_df = df.repartitionByRange(
            _MAX_SORTED_FILES, *_ascending(order_by)
        ).sortWithinPartitions(_ascending(order_by))
    path = target.commit(sorted_df.write.option("maxRecordsPerFile", 0).parquet)

    written = spark.read.schema(df.schema).parquet(path)
    indexed = written.withColumns(
        {"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")}
    )
    # Safe to collect and broadcast: there is one row per file, so at most _MAX_SORTED_FILES rows.
    counts = dict(sorted(indexed.groupBy("_file").count().collect()))
    offsets = create_summary_table(
        spark,
        zip(counts, accumulate(counts.values(), initial=1)),
        "_file string, _start long",
    )
    joined = indexed.join(F.broadcast(offsets), "_file")
    return joined.select(*df.columns, (F.col("_start") + F.col("_row")).alias(position))


def first_rows(df: DataFrame, order_by: Sequence[str], size: int) -> DataFrame:
    """Return the first ``size`` rows of a total order. ``size`` may exceed ``TOP_K_LIMIT``."""
    if size <= TOP_K_LIMIT:
        return df.orderBy(_ascending(order_by)).limit(size)
    return page(df, order_by, size, 0, "_position").drop("_position")


def page(
    df: DataFrame, order_by: Sequence[str], size: int, offset: int, position: str
) -> DataFrame:
    """Return rows ``offset + 1`` to ``offset + size`` of a total order, with the row number in ``position``.

    Rows are first filtered to a key range around the page, so the work in the final task depends on neither the
    offset nor the table size. A page too large for one task is numbered by writing a sorted copy of that range.
    """
    if size < 0 or offset < 0:
        raise ValueError(f"Size and offset cannot be negative, got {size} and {offset}")
    candidates, skipped = narrow_to_page_range(df, order_by, size, offset)
    if (limit := max(offset + size - skipped, 0)) <= TOP_K_LIMIT:
        numbered = _add_row_number(
            first_rows(candidates, order_by, limit), order_by, position
        )
    else:
        spark = df.sparkSession
        numbered = write_sorted(
            candidates,
            order_by,
            CommitFolder(spark, new_temp_path(spark, "sorted")),
            position,
        )
    renumbered = numbered.withColumn(position, F.col(position) + skipped)
    return renumbered.filter(F.col(position).between(offset + 1, offset + size))


def narrow_to_page_range(
    df: DataFrame, order_by: Sequence[str], size: int, offset: int
) -> tuple[DataFrame, int]:
    """Return the rows in a small key range containing the page, and the number of rows before that range.

    Uses Floyd-Rivest selection: pick a pivot on each side of the page from a sample, then verify both with a count.
    Each iteration keeps about 1/30 of the rows, regardless of skew in the leading sort columns.
    """
    candidates, skipped, count = df, 0, df.count()
    if offset >= count:
        return df.limit(0), offset
    attempt = 0
    while count > 2 * size + _MAX_EXTRA_ROWS:
        attempt += 1
        sample = candidates.filter(
            uniform(F.struct(*order_by), attempt, "page") < _KEY_SAMPLE_SIZE / count
        )
        keys = (
            sample.select(*order_by)
            .orderBy(_ascending(order_by))
            .take(2 * _KEY_SAMPLE_SIZE)
        )
        if len(set(keys)) < len(keys):
            raise ValueError(
                f"Pages need a total order, but rows tie in {', '.join(order_by)}"
            )
        low, high = (
            (rank - skipped) * len(keys) // count for rank in (offset, offset + size)
        )
        margin = math.isqrt(len(keys))
        below_lower = (
            _sorts_before(order_by, keys[low - margin])
            if low > margin
            else F.lit(False)
        )
        below_upper = (
            _sorts_before(order_by, keys[high + margin])
            if high + margin < len(keys)
            else F.lit(True)
        )
        lower_rank, upper_rank = candidates.agg(
            F.count_if(below_lower), F.count_if(below_upper)
        ).first()
        if skipped + upper_rank >= offset + size:
            candidates, count = candidates.filter(below_upper), upper_rank
        if skipped + lower_rank <= offset:
            candidates, skipped, count = (
                candidates.filter(~below_lower),
                skipped + lower_rank,
                count - lower_rank,
            )
    return candidates, skipped


def head_and_tail(
    df: DataFrame, order_by: Sequence[str], head: int, tail: int
) -> DataFrame:
    """Return the first and last rows of a total order, tagged by ``side`` and numbered per side in ``place``."""
    if max(head, tail) > TOP_K_LIMIT:
        raise ValueError(
            f"A preview holds at most {TOP_K_LIMIT} rows a side; use pages for more"
        )
    sides = {
        "head": first_rows(df, order_by, head),
        "tail": df.orderBy([F.desc_nulls_first(name) for name in order_by]).limit(tail),
    }
    combined = tagged_union(
        {
            side: _add_row_number(rows, order_by, "place")
            for side, rows in sides.items()
        },
        "side",
    )
    return combined.select("side", F.col("place").cast("int"), *df.columns)


def _sorts_before(order_by: Sequence[str], key: Sequence) -> Column:
    """Build a predicate for rows that sort before ``key`` (nulls last). It is never null and can be pushed down."""
    is_before = F.lit(False)
    for name, value in reversed(list(zip(order_by, key))):
        is_less = (
            F.isnotnull(name)
            if value is None
            else F.isnotnull(name) & (F.col(name) < value)
        )
        is_before = is_less | (F.col(name).eqNullSafe(value) & is_before)
    return is_before


def _add_row_number(
    limited_df: DataFrame, order_by: Sequence[str], position: str
) -> DataFrame:
    return limited_df.withColumn(
        position, F.row_number().over(Window.orderBy(_ascending(order_by))).cast("long")
    )
