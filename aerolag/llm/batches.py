"""Helpers for applying NumPy and Arrow functions to a DataFrame's text in size-bounded slices.

Spark limits Arrow batches by row count, which is a poor proxy for the memory that text needs. Functions applied here
receive about ``slice_bytes`` of text at a time, or a single document if it is larger than that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20

ColumnBatch = Mapping[str, np.ndarray | pa.Array | list]


def add_batch_columns(
    df: DataFrame,
    input_cols: list[Column | str],
    schema: str,
    make_batch_fn: Callable[[], Callable[..., ColumnBatch]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, without a shuffle. Only ``input_cols`` are sent to Python.

    ``make_batch_fn`` is called once per task. The function it returns receives a slice of each input column, the
    first of which must be the text, and returns the new columns for those rows.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            columns = batch.flatten()
            for start, end in _slice_bounds(columns[0], slice_bytes):
                result = batch_fn(*[column[start:end] for column in columns])
                yield pa.record_batch(dict(result), arrow_schema).to_struct_array()

    output_struct = F.arrow_udf(process_batches, output_schema)(F.struct(*input_cols))
    return df.withColumns({name: output_struct[name] for name in output_schema.names})


def flat_map_slices(
    df: DataFrame,
    schema: str,
    batch_fn: Callable[[pa.RecordBatch], ColumnBatch],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of ``df`` to zero or more rows matching ``schema``. The input must have a ``text`` column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in _slice_bounds(batch["text"], slice_bytes):
                yield pa.record_batch(dict(batch_fn(batch[start:end])), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _slice_bounds(texts: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    # Add a fixed per-row overhead, which also caps the number of empty strings in a slice.
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 64
    starts = np.unique((np.cumsum(sizes) - sizes) // slice_bytes, return_index=True)[1]
    return pairwise([*starts.tolist(), len(texts)])
