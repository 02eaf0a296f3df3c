"""Deterministic hash-based random numbers and string encoding.

The hash of a row ID is stable across task retries and repartitioning. ``rand()`` is not, and would move rows
between the training and test sets when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolag.functions.columns import ColumnOrName

_MANTISSA_BITS = 53


def uniform(row_id: ColumnOrName, seed: int, salt: str) -> Column:
    """Return a deterministic uniform value in [0, 1) for each ID. Different salts give independent values."""
    hash_value = F.xxhash64(F.lit(f"{salt}:{seed}"), row_id)
    return F.shiftrightunsigned(hash_value, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def stable_text_hash(text: ColumnOrName, num_bits: int = 20) -> Column:
    """Hash a string to a stable integer below ``2 ** num_bits``, using the first eight hex digits of its MD5."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") % 2**num_bits
