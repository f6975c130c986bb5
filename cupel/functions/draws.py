"""Deterministic, hash-based random values per row.

``rand`` depends on partitioning and row order, so a retried task may produce different values. Hashing
the seed and the row's key gives the same value on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from cupel.functions.columns import column

_DOUBLE_BITS = 53


def uniform(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1), independent across keys, seeds and salts."""
    row_hash = xxhash64(lit(f"{seed}/{salt}"), *map(column, key_cols))
    return shiftrightunsigned(row_hash, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)
