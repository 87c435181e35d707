"""Deterministic sampling based on id hashes, so that task retries produce the same result."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def uniform(seed: int, id_column: str = "doc_id") -> Column:
    """Hash each id to a uniformly distributed value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(id_column, lit(seed)), 12) + 0.5) / 2**52


def hash_sample(rows: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return the ``size`` rows with the smallest ``uniform`` values, or all if there are fewer.

    Pre-filters with an oversampled fraction, so tasks don't each send ``size`` rows to the sort.
    """
    row_count = rows.count()
    if row_count <= size:
        return rows
    fraction = (size + 10 * math.sqrt(size) + 50) / row_count
    return (
        rows.where(uniform(seed) < fraction)
        .orderBy(uniform(seed), "doc_id")
        .limit(size)
    )
