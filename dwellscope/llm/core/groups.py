"""Skew-aware joins of per-group aggregates back to their source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from dwellscope.operators.joins import MAX_SALTED_KEYS, key_hash_sql, salted_join

# Groups with up to this many rows are small enough for a single task and need no salting.
HOT_GROUP_ROWS = 10_000


def join_skewed_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    size: str,
    how: str = "inner",
    spread_by: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Join ``rows`` to ``groups``, a materialised table with one row per ``key``.

    Hot keys are detected from its row count column, ``size``, so ``rows`` is computed only once.
    Their rows are salted across all partitions by ``spread_by``. Salting doesn't change the result.
    """
    hot_groups = groups.where(col(size) > HOT_GROUP_ROWS).orderBy(desc(size), key)
    key_hashes = hot_groups.limit(MAX_SALTED_KEYS).selectExpr(key_hash_sql(rows, [key]))
    if not (hot_keys := [key_hash for (key_hash,) in key_hashes.collect()]):
        return rows.join(groups, key, how)
    return salted_join(
        rows, groups, [key], how, spread_by=spread_by, hot_keys=lambda: hot_keys
    )
