"""Skew-aware joins between a large table and a lookup table of any size."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from dwellscope.sizing import (
    is_tiny,
    get_shuffle_partitions,
    repartition_if_large,
    estimate_size_bytes,
)
from dwellscope.workspace import materialize

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
# Data can be ten times larger in memory than on disk, so cap the row count too.
MAX_BROADCAST_ROWS = 1_000_000
MAX_SALTED_KEYS = 2000
# Salts are hash-partitioned, so with too few, collisions would leave some partitions unused.
MIN_SALTS = 256

_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Join|Aggregate|Window|Sort|\w*(Python|Arrow|Pandas))", re.M
)

# Returns the hash (see ``key_hash_sql``) of each key to salt. Only called for shuffle joins.
HotKeyProvider = Callable[[], Sequence[int]]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is within the byte and row limits for broadcasting."""
    if estimate_size_bytes(df) > MAX_BROADCAST_BYTES:
        return False
    return is_tiny(df) or df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup is small enough. Intended for joins without key skew."""
    return broadcast(lookup) if fits_broadcast(lookup) else lookup


def prune_lookup(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Filter a large lookup to the keys in ``rows`` to avoid shuffling it all for a few rows."""
    if fits_broadcast(lookup):
        return lookup
    distinct_keys = materialize(rows.select(*keys).distinct())
    return materialize(
        lookup.join(broadcast_if_small(distinct_keys), list(keys), "left_semi")
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
    hot_keys: HotKeyProvider | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has few rows per join key.

    A small lookup is broadcast to avoid shuffling ``rows``. A large one uses a salted join.
    ``spread_by`` names the columns of ``rows`` to derive the salt from; they should vary within
    a key, as an id does. ``row_count``, the total for both sides, sets that join's parallelism.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(
        rows,
        lookup,
        keys,
        how,
        spread_by=spread_by,
        hot_keys=hot_keys,
        row_count=row_count,
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
    hot_keys: HotKeyProvider | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``rows`` to spread them over all partitions.

    Only the lookup rows for hot keys are replicated. The salt is a deterministic hash, so a
    retried task sends each row to the same partition. If ``hot_keys`` is not given, an extra pass
    detects them. Input that needs more than a scan is materialized first to avoid recomputation.
    """
    if not hot_keys and not is_scan(rows.select(*keys)):
        rows = materialize(rows)
    is_hot = key_hash_isin(
        rows, keys, hot_keys() if hot_keys else find_hot_key_hashes(rows, keys)
    )
    num_salts = when(
        is_hot, max(get_shuffle_partitions(rows.sparkSession), MIN_SALTS)
    ).otherwise(1)
    salted_rows = rows.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    salted_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    join_keys = [*keys, "_salt"]
    salted_rows, salted_lookup = (
        repartition_if_large(df, row_count, *join_keys)
        for df in (salted_rows, salted_lookup)
    )
    return salted_rows.join(salted_lookup, join_keys, how).drop("_salt")


def is_scan(rows: DataFrame) -> bool:
    """Return whether the optimized plan has no join, aggregate, window, sort or Python operator."""
    return not _EXPENSIVE_OPERATOR_PATTERN.search(
        rows._jdf.queryExecution().optimizedPlan().toString()
    )


def key_hash_sql(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL to hash the join key, cast to the types in ``rows`` so both sides' hashes match."""
    dtypes = dict(rows.dtypes)
    return (
        f"xxhash64({', '.join(f'try_cast(`{key}` AS {dtypes[key]})' for key in keys)})"
    )


def key_hash_isin(
    rows: DataFrame, keys: Sequence[str], hashes: Sequence[int]
) -> Column:
    """Return a predicate that tests whether a row's join key hash is in ``hashes``."""
    hash_literals = ", ".join(f"{value}L" for value in hashes)
    return (
        expr(f"{key_hash_sql(rows, keys)} IN ({hash_literals})")
        if hashes
        else lit(False)
    )


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> Sequence[int]:
    """Return the hashes of keys that could cause partition skew, cached per key column."""
    hashes = rows.selectExpr(f"{key_hash_sql(rows, keys)} AS key")
    spark = rows.sparkSession
    plan = hashes._jdf.queryExecution().optimizedPlan()
    fingerprint = (
        spark.sparkContext.applicationId,
        plan.semanticHash(),
        estimate_size_bytes(hashes),
    )
    max_keys = min(2 * get_shuffle_partitions(spark), MAX_SALTED_KEYS)
    return _find_heavy_hitters(_KeyColumnCacheKey(fingerprint, hashes), max_keys)


@dataclass(frozen=True)
class _KeyColumnCacheKey:
    """Cache key for a plan and its input files. A collision can cause skew, but not wrong results."""

    identity: tuple
    hashes: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _find_heavy_hitters(column: _KeyColumnCacheKey, count: int) -> tuple[int, ...]:
    """Return the ``count`` most frequent key hashes. Any other key has under 1/count of the rows."""
    key_counts = column.hashes.groupBy("key").count()
    return tuple(
        row.key for row in key_counts.orderBy(desc("count"), "key").take(count)
    )
