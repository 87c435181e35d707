"""Partition sizing based on data volume and cluster parallelism."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# Below this size, the overhead of an extra stage outweighs the processing time.
MAX_ONE_TASK_BYTES = 1024 * 1024
# Sorting or grouping this many narrow rows uses a few hundred MB of memory per task.
MAX_TASK_ROWS = 500_000

# Spark's minimum file split size.
_SPLIT_BYTES = 4 * 1024 * 1024
_MAX_SPLIT_PARTITIONS = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size, scaled to the selected columns."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_tiny(df: DataFrame) -> bool:
    """Return whether a stored table is small enough to process in a single task."""
    return estimate_size_bytes(df) <= MAX_ONE_TASK_BYTES


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a tiny stored table to one partition so grouping and sorting avoid a shuffle."""
    return df.coalesce(1) if is_tiny(df) else df


def repartition_if_unsplit(df: DataFrame, key: str) -> DataFrame:
    """Repartition a stored table across cores if it is too small for Spark to split, but not tiny."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_unsplit = MAX_ONE_TASK_BYTES < estimate_size_bytes(df) <= 2 * _SPLIT_BYTES
    return df.repartition(min(cores, _MAX_SPLIT_PARTITIONS), key) if is_unsplit else df


def repartition_for_fanout(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` before transformations that multiply the row count.

    Adaptive query execution uses the size before the fan-out, which would leave most cores idle.
    """
    spark = df.sparkSession
    partitions_by_size = min(
        get_shuffle_partitions(spark), estimate_size_bytes(df) // _SPLIT_BYTES
    )
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, partitions_by_size), key
    )


def repartition_if_large(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` if ``row_count`` exceeds ``MAX_TASK_ROWS`` per core.

    Spark sizes tasks by compressed bytes, and narrow rows are many times larger in memory.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = core_aligned_partition_count(row_count, MAX_TASK_ROWS, cores)
    return df.repartition(num_partitions, *keys) if num_partitions > cores else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(
    spark: SparkSession, rows: int, min_rows: int, max_rows: int
) -> int:
    """Target one partition per core, adjusted so each has ``min_rows`` to ``max_rows`` rows."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // min_rows)
    return max(1, parallelism, math.ceil(rows / max_rows))


def core_aligned_partition_count(rows: int, max_rows: int, cores: int) -> int:
    """Return the smallest multiple of ``cores`` that gives at most ``max_rows`` per partition."""
    return cores * max(1, math.ceil(rows / (max_rows * cores)))
