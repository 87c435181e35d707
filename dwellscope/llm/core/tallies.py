"""Distributed aggregation of fixed-size arrays, such as hashed counts, over a DataFrame."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from dwellscope.llm.core.corpus import slices

_CHUNK_CELLS = 1024
_TASKS_PER_GROUP = 1024
_CHUNK_SCHEMA = "strip long, cells binary"


def aggregate_text_batches(
    rows: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type = np.int64,
) -> np.ndarray:
    """Aggregate ``rows`` into a zero-initialised array. ``accumulate`` adds each batch in place.

    Each task accumulates one array and emits it in chunks. The chunks are summed in two stages, so
    only the total reaches the driver, and no task receives a chunk from every other task.
    """
    size = math.prod(shape)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, dtype)
        for batch in slices(batches):
            accumulate(totals.reshape(shape), batch)
        chunks = {
            start: totals[start:][:_CHUNK_CELLS]
            for start in range(0, size, _CHUNK_CELLS)
        }
        yield _to_record_batch(
            {start: chunk for start, chunk in chunks.items() if chunk.any()}
        )

    def sum_chunks(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(chunk, dtype) for chunk in group["cells"].to_pylist())
        return pa.table(_to_record_batch({group["strip"][0].as_py(): total}))

    chunk_totals = (
        rows.mapInArrow(aggregate_partition, _CHUNK_SCHEMA)
        .withColumn("tasks", floor(spark_partition_id() / _TASKS_PER_GROUP))
        .groupBy("strip", "tasks")
        .applyInArrow(sum_chunks, _CHUNK_SCHEMA)
        .groupBy("strip")
        .applyInArrow(sum_chunks, _CHUNK_SCHEMA)
    )
    totals = np.zeros(size, dtype)
    for start, chunk in chunk_totals.collect():
        totals[start:][:_CHUNK_CELLS] = np.frombuffer(chunk, dtype)
    return totals.reshape(shape)


def _to_record_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    chunk_bytes = pa.array([chunk.tobytes() for chunk in chunks.values()], pa.binary())
    return pa.record_batch(
        {"strip": pa.array(list(chunks), pa.int64()), "cells": chunk_bytes}
    )
