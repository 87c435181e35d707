"""Corpus preparation and batched text processing shared by all operators.

A document table has an integer ``doc_id`` and a string ``text``. All operators handle edge cases
the same way, which their docstrings refer to as *the corpus rule*:

- Null text is treated as an empty string.
- Rows with a null id cannot be referenced and are dropped.
- Rows are deduplicated by id, keeping the row whose text sorts last.
- Other columns are never read, so their names cannot collide with an operator's own.
- Empty input produces an empty result with the usual schema.
- Texts are never truncated, regardless of length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dwellscope.llm.core.arrays import lengths_to_offsets, find_run_starts
from dwellscope.operators.joins import broadcast_if_small
from dwellscope.operators.ranking import top_k
from dwellscope.sizing import is_tiny, estimate_size_bytes
from dwellscope.workspace import write_and_reload

# Bytes of text a task processes at a time, which keeps its arrays small enough for the CPU cache.
SLICE_BYTES = 512 * 1024

_SPLIT_BYTES = 2 * 1024 * 1024
_LOW_FOOTPRINT_CONF = {
    # Shuffle files are never read again once a step has materialised its result.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and Python hold one or two batches in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

Columns = Mapping[str, object]


def deduplicate_by_id(
    rows: DataFrame, id_column: str = "doc_id", by: str = "text"
) -> DataFrame:
    """Drop null ids and keep the row with the greatest ``by`` value for each id.

    Checks the id column first to avoid shuffling full rows when there are no duplicates.
    """
    valid = rows.where(col(id_column).isNotNull())
    if not valid.groupBy(id_column).count().where("count > 1").count():
        return valid
    order_by = [col(by).desc_nulls_last(), to_json(struct("*"))]
    keyed = valid.select(col(id_column).alias("id"), col(by), struct("*").alias("row"))
    return top_k(keyed, ["id"], order_by, 1).select("row.*")


def prepare_corpus(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``, and apply the corpus rule."""
    deduped = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text", *extra_columns)
    )
    corpus = deduped.withColumn("text", coalesce(col("text").cast("string"), lit("")))
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        not is_tiny(docs) and estimate_size_bytes(docs) <= num_cores * _SPLIT_BYTES
    )
    return corpus.repartition(num_cores, "doc_id") if needs_repartition else corpus


def prepare_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return non-null ``doc_id`` and ``label`` pairs, keeping the maximum label per document."""
    typed = labels.select(
        col("doc_id").cast("long"), col(column).cast("int").alias("label")
    )
    deduped = typed.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    return broadcast_if_small(write_and_reload(deduped))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` and anti-join with ``rejected`` on ``doc_id``, keeping all columns."""
    rejected_ids = broadcast_if_small(write_and_reload(rejected.select("doc_id")))
    deduped = deduplicate_by_id(docs)
    return deduped.join(
        rejected_ids, deduped["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(
            [*find_run_starts(byte_offsets // SLICE_BYTES), len(batch)]
        ):
            yield batch.slice(start, end - start)


def map_text_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches sliced by ``text`` size. Its output must match ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict(func(batch), arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must bound the group size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(
            func(pa.concat_batches(group.to_batches())), arrow_schema
        )

    return rows.groupBy(key).applyInArrow(process_group, schema)


@contextmanager
def lean_execution(spark: SparkSession) -> Iterator[None]:
    """Apply Spark settings that reduce disk and memory usage, restoring the originals on exit."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_FOOTPRINT_CONF}
    for name, value in _LOW_FOOTPRINT_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
