"""Streaming table sinks with exactly-once semantics.

Offsets and state are stored under ``checkpoints`` in the output directory. Restarting a job with
the same directory resumes from the last checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from dwellscope.sources.batch_table import BatchTable
from dwellscope.sources.outputs import OutputWriter
from dwellscope.sources.tables import literal_table
from dwellscope.workspace import materialize, scratch_scope

BatchTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TriggerConfig:
    """Stream trigger settings. Each micro-batch reads at most ``files_per_batch`` files.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes the available files and terminates.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class RunningSums:
    """Running sums per group, maintained in the output table with no separate state store.

    ``of_batch`` maps a micro-batch to the ``columns`` schema: the ``keys`` and the values to sum.
    ``finish`` adds columns derived from the sums, such as a mean.
    """

    columns: StructType
    keys: Sequence[str]
    of_batch: BatchTransform
    finish: BatchTransform

    def follow(
        self, rows: DataFrame, outputs: OutputWriter, name: str, trigger: TriggerConfig
    ) -> DataFrame:
        """Upsert the running sums of the groups in each micro-batch, and return the table."""
        output_schema = self.finish(
            literal_table(outputs.spark, [], self.columns)
        ).schema
        sink = BatchTable(outputs.spark, outputs.path(name), output_schema, self.keys)
        sum_exprs = [
            F.sum(column).alias(column)
            for column in self.columns.names
            if column not in self.keys
        ]

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            increment_df = materialize(self.of_batch(batch_df))
            # Read only earlier batches, so a replay does not double-count its first attempt.
            previous_df = sink.read(before=batch_id).join(
                increment_df, list(self.keys), "left_semi"
            )
            combined_df = previous_df.select(*increment_df.columns).union(increment_df)
            sink.write(
                self.finish(combined_df.groupBy(*self.keys).agg(*sum_exprs)), batch_id
            )

        process_stream(rows, upsert_batch, outputs, name, trigger)
        return sink.read()


def append_stream(
    rows: DataFrame,
    transform: BatchTransform,
    schema: StructType,
    outputs: OutputWriter,
    name: str,
    trigger: TriggerConfig,
) -> DataFrame:
    """Append each transformed micro-batch to a table with ``schema``, and return the table."""
    sink = BatchTable(outputs.spark, outputs.path(name), schema)
    process_stream(
        rows,
        lambda batch_df, batch_id: sink.write(transform(batch_df), batch_id),
        outputs,
        name,
        trigger,
    )
    return sink.read()


def upsert_stream(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    outputs: OutputWriter,
    name: str,
    trigger: TriggerConfig,
) -> DataFrame:
    """Upsert the aggregate rows updated by each micro-batch, and return the table."""
    sink = BatchTable(outputs.spark, outputs.path(name), aggregated_df.schema, keys)
    _run_query(
        aggregated_df.writeStream.outputMode("update").foreachBatch(sink.write),
        outputs,
        name,
        trigger,
    )
    return sink.read()


def process_stream(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    outputs: OutputWriter,
    name: str,
    trigger: TriggerConfig,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. A failure may replay a batch."""

    def process_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(outputs.spark):
            process_batch(batch_df, batch_id)

    _run_query(rows.writeStream.foreachBatch(process_in_scope), outputs, name, trigger)


def _run_query(
    writer: DataStreamWriter, outputs: OutputWriter, name: str, trigger: TriggerConfig
) -> None:
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger_options).start(
        checkpointLocation=outputs.path(f"checkpoints/{name}")
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
