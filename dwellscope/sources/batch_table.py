"""A Parquet table that supports appends or upserts in numbered batches."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructField, StructType

from dwellscope.sources.filesystem import SUCCESS_MARKER_OPTIONS, find, locate
from dwellscope.sources.schemas import LONG
from dwellscope.sources.tables import literal_table

SNAPSHOT_EVERY = 100


class BatchTable:
    """A table of ``batch=<n>`` partitions, each committed by its ``_SUCCESS`` marker.

    Rewriting a batch overwrites it, so a replay after a failure neither loses nor duplicates
    rows. With ``keys``, writes are upserts: a row supersedes earlier rows with the same key, at a
    cost proportional to the number of changed rows. Keys must be unique within a batch.

    Keyed tables write a full snapshot every ``SNAPSHOT_EVERY`` batches to keep reads cheap. Once
    a later batch confirms the snapshot won't be replayed, this instance deletes the batches it
    wrote before that snapshot. Superseded batches from earlier runs are retained but never read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: StructType,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.columns = columns
        self.keys = list(keys)
        self._written: set[int] = set()

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = find(self.spark, self.folder, "batch=*/_SUCCESS")
        return sorted(
            int(re.search(r"batch=(\d+)/_SUCCESS$", path)[1]) for path in markers
        )

    def write(self, rows: DataFrame, batch: int | None = None) -> None:
        """Write ``rows`` as ``batch``, which defaults to the one after the last committed batch."""
        if batch is None:
            batch = max(self.batches(), default=-1) + 1
        rows = rows.select(*self.columns.names)
        if self._is_snapshot(batch) and (prior_batches := self._current(before=batch)):
            rows = self._latest(
                self._scan(prior_batches).union(rows.withColumn("batch", lit(batch)))
            )
        rows.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(
            self._path(batch)
        )
        if self.keys:
            self._written.add(batch)
            self._remove_own_before((batch - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the table's current state, or its state just prior to batch ``before``."""
        batches = self._current(before)
        if not batches:
            return literal_table(self.spark, [], self.columns)
        if not self.keys or len(batches) == 1:
            return self._scan(batches).drop("batch")
        # The snapshot holds most rows, so use an anti join to keep it out of the window's shuffle.
        snapshot = self._scan(batches[:1])
        changes = self._scan(batches[1:])
        unchanged = snapshot.join(changes, self.keys, "left_anti")
        return unchanged.select(*self.columns.names).union(self._latest(changes))

    def _is_snapshot(self, batch: int) -> bool:
        return bool(self.keys) and batch % SNAPSHOT_EVERY == 0

    def _current(self, before: float) -> list[int]:
        """Return the committed batch IDs below ``before``, starting at their latest snapshot."""
        batches = [batch for batch in self.batches() if batch < before]
        snapshot_id = max(filter(self._is_snapshot, batches), default=0)
        return [batch for batch in batches if batch >= snapshot_id]

    def _remove_own_before(self, snapshot_id: int) -> None:
        if snapshot_id not in self._written:
            return
        for batch in [batch for batch in self._written if batch < snapshot_id]:
            filesystem, path = locate(self.spark, self._path(batch))
            filesystem.delete(path, True)
            self._written.remove(batch)

    def _latest(self, versions: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("batch"))
        )
        return (
            versions.withColumn("_age", version_rank)
            .where("_age = 1")
            .select(*self.columns.names)
        )

    def _path(self, batch: int) -> str:
        return f"{self.folder}/batch={batch}"

    def _scan(self, batches: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self.columns, StructField("batch", LONG)])
        )
        return reader.option("basePath", self.folder).parquet(*map(self._path, batches))
