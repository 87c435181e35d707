"""Manage intermediate tables in the cluster's shared directory.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. A written table survives
executor loss, supports column pruning, and provides size statistics for downstream joins. Only
paths created by this module are ever deleted.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import TypeVar

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from dwellscope.sizing import coalesce_if_tiny
from dwellscope.sources.filesystem import locate

Job = TypeVar("Job", bound=Callable[..., DataFrame])
Result = TypeVar("Result")

UPDATES_PER_CHECKPOINT = 12

_application_folders: dict[str, str] = {}
_application_lock = threading.Lock()
_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    ``spark.checkpoint.dir`` may be left unset only in local mode, which falls back to Spark's
    local scratch directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        tmp_dir = spark._jvm.System.getProperty("java.io.tmpdir")
        folder = spark.conf.get("spark.local.dir", tmp_dir).split(",")[0]
    return folder.rstrip("/")


def application_folder(spark: SparkSession) -> str:
    """Get or create this application's own scratch directory, which is deleted on exit."""
    sc = spark.sparkContext
    with _application_lock:
        if sc.applicationId not in _application_folders:
            folder = f"{shared_folder(spark)}/dwellscope-{uuid.uuid4().hex}"
            filesystem, path = locate(spark, folder)
            filesystem.mkdirs(path)
            filesystem.deleteOnExit(path)
            if not sc.getCheckpointDir():
                sc.setCheckpointDir(f"{folder}/checkpoints")
            _application_folders[sc.applicationId] = folder
        return _application_folders[sc.applicationId]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory and register it for cleanup."""
    path = f"{application_folder(spark)}/{label}-{uuid.uuid4().hex}"
    _register_for_cleanup(path)
    return path


def write_and_reload(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so they are computed once."""
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Call ``write_and_reload`` and coalesce a tiny result to avoid downstream shuffles."""
    return coalesce_if_tiny(write_and_reload(rows))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving partitioning and order. Valid until the scratch scope exits."""
    application_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _register_for_cleanup(
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


class RollingCache:
    """Context manager for a cached RDD that is updated iteratively.

    Only the latest version stays cached, and only the latest periodic checkpoint is retained.
    """

    def __init__(self, spark: SparkSession, elements: RDD):
        application_folder(spark)
        self._spark = spark
        self._versions = [elements.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
        self._checkpointed: list[RDD] = []
        self._updates = 0

    def __enter__(self) -> RollingCache:
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)

    def update(self, step: Callable) -> None:
        """Lazily apply ``step`` to each element. It runs as part of the next action."""
        # Consume the whole partition first: the socket can deadlock if both its buffers fill up.
        updated_rdd = self._versions[-1].mapPartitions(
            lambda elements: list(map(step, elements))
        )
        self._versions.append(updated_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            updated_rdd.checkpoint()
            self._checkpointed.append(updated_rdd)

    def run(self, action: Callable[[RDD], Result]) -> Result:
        """Run ``action`` on the latest version. The action must read every partition."""
        result = action(self._versions[-1])
        self._release(keep=1)
        return result

    def _release(self, keep: int) -> None:
        while len(self._versions) > keep:
            self._versions.pop(0).unpersist()
        while len(self._checkpointed) > keep:
            if checkpoint_dir := self._checkpointed.pop(0).getCheckpointFile():
                filesystem, path = locate(self._spark, checkpoint_dir)
                filesystem.delete(path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Delete the block's scratch paths on exit, except those removed from the yielded list.

    Streams wrap each micro-batch in a scope so that long-running jobs don't accumulate scratch data.
    """
    cleanup_paths: list[str] = []
    token = _scoped_paths.set(cleanup_paths)
    try:
        yield cleanup_paths
    finally:
        _scoped_paths.reset(token)
        for cleanup_path in cleanup_paths:
            filesystem, path = locate(spark, cleanup_path)
            filesystem.delete(path, True)


def releasing_scratch(job: Job) -> Job:
    """Decorate a job to delete its intermediate tables, except those its result reads from.

    The job's first argument must be a SparkSession or a DataFrame.
    """

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        candidates = (
            getattr(value, "sparkSession", value) for value in (*args, *kwargs.values())
        )
        spark = next(value for value in candidates if isinstance(value, SparkSession))
        with scratch_scope(spark) as cleanup_paths:
            result_df = job(*args, **kwargs)
            input_segments = {
                segment
                for file in result_df.inputFiles()
                for segment in file.split("/")
            }
            retained_paths = [
                path
                for path in cleanup_paths
                if path.rpartition("/")[2] in input_segments
            ]
            cleanup_paths[:] = set(cleanup_paths).difference(retained_paths)
        _register_for_cleanup(*retained_paths)
        return result_df

    return wrapper


def _register_for_cleanup(*paths: str) -> None:
    if (cleanup_paths := _scoped_paths.get()) is not None:
        cleanup_paths.extend(paths)
