"""Read and write the results in a job's output directory."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dwellscope.concurrency import map_concurrently
from dwellscope.sizing import coalesce_if_tiny
from dwellscope.sources.csv_files import read_csv, write_csv
from dwellscope.sources.filesystem import SUCCESS_MARKER_OPTIONS, exists
from dwellscope.sources.schemas import DOUBLE, schema
from dwellscope.sources.tables import literal_table
from dwellscope.workspace import scratch_path

logger = logging.getLogger(__name__)


class OutputWriter:
    """Writes each result to its own subdirectory. A rerun overwrites only those subdirectories.

    If ``folder`` is omitted, results are written to a scratch path in the shared workspace.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or scratch_path(spark, "outputs")).rstrip("/")

    def subfolder(self, name: str) -> OutputWriter:
        """Return a writer for the subdirectory ``name``."""
        return OutputWriter(self.spark, self.path(name))

    def path(self, name: str) -> str:
        """Return the output path for ``name``."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table ``name`` was fully written, based on its ``_SUCCESS`` marker."""
        return exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def table(
        self, name: str, rows: DataFrame, split_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table, optionally partitioned by ``split_by``, and read it back."""
        writer = rows.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS)
        writer.parquet(self.path(name), partitionBy=split_by)
        logger.info("Wrote %s", self.path(name))
        return self.read_table(name, rows.schema)

    def read_table(self, name: str, table_schema: StructType) -> DataFrame:
        """Read a Parquet table written by this or an earlier run."""
        df = self.spark.read.schema(table_schema).parquet(self.path(name))
        return coalesce_if_tiny(df).select(*table_schema.names)

    def csv(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table as CSV files with a header row, and read it back."""
        write_csv(rows, self.path(name))
        logger.info("Wrote %s", self.path(name))
        return self.read_csv(name, rows.schema)

    def read_csv(self, name: str, table_schema: StructType) -> DataFrame:
        """Read a CSV table written by this or an earlier run."""
        return read_csv(self.spark, self.path(name), table_schema)

    def numbers(self, name: str, values: Mapping[str, float | None]) -> None:
        """Write named scalars, such as fitted means, as a single-row table."""
        table_schema = schema(**dict.fromkeys(values, DOUBLE))
        self.table(
            name, literal_table(self.spark, [list(values.values())], table_schema)
        )

    def read_numbers(self, name: str) -> dict[str, float | None]:
        """Read the named scalars written by this or an earlier run."""
        return self.spark.read.parquet(self.path(name)).first().asDict()

    def reports(self, **reports: DataFrame) -> None:
        """Write human-readable reports as CSV under ``reports/<name>``."""

        def write_report(name: str) -> None:
            self.csv(f"reports/{name}", coalesce_if_tiny(reports[name]))

        map_concurrently(self.spark, write_report, reports)
