"""Load input tables from a directory and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dwellscope.functions.numbers import finite_or_null
from dwellscope.sizing import repartition_if_unsplit
from dwellscope.sources.csv_files import read_csv_by_name
from dwellscope.sources.filesystem import escape_glob, exists
from dwellscope.sources.schemas import DOUBLE, INPUT_SCHEMAS, check_schema

LISTING_SOURCES = ("listings", "unpriced_listings")


class Tables:
    """Loads tables stored in a directory as ``<name>.parquet`` or ``<name>.csv`` with a header.

    Either may be a file or a directory of files. ``tables["listings"]`` raises on a missing column
    or type mismatch, and replaces NaN and infinities with null so downstream steps don't have to.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = self._scan(name)
            check_schema(name, df.schema, INPUT_SCHEMAS[name])
            self._opened[name] = nullify_non_finite(df)
        return self._opened[name]

    def spread(self, source: str) -> DataFrame:
        """Return a listing table, repartitioned if needed to parallelize expensive per-row work."""
        return repartition_if_unsplit(self[source], "listing_id")

    def with_table(self, name: str, rows: DataFrame) -> Tables:
        """Return a copy in which ``rows`` overrides the table ``name``."""
        tables = Tables(self.spark, self.folder)
        tables._opened = self._opened | {name: rows}
        return tables

    def _scan(self, name: str) -> DataFrame:
        parquet_path = f"{self.folder}/{name}.parquet"
        csv_path = f"{self.folder}/{name}.csv"
        if not exists(self.spark, parquet_path) and exists(self.spark, csv_path):
            return read_csv_by_name(self.spark, csv_path, INPUT_SCHEMAS[name])
        return self.spark.read.parquet(parquet_path)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's Parquet files as a stream, including files added later."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source only accepts a single file if its path is a glob pattern.
        return nullify_non_finite(
            reader.parquet(f"{escape_glob(self.folder)}/{{{name}.parquet}}")
        )

    def per_listing_source(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Transform the priced and unpriced listings and union them, tagged by ``source``."""
        dfs = [
            transform(self[source]).select(lit(source).alias("source"), "*")
            for source in LISTING_SOURCES
        ]
        return reduce(DataFrame.unionByName, dfs)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every double column."""
    double_cols = {
        field.name: finite_or_null(field.name)
        for field in df.schema
        if field.dataType == DOUBLE
    }
    return df.withColumns(double_cols) if double_cols else df


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], table_schema: StructType
) -> DataFrame:
    """Create a DataFrame with size statistics from a few local rows, such as fitted parameters."""
    records = [dict(zip(table_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(table_schema)), table_schema
    )
