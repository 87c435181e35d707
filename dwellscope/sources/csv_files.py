"""Lossless reading and writing of standard UTF-8 CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif
from pyspark.sql.types import StructType

from dwellscope.sources.schemas import TEXT

# Spark reads a quoted empty field as null unless nullValue is overridden. This sentinel contains
# Unicode noncharacters and is never written: null is stored as an unquoted empty field.
_NULL_SENTINEL = chr(0xFDD0) + "null" + chr(0xFDD1)

_READ_OPTIONS = {
    "header": True,
    "mode": "FAILFAST",
    "multiLine": True,
    "escape": '"',
    "nullValue": _NULL_SENTINEL,
}


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` as a directory of CSV files with headers, overwriting existing output."""
    df.write.mode("overwrite").options(
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(output_dir)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, failing on any header or value that doesn't match ``schema``.

    Fields may contain line breaks, so files aren't splittable and each is read by one task.
    Large tables are expected to arrive as multiple files.
    """
    return spark.read.csv(path, schema, enforceSchema=False, **_READ_OPTIONS)


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns present in external CSV files, matching by name in any order.

    Extra columns are dropped, such as the unnamed index column that pandas writes first.
    """
    file_schema = spark.read.csv(path, **_READ_OPTIONS).schema
    read_schema = StructType(
        [schema[f.name] if f.name in schema.names else f for f in file_schema]
    )
    # Spark can't validate each file's header against the first file's if a column name is empty.
    df = spark.read.csv(
        path, read_schema, enforceSchema="_c0" in file_schema.names, **_READ_OPTIONS
    )
    return df.select(*(name for name in schema.names if name in file_schema.names))


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, for compatibility with tools that don't distinguish them."""
    string_columns = [field.name for field in df.schema if field.dataType == TEXT]
    return df.withColumns({name: nullif(name, lit("")) for name in string_columns})
