"""Amenity registers: one CSV file per kind of amenity, each with its own schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    input_file_name,
    lit,
    monotonically_increasing_id,
)

from dwellscope.sources.csv_files import nullify_empty_strings, read_csv
from dwellscope.sources.schemas import DOUBLE, INT, LONG, TEXT, schema
from dwellscope.sources.tables import literal_table, nullify_non_finite
from dwellscope.workspace import write_and_reload

_POINT = {"lat": DOUBLE, "lng": DOUBLE}
_DISTRICT = {"subzone": TEXT, "planning_area": TEXT}

REGISTER_SCHEMAS = {
    "mrt": schema(
        code=TEXT, line=TEXT, name=TEXT, opening_year=INT, **_POINT, **_DISTRICT
    ),
    "lrt": schema(name=TEXT, **_POINT),
    "mall": schema(name=TEXT, **_POINT, **_DISTRICT),
    "commercial_centre": schema(name=TEXT, centre_type=TEXT, **_POINT, **_DISTRICT),
    "primary_school": schema(name=TEXT, **_POINT, **_DISTRICT),
    "secondary_school": schema(name=TEXT, **_POINT, **_DISTRICT),
}

COMBINED_REGISTER_SCHEMA = schema(
    kind=TEXT,
    position=LONG,
    name=TEXT,
    code=TEXT,
    line=TEXT,
    centre_type=TEXT,
    opening_year=INT,
    **_POINT,
    **_DISTRICT,
)


def load_registers(spark: SparkSession, paths_by_kind: Mapping[str, str]) -> DataFrame:
    """Union the register files into one DataFrame, filling missing columns with null.

    ``position`` is the zero-based index of each data row within its file, used to break ties
    between amenities in register order. Empty strings and non-finite numbers become null.
    """
    combined_df = reduce(
        lambda acc, register_df: acc.unionByName(register_df, allowMissingColumns=True),
        (_read_register(spark, kind, path) for kind, path in paths_by_kind.items()),
        literal_table(spark, [], COMBINED_REGISTER_SCHEMA).withColumn("_file", lit("")),
    )
    return nullify_non_finite(nullify_empty_strings(_reindex_per_file(combined_df)))


def _read_register(spark: SparkSession, kind: str, path: str) -> DataFrame:
    """Read a register. One task reads each file, so positions are consecutive from some offset."""
    df = read_csv(spark, path, REGISTER_SCHEMAS[kind]).withColumn(
        "_file", input_file_name()
    )
    return df.withColumns(
        {"kind": lit(kind), "position": monotonically_increasing_id()}
    )


def _reindex_per_file(rows: DataFrame) -> DataFrame:
    """Subtract each file's offset so that its positions start at 0.

    The rows are materialized first so that both sides of the join see the same generated IDs.
    """
    materialized_df = write_and_reload(rows)
    file_keys = ["kind", "_file"]
    offsets_df = materialized_df.groupBy(*file_keys).agg(
        F.min("position").alias("_offset")
    )
    position = col("position") - col("_offset")
    reindexed_df = materialized_df.join(broadcast(offsets_df), file_keys).withColumn(
        "position", position
    )
    return reindexed_df.select(*COMBINED_REGISTER_SCHEMA.names)
