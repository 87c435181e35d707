"""Job that ingests amenity register files into the ``amenities`` input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from dwellscope.operators.ranking import with_row_index
from dwellscope.sources.filesystem import exists
from dwellscope.sources.outputs import OutputWriter
from dwellscope.sources.registers import REGISTER_SCHEMAS, load_registers
from dwellscope.sources.schemas import INPUT_SCHEMAS


def import_registers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the ``<kind>.csv`` register files in the input directory into one amenity table.

    Writes ``amenities.parquet``, with sequential ids starting at 1 in register order.
    """
    paths = {kind: f"{input_dir}/{kind}.csv" for kind in REGISTER_SCHEMAS}
    existing_paths = {kind: path for kind, path in paths.items() if exists(spark, path)}
    if not existing_paths:
        raise FileNotFoundError(f"{input_dir} holds no register of {', '.join(paths)}.")
    sort_keys = [array_position(lit(list(existing_paths)), col("kind")), "position"]
    indexed, _ = with_row_index(load_registers(spark, existing_paths), sort_keys)
    amenities = indexed.withColumn("amenity_id", col("position") + 1)
    columns = INPUT_SCHEMAS["amenities"].names
    return OutputWriter(spark, output_dir).table(
        "amenities.parquet", amenities.select(*columns)
    )
