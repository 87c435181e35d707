"""Export listings to CSV for external tools and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellscope.sources.csv_files import nullify_empty_strings
from dwellscope.sources.outputs import OutputWriter
from dwellscope.sources.schemas import LISTINGS_SCHEMA
from dwellscope.sources.tables import Tables


def export_listings(listings: DataFrame, writer: OutputWriter) -> DataFrame:
    """Write priced listings to ``listings.csv``, id column first, and read them back.

    Empty strings are written as nulls. The output directory can be used as another job's input.
    """
    return writer.csv(
        "listings.csv", nullify_empty_strings(listings.select(*LISTINGS_SCHEMA.names))
    )


def listings_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all priced listings to CSV and return the reloaded data."""
    return export_listings(
        Tables(spark, data_dir).spread("listings"), OutputWriter(spark)
    )
