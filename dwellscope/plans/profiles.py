"""Data profiling for the raw listing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellscope.operators import profiling
from dwellscope.sources.tables import Tables

_CATEGORIES = ("address", "property_type", "tenure", "subzone", "planning_area")


def measure_columns(listings: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding ``listing_id``."""
    return profiling.numeric_columns(listings.drop("listing_id"))


def listing_table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of both listing tables, with each column's data type and non-null count."""
    return Tables(spark, data_dir).per_listing_source(profiling.table_info)


def missing_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns with missing values in both listing tables, highest null count first."""
    return Tables(spark, data_dir).per_listing_source(profiling.missing_values)


def describe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    listings = Tables(spark, data_dir)["listings"]
    return profiling.describe(listings, measure_columns(listings))


def describe_listings_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise numeric columns per planning area in a single pass, with approximate quartiles."""
    listings = Tables(spark, data_dir)["listings"]
    return profiling.describe_approx(
        listings, measure_columns(listings), by="planning_area"
    )


def listing_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for every numeric column."""
    listings = Tables(spark, data_dir)["listings"]
    return profiling.box_stats(listings, measure_columns(listings))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per categorical value, most frequent first, with cumulative percentages."""
    counts = profiling.value_counts(Tables(spark, data_dir)["listings"], _CATEGORIES)
    return counts.withColumnRenamed("count", "listing_count")
