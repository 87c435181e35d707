"""Web Mercator projection and density grids for listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor

from dwellscope.functions.geo import (
    mercator_lat,
    mercator_lng,
    mercator_x,
    mercator_y,
    is_valid_coordinate,
)
from dwellscope.plans.cleaning import load_corrected_listings
from dwellscope.sources.tables import Tables


def density_grid(listings: DataFrame, cell_size: float) -> DataFrame:
    """Count the listings in each non-empty grid cell of ``cell_size`` Web Mercator units."""
    cell_x = floor(mercator_x() / cell_size).alias("cell_x")
    cell_y = floor(mercator_y() / cell_size).alias("cell_y")
    valid_listings = listings.where(is_valid_coordinate())
    return valid_listings.groupBy(cell_x, cell_y).agg(count("*").alias("listing_count"))


def project_listing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project valid listing coordinates to Web Mercator and back to degrees."""
    listings = load_corrected_listings(Tables(spark, data_dir)).where(
        is_valid_coordinate()
    )
    x, y = mercator_x(), mercator_y()
    return listings.select(
        "listing_id",
        F.round(x, 3).alias("x"),
        F.round(y, 3).alias("y"),
        F.round(mercator_lat(y), 9).alias("lat_back"),
        F.round(mercator_lng(x), 9).alias("lng_back"),
    )


def listing_density_grid(
    spark: SparkSession, data_dir: str, cell_size: float = 500
) -> DataFrame:
    """Count listings per grid cell for a heat map."""
    return density_grid(load_corrected_listings(Tables(spark, data_dir)), cell_size)
