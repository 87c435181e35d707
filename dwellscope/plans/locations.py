"""Location clusters that define the search areas for recommenders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from dwellscope.functions.geo import is_valid_coordinate
from dwellscope.operators.clustering.kmeans import Clustering, fit_kmeans
from dwellscope.operators.clustering.point_cloud import PointCloud
from dwellscope.operators.clustering.silhouette import evaluate_cluster_counts
from dwellscope.plans.cleaning import fix_locations, load_corrected_listings
from dwellscope.sources.tables import Tables
from dwellscope.workspace import releasing_scratch

WIDE_CLUSTERS = 10
NARROW_CLUSTERS = 30

POINT = ("lat", "lng")
CENTRE = ("centre_lat", "centre_lng")


def fit_location_clusters(listings: DataFrame, k: int, seed: int = 0) -> Clustering:
    """Fit k-means on valid coordinates in unscaled degrees. The result is deterministic."""
    return fit_kmeans(
        PointCloud.of(listings.where(is_valid_coordinate()), POINT), k, seed
    )


def with_location_cluster(rows: DataFrame, clustering: Clustering) -> DataFrame:
    """Filter to rows with valid coordinates and add their ``cluster`` and its centroid."""
    clustered = rows.where(is_valid_coordinate()).withColumn(
        "cluster", clustering.cluster()
    )
    return clustering.with_centre(clustered, "cluster", CENTRE)


@releasing_scratch
def location_clusters(
    spark: SparkSession, data_dir: str, k: int = WIDE_CLUSTERS
) -> DataFrame:
    """Group the priced listings into ``k`` location clusters."""
    points = load_corrected_listings(Tables(spark, data_dir)).select(
        "listing_id", *POINT
    )
    return with_location_cluster(points, fit_location_clusters(points, k))


@releasing_scratch
def assign_location_clusters(
    spark: SparkSession, data_dir: str, k: int = NARROW_CLUSTERS
) -> DataFrame:
    """Fit ``k`` clusters on the priced listings, then assign both priced and unpriced listings."""
    tables = Tables(spark, data_dir)
    points = tables.per_listing_source(
        lambda rows: fix_locations(rows, tables["address_fixes"]).select(
            "listing_id", *POINT
        )
    )
    return with_location_cluster(
        points, fit_location_clusters(load_corrected_listings(tables), k)
    )


@releasing_scratch
def location_silhouette_sweep(
    spark: SparkSession, data_dir: str, ks: Iterable[int] = range(2, 30)
) -> DataFrame:
    """Evaluate location clustering for each cluster count in ``ks``, to help choose k."""
    points = load_corrected_listings(Tables(spark, data_dir)).where(
        is_valid_coordinate()
    )
    return evaluate_cluster_counts(PointCloud.of(points, POINT), ks)
