"""Test the segmentation queries and the market study against NumPy on the same data."""

import numpy as np
import pytest

from dwellscope.jobs.segmentation import market_segmentation_study
from dwellscope.plans import locations
from dwellscope.plans.features_sql import TRAINING_FEATURES
from dwellscope.sources.tables import Tables
from tests import brute_force
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def features(odd_dir):
    return (
        run_sql(TRAINING_FEATURES, odd_dir)
        .to_pandas()
        .set_index("listing_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def market(features):
    return features[["size_sqft", "price"]].dropna()


@pytest.fixture(scope="module")
def places(features):
    return features[["lat", "lng"]].query("abs(lat) < 90 and abs(lng) <= 180")


def to_pandas_by_listing_id(df):
    return df.toPandas().set_index("listing_id").sort_index()


def assert_kmeans_quality(points, centroids, labels=None):
    points = np.asarray(points)
    centroids = np.asarray(centroids)
    distances = brute_force.distances(points, centroids)
    cost = (distances.min(axis=1) ** 2).sum()
    assignments = distances.argmin(axis=1)
    assert labels is None or list(labels) == list(assignments)
    assert len(set(assignments)) == len(centroids)
    assert cost <= 1.01 * brute_force.sum_of_squares(points, assignments)
    assert cost <= 1.15 * brute_force.kmeans_cost(points, len(centroids))
    return assignments


def test_location_clusters(spark, odd_dir, places):
    result_pdf = to_pandas_by_listing_id(locations.location_clusters(spark, odd_dir))
    centroids = (
        result_pdf.groupby("cluster")[list(locations.CENTRE)]
        .first()
        .to_numpy()
        .tolist()
    )
    assert result_pdf[["lat", "lng"]].equals(places)
    assert len(centroids) == 10 and centroids == sorted(centroids)
    assert_kmeans_quality(places, centroids, result_pdf["cluster"])


def test_unpriced_listings_are_assigned_without_refitting(spark, odd_dir, places):
    result_pdf = locations.assign_location_clusters(spark, odd_dir).toPandas()
    centroids = result_pdf.groupby("cluster")[list(locations.CENTRE)].first().to_numpy()
    assert len(centroids) == 30 and result_pdf["source"].nunique() == 2
    assert_kmeans_quality(places, centroids)
    distances = brute_force.distances(result_pdf[["lat", "lng"]].to_numpy(), centroids)
    assert list(result_pdf["cluster"]) == list(distances.argmin(axis=1))


def load_sizes_and_prices(spark, data_dir: str):
    listings_df = Tables(spark, data_dir)["listings"]
    return to_pandas_by_listing_id(
        listings_df.select("listing_id", "size_sqft", "price")
    ).dropna()
