"""Exact nearest-neighbour search for listings with similar size and room counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from dwellscope.functions.numbers import finite_or_null
from dwellscope.operators.neighbours import NeighbourSearch
from dwellscope.plans.browsing import browsed
from dwellscope.plans.locations import (
    CENTRE,
    NARROW_CLUSTERS,
    fit_location_clusters,
    with_location_cluster,
)
from dwellscope.sources.tables import Tables
from dwellscope.workspace import materialize, releasing_scratch

NEIGHBOURS = 10
MIN_RECALL = 0.9
SIZE_AND_ROOMS = ("size_sqft", "size_per_room", "num_beds", "num_baths")


def select_size_features(listings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select unscaled size and room features, dropping listings where any of them is null."""
    size = col("size_sqft").cast("double")
    size_per_room = finite_or_null(try_divide(size, col("num_beds") + col("num_baths")))
    features = listings.withColumns({"size_sqft": size, "size_per_room": size_per_room})
    return features.select("listing_id", *SIZE_AND_ROOMS, *extra_columns).dropna(
        subset=list(SIZE_AND_ROOMS)
    )


def find_similar_in_cluster(
    viewed: DataFrame,
    candidates: DataFrame,
    k: int = NEIGHBOURS,
    num_clusters: int = NARROW_CLUSTERS,
    seed: int = 0,
) -> DataFrame:
    """Return the ``k`` nearest candidates to each viewed listing within its location cluster.

    The clusters are fitted once, on the candidates.
    """
    clustering = fit_location_clusters(candidates, num_clusters, seed)
    candidate_features = select_size_features(
        with_location_cluster(candidates, clustering), "cluster"
    )
    query_features = select_size_features(
        with_location_cluster(viewed, clustering), "cluster", *CENTRE
    )
    search = NeighbourSearch.over(
        candidate_features, "listing_id", SIZE_AND_ROOMS, k, by=["cluster"]
    )
    return search.join(query_features, "listing_id").selectExpr(
        "listing_id AS viewed_id",
        "rank",
        "neighbour_id AS listing_id",
        "distance",
        "cluster",
        *CENTRE,
    )


def _build_priced_listing_search(
    tables: Tables, k: int
) -> tuple[DataFrame, NeighbourSearch]:
    listings = select_size_features(tables["listings"])
    return listings, NeighbourSearch.over(listings, "listing_id", SIZE_AND_ROOMS, k)


@releasing_scratch
def nearest_listings_search(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Find each unpriced listing's nearest priced listings by size and rooms, ignoring location."""
    tables = Tables(spark, data_dir)
    _, search = _build_priced_listing_search(tables, k)
    return search.join(
        select_size_features(tables["unpriced_listings"]), "listing_id"
    ).selectExpr(
        "listing_id AS query_id", "rank", "neighbour_id AS listing_id", "distance"
    )


@releasing_scratch
def listing_neighbour_graph(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Build the exact k-NN graph of the priced listings. Rank 1 is the listing itself."""
    listings, search = _build_priced_listing_search(Tables(spark, data_dir), k)
    return search.graph(listings, "listing_id").drop(*SIZE_AND_ROOMS)


@releasing_scratch
def listing_neighbour_graph_approx(
    spark: SparkSession,
    data_dir: str,
    k: int = NEIGHBOURS,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Build a cheaper, approximate k-NN graph with guaranteed recall of at least ``min_recall``."""
    listings, search = _build_priced_listing_search(Tables(spark, data_dir), k)
    return search.approximate_graph(listings, "listing_id", min_recall).drop(
        *SIZE_AND_ROOMS
    )


@releasing_scratch
def history_neighbours(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Return the nearest neighbours by size and rooms for each listing a user has viewed."""
    tables = Tables(spark, data_dir)
    listings, search = _build_priced_listing_search(tables, k)
    viewed = materialize(browsed(tables["listing_views"], listings))
    return search.graph(viewed, "listing_id", spread_by="user_id").selectExpr(
        "user_id", "listing_id AS visited_id", "rank", "neighbour_id", "distance"
    )
