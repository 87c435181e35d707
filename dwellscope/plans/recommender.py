"""Hybrid recommender combining preference matches near a station with browsing history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from dwellscope.concurrency import run_concurrently
from dwellscope.functions.geo import is_valid_coordinate
from dwellscope.functions.numbers import rounded_sort_key
from dwellscope.operators.clustering.kmeans import Clustering
from dwellscope.operators.joins import join_lookup
from dwellscope.operators.ranking import top_k
from dwellscope.operators.similarity import (
    SCORE_DECIMALS,
    SimilaritySearch,
    similarity_sort_order,
)
from dwellscope.plans.browsing import browsed
from dwellscope.plans.cleaning import (
    AS_OF_YEAR,
    MEASURES,
    fit_imputation,
    fix_locations,
    impute,
    normalise_categories,
)
from dwellscope.plans.locations import (
    CENTRE,
    WIDE_CLUSTERS,
    fit_location_clusters,
    with_location_cluster,
)
from dwellscope.plans.preferences import (
    MATCHES_PER_REQUEST,
    PREFERENCE_COLUMNS,
    match_requests,
    load_banded_listings,
    with_bands,
)
from dwellscope.plans.surroundings import with_nearest_station
from dwellscope.sources.outputs import OutputWriter
from dwellscope.sources.tables import Tables
from dwellscope.workspace import materialize, releasing_scratch

CANDIDATES_PER_VIEWED_LISTING = 10

CATALOG_COLUMNS = (
    "listing_id",
    "property_type",
    "size_sqft",
    "price",
    "lat",
    "lng",
    "sales_type",
    "price_cat",
    "size_cat",
    "lease_cat",
    "num_beds",
    "num_baths",
)


def load_geolocated_listings(tables: Tables) -> DataFrame:
    """Load the listings that have valid coordinates after address fixes are applied.

    ``subzone`` keeps its original value because it is the lookup key for imputing years.
    """
    raw_listings = tables.spread("listings").withColumn("own_subzone", col("subzone"))
    geolocated = fix_locations(raw_listings, tables["address_fixes"]).where(
        is_valid_coordinate()
    )
    columns = [
        "listing_id",
        "property_type",
        "tenure",
        *MEASURES,
        "price",
        "lat",
        "lng",
    ]
    return geolocated.selectExpr(*columns, "own_subzone AS subzone")


def build_catalog(
    listings: DataFrame, lookups: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Impute missing values in geolocated listings, then derive bands from the result."""
    imputed = impute(normalise_categories(listings), lookups, as_of_year)
    return with_bands(imputed, as_of_year).select(*CATALOG_COLUMNS)


@dataclass(frozen=True)
class Recommender:
    """Top-``k`` listing recommender, fitted once and reused across requests.

    ``catalog`` includes each listing's location ``cluster``. ``search`` compares listings by
    cluster and by the preference columns of the request form.
    """

    catalog: DataFrame
    locations: Clustering
    search: SimilaritySearch
    k: int

    @classmethod
    def fit(
        cls,
        tables: Tables,
        k: int = MATCHES_PER_REQUEST,
        preference_columns: Sequence[str] = PREFERENCE_COLUMNS,
    ) -> Recommender:
        """Build the catalog, location clusters and similarity index."""
        geolocated, lookups = run_concurrently(
            tables.spark,
            lambda: materialize(load_geolocated_listings(tables)),
            lambda: fit_imputation(tables["listings"], OutputWriter(tables.spark)),
        )
        catalog, locations = run_concurrently(
            tables.spark,
            lambda: materialize(build_catalog(geolocated, lookups)),
            lambda: fit_location_clusters(geolocated, WIDE_CLUSTERS),
        )
        catalog = catalog.withColumn("cluster", locations.cluster())
        max_k = max(k, CANDIDATES_PER_VIEWED_LISTING)
        search = SimilaritySearch.over(
            catalog, "listing_id", ["cluster", *preference_columns], max_k
        )
        return cls(catalog, locations, search, k)

    def near_station(self, requests: DataFrame) -> DataFrame:
        """Return the top matches for each accepted request within its station's cluster."""
        search = self.search.narrowed(self.k, required=["cluster"])
        clustered_requests = with_location_cluster(requests, self.locations)
        return match_requests(clustered_requests, search, "cluster", *CENTRE)

    def like_browsed(self, views: DataFrame, best: int | None = None) -> DataFrame:
        """Return listings similar to any a user viewed, scored against their full view history."""
        search = self.search.narrowed(CANDIDATES_PER_VIEWED_LISTING)
        return _find_similar_to_viewed(views, self.catalog, search, best)

    def hybrid(self, requests: DataFrame, views: DataFrame) -> DataFrame:
        """Merge preference and history matches into the top ``k`` for each accepted request.

        A listing found by both keeps its higher score, and ``origin`` records that score's source.
        """
        request_clusters = with_location_cluster(requests, self.locations).selectExpr(
            "request_id", "user_id", "cluster AS station_cluster"
        )

        def get_history_candidates() -> DataFrame:
            users = requests.select("user_id").dropna().distinct()
            user_views = join_lookup(
                views, users, ["user_id"], "left_semi", spread_by=["view_id"]
            )
            user_views = materialize(user_views.select("user_id", "listing_id"))
            # Only a user's top k candidates can appear in the results for any of their requests.
            top_matches = self.like_browsed(user_views, best=self.k)
            top_matches = materialize(
                top_matches.select("user_id", "listing_id", "sim_score")
            )
            return join_lookup(
                request_clusters,
                top_matches,
                ["user_id"],
                "inner",
                spread_by=["request_id"],
            )

        preference_candidates, history_candidates = run_concurrently(
            requests.sparkSession,
            lambda: self.near_station(requests),
            get_history_candidates,
        )
        columns = ["request_id", "listing_id", "sim_score"]
        candidates = preference_candidates.selectExpr(
            *columns, "'preference' AS origin"
        ).union(history_candidates.selectExpr(*columns, "'history' AS origin"))
        # Ties go to "preference" because it sorts after "history".
        score_struct = struct(
            rounded_sort_key("sim_score", SCORE_DECIMALS), "origin", "sim_score"
        )
        deduplicated = (
            candidates.join(request_clusters, "request_id")
            .groupBy(*request_clusters.columns, "listing_id")
            .agg(F.max(score_struct).alias("best"))
            .select(
                *request_clusters.columns, "listing_id", "best.sim_score", "best.origin"
            )
        )
        return top_k(
            deduplicated,
            ["request_id"],
            _recommendation_sort_order(),
            self.k,
            rank="rank",
        )


def _recommendation_sort_order() -> list[Column]:
    return [similarity_sort_order(), col("listing_id")]


def _find_similar_to_viewed(
    views: DataFrame,
    listings: DataFrame,
    search: SimilaritySearch,
    best: int | None = None,
) -> DataFrame:
    profiles = listings.select("listing_id", *search.attributes)
    candidates = search.pool(
        browsed(views, profiles), "user_id", best, row_count=views.count()
    )
    return candidates.withColumnRenamed("match_id", "listing_id")


def _rank_per_user(candidates: DataFrame, *extra_columns: str) -> DataFrame:
    """Rank all candidates per user. Even a crawler has only a few per distinct listing profile."""
    rank = row_number().over(
        Window.partitionBy("user_id").orderBy(*_recommendation_sort_order())
    )
    return candidates.select(
        "user_id", "listing_id", "sim_score", rank.alias("rank"), *extra_columns
    )


def recommender_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendable listings with their bands and nearest metro station."""
    tables = Tables(spark, data_dir)
    lookups = fit_imputation(tables["listings"], OutputWriter(spark))
    catalog = build_catalog(load_geolocated_listings(tables), lookups)
    catalog = with_nearest_station(catalog, tables["amenities"])
    return catalog.select(*CATALOG_COLUMNS, "nearest_mrt_code", "nearest_mrt")


@releasing_scratch
def history_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings similar to those each user viewed, regardless of location."""
    tables = Tables(spark, data_dir)
    listings = materialize(
        load_banded_listings(tables).select("listing_id", *PREFERENCE_COLUMNS)
    )
    search = SimilaritySearch.over(
        listings, "listing_id", PREFERENCE_COLUMNS, CANDIDATES_PER_VIEWED_LISTING
    )
    return _rank_per_user(
        _find_similar_to_viewed(tables["listing_views"], listings, search)
    )


@releasing_scratch
def history_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings similar to those each user viewed, favouring the same location clusters."""
    tables = Tables(spark, data_dir)
    candidates = Recommender.fit(tables).like_browsed(tables["listing_views"])
    return _rank_per_user(candidates, "profile.cluster")
