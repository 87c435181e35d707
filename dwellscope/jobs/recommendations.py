"""Batch jobs that generate recommendations for search requests and viewed listings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dwellscope.concurrency import run_concurrently
from dwellscope.jobs.features import FeatureTables
from dwellscope.operators.joins import join_lookup
from dwellscope.plans.cleaning import clean, fit_imputation
from dwellscope.plans.lookalikes import NEIGHBOURS, find_similar_in_cluster
from dwellscope.plans.preferences import (
    MATCHES_PER_REQUEST,
    PREFERENCE_COLUMNS,
    filter_accepted_requests,
    deduplicate_requests,
    filter_rejected_requests,
    resolve_stations,
)
from dwellscope.plans.recommender import Recommender
from dwellscope.plans.rules import (
    DEFAULT_THRESHOLDS,
    AssociationRuleModel,
    RuleThresholds,
)
from dwellscope.plans.surroundings import with_nearest_station
from dwellscope.sources.outputs import OutputWriter
from dwellscope.sources.tables import Tables
from dwellscope.workspace import materialize, releasing_scratch

RULE_LIST_LENGTH = 3

# Display columns for a recommended listing, by source: raw, cleaned and catalogue.
_RAW_COLUMNS = ("title", "address", "property_name")
_CLEANED_COLUMNS = (
    "property_type",
    "tenure",
    "built_year",
    "num_beds",
    "num_baths",
    "size_sqft",
    "price",
)
_CATALOGUE_COLUMNS = ("sales_type", "price_cat", "size_cat", "lease_cat", "nearest_mrt")


@dataclass(frozen=True)
class RecommendationLimits:
    """Maximum number of listings that each of the three recommenders returns per query."""

    hybrid: int = MATCHES_PER_REQUEST
    nearby: int = NEIGHBOURS
    rules: int = RULE_LIST_LENGTH


DEFAULT_LIMITS = RecommendationLimits()


@releasing_scratch
def hybrid_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = MATCHES_PER_REQUEST,
    wishes: Sequence[str] = PREFERENCE_COLUMNS,
) -> DataFrame:
    """Recommend listings for each search request using station proximity and browsing history.

    Writes ``catalog`` and ``hybrid_recommendations``, and reports requests with an unknown
    station.
    """
    tables = Tables(spark, input_dir)
    writer = OutputWriter(spark, output_dir)
    recommender, requests = _build_recommender_and_requests(tables, writer, k, wishes)
    amenities = tables["amenities"]
    catalog, recommendations = run_concurrently(
        spark,
        lambda: writer.table(
            "catalog", with_nearest_station(recommender.catalog, amenities)
        ),
        lambda: recommender.hybrid(requests, tables["listing_views"]),
    )
    details = catalog.selectExpr(
        "listing_id", "cluster AS listing_cluster", "nearest_mrt"
    )
    result = join_lookup(
        recommendations, details, ["listing_id"], spread_by=["request_id"]
    ).select(
        "request_id",
        "rank",
        "user_id",
        "listing_id",
        "sim_score",
        "origin",
        "station_cluster",
        "listing_cluster",
        "nearest_mrt",
    )
    return writer.table("hybrid_recommendations", result)


@releasing_scratch
def new_user_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = MATCHES_PER_REQUEST,
    wishes: Sequence[str] = PREFERENCE_COLUMNS,
) -> DataFrame:
    """Recommend the best matches for each search request within its station's location cluster.

    Writes ``new_user_recommendations`` and reports requests with an unknown station.
    """
    writer = OutputWriter(spark, output_dir)
    recommender, requests = _build_recommender_and_requests(
        Tables(spark, input_dir), writer, k, wishes
    )
    return writer.table("new_user_recommendations", recommender.near_station(requests))


@releasing_scratch
def nearby_similar_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Find each unpriced listing's nearest priced neighbours in its cluster, by size and rooms.

    Writes ``nearby_similar_recommendations``.
    """
    features = FeatureTables(Tables(spark, input_dir), features_dir)
    recommendations = find_similar_in_cluster(features.scoring(), features.training, k)
    return OutputWriter(spark, output_dir).table(
        "nearby_similar_recommendations", recommendations
    )


@releasing_scratch
def rule_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
    k: int = RULE_LIST_LENGTH,
) -> DataFrame:
    """Mine association rules on listing attributes and recommend listings for each viewed listing.

    Writes ``rule_recommendations`` and reports the rules with two antecedents by ascending lift.
    """
    tables = Tables(spark, input_dir)
    writer = OutputWriter(spark, output_dir)
    model = AssociationRuleModel.mine(
        FeatureTables(tables, features_dir).training, thresholds
    )
    writer.reports(
        rules=model.readable().where("lhs_size = 2").orderBy("lift", "lhs", "rhs")
    )
    return writer.table(
        "rule_recommendations", model.recommend(tables["listing_views"], k)
    )


@releasing_scratch
def recommendations_with_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
    lengths: RecommendationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run all three recommenders and enrich their results with listing details.

    For ``hybrid``, ``query_id`` is a request id and ``score`` is a similarity. For ``nearby`` and
    ``rules``, ``query_id`` is a viewed listing id and ``score`` is a distance or null, respectively.
    Writes ``recommendations_with_listings`` alongside the hybrid job's tables and report.
    """
    tables = Tables(spark, input_dir)
    writer = OutputWriter(spark, output_dir)

    def recommend_for_requests() -> DataFrame:
        hybrid = hybrid_recommendations(spark, input_dir, writer.folder, lengths.hybrid)
        return hybrid.selectExpr(
            "'hybrid'", "request_id", "listing_id", "rank", "sim_score"
        )

    def recommend_for_views() -> DataFrame:
        features = FeatureTables(tables, features_dir)
        nearby_recs, rule_recs = run_concurrently(
            spark,
            lambda: find_similar_in_cluster(
                features.scoring(), features.training, lengths.nearby
            ),
            lambda: AssociationRuleModel.mine(features.training).recommend(
                views, lengths.rules
            ),
        )
        return nearby_recs.selectExpr(
            "'nearby'", "viewed_id", "listing_id", "rank", "distance"
        ).union(
            rule_recs.selectExpr(
                "'rules'", "viewed_id", "listing_id", "rank", "double(NULL)"
            )
        )

    listings = tables["listings"]
    views = tables["listing_views"]
    request_recs, view_recs, imputation = run_concurrently(
        spark,
        recommend_for_requests,
        recommend_for_views,
        lambda: fit_imputation(listings, OutputWriter(spark)),
    )
    recommendations = request_recs.union(view_recs).toDF(
        "recommender", "query_id", "listing_id", "rank", "score"
    )
    display_columns = [*_RAW_COLUMNS, *_CLEANED_COLUMNS, "lat", "lng"]
    cleaned = clean(listings, tables["address_fixes"], imputation).select(
        "listing_id", *display_columns
    )
    catalog = spark.read.parquet(writer.path("catalog")).select(
        "listing_id", *_CATALOGUE_COLUMNS
    )
    details = materialize(cleaned.join(catalog, "listing_id", "left"))
    joined = join_lookup(
        recommendations, details, ["listing_id"], spread_by=["query_id"]
    )
    result = joined.select(
        *recommendations.columns, *display_columns, *_CATALOGUE_COLUMNS
    )
    return writer.table("recommendations_with_listings", result)


def _build_recommender_and_requests(
    tables: Tables, writer: OutputWriter, k: int, wishes: Sequence[str]
) -> tuple[Recommender, DataFrame]:
    def validate_requests() -> DataFrame:
        requests = deduplicate_requests(tables["search_requests"])
        resolved = materialize(resolve_stations(requests, tables["amenities"]))
        writer.reports(unknown_stations=filter_rejected_requests(resolved))
        return filter_accepted_requests(resolved)

    recommender, requests = run_concurrently(
        tables.spark, lambda: Recommender.fit(tables, k, wishes), validate_requests
    )
    return recommender, requests
