"""Match search preferences to listings by cosine similarity of their banded attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lower, struct, when

from dwellscope.functions.bands import (
    LEASE_BANDS,
    PRICE_BANDS,
    SALES_TYPES,
    SIZE_BANDS,
    lease_band,
    sales_type,
)
from dwellscope.functions.geo import is_valid_coordinate
from dwellscope.operators.encoding import one_hot
from dwellscope.operators.joins import join_lookup
from dwellscope.operators.similarity import SimilaritySearch
from dwellscope.plans.cleaning import AS_OF_YEAR, normalise_categories
from dwellscope.sources.tables import Tables
from dwellscope.workspace import releasing_scratch

MATCHES_PER_REQUEST = 5
SIMILAR_LISTINGS = 10
STATION_KINDS = ("mrt", "lrt")
OK, UNKNOWN_STATION = "ok", "unknown_station"

# The search form fields, each with its choices in display order.
FORM_CHOICES = {
    "sales_type": SALES_TYPES,
    "price_cat": PRICE_BANDS.labels,
    "size_cat": SIZE_BANDS.labels,
    "num_beds": range(1, 11),
    "num_baths": range(1, 11),
    "lease_cat": LEASE_BANDS.labels,
}
PREFERENCE_COLUMNS = tuple(FORM_CHOICES)


def with_bands(listings: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Add the sales type and price, size and lease bands. Expects normalised property types."""
    return listings.withColumns(
        {
            "sales_type": sales_type("built_year", as_of_year),
            "price_cat": PRICE_BANDS.of("price"),
            "size_cat": SIZE_BANDS.of("size_sqft"),
            "lease_cat": lease_band("property_type", "built_year", as_of_year),
        }
    )


def load_banded_listings(tables: Tables) -> DataFrame:
    """Load the raw priced listings, normalise their categories and add their bands."""
    return with_bands(normalise_categories(tables.spread("listings")))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate search requests, which may be delivered more than once."""
    return requests.select(
        "request_id", "user_id", "station_name", *PREFERENCE_COLUMNS
    ).distinct()


def resolve_stations(requests: DataFrame, amenities: DataFrame) -> DataFrame:
    """Add the ``amenity_id`` and coordinates of each request's station, plus a ``status``.

    Names are matched case-insensitively, and duplicate names resolve to the lowest id. A request
    with an unknown station is flagged without affecting the other requests.
    """
    stations = (
        amenities.where(col("kind").isin(*STATION_KINDS) & is_valid_coordinate())
        .groupBy(lower("name").alias("station_key"))
        .agg(F.min(struct("amenity_id", "lat", "lng")).alias("station"))
    )
    keyed_requests = requests.withColumn("station_key", lower("station_name"))
    status = (
        when(col("station").isNull(), UNKNOWN_STATION).otherwise(OK).alias("status")
    )
    resolved_requests = join_lookup(
        keyed_requests, stations, ["station_key"], spread_by=["request_id"]
    )
    return resolved_requests.select(*requests.columns, status, "station.*")


def filter_accepted_requests(resolved_requests: DataFrame) -> DataFrame:
    """Return the resolved requests with a known station."""
    return resolved_requests.where(col("status") == OK)


def filter_rejected_requests(resolved_requests: DataFrame) -> DataFrame:
    """Return the resolved requests with an unknown station, including the submitted name."""
    return resolved_requests.where(col("status") != OK).select(
        "request_id", "user_id", "station_name"
    )


def match_requests(
    requests: DataFrame, search: SimilaritySearch, *extra_columns: str
) -> DataFrame:
    """Return the ranked matches for each request, passing through ``extra_columns``."""
    matches = search.join(requests, "request_id").withColumnRenamed(
        "match_id", "listing_id"
    )
    return matches.select(
        "request_id", "rank", "listing_id", "sim_score", *extra_columns
    )


def listing_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced listing's bands and room counts, as used on the search form."""
    return load_banded_listings(Tables(spark, data_dir)).select(
        "listing_id",
        "sales_type",
        "price_cat",
        "size_cat",
        "lease_cat",
        "num_beds",
        "num_baths",
    )


def resolve_request_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station lookup status, id and coordinates for each search request."""
    tables = Tables(spark, data_dir)
    requests = tables["search_requests"].select("request_id", "station_name").distinct()
    return resolve_stations(requests, tables["amenities"]).drop("station_name")


def preference_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode listings and search requests over the same search form choices."""
    tables = Tables(spark, data_dir)
    listings = load_banded_listings(tables).selectExpr(
        "'listings'", "listing_id", *PREFERENCE_COLUMNS
    )
    requests = deduplicate_requests(tables["search_requests"])
    requests = requests.selectExpr(
        "'search_requests'", "request_id", *PREFERENCE_COLUMNS
    )
    flags = concat(*(one_hot(name, choices) for name, choices in FORM_CHOICES.items()))
    combined = listings.union(requests).toDF("source", "row_id", *PREFERENCE_COLUMNS)
    return combined.select("source", "row_id", flags.alias("flags"))


@releasing_scratch
def preference_matches(
    spark: SparkSession, data_dir: str, k: int = MATCHES_PER_REQUEST
) -> DataFrame:
    """Return the top ``k`` listings for each search request's preferences, ignoring location."""
    tables = Tables(spark, data_dir)
    search = SimilaritySearch.over(
        load_banded_listings(tables), "listing_id", PREFERENCE_COLUMNS, k
    )
    return match_requests(deduplicate_requests(tables["search_requests"]), search)


@releasing_scratch
def similar_listings_cosine(
    spark: SparkSession, data_dir: str, k: int = SIMILAR_LISTINGS
) -> DataFrame:
    """Return each listing's ``k`` most similar listings by bands and rooms, excluding itself."""
    listings = load_banded_listings(Tables(spark, data_dir)).select(
        "listing_id", *PREFERENCE_COLUMNS
    )
    search = SimilaritySearch.over(listings, "listing_id", PREFERENCE_COLUMNS, k + 1)
    matches = search.join_others(listings, "listing_id")
    return matches.selectExpr(
        "listing_id", "rank", "match_id AS similar_id", "sim_score"
    )
