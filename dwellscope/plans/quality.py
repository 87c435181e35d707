"""Data quality checks for invalid, implausible and duplicate listings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    nullif,
    rint,
    struct,
    to_json,
    try_divide,
    when,
)

from dwellscope.functions.categories import (
    LEASE_YEARS,
    normalize_property_type,
    normalize_tenure,
)
from dwellscope.functions.geo import is_valid_coordinate
from dwellscope.operators.quantiles import (
    count_values,
    cumulative_distribution,
    quantile,
)
from dwellscope.plans.cleaning import enrich, fix_locations
from dwellscope.sources.tables import Tables
from dwellscope.workspace import materialize

SQFT_PER_SQM = 10.7639
MAX_ROOMS = 10
# Beyond this factor, a value is closer (on a log scale) to a 10x error than to its peer median.
PLAUSIBLE_FACTOR = math.sqrt(10)
MIN_PEER_GROUP_SIZE = 5

# A reposted listing differs from the original only in these columns.
_POSTING_COLUMNS = ("listing_id", "property_details_url")


def find_quality_issues(listings: DataFrame, address_fixes: DataFrame) -> DataFrame:
    """Return one row per listing and ``problem`` that would break features, distances or training."""
    checks = {
        "no_property_type": col("property_type").isNull(),
        "unknown_tenure": ~normalize_tenure("tenure").isin(*LEASE_YEARS),
        "bad_size": ~_is_positive("size_sqft"),
        "no_rooms": col("num_beds") + col("num_baths") == 0,
        "bad_point": ~is_valid_coordinate(),
    }
    if "price" in listings.columns:
        checks["bad_price"] = ~_is_positive("price")
    failed_checks = array(
        *(when(condition, name) for name, condition in checks.items())
    )
    issues = fix_locations(listings, address_fixes).select(
        "listing_id", explode(failed_checks).alias("problem")
    )
    return issues.dropna()


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate reposted listings, keeping the lowest ``listing_id`` and counting ``copies``."""
    dedup_columns = [name for name in listings.columns if name not in _POSTING_COLUMNS]
    return listings.groupBy(*dedup_columns).agg(
        F.min("listing_id").alias("listing_id"), count("*").alias("copies")
    )


def repair_or_remove(listings: DataFrame) -> DataFrame:
    """Clean priced listings for training, recording any corrections in ``repairs``.

    Size is compared with the median for the same property type and bedroom count, and price per
    square foot with the median for the same property type and planning area. Outliers explained
    by a size in square metres or an extra zero are corrected. Listings with any other outlying,
    null or non-positive size or price are dropped. Invalid room counts are set to null for later
    imputation. Outlier checks are skipped when the peer group is too small.
    """
    property_type = normalize_property_type("property_type")
    priced = listings.where(
        _is_positive("price") & _is_positive("size_sqft")
    ).withColumns(
        {
            "size_peers": to_json(struct(property_type.alias("type"), "num_beds")),
            "rate_peers": to_json(struct(property_type.alias("type"), "planning_area")),
        }
    )
    medians = _peer_medians(priced)
    for measure in ("size", "rate"):
        lookup = medians.where(col("measure") == measure).drop("measure")
        join_key = f"{measure}_peers"
        priced = enrich(priced, lookup.toDF(join_key, f"usual_{measure}"), join_key)

    size_ratio = col("size_sqft") / col("usual_size")
    size_checked = priced.withColumn(
        "size_scale", _repair_scale(size_ratio, SQFT_PER_SQM, 0.1)
    )
    corrected_size = when(
        col("size_scale") != 1, rint(col("size_sqft") * col("size_scale"))
    )
    size_checked = size_checked.withColumn(
        "size_sqft", coalesce(corrected_size.try_cast("long"), "size_sqft")
    )
    rate_ratio = try_divide(try_divide("price", "size_sqft"), "usual_rate")
    price_checked = size_checked.withColumn(
        "price_scale", _repair_scale(rate_ratio, 0.1)
    )

    beds = col("num_beds")
    baths = col("num_baths")
    has_invalid_rooms = (
        ~beds.between(0, MAX_ROOMS) | ~baths.between(0, MAX_ROOMS) | (beds + baths == 0)
    )
    repairs = concat_ws(
        ",",
        when(col("size_scale") > 1, "size_in_square_metres"),
        when(col("size_scale") < 1, "size_tenfold"),
        when(col("price_scale") < 1, "price_tenfold"),
        when(has_invalid_rooms, "impossible_rooms"),
    )
    repaired_columns = {
        "price": col("price") / (1 / col("price_scale")),
        "num_beds": when(has_invalid_rooms, None).otherwise(beds),
        "num_baths": when(has_invalid_rooms, None).otherwise(baths),
        "repairs": nullif(repairs, lit("")),
    }
    valid_listings = price_checked.dropna(subset=["size_scale", "price_scale"])
    return valid_listings.withColumns(repaired_columns).select(
        *listings.columns, "repairs"
    )


def _peer_medians(priced: DataFrame) -> DataFrame:
    keys = ["measure", "peers"]
    unpivoted = priced.selectExpr(
        "stack(2, 'size', size_peers, double(size_sqft), 'rate', rate_peers, price / size_sqft)"
    )
    return materialize(
        cumulative_distribution(
            count_values(unpivoted.toDF(*keys, "value"), keys), keys
        )
        .where(col("total_weight") >= MIN_PEER_GROUP_SIZE)
        .groupBy(*keys)
        .agg(quantile(0.5).alias("median"))
    )


def _repair_scale(ratio: Column, *scales: float) -> Column:
    """Return 1 for a null or plausible ratio, else the first scale making it plausible, or null."""
    scale = when(ratio.isNull(), 1.0)
    for candidate in (1.0, *scales):
        is_plausible = (ratio * candidate).between(
            1 / PLAUSIBLE_FACTOR, PLAUSIBLE_FACTOR
        )
        scale = scale.when(is_plausible, candidate)
    return scale


def _is_positive(column_name: str) -> Column:
    return coalesce(col(column_name) > 0, lit(False))


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality issues for all priced and unpriced listings. Valid listings are omitted."""
    tables = Tables(spark, data_dir)
    return tables.per_listing_source(
        lambda df: find_quality_issues(df, tables["address_fixes"])
    )


def distinct_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated priced listings with the number of times each was posted."""
    deduplicated = deduplicate_listings(Tables(spark, data_dir)["listings"])
    return deduplicated.select("listing_id", "copies", "address", "price")


def remove_dirty_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair or drop priced listings with implausible prices, sizes or room counts."""
    return repair_or_remove(Tables(spark, data_dir)["listings"])
