"""User browsing history derived from listing view events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from dwellscope.operators.joins import join_lookup
from dwellscope.sizing import repartition_if_large
from dwellscope.sources.tables import Tables

HISTORY_KEY = ["user_id", "listing_id"]


def summarise_views(views: DataFrame) -> DataFrame:
    """Aggregate the view count and first and last view times per signed-in user and listing.

    Redelivered events are deduplicated by ``view_id``. ``views`` may be a streaming DataFrame.
    """
    return (
        views.select("view_id", *HISTORY_KEY, "viewed_at")
        .dropna(subset=HISTORY_KEY)
        .dropDuplicates(["view_id"])
        .groupBy(*HISTORY_KEY)
        .agg(
            count("*").alias("view_count"),
            F.min("viewed_at").alias("first_viewed_at"),
            F.max("viewed_at").alias("last_viewed_at"),
        )
    )


def browsed(views: DataFrame, listings: DataFrame) -> DataFrame:
    """Join each listing to the distinct signed-in users (``user_id``) who viewed it."""
    pairs = views.select(*HISTORY_KEY).dropna()
    view_count = views.count()
    distinct_pairs = repartition_if_large(pairs, view_count, *HISTORY_KEY).distinct()
    total_rows = view_count + listings.count()
    return join_lookup(
        distinct_pairs,
        listings,
        ["listing_id"],
        "inner",
        spread_by=["user_id"],
        row_count=total_rows,
    )


def browsing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings each user has viewed, with view counts and timestamps."""
    return summarise_views(Tables(spark, data_dir)["listing_views"])
