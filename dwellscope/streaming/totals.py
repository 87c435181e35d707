"""Streaming aggregations. Each reuses the logic of the corresponding batch query.

No watermark is set, so late-arriving rows are always included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellscope.operators.joins import prune_lookup
from dwellscope.plans.browsing import HISTORY_KEY, summarise_views
from dwellscope.plans.cleaning import fix_locations
from dwellscope.plans.coverage import (
    AREA_COUNTS_SCHEMA,
    HOSPITAL_STUDY,
    CoverageStudy,
    count_by_area,
    with_percentage,
)
from dwellscope.plans.lookups import (
    GROUP_KEY,
    GROUP_MEANS_COLUMNS,
    GROUP_SUMS_SCHEMA,
    group_sums,
    with_means,
)
from dwellscope.sources.outputs import OutputWriter
from dwellscope.sources.tables import Tables
from dwellscope.streaming.sinks import (
    AVAILABLE_NOW,
    TriggerConfig,
    RunningSums,
    upsert_stream,
)


def browsing_history_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each user's set of viewed listings as view events arrive."""
    tables = Tables(spark, input_dir)
    outputs = OutputWriter(spark, output_dir)
    history_df = summarise_views(tables.stream("listing_views", pace.files_per_batch))
    return upsert_stream(history_df, HISTORY_KEY, outputs, "browsing_history", pace)


def group_lookups_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the mean price and size per subzone and planning area as priced listings arrive."""
    tables = Tables(spark, input_dir)
    outputs = OutputWriter(spark, output_dir)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return group_sums(
            _fix_batch_locations(batch_df, tables), ("subzone", "planning_area")
        )

    listings_df = tables.stream("listings", pace.files_per_batch)
    running_sums = RunningSums(
        GROUP_SUMS_SCHEMA, GROUP_KEY, aggregate_batch, with_means
    )
    return running_sums.follow(listings_df, outputs, "group_lookups", pace).select(
        *GROUP_MEANS_COLUMNS
    )


def hospital_coverage_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: CoverageStudy = HOSPITAL_STUDY,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each planning area's hospital coverage as listings arrive."""
    tables = Tables(spark, input_dir)
    outputs = OutputWriter(spark, output_dir)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return count_by_area(
            study.flag(_fix_batch_locations(batch_df, tables), tables["hospitals"])
        )

    listings_df = tables.stream("listings", pace.files_per_batch)
    running_sums = RunningSums(
        AREA_COUNTS_SCHEMA, ["planning_area"], aggregate_batch, with_percentage
    )
    return running_sums.follow(listings_df, outputs, "hospital_coverage", pace)


def _fix_batch_locations(batch_df: DataFrame, tables: Tables) -> DataFrame:
    return fix_locations(
        batch_df, prune_lookup(batch_df, tables["address_fixes"], "address")
    )
