"""Jobs that geocode care facilities and compute their coverage by area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dwellscope.functions.geo import is_valid_coordinate
from dwellscope.operators.ranking import rank_report
from dwellscope.plans.cleaning import load_corrected_listings
from dwellscope.plans.coverage import (
    HOSPITAL_STUDY,
    RADIUS,
    CoverageStudy,
    coverage_by_area,
    summarise_uncovered,
    with_coverage,
)
from dwellscope.plans.directory import FOUND, geocode_entries
from dwellscope.sources.outputs import OutputWriter
from dwellscope.sources.tables import Tables
from dwellscope.workspace import materialize, releasing_scratch

# Placeholder for a missing coordinate in a facility list.
MISSING_COORDINATE = "Not Found"


@releasing_scratch
def geocode_facility_directory(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract facility names from stored pages and add coordinates from stored geocoder responses.

    Writes ``facilities`` as CSV, in the same format as the hospital list.
    """
    entries = _build_geocoded_entries(Tables(spark, input_dir))
    facilities = entries.selectExpr("name", "string(lat)", "string(lng)").fillna(
        MISSING_COORDINATE
    )
    OutputWriter(spark, output_dir).csv("facilities", facilities)
    return entries


@releasing_scratch
def hospital_coverage_by_area(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: CoverageStudy = HOSPITAL_STUDY,
) -> DataFrame:
    """Rank planning areas by the percentage of listings within a hospital's coverage radius.

    Writes a 0/1 flag per listing to ``coverage_flags``. Reports the ranking, the overall
    uncovered share and the hospitals that still lack valid coordinates.
    """
    tables = Tables(spark, input_dir)
    writer = OutputWriter(spark, output_dir)
    hospitals = study.repair(tables["hospitals"])
    flagged = with_coverage(load_corrected_listings(tables), hospitals, study.radius)
    flags = writer.table(
        "coverage_flags",
        flagged.select("listing_id", "lat", "lng", "planning_area", "coverage"),
    )
    ranking = rank_report(coverage_by_area(flags), "percentage", "planning_area")
    writer.reports(
        coverage_by_area=ranking,
        uncovered_share=summarise_uncovered(flags),
        unlocated_hospitals=hospitals.where(~is_valid_coordinate())
        .select("name")
        .distinct(),
    )
    return ranking


@releasing_scratch
def directory_coverage_by_area(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    radius: float = RADIUS,
) -> DataFrame:
    """Compute the percentage of listings per area within ``radius`` of a care directory facility.

    Reports coverage by area and the facilities that could not be geocoded.
    """
    tables = Tables(spark, input_dir)
    writer = OutputWriter(spark, output_dir)
    entries = _build_geocoded_entries(tables)
    area_coverage = materialize(
        coverage_by_area(
            with_coverage(load_corrected_listings(tables), entries, radius)
        )
    )
    unlocated = (
        entries.where(col("status") != FOUND).select("name", "status").distinct()
    )
    writer.reports(
        directory_coverage_by_area=area_coverage, unlocated_facilities=unlocated
    )
    return area_coverage


def _build_geocoded_entries(tables: Tables) -> DataFrame:
    return materialize(
        geocode_entries(tables["directory_pages"], tables["geocoder_responses"])
    )
