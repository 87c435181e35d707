"""Coverage analysis: listings within a given radius of a hospital or other facility."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    when,
)

from dwellscope.functions.geo import is_valid_coordinate
from dwellscope.functions.numbers import parse_decimal, percentage
from dwellscope.operators.encoding import MAX_VOCABULARY_SIZE, fit_vocabularies
from dwellscope.operators.proximity import with_facility_distance
from dwellscope.plans.cleaning import load_corrected_listings
from dwellscope.sources.schemas import DOUBLE, LONG, TEXT, schema
from dwellscope.sources.tables import Tables, literal_table

RADIUS = 3000
AMENITY_RADII = (500, 1000, 3000)
CENSUS_YEAR = 2020

AREA_COUNTS_SCHEMA = schema(planning_area=TEXT, listing_count=LONG, covered_count=LONG)


@dataclass(frozen=True)
class CoverageStudy:
    """Hospital coverage settings: the radius in Web Mercator units and source data corrections.

    ``patches`` holds coordinate overrides for hospitals that failed to geocode. ``exclusions``
    lists entries that aren't general hospitals.
    """

    radius: float = RADIUS
    patches: Mapping[str, tuple[float, float]] = field(
        default_factory=lambda: {"QUENDRIL HOSPITAL": (1.4, 163.68)}
    )
    exclusions: Sequence[str] = ("ORVANETH INSTITUTE",)

    def repair(self, hospitals: DataFrame) -> DataFrame:
        """Apply exclusions and overrides to raw hospitals, and parse their string coordinates."""
        overrides = literal_table(
            hospitals.sparkSession,
            [(name, *point) for name, point in self.patches.items()],
            schema(name=TEXT, patch_lat=DOUBLE, patch_lng=DOUBLE),
        )
        general_hospitals = hospitals.where(~col("name").isin(*self.exclusions))
        return general_hospitals.join(broadcast(overrides), "name", "left").select(
            "name",
            coalesce("patch_lat", parse_decimal("lat")).alias("lat"),
            coalesce("patch_lng", parse_decimal("lng")).alias("lng"),
        )

    def flag(self, listings: DataFrame, hospitals: DataFrame) -> DataFrame:
        """Add the ``coverage`` flag to listings with coordinates, given the raw hospital table."""
        return with_coverage(listings, self.repair(hospitals), self.radius)


HOSPITAL_STUDY = CoverageStudy()


def with_coverage(
    listings: DataFrame, facilities: DataFrame, radius: float
) -> DataFrame:
    """Add ``coverage``: 1 if a facility is strictly within ``radius`` of the listing, else 0."""
    with_distance = with_facility_distance(
        listings, facilities, radius, spread_by=["listing_id"], near_enough=radius
    )
    is_covered = col("facility_distance").isNotNull().cast("int")
    return with_distance.withColumn("coverage", is_covered).drop("facility_distance")


def count_by_area(flagged: DataFrame) -> DataFrame:
    """Count total and covered listings per planning area."""
    return (
        flagged.dropna(subset=["planning_area"])
        .groupBy("planning_area")
        .agg(
            count("*").alias("listing_count"), F.sum("coverage").alias("covered_count")
        )
    )


def with_percentage(counts: DataFrame) -> DataFrame:
    """Add the ``percentage`` of listings that are covered."""
    return counts.withColumn(
        "percentage", percentage("covered_count", "listing_count", decimals=2)
    )


def coverage_by_area(flagged: DataFrame) -> DataFrame:
    """Compute the listing count, covered count and coverage percentage per planning area."""
    return with_percentage(count_by_area(flagged))


def summarise_uncovered(flagged: DataFrame) -> DataFrame:
    """Return a one-row summary of uncovered listings and how many lack valid coordinates."""
    return flagged.agg(
        count("*").alias("listing_count"),
        count_if(col("coverage") == 0).alias("uncovered_count"),
        count_if(~is_valid_coordinate()).alias("unlocated_count"),
    ).withColumn(
        "uncovered_pct", percentage("uncovered_count", "listing_count", decimals=2)
    )


def coverage_by_kind(
    listings: DataFrame,
    amenities: DataFrame,
    radii: Sequence[int],
    max_kinds: int = MAX_VOCABULARY_SIZE,
) -> DataFrame:
    """Compute coverage per planning area, amenity kind and radius.

    Distance is computed once per distinct point and kind, then reused for all radii.
    """
    kinds = lit(fit_vocabularies(amenities, ["kind"], max_kinds)["kind"]).cast(
        "array<string>"
    )
    location_key = ["planning_area", "lat", "lng"]
    point_counts = (
        listings.dropna(subset=["planning_area"]).groupBy(*location_key).count()
    )
    with_distance = with_facility_distance(
        point_counts.withColumn("kind", explode(kinds)),
        amenities,
        max(radii),
        by=["kind"],
        spread_by=location_key,
        near_enough=min(radii),
    )
    covered_count = when(
        col("facility_distance") < col("radius"), col("count")
    ).otherwise(0)
    return (
        with_distance.withColumn("radius", explode(lit(list(radii))))
        .groupBy("planning_area", "kind", "radius")
        .agg(
            F.sum("count").alias("listing_count"),
            F.sum(covered_count).alias("covered_count"),
        )
        .transform(with_percentage)
    )


def _load_listings_with_coverage(tables: Tables) -> DataFrame:
    return HOSPITAL_STUDY.flag(load_corrected_listings(tables), tables["hospitals"])


def hospital_coverage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every priced listing with a 0/1 flag for a hospital within 3 km."""
    flagged = _load_listings_with_coverage(Tables(spark, data_dir))
    return flagged.select("listing_id", "planning_area", "coverage")


def uncovered_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with no hospital in range, including those without valid coordinates."""
    uncovered = _load_listings_with_coverage(Tables(spark, data_dir)).where(
        col("coverage") == 0
    )
    coordinates = [
        when(is_valid_coordinate(), col(axis)).alias(axis) for axis in ("lat", "lng")
    ]
    return uncovered.select("listing_id", *coordinates)


def uncovered_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of listings with no hospital within 3 km."""
    return summarise_uncovered(_load_listings_with_coverage(Tables(spark, data_dir)))


def uncovered_town_population(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Estimate residents outside hospital range per town, assuming the listings' distribution."""
    tables = Tables(spark, data_dir)
    towns = tables["town_population"].where(
        (col("financial_year") == year) & (col("town_or_estate") != "Total")
    )
    area_coverage = coverage_by_area(_load_listings_with_coverage(tables))
    uncovered_count = col("listing_count") - col("covered_count")
    uncovered_residents = (
        col("population").cast("double") * uncovered_count / col("listing_count")
    )
    return towns.join(
        area_coverage, lower("town_or_estate") == col("planning_area"), "left"
    ).select(
        "town_or_estate",
        "population",
        "listing_count",
        uncovered_count.alias("uncovered_count"),
        uncovered_residents.alias("uncovered_residents"),
    )


def amenity_coverage_by_area(
    spark: SparkSession, data_dir: str, max_kinds: int = MAX_VOCABULARY_SIZE
) -> DataFrame:
    """Compute per-area coverage for stations, malls, centres and schools at three radii."""
    tables = Tables(spark, data_dir)
    return coverage_by_kind(
        load_corrected_listings(tables), tables["amenities"], AMENITY_RADII, max_kinds
    )
