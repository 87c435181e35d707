"""Nearest-neighbour lookups from listings to stations, shops, schools and care facilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from dwellscope.operators.nearest_site import with_nearest_sites
from dwellscope.operators.profiling import describe
from dwellscope.plans.cleaning import fix_locations, load_corrected_listings
from dwellscope.plans.directory import load_geocoded_facilities
from dwellscope.sources.batch_table import BatchTable
from dwellscope.sources.schemas import DOUBLE, LONG, TEXT, schema
from dwellscope.sources.tables import Tables
from dwellscope.workspace import materialize, releasing_scratch, scratch_path

METRO = "mrt"
AMENITY_KINDS = (
    METRO,
    "mall",
    "commercial_centre",
    "primary_school",
    "secondary_school",
)
DISTANCE_COLUMNS = {kind: f"dist_meters_to_nearest_{kind}" for kind in AMENITY_KINDS}

STATION_TABLE_SCHEMA = schema(
    source=TEXT,
    listing_id=LONG,
    lat=DOUBLE,
    lng=DOUBLE,
    nearest_mrt_code=TEXT,
    dist_meters_to_nearest_mrt=DOUBLE,
    action=TEXT,
)
STATION_TABLE_KEY = ["source", "listing_id"]


def nearest_amenities(listings: DataFrame, amenities: DataFrame) -> DataFrame:
    """Return each listing's nearest amenity of each kind and its distance in metres.

    Stations are identified by code and line, other amenities by ID.
    """
    sites = amenities.select("kind", "lat", "lng", "amenity_id", "code", "line")
    columns = []
    for kind, distance_column in DISTANCE_COLUMNS.items():
        suffixes = (
            {"code": "code", "line": "line"} if kind == METRO else {"amenity_id": "id"}
        )
        columns.append(f"nearest_{kind}.metres AS {distance_column}")
        columns += [
            f"nearest_{kind}.site.{field} AS nearest_{kind}_{suffix}"
            for field, suffix in suffixes.items()
        ]
    points = listings.select("listing_id", "lat", "lng")
    nearest = with_nearest_sites(
        points, sites, AMENITY_KINDS, "amenity_id", "listing_id"
    )
    return nearest.selectExpr("listing_id", *columns)


def summarise_distances(distances: DataFrame) -> DataFrame:
    """Return count, mean, stddev, quartiles and range for each ``nearest_amenities`` distance."""
    return describe(distances, list(DISTANCE_COLUMNS.values()))


def with_nearest_station(listings: DataFrame, amenities: DataFrame) -> DataFrame:
    """Add the code, name (``nearest_mrt``) and distance of the nearest metro station."""
    sites = amenities.select("kind", "lat", "lng", "amenity_id", "code", "name")
    return with_nearest_sites(
        listings, sites, [METRO], "amenity_id", "listing_id"
    ).withColumns(
        {
            "nearest_mrt_code": col("nearest_mrt.site.code"),
            "nearest_mrt": col("nearest_mrt.site.name"),
            DISTANCE_COLUMNS[METRO]: col("nearest_mrt.metres"),
        }
    )


def refresh_stations(
    station_table: BatchTable, listings: DataFrame, amenities: DataFrame
) -> None:
    """Upsert nearest stations, searching only for listings that are new or changed coordinates.

    ``station_table`` uses ``STATION_TABLE_SCHEMA``. ``listings`` must have ``source``,
    ``listing_id`` and the current coordinates. ``action`` is ``kept`` for rows unchanged since the
    initial load, otherwise ``inserted`` or ``updated``. The refresh is idempotent and safe to
    retry after a failure.
    """
    points = listings.select(*STATION_TABLE_KEY, "lat", "lng")
    if station_table.batches():
        existing = station_table.read().select(
            *STATION_TABLE_KEY, struct("lat", "lng").alias("before")
        )
        location_changed = expr("NOT (lat <=> before.lat AND lng <=> before.lng)")
        action = when(col("before").isNull(), "inserted").when(
            location_changed, "updated"
        )
        compared = points.join(existing, STATION_TABLE_KEY, "left").withColumn(
            "action", action
        )
        upserts = compared.dropna(subset=["action"])
    else:
        upserts = points.withColumn("action", lit("kept"))
    station_table.write(with_nearest_station(upserts, amenities))


def amenity_distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distances from priced listings to their nearest amenity of each kind."""
    tables = Tables(spark, data_dir)
    distances = nearest_amenities(load_corrected_listings(tables), tables["amenities"])
    return summarise_distances(materialize(distances))


def nearest_station_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a nearest-station table, then upsert address fixes and the unpriced listings."""
    tables = Tables(spark, data_dir)
    amenities = tables["amenities"]
    station_table = BatchTable(
        spark, scratch_path(spark, "stations"), STATION_TABLE_SCHEMA, STATION_TABLE_KEY
    )
    refresh_stations(
        station_table,
        tables["listings"].withColumn("source", lit("listings")),
        amenities,
    )
    all_listings = tables.per_listing_source(lambda listings: listings.drop("price"))
    refresh_stations(
        station_table, fix_locations(all_listings, tables["address_fixes"]), amenities
    )
    return station_table.read().drop("lat", "lng")


@releasing_scratch
def nearest_directory_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's nearest care facility. Both input tables may be large."""
    tables = Tables(spark, data_dir)
    facilities = materialize(load_geocoded_facilities(tables)).withColumn(
        "kind", lit("facility")
    )
    points = load_corrected_listings(tables).select("listing_id", "lat", "lng")
    return with_nearest_sites(
        points, facilities, ["facility"], "name", "listing_id"
    ).selectExpr(
        "listing_id",
        "nearest_facility.site.name AS facility_name",
        "nearest_facility.metres AS distance_meters",
    )
