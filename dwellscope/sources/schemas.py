"""Input table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def check_schema(table_name: str, actual: StructType, expected: StructType) -> None:
    """Raise a ``SchemaError`` listing all missing columns and type mismatches, if there are any."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


UNPRICED_LISTINGS_SCHEMA = schema(
    listing_id=LONG,
    title=TEXT,
    address=TEXT,
    property_name=TEXT,
    property_type=TEXT,
    tenure=TEXT,
    built_year=DOUBLE,
    num_beds=DOUBLE,
    num_baths=DOUBLE,
    size_sqft=LONG,
    floor_level=TEXT,
    furnishing=TEXT,
    available_unit_types=TEXT,
    total_num_units=DOUBLE,
    property_details_url=TEXT,
    lat=DOUBLE,
    lng=DOUBLE,
    elevation=LONG,
    subzone=TEXT,
    planning_area=TEXT,
)

LISTINGS_SCHEMA = StructType([*UNPRICED_LISTINGS_SCHEMA, StructField("price", DOUBLE)])

INPUT_SCHEMAS = {
    "listings": LISTINGS_SCHEMA,
    "unpriced_listings": UNPRICED_LISTINGS_SCHEMA,
    "address_fixes": schema(
        address=TEXT, lat=DOUBLE, lng=DOUBLE, subzone=TEXT, planning_area=TEXT
    ),
    "station_distances": schema(lat_x=DOUBLE, lng_x=DOUBLE, code=TEXT, distance=TEXT),
    "listing_views": schema(
        view_id=LONG,
        user_id=LONG,
        listing_id=LONG,
        viewed_at=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
    "search_requests": schema(
        request_id=LONG,
        user_id=LONG,
        requested_at=TIMESTAMP,
        station_name=TEXT,
        sales_type=TEXT,
        price_cat=TEXT,
        size_cat=TEXT,
        num_beds=INT,
        num_baths=INT,
        lease_cat=TEXT,
    ),
    "directory_pages": schema(page_id=LONG, url=TEXT, fetched_at=TIMESTAMP, html=TEXT),
    "geocoder_responses": schema(
        response_id=LONG, search_val=TEXT, fetched_at=TIMESTAMP, body=TEXT
    ),
    "amenities": schema(
        amenity_id=LONG,
        kind=TEXT,
        name=TEXT,
        code=TEXT,
        line=TEXT,
        centre_type=TEXT,
        opening_year=INT,
        lat=DOUBLE,
        lng=DOUBLE,
        subzone=TEXT,
        planning_area=TEXT,
    ),
    "hospitals": schema(name=TEXT, lat=TEXT, lng=TEXT),
    "subzones": schema(
        name=TEXT, area_size=DOUBLE, population=LONG, planning_area=TEXT
    ),
    "town_population": schema(financial_year=INT, town_or_estate=TEXT, population=LONG),
}
