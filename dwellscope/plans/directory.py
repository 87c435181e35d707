"""Extract facilities from saved care directory pages and geocode them from saved responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from dwellscope.concurrency import map_concurrently
from dwellscope.functions.geo import is_valid_coordinate
from dwellscope.functions.markup import html_to_text, extract_first_lines
from dwellscope.functions.numbers import parse_decimal
from dwellscope.operators.joins import join_lookup
from dwellscope.sources.schemas import TEXT, schema
from dwellscope.sources.tables import Tables
from dwellscope.workspace import materialize

FOUND = "found"
NOT_FOUND = "not_found"
UNANSWERED = "unanswered"

# Read results as raw JSON strings first, so a malformed later result can't fail the whole response.
GEOCODER_RESPONSE_SCHEMA = schema(results=ArrayType(TEXT))
GEOCODER_RESULT_SCHEMA = schema(LATITUDE=TEXT, LONGITUDE=TEXT)


def extract_entry_names(
    pages: DataFrame, tag: str = "span", css_class: str = "app_ment"
) -> DataFrame:
    """Extract the ``name`` of every directory entry and its ``position`` on the page."""
    names = array_remove(html_to_text(extract_first_lines("html", tag, css_class)), "")
    entries = pages.select("page_id", posexplode_outer(names).alias("position", "name"))
    return entries.dropna(subset=["name"])


def get_latest_geocodes(responses: DataFrame) -> DataFrame:
    """Return coordinates and a ``status`` from the latest valid response for each ``name``.

    A valid response is a JSON object with a results array; truncated and error responses are
    ignored. Coordinates come from the first result, and are null if it is missing or invalid.
    """
    results = from_json(
        "body", GEOCODER_RESPONSE_SCHEMA, {"allowSingleQuotes": "false"}
    )["results"]
    # from_json ignores content after the closing brace, so wrap the body in an array to check it.
    is_single_json_value = expr("json_array_length(concat('[', body, ', 0]')) = 2")
    first_result = from_json(get("results", 0), GEOCODER_RESULT_SCHEMA).alias("first")
    valid_response = when(
        col("results").isNotNull(), struct("fetched_at", "response_id", first_result)
    )
    latest_responses = (
        responses.withColumn("results", when(is_single_json_value, results))
        .groupBy(col("search_val").alias("name"))
        .agg(F.max(valid_response).alias("answer"))
        .dropna()
        .withColumn("lat", parse_decimal("answer.first.LATITUDE"))
        .withColumn("lng", parse_decimal("answer.first.LONGITUDE"))
    )
    has_valid_coordinates = is_valid_coordinate()
    return latest_responses.select(
        "name",
        when(has_valid_coordinates, col("lat")).alias("lat"),
        when(has_valid_coordinates, col("lng")).alias("lng"),
        when(has_valid_coordinates, FOUND).otherwise(NOT_FOUND).alias("status"),
    )


def geocode_entries(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Return every directory entry with its coordinates, if any, and geocoding ``status``."""
    names, geocodes = map_concurrently(
        pages.sparkSession,
        materialize,
        [extract_entry_names(pages), get_latest_geocodes(responses)],
    )
    entries = join_lookup(names, geocodes, ["name"], spread_by=["page_id", "position"])
    status = coalesce("status", lit(UNANSWERED)).alias("status")
    return entries.select("page_id", "position", "name", "lat", "lng", status)


def load_geocoded_facilities(tables: Tables) -> DataFrame:
    """Load the distinct facility names that were successfully geocoded, with their coordinates."""
    names = extract_entry_names(tables["directory_pages"]).select("name").distinct()
    geocoded = get_latest_geocodes(tables["geocoder_responses"]).where(
        col("status") == FOUND
    )
    return geocoded.join(names, "name", "left_semi").drop("status")


def extract_facility_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract facility names from the saved directory pages, numbered in document order."""
    return extract_entry_names(Tables(spark, data_dir)["directory_pages"])
