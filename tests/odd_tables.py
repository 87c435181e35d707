"""Generate copies of the input tables with the edge cases their schemas allow.

All values are synthetic, and the invalid ones are intentional.
"""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dwellscope.sources.schemas import INPUT_SCHEMAS

_NOT_FINITE = [math.nan, math.inf, -math.inf]
_EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'a "quoted", \\ text',
    "two\r\nlines\r",
    "#1",
    "海景 😀",
    "null",
]

_EDGE_CASE_LISTING_VALUES = {
    "title": [*_EDGE_CASE_STRINGS, "long " * 5000],
    "address": _EDGE_CASE_STRINGS,
    "property_type": [
        "",
        " \t",
        "\u2003Condo\u00a0",
        "HDB ٤ Rooms",
        "hdb 4 room\n",
        "Land Only",
    ],
    "tenure": ["", "1", "Freehold", "😀" * 18, "eighteen letters.."],
    "built_year": [*_NOT_FINITE, 1923.0, 1983.0, 2022.0, 2022.5, 3000.0],
    "num_beds": [*_NOT_FINITE, 0.0, -0.0, 2.5, -2.0, 11.0],
    "num_baths": [*_NOT_FINITE, 0.0, -0.5],
    "size_sqft": [0, -5, 2000, 10_001],
    "total_num_units": _NOT_FINITE,
    "lat": [*_NOT_FINITE, 0.0, 90.0, -1.3],
    "lng": [*_NOT_FINITE, 0.0, 180.0, -180.5],
    "subzone": _EDGE_CASE_STRINGS,
    "planning_area": ["", "Tarniveld", "ｚ", "😀"],
    "price": [*_NOT_FINITE, 0.0, -1.0, 300_000.0, 300_000.01],
}
_EDGE_CASE_VALUES = {
    "listings": _EDGE_CASE_LISTING_VALUES,
    "unpriced_listings": _EDGE_CASE_LISTING_VALUES,
    "station_distances": {
        "distance": ["km1km.5", "1e3", " 2 km ", "-1", "3.", "1\n", "٣"]
    },
    "amenities": {
        "lat": [math.nan, 95.0],
        "name": _EDGE_CASE_STRINGS,
        "kind": ["ferry"],
    },
    "subzones": {"area_size": [math.nan, 0.0]},
    "search_requests": {"num_beds": [0, 99], "price_cat": [""], "station_name": [""]},
    "hospitals": {"lat": ["NaN", "91", ""]},
}
_NON_NULLABLE_COLUMNS = {
    "listings": {"listing_id"},
    "unpriced_listings": {"listing_id"},
    "address_fixes": {"address"},
    "listing_views": {"view_id", "viewed_at", "received_at"},
    "search_requests": {"request_id", "requested_at"},
    "directory_pages": {"page_id", "url", "fetched_at"},
    "geocoder_responses": {"response_id", "search_val", "fetched_at"},
    "amenities": {"amenity_id", "kind"},
    "hospitals": {"name", "lat", "lng"},
    "subzones": {"name"},
    "town_population": {"financial_year", "town_or_estate"},
}
# These tables may contain duplicates. Rows that share a key (the first column) are identical.
_LOG_TABLES = ("listing_views", "search_requests")
_SKEWED_COLUMNS = {
    "listings": ["address", "lat", "lng", "subzone", "planning_area"],
    "listing_views": ["user_id"],
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy each input table from ``source_dir`` to ``target_dir``, injecting edge cases."""
    for table_name in INPUT_SCHEMAS:
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = _generate_edge_case_rows(
            table_name, table.to_pylist(), random.Random(table_name)
        )
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{table_name}.parquet",
        )


def _generate_edge_case_rows(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    columns = list(rows[0])
    if table_name in _LOG_TABLES:
        rows = list({row[columns[0]]: row for row in rows}.values())
    for row in rng.sample(rows, len(rows) // 3):
        row.update(
            {column: rows[0][column] for column in _SKEWED_COLUMNS.get(table_name, [])}
        )
    for column in columns:
        nulls = (
            []
            if column in _NON_NULLABLE_COLUMNS.get(table_name, ())
            else [None] * (len(rows) // 50)
        )
        for value in [*nulls, *_EDGE_CASE_VALUES.get(table_name, {}).get(column, [])]:
            rng.choice(rows)[column] = value
    return (
        rows + rng.sample(rows, len(rows) // 10) if table_name in _LOG_TABLES else rows
    )
