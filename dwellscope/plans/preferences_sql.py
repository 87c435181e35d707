"""DuckDB SQL queries for listing bands, station lookup and cosine similarity matching."""

from __future__ import annotations

from dwellscope.plans.shared_sql import (
    PRICED,
    HAS_VALID_COORDINATES,
    with_normalised_categories,
)

_CHOICES = {
    "sales_type": ["Resale", "New"],
    "price_cat": ["Below 300K", "300K-500K", "500K-700K", "700K-900K", "Above 900K"],
    "size_cat": ["Below 2000", "2000-5000", "5000-8000", "8000-10000", "Above 10000"],
    "num_beds": list(range(1, 11)),
    "num_baths": list(range(1, 11)),
    "lease_cat": ["Below 60", "60-70", "70-80", "80-90", "90-99", "Non-HDB"],
}
PREFERENCE_COLUMNS = ", ".join(_CHOICES)


def banded_listings_sql(listings: str) -> str:
    """Build a subquery that adds the four band columns. Expects normalised property types."""
    return f"""(
    SELECT *, IF(built_year > 2022, 'New', 'Resale') AS sales_type,
        CASE WHEN price > 900000 THEN 'Above 900K' WHEN price > 700000 THEN '700K-900K'
             WHEN price > 500000 THEN '500K-700K' WHEN price > 300000 THEN '300K-500K'
             WHEN price > 0 THEN 'Below 300K' END AS price_cat,
        CASE WHEN size_sqft > 10000 THEN 'Above 10000' WHEN size_sqft > 8000 THEN '8000-10000'
             WHEN size_sqft > 5000 THEN '5000-8000' WHEN size_sqft > 2000 THEN '2000-5000'
             WHEN size_sqft > 0 THEN 'Below 2000' END AS size_cat,
        CASE WHEN lease > 999 THEN NULL WHEN lease > 99 THEN 'Non-HDB' WHEN lease > 90 THEN '90-99'
             WHEN lease > 80 THEN '80-90' WHEN lease > 70 THEN '70-80' WHEN lease > 60 THEN '60-70'
             WHEN lease > 0 THEN 'Below 60' END AS lease_cat
    FROM (SELECT *, IF(property_type = 'hdb', built_year + 99 - 2022, 999) AS lease
          FROM {listings}))"""


LISTING_BANDS = f"""
SELECT listing_id, sales_type, price_cat, size_cat, lease_cat, num_beds, num_baths
FROM {banded_listings_sql(with_normalised_categories(PRICED))}
"""

_REQUESTS = "(SELECT DISTINCT * FROM search_requests)"

REQUEST_STATIONS = f"""
SELECT request_id, IF(amenity_id IS NULL, 'unknown_station', 'ok') AS status, amenity_id, lat, lng
FROM {_REQUESTS} LEFT JOIN (FROM amenities WHERE kind IN ('mrt', 'lrt') AND {HAS_VALID_COORDINATES})
ON lower(station_name) = lower(name)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY amenity_id) = 1
"""

_FLAGS = ", ".join(
    f"coalesce({name} = {choice!r}, false)::INT"
    for name in _CHOICES
    for choice in _CHOICES[name]
)

PREFERENCE_VECTORS = f"""
SELECT 'listings' AS source, listing_id AS row_id, [{_FLAGS}] AS flags FROM ({LISTING_BANDS})
UNION ALL SELECT 'search_requests', request_id, [{_FLAGS}] FROM {_REQUESTS}
"""


def cosine_similarity_sql(left: str, right: str) -> str:
    """Build the cosine similarity expression for the table aliases ``left`` and ``right``."""
    dot_product = " + ".join(
        f"coalesce({left}.{name} = {right}.{name}, false)::INT" for name in _CHOICES
    )
    squared_norms = (
        " + ".join(f"({alias}.{name} IS NOT NULL)::INT" for name in _CHOICES)
        for alias in (left, right)
    )
    return f"coalesce(({dot_product}) / nullif(sqrt(({') * ('.join(squared_norms)})), 0), 0)"


def top_k_listings_sql(preferences: str, k: int) -> str:
    """Build a brute-force subquery for the top ``k`` listings per row of ``preferences``."""
    join_condition = " AND ".join(
        f"w.{name} IS NOT DISTINCT FROM m.{name}" for name in _CHOICES
    )
    return f"""(
    SELECT w.*, match_id, sim_score, rank FROM {preferences} w JOIN (
        SELECT p.*, l.listing_id AS match_id, {cosine_similarity_sql("p", "l")} AS sim_score,
               row_number() OVER (
                   PARTITION BY p.number ORDER BY round(sim_score, 9) DESC, match_id)::INT AS rank
        FROM (SELECT *, row_number() OVER () AS number
              FROM (SELECT DISTINCT {PREFERENCE_COLUMNS} FROM {preferences})) p, ({LISTING_BANDS}) l
        QUALIFY rank <= {k}) m ON {join_condition})"""


PREFERENCE_MATCHES = f"""
SELECT request_id, rank, match_id AS listing_id, sim_score FROM {top_k_listings_sql(_REQUESTS, 5)}
"""

MATCHES_FOR_KNOWN_STATIONS = f"""
SELECT * FROM ({PREFERENCE_MATCHES})
WHERE request_id IN (SELECT request_id FROM ({REQUEST_STATIONS}) WHERE status = 'ok')
"""

SIMILAR_LISTINGS = f"""
SELECT listing_id, row_number() OVER others::INT AS rank, match_id AS similar_id, sim_score
FROM {top_k_listings_sql(f"({LISTING_BANDS})", 11)} b WHERE match_id <> listing_id
WINDOW others AS (PARTITION BY listing_id ORDER BY b.rank)
QUALIFY row_number() OVER others <= 10
"""
