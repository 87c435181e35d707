"""Data quality queries in DuckDB SQL."""

from dwellscope.plans.shared_sql import (
    ALL_LISTINGS,
    PRICED,
    HAS_VALID_COORDINATES,
    with_address_fixes,
)

LISTING_PROBLEMS = f"""
SELECT * FROM (
    SELECT source, listing_id, unnest([
        CASE WHEN property_type IS NULL THEN 'no_property_type' END,
        CASE WHEN tenure NOT LIKE '1%' AND length(tenure) <> 18
                  AND tenure NOT IN ('99-year leasehold', 'freehold') THEN 'unknown_tenure' END,
        CASE WHEN size_sqft IS NULL OR size_sqft <= 0 THEN 'bad_size' END,
        CASE WHEN num_beds + num_baths = 0 THEN 'no_rooms' END,
        CASE WHEN source = 'listings' AND (price IS NULL OR price <= 0) THEN 'bad_price' END,
        CASE WHEN NOT {HAS_VALID_COORDINATES} THEN 'bad_point' END]) AS problem
    FROM {with_address_fixes(ALL_LISTINGS)})
WHERE problem IS NOT NULL
"""

DISTINCT_ADVERTS = f"""
SELECT first_id AS listing_id, copies, address, price FROM (
    SELECT * EXCLUDE (listing_id, property_details_url),
           min(listing_id) AS first_id, count(*) AS copies
    FROM {PRICED} GROUP BY ALL)
"""
