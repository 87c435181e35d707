"""DuckDB reference queries for listing cleaning."""

from __future__ import annotations

from dwellscope.plans.shared_sql import (
    CORRECTED_LISTINGS,
    PRICED,
    with_address_fixes,
    with_normalised_categories,
)

NORMAL_CATEGORIES = f"""
SELECT listing_id, property_type, tenure FROM {with_normalised_categories(PRICED)}
"""

FIXED_LOCATIONS = f"""
SELECT listing_id, f.lat, f.lng, f.subzone, f.planning_area,
       (f.lat, f.lng, f.subzone, f.planning_area)
           IS DISTINCT FROM (l.lat, l.lng, l.subzone, l.planning_area) AS changed
FROM {CORRECTED_LISTINGS} f JOIN {PRICED} l USING (listing_id)
"""

IMPUTATION_LOOKUPS = f"""
WITH normal AS {with_normalised_categories(PRICED)},
tenures AS (
    SELECT property_type, tenure, count(*) AS n FROM normal
    WHERE property_type IS NOT NULL AND tenure IS NOT NULL GROUP BY ALL),
numbers(lookup, lookup_key, value) AS (
    SELECT 'num_beds', property_type, num_beds FROM normal
    UNION ALL SELECT 'num_baths', property_type, num_baths FROM normal
    UNION ALL SELECT 'built_year', subzone, built_year FROM normal)
SELECT 'tenure' AS lookup, property_type AS lookup_key,
       first(tenure ORDER BY n DESC, tenure) AS text_value,
       NULL::DOUBLE AS number_value, sum(n)::BIGINT AS value_count
FROM tenures GROUP BY property_type
UNION ALL
SELECT lookup, lookup_key, NULL, median(value), count(*) FROM numbers
WHERE lookup_key IS NOT NULL AND value IS NOT NULL GROUP BY lookup, lookup_key
"""


def clean_listings_sql(listings: str) -> str:
    """Build the SQL that applies the row-level cleaning steps to ``listings``."""
    imputed_sql = f"""(
    WITH lookups AS MATERIALIZED ({IMPUTATION_LOOKUPS})
    SELECT l.* REPLACE (
        coalesce(
            tenure,
            CASE WHEN property_type IN ('hdb', 'hdb executive') THEN '99-year leasehold' END,
            t.text_value) AS tenure,
        coalesce(num_beds, be.number_value) AS num_beds,
        coalesce(num_baths, ba.number_value) AS num_baths,
        coalesce(built_year, y.number_value, 2022) AS built_year)
    FROM {with_normalised_categories(listings)} l
    LEFT JOIN lookups t ON t.lookup = 'tenure' AND t.lookup_key = property_type
    LEFT JOIN lookups be ON be.lookup = 'num_beds' AND be.lookup_key = property_type
    LEFT JOIN lookups ba ON ba.lookup = 'num_baths' AND ba.lookup_key = property_type
    LEFT JOIN lookups y ON y.lookup = 'built_year' AND y.lookup_key = subzone)"""
    return with_address_fixes(imputed_sql)


CLEAN_LISTINGS = f"""
SELECT listing_id, property_type, tenure, built_year, num_beds, num_baths, size_sqft,
       coalesce(total_num_units, avg(total_num_units) OVER ()) AS total_num_units,
       lat, lng, subzone, planning_area, price
FROM {clean_listings_sql(PRICED)}
"""
