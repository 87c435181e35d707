"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules favour simple queries, including brute-force pairwise comparisons, and are intended
for small tables registered as views under their own names.
"""

from __future__ import annotations

HAS_VALID_COORDINATES = "coalesce(abs(lat) < 90 AND abs(lng) <= 180, false)"
MERCATOR_X = "6378137 * radians(lng)"
MERCATOR_Y = "6378137 * asinh(tan(radians(lat)))"


def nullify_non_finite_sql(table: str, *columns: str) -> str:
    """Return a subquery that replaces NaN and infinite values in ``columns`` with null."""
    replacements = ", ".join(
        f"IF(isfinite({name}), {name}, NULL) AS {name}" for name in columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def half_even_percentage(part: str, total: str, decimals: int) -> str:
    """Return SQL for ``100 * part / total``, rounded half to even using integer arithmetic."""
    scaled = f"(({part})::HUGEINT * {100 * 10**decimals})"
    quotient = f"({scaled} // ({total}))"
    twice_remainder = f"2 * ({scaled} % ({total}))"
    rounds_up = f"{twice_remainder} > ({total}) OR ({twice_remainder} = ({total}) AND {quotient} % 2 = 1)"
    return f"({quotient} + ({rounds_up})::INT)::DOUBLE / {10**decimals}"


def with_address_fixes(listings: str) -> str:
    """Return a subquery that applies address fixes to ``listings``."""
    has_coordinates = "isfinite(f.lat) AND isfinite(f.lng)"
    return f"""(
    SELECT l.* REPLACE (
        CASE WHEN {has_coordinates} THEN f.lat ELSE l.lat END AS lat,
        CASE WHEN {has_coordinates} THEN f.lng ELSE l.lng END AS lng,
        coalesce(l.subzone, f.subzone) AS subzone,
        coalesce(l.planning_area, f.planning_area) AS planning_area)
    FROM {listings} l LEFT JOIN address_fixes f ON f.address = l.address)"""


def with_normalised_categories(listings: str) -> str:
    """Return a subquery that normalises the property type and tenure of ``listings``."""
    whitespace = r"[\s\p{Z}\x0B\x85]+"
    return rf"""(
    SELECT * REPLACE (
        lower(property_type)
            .regexp_replace('\p{{Nd}} room[^\n]', '', 'g')
            .regexp_replace('^{whitespace}|{whitespace}$', '', 'g')
            .replace('land only', 'landed')
            .replace('shophouse', 'walk-up') AS property_type,
        CASE WHEN tenure LIKE '1%' THEN '99-year leasehold'
             WHEN length(tenure) = 18 THEN 'freehold'
             ELSE tenure END AS tenure)
    FROM {listings})"""


_DOUBLE_COLUMNS = (
    "built_year",
    "num_beds",
    "num_baths",
    "total_num_units",
    "lat",
    "lng",
)
PRICED = nullify_non_finite_sql("listings", *_DOUBLE_COLUMNS, "price")
UNPRICED = nullify_non_finite_sql("unpriced_listings", *_DOUBLE_COLUMNS)
ALL_LISTINGS = f"""(
    SELECT 'listings' AS source, * FROM {PRICED}
    UNION ALL BY NAME
    SELECT 'unpriced_listings' AS source, * FROM {UNPRICED})"""
CORRECTED_LISTINGS = with_address_fixes(PRICED)
VIEWED_LISTINGS = """(
    SELECT DISTINCT user_id, listing_id FROM listing_views
    WHERE user_id IS NOT NULL AND listing_id IS NOT NULL)"""
