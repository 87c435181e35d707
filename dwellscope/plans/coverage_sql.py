"""DuckDB reference queries for the coverage analyses."""

from dwellscope.plans.shared_sql import (
    CORRECTED_LISTINGS,
    MERCATOR_X,
    MERCATOR_Y,
    HAS_VALID_COORDINATES,
    half_even_percentage,
)

_XY = f"IF({HAS_VALID_COORDINATES}, {MERCATOR_X}, NULL) AS x, IF({HAS_VALID_COORDINATES}, {MERCATOR_Y}, NULL) AS y"
_PERCENTAGE = half_even_percentage("covered_count", "listing_count", 2)

_FLAGGED = f"""(
    WITH sites AS (
        SELECT {_XY} FROM (
            SELECT IF(name = 'QUENDRIL HOSPITAL', 1.4, TRY_CAST(lat AS DOUBLE)) AS lat,
                   IF(name = 'QUENDRIL HOSPITAL', 163.68, TRY_CAST(lng AS DOUBLE)) AS lng
            FROM hospitals WHERE name <> 'ORVANETH INSTITUTE'))
    SELECT *, (EXISTS (
        FROM sites s WHERE (s.x - l.x) ^ 2 + (s.y - l.y) ^ 2 < 3000 ^ 2))::INT AS coverage
    FROM (SELECT *, {_XY} FROM {CORRECTED_LISTINGS}) l)"""

COVERAGE_FLAGS = f"SELECT listing_id, planning_area, coverage FROM {_FLAGGED}"

AREA_COVERAGE = f"""
SELECT *, {_PERCENTAGE} AS percentage FROM (
    SELECT planning_area, count(*) AS listing_count, sum(coverage)::BIGINT AS covered_count
    FROM {_FLAGGED} WHERE planning_area IS NOT NULL GROUP BY planning_area)
"""

RANKED_AREA_COVERAGE = f"""
SELECT *, row_number() OVER (ORDER BY percentage DESC, planning_area)::INT AS rank,
       percentage = max(percentage) OVER () AS is_top
FROM ({AREA_COVERAGE})
"""

UNCOVERED_LISTINGS = f"""
SELECT listing_id, IF(x IS NULL, NULL, lat) AS lat, IF(x IS NULL, NULL, lng) AS lng
FROM {_FLAGGED} WHERE coverage = 0
"""

UNCOVERED_SHARE = f"""
SELECT *, {half_even_percentage("uncovered_count", "nullif(listing_count, 0)", 2)} AS uncovered_pct
FROM (SELECT count(*) AS listing_count, count(*) FILTER (coverage = 0) AS uncovered_count,
             count(*) FILTER (x IS NULL) AS unlocated_count
      FROM {_FLAGGED})
"""

UNCOVERED_RESIDENTS = f"""
SELECT town_or_estate, population, listing_count,
       listing_count - covered_count AS uncovered_count,
       population::DOUBLE * (listing_count - covered_count) / listing_count AS uncovered_residents
FROM town_population LEFT JOIN ({AREA_COVERAGE}) ON planning_area = lower(town_or_estate)
WHERE financial_year = 2020 AND town_or_estate <> 'Total'
"""

AMENITY_COVERAGE = f"""
WITH points AS (
    SELECT planning_area, {_XY}, count(*) AS n FROM {CORRECTED_LISTINGS}
    WHERE planning_area IS NOT NULL GROUP BY ALL),
gaps AS (
    SELECT p.planning_area, p.x, p.y, n, kind, min((s.x - p.x) ^ 2 + (s.y - p.y) ^ 2) AS squared
    FROM points p, (SELECT kind, {_XY} FROM amenities) s GROUP BY ALL)
SELECT *, {_PERCENTAGE} AS percentage FROM (
    SELECT planning_area, kind, radius, sum(n)::BIGINT AS listing_count,
           sum(IF(squared < radius ^ 2, n, 0))::BIGINT AS covered_count
    FROM gaps, (VALUES (500), (1000), (3000)) r(radius) GROUP BY ALL)
"""
