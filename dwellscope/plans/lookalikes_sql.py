"""DuckDB SQL queries for exact nearest-neighbour search."""

from __future__ import annotations

from dwellscope.plans.shared_sql import VIEWED_LISTINGS, PRICED, UNPRICED


def _size_features_sql(listings: str) -> str:
    return f"""(
    SELECT listing_id, [size_sqft, num_beds, num_baths, size_sqft / (num_beds + num_baths)] AS point
    FROM {listings} WHERE size_sqft IS NOT NULL AND num_beds + num_baths <> 0)"""


def _nearest_neighbours_sql(query_listings: str) -> str:
    return f"""(
    SELECT listing_id, neighbour_id, distance, rank FROM {_size_features_sql(query_listings)} JOIN (
        SELECT point, row_number() OVER (ORDER BY point) AS number
        FROM {_size_features_sql(query_listings)} GROUP BY point) USING (point)
    JOIN (
        SELECT number, c.listing_id AS neighbour_id, list_distance(q.point, c.point) AS distance,
               row_number() OVER (
                   PARTITION BY number ORDER BY round(distance, 6), neighbour_id)::INT AS rank
        FROM (SELECT point, row_number() OVER (ORDER BY point) AS number
              FROM {_size_features_sql(query_listings)} GROUP BY point) q, {_size_features_sql(PRICED)} c
        QUALIFY rank <= 10) USING (number))"""


NEAREST_PRICED_LISTINGS = f"""
SELECT listing_id AS query_id, rank, neighbour_id AS listing_id, distance
FROM {_nearest_neighbours_sql(UNPRICED)}
"""

NEIGHBOUR_GRAPH = f"""
SELECT listing_id, 1 AS rank, listing_id AS neighbour_id, 0::DOUBLE AS distance
FROM {_size_features_sql(PRICED)}
UNION ALL
SELECT listing_id, 1 + row_number() OVER others::INT, neighbour_id, distance
FROM {_nearest_neighbours_sql(PRICED)} WHERE neighbour_id <> listing_id
WINDOW others AS (PARTITION BY listing_id ORDER BY rank)
QUALIFY row_number() OVER others <= 9
"""

VISITED_NEIGHBOURS = f"""
SELECT user_id, listing_id AS visited_id, rank, neighbour_id, distance
FROM {VIEWED_LISTINGS} JOIN ({NEIGHBOUR_GRAPH}) USING (listing_id)
"""
