"""DBSCAN on unscaled size and price in DuckDB SQL. Sizes are integers, so neighbours have equal size."""

from dwellscope.plans.shared_sql import PRICED

DBSCAN_SEGMENTS = f"""
WITH RECURSIVE points AS (
    SELECT listing_id, size_sqft, price FROM {PRICED}
    WHERE size_sqft IS NOT NULL AND price IS NOT NULL),
near AS MATERIALIZED (
    SELECT p.listing_id AS a, q.listing_id AS b FROM points p JOIN points q USING (size_sqft)
    WHERE abs(p.price - q.price) <= 0.25),
cores AS MATERIALIZED (SELECT a FROM near GROUP BY a HAVING count(*) >= 4),
links AS MATERIALIZED (FROM near WHERE a IN (FROM cores) AND b IN (FROM cores)),
reached(origin, a) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION SELECT origin, b FROM reached JOIN links USING (a)),
labels AS (
    SELECT b AS listing_id, min(origin) AS cluster FROM reached JOIN near USING (a) GROUP BY b)
SELECT listing_id, coalesce(l.cluster, -1) AS cluster,
       CASE WHEN listing_id IN (FROM cores) THEN 'core'
            WHEN l.cluster IS NULL THEN 'noise' ELSE 'border' END AS role
FROM points LEFT JOIN labels l USING (listing_id)
"""

DBSCAN_NOISE_COUNTS = f"""
SELECT IF(role = 'noise', -1, 0) AS label, count(*) AS listing_count
FROM ({DBSCAN_SEGMENTS}) GROUP BY ALL
"""
