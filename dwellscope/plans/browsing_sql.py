"""DuckDB reference query for browsing history."""

BROWSING_HISTORY = """
SELECT user_id, listing_id, count(DISTINCT view_id) AS view_count,
       min(viewed_at) AS first_viewed_at, max(viewed_at) AS last_viewed_at
FROM listing_views WHERE user_id IS NOT NULL AND listing_id IS NOT NULL GROUP BY ALL
"""
