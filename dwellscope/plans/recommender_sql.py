"""History-based recommendations that don't use location clusters, in DuckDB SQL."""

from dwellscope.plans.preferences_sql import (
    LISTING_BANDS,
    top_k_listings_sql,
    cosine_similarity_sql,
)
from dwellscope.plans.shared_sql import VIEWED_LISTINGS

HISTORY_MATCHES = f"""
WITH bands AS MATERIALIZED ({LISTING_BANDS}),
browsed AS MATERIALIZED (FROM {VIEWED_LISTINGS} JOIN bands USING (listing_id)),
picks AS (SELECT DISTINCT user_id, match_id FROM {top_k_listings_sql("browsed", 10)})
SELECT user_id, match_id AS listing_id, avg({cosine_similarity_sql("b", "p")}) AS sim_score,
       row_number() OVER (
           PARTITION BY user_id ORDER BY round(sim_score, 9) DESC, match_id)::INT AS rank
FROM picks JOIN bands p ON p.listing_id = match_id JOIN browsed b USING (user_id)
GROUP BY user_id, match_id
"""
