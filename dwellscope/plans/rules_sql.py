"""Tokens, itemsets, rules and rule-based recommendations in DuckDB SQL."""

from dwellscope.plans.features_sql import TRAINING_FEATURES
from dwellscope.plans.shared_sql import VIEWED_LISTINGS

LISTING_TOKENS = f"""
SELECT listing_id, [token FOR token IN [
    CASE WHEN size_per_room > 0 AND size_per_room <= 2900
         THEN 'size_per_room_binned_str_' || ceil(size_per_room / 100)::BIGINT END,
    'num_baths_' || trunc(num_baths)::BIGINT,
    'num_beds_' || trunc(num_beds)::BIGINT,
    'size_sqft_' || size_sqft,
    'num_shopping_malls_' || trunc(num_shopping_malls)::BIGINT] IF token IS NOT NULL] AS tokens
FROM ({TRAINING_FEATURES})
"""

_RULE_MINING_CTES = f"""
WITH transactions AS MATERIALIZED ({LISTING_TOKENS}),
held AS (SELECT listing_id, unnest(tokens) AS token FROM transactions),
sets AS (
    SELECT [token] AS items FROM held
    UNION ALL SELECT [a.token, b.token] FROM held a JOIN held b USING (listing_id)
    WHERE a.token < b.token
    UNION ALL SELECT [a.token, b.token, c.token]
    FROM held a JOIN held b USING (listing_id) JOIN held c USING (listing_id)
    WHERE a.token < b.token AND b.token < c.token),
frequent AS MATERIALIZED (
    SELECT items, count(*) AS n, count(*) / (SELECT count(*) FROM transactions) AS support
    FROM sets GROUP BY items HAVING 10 * count(*) >= (SELECT count(*) FROM transactions)),
rules AS MATERIALIZED (
    SELECT whole.items, l.items AS left_items, array_to_string(l.items, ',') AS lhs,
           r.items[1] AS rhs, len(l.items)::INT AS lhs_size, whole.support,
           whole.n / l.n AS confidence, confidence / r.support AS lift,
           (1 - r.support) / nullif(1 - confidence, 0) AS conviction
    FROM frequent whole, frequent l, frequent r
    WHERE len(r.items) = 1 AND list_sort(l.items || r.items) = whole.items
      AND 5 * whole.n >= 2 * l.n)
"""

FREQUENT_ITEMSETS = f"""{_RULE_MINING_CTES}
SELECT array_to_string(f.items, ',') AS items, len(f.items)::INT AS item_count,
       n AS listing_count, support
FROM frequent f
"""

ASSOCIATION_RULES = (
    f"{_RULE_MINING_CTES} SELECT * EXCLUDE (items, left_items) FROM rules"
)

TRIGGERED_RULES = f"""{_RULE_MINING_CTES}
SELECT user_id, lhs, rhs, confidence, lift, count(*) AS matching_listings
FROM {VIEWED_LISTINGS} JOIN transactions USING (listing_id)
JOIN rules ON lift > 0.2 AND list_has_any(tokens, left_items)
GROUP BY ALL
"""

RULE_RECOMMENDATIONS = f"""{_RULE_MINING_CTES},
holders AS (
    SELECT left_items, listing_id FROM rules JOIN transactions ON list_has_all(tokens, items)
    WHERE lhs_size = 2 AND lift > 0.2
    QUALIFY row_number() OVER (PARTITION BY lhs, rhs ORDER BY listing_id) <= 3),
offers AS (
    SELECT DISTINCT v.listing_id AS viewed_id, h.listing_id
    FROM transactions v JOIN holders h ON list_has_any(tokens, left_items)
    WHERE v.listing_id IN (SELECT listing_id FROM listing_views))
SELECT viewed_id, row_number() OVER (PARTITION BY viewed_id ORDER BY listing_id)::INT AS rank,
       listing_id
FROM offers QUALIFY rank <= 3
"""
