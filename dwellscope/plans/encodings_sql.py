"""DuckDB reference queries for feature encodings and mutual information rankings."""

from __future__ import annotations

from collections.abc import Iterable

from dwellscope.plans import features
from dwellscope.plans.features_sql import SCORING_FEATURES, TRAINING_FEATURES
from dwellscope.plans.shared_sql import ALL_LISTINGS, PRICED, with_normalised_categories

_IMPUTED_INPUTS = ", ".join(
    f"coalesce({name}, avg({name}) FILTER (source = 'listings') OVER (), 0)::DOUBLE"
    for name in features.MODEL_INPUTS
)

ALIGNED_VECTORS = f"""
SELECT source, listing_id, [{_IMPUTED_INPUTS}] AS features, price AS label
FROM (SELECT 'listings' AS source, * FROM ({TRAINING_FEATURES})
      UNION ALL BY NAME
      SELECT 'unpriced_listings' AS source, * FROM ({SCORING_FEATURES}))
"""

ONE_HOT_CATEGORIES = f"""
WITH normal AS {with_normalised_categories(ALL_LISTINGS)},
words AS (
    SELECT list_sort(list_distinct(coalesce(list(tenure), []))) AS tenures,
           list_sort(list_distinct(coalesce(list(property_type), []))) AS types
    FROM normal WHERE source = 'listings')
SELECT source, listing_id,
       [coalesce(word = tenure, false)::INT FOR word IN tenures] AS tenure_flags,
       [coalesce(word = property_type, false)::INT FOR word IN types] AS type_flags
FROM normal, words
"""

_FACTORIZED_COLUMNS = ("address", "property_type", "subzone", "planning_area")
_FIRST_IDS = ", ".join(
    f"min(listing_id) OVER (PARTITION BY {n}) AS first_{n}" for n in _FACTORIZED_COLUMNS
)
_CODES = ", ".join(
    f"IF({n} IS NULL, -1, dense_rank() OVER (ORDER BY {n} IS NULL, first_{n}) - 1) AS {n}_code"
    for n in _FACTORIZED_COLUMNS
)
CATEGORY_CODES = (
    f"SELECT listing_id, {_CODES} FROM (SELECT *, {_FIRST_IDS} FROM listings)"
)

_DISCRETE_FEATURES = {
    "property_type",
    "subzone",
    "planning_area",
    "size_sqft",
    "tenure_99_year_leasehold",
    "tenure_freehold",
}


def _price_mutual_information_sql(source_sql: str, feature_names: Iterable[str]) -> str:
    def decile_sql(name: str) -> str:
        return f"10 * (rank() OVER (ORDER BY {name}) - 1) // count(*) OVER ()"

    scores_sql = " UNION ALL ".join(f"""
        SELECT '{name}' AS feature, coalesce(sum(n), 0)::BIGINT AS row_count,
               round(greatest(sum(n / total * ln(n * total / (n_x * n_y))), 0), 6) AS mi
        FROM (SELECT n, sum(n) OVER () AS total, sum(n) OVER (PARTITION BY x) AS n_x,
                     sum(n) OVER (PARTITION BY y) AS n_y
              FROM (SELECT x, y, count(*) AS n
                    FROM (SELECT {name if name in _DISCRETE_FEATURES else decile_sql(name)} AS x,
                                 {decile_sql("price")} AS y
                          FROM known WHERE {name} IS NOT NULL AND price IS NOT NULL)
                    GROUP BY x, y))""" for name in feature_names)
    return f"""
    WITH known AS MATERIALIZED ({source_sql})
    SELECT *, row_number() OVER (ORDER BY mi DESC, feature)::INT AS rank FROM ({scores_sql})"""


RAW_PRICE_MUTUAL_INFORMATION = _price_mutual_information_sql(
    PRICED,
    [
        "built_year",
        "num_beds",
        "num_baths",
        "size_sqft",
        "total_num_units",
        "lat",
        "lng",
    ],
)
FEATURE_PRICE_MUTUAL_INFORMATION = _price_mutual_information_sql(
    TRAINING_FEATURES, features.SCORING_FEATURES_SCHEMA.names[1:]
)
