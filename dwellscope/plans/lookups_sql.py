"""DuckDB SQL queries for the fitted lookup tables."""

from dwellscope.plans.shared_sql import (
    CORRECTED_LISTINGS,
    nullify_non_finite_sql,
    with_normalised_categories,
)

GROUP_LOOKUPS = f"""
SELECT group_column, group_value, count(*) AS listing_count,
       avg(price) AS mean_price, median(price) AS median_price,
       avg(size_sqft) AS mean_sqft, median(size_sqft::DOUBLE) AS median_sqft
FROM {with_normalised_categories(CORRECTED_LISTINGS)}
UNPIVOT (group_value FOR group_column IN (subzone, planning_area, property_type))
GROUP BY ALL
"""

DISTRICT_MEANS = f"""
SELECT group_column, group_value, listing_count, mean_price, mean_sqft
FROM ({GROUP_LOOKUPS}) WHERE group_column <> 'property_type'
"""

AREA_LOOKUPS = f"""
SELECT * FROM (
    SELECT planning_area, sum(population) / nullif(sum(area_size), 0) AS planning_area_density
    FROM {nullify_non_finite_sql("subzones", "area_size")} GROUP BY ALL
) FULL JOIN (
    SELECT planning_area, count(*) AS num_shopping_malls
    FROM amenities WHERE kind = 'mall' GROUP BY ALL
) USING (planning_area)
WHERE planning_area IS NOT NULL
"""
