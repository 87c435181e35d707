"""DuckDB SQL queries for profiling the raw listing tables."""

from __future__ import annotations

from dwellscope.plans.shared_sql import PRICED, UNPRICED, half_even_percentage


def _column_info_sql(source: str, table: str) -> str:
    return f"""
    SELECT '{source}' AS source, column_name, position::INT AS position,
           replace(lower(column_type), 'varchar', 'string') AS data_type,
           column_type <> 'VARCHAR' AS is_numeric,
           (SELECT count(*) FROM {source}) AS row_count,
           (count(*) OVER ())::INT AS column_count, non_null_count
    FROM (SELECT *, row_number() OVER () - 1 AS position FROM (DESCRIBE {source}))
    JOIN (FROM (SELECT count(COLUMNS(*)) FROM {table})
          UNPIVOT (non_null_count FOR column_name IN (COLUMNS(*)))) USING (column_name)"""


TABLE_INFO = f"{_column_info_sql('listings', PRICED)} UNION ALL {_column_info_sql('unpriced_listings', UNPRICED)}"

MISSING_VALUES = f"""
SELECT source, column_name, missing_count,
       {half_even_percentage("missing_count", "row_count", 1)} AS missing_pct,
       row_number() OVER (PARTITION BY source ORDER BY missing_count DESC, column_name)::INT AS rank
FROM (SELECT *, row_count - non_null_count AS missing_count FROM ({TABLE_INFO}))
WHERE missing_count > 0
"""

# Append an all-null row so that every column appears in the result even if the table is empty.
_NUMERIC_VALUES = f"""(
    FROM (SELECT built_year, num_beds, num_baths, size_sqft::DOUBLE AS size_sqft, total_num_units,
                 lat, lng, elevation::DOUBLE AS elevation, price FROM {PRICED}
          UNION ALL BY NAME SELECT NULL AS price)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))"""

COLUMN_SUMMARIES = f"""
SELECT column_name, count(value) AS value_count, avg(value) AS mean,
       stddev_samp(value) AS stddev, min(value) AS min, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM {_NUMERIC_VALUES} GROUP BY column_name
"""

BOX_STATS = f"""
SELECT column_name, p25 AS q1, p50 AS median, p75 AS q3,
       min(value) FILTER (value BETWEEN low AND high) AS whisker_low,
       max(value) FILTER (value BETWEEN low AND high) AS whisker_high,
       count(*) FILTER (value < low) AS low_outliers,
       count(*) FILTER (value > high) AS high_outliers
FROM {_NUMERIC_VALUES} JOIN (
    SELECT *, p25 - 1.5 * (p75 - p25) AS low, p75 + 1.5 * (p75 - p25) AS high
    FROM ({COLUMN_SUMMARIES})) USING (column_name)
GROUP BY column_name, p25, p50, p75
"""

VALUE_COUNTS = """
SELECT *, row_number() OVER ranked AS rank,
       100 * listing_count / sum(listing_count) OVER whole AS share_pct,
       100 * sum(listing_count) OVER ranked / sum(listing_count) OVER whole AS cumulative_pct,
       listing_count = max(listing_count) OVER whole AS is_top
FROM (
    SELECT column_name, value, count(*) AS listing_count FROM listings
    UNPIVOT (value FOR column_name IN (address, property_type, tenure, subzone, planning_area))
    GROUP BY ALL)
WINDOW whole AS (PARTITION BY column_name),
       ranked AS (PARTITION BY column_name ORDER BY listing_count DESC, value)
"""
