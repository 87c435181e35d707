"""DuckDB SQL queries for the feature tables."""

from __future__ import annotations

from dwellscope.plans.cleaning_sql import clean_listings_sql
from dwellscope.plans.lookups_sql import AREA_LOOKUPS, GROUP_LOOKUPS
from dwellscope.plans.shared_sql import CORRECTED_LISTINGS, PRICED, UNPRICED

_SHORTEST_ROUTES = r"""(
    SELECT lat_x, lng_x, min(TRY_CAST(number AS DOUBLE)) AS distance
    FROM (SELECT *, trim(replace(distance, 'km', ''), ' ') AS number FROM station_distances)
    WHERE regexp_full_match(number, '[0-9]+(\.[0-9]+)?') GROUP BY lat_x, lng_x)"""

_MEAN_IMPUTED_COLUMNS = (
    "total_num_units",
    "mean_subzone_price",
    "mean_subzone_sqft",
    "mean_property_sqft",
    "mean_planning_sqft",
    "planning_area_mean",
    "distance",
    "num_shopping_malls",
)


def _unimputed_features_sql(listings: str, extra_columns: str = "") -> str:
    return f"""(
    WITH g AS MATERIALIZED ({GROUP_LOOKUPS})
    SELECT listing_id, property_type, subzone, l.planning_area, built_year, num_beds, num_baths,
           size_sqft, total_num_units, lat, lng,
           2022 - built_year AS active_years,
           planning_area_density,
           built_year - 2022 + CASE tenure WHEN '99-year leasehold' THEN 99
                                           WHEN 'freehold' THEN 999 END AS remaining_lease,
           s.mean_price AS mean_subzone_price, s.mean_sqft AS mean_subzone_sqft,
           t.mean_sqft AS mean_property_sqft,
           p.mean_sqft AS mean_planning_sqft, p.mean_price AS planning_area_mean,
           num_beds + num_baths AS total_rooms,
           size_sqft / nullif(num_beds + num_baths, 0) AS size_per_room,
           t.mean_price AS mean_property_type,
           distance,
           num_shopping_malls::DOUBLE AS num_shopping_malls,
           coalesce(tenure = '99-year leasehold', false)::INT AS tenure_99_year_leasehold,
           coalesce(tenure = 'freehold', false)::INT AS tenure_freehold,
           {extra_columns}
    FROM {clean_listings_sql(listings)} l
    LEFT JOIN g s ON s.group_column = 'subzone' AND s.group_value = subzone
    LEFT JOIN g p ON p.group_column = 'planning_area' AND p.group_value = l.planning_area
    LEFT JOIN g t ON t.group_column = 'property_type' AND t.group_value = property_type
    LEFT JOIN ({AREA_LOOKUPS}) a ON a.planning_area = l.planning_area
    LEFT JOIN {_SHORTEST_ROUTES} ON lat_x = lat AND lng_x = lng)"""


def _impute_means_sql(rows: str, means_source: str) -> str:
    mean_exprs = ", ".join(f"avg({name}) AS {name}" for name in _MEAN_IMPUTED_COLUMNS)
    impute_exprs = ", ".join(
        f"coalesce(r.{name}, m.{name}) AS {name}" for name in _MEAN_IMPUTED_COLUMNS
    )
    return f"SELECT r.* REPLACE ({impute_exprs}) FROM {rows} r, (SELECT {mean_exprs} FROM {means_source}) m"


TRAINING_FEATURES = f"""
WITH gappy AS MATERIALIZED {_unimputed_features_sql(PRICED, "price")} {_impute_means_sql("gappy", "gappy")}
"""

SCORING_FEATURES = f"""
WITH gappy AS MATERIALIZED {_unimputed_features_sql(UNPRICED)}, filled AS ({_impute_means_sql("gappy", "gappy")})
SELECT * REPLACE (
    CASE WHEN planning_area = 'velmoquay'
         THEN (SELECT max(planning_area_mean) FROM filled WHERE planning_area = 'tarniveld')
         ELSE planning_area_mean END AS planning_area_mean)
FROM filled
"""

FROZEN_SCORING_FEATURES = f"""
SELECT * REPLACE (
    CASE WHEN planning_area = 'velmoquay'
         THEN (SELECT mean_price FROM ({GROUP_LOOKUPS})
               WHERE group_column = 'planning_area' AND group_value = 'tarniveld')
         ELSE planning_area_mean END AS planning_area_mean)
FROM ({_impute_means_sql(_unimputed_features_sql(UNPRICED), _unimputed_features_sql(PRICED))})
"""

STATION_DISTANCES = f"""
SELECT listing_id, coalesce(r.distance, avg(r.distance) OVER ()) AS distance,
       r.distance IS NULL AS imputed
FROM {CORRECTED_LISTINGS} LEFT JOIN {_SHORTEST_ROUTES} r ON lat_x = lat AND lng_x = lng
"""
