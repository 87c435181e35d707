"""DuckDB SQL queries for map projection and density grids."""

from dwellscope.plans.shared_sql import (
    CORRECTED_LISTINGS,
    MERCATOR_X,
    MERCATOR_Y,
    HAS_VALID_COORDINATES,
)

PROJECTED_POINTS = f"""
SELECT listing_id, round({MERCATOR_X}, 3) AS x,
       round(6378137 * ln(tan(pi() / 4 + radians(lat) / 2)), 3) AS y,
       round(lat, 9) AS lat_back, round(lng, 9) AS lng_back
FROM {CORRECTED_LISTINGS} WHERE {HAS_VALID_COORDINATES}
"""

DENSITY_GRID = f"""
SELECT floor({MERCATOR_X} / 500)::BIGINT AS cell_x, floor({MERCATOR_Y} / 500)::BIGINT AS cell_y,
       count(*) AS listing_count
FROM {CORRECTED_LISTINGS} WHERE {HAS_VALID_COORDINATES} GROUP BY ALL
"""
