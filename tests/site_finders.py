"""Brute-force nearest-site lookups by geodesic distance."""

import numpy as np
import pytest

from dwellscope.functions.geodesic import geodesic_metres
from tests import brute_force


def make_nearest_site_finder(sites, *columns: str):
    """Return a function mapping a point to its nearest site's distance (metres) and ``columns``.

    Ties are broken by input order.
    """
    sites = [
        site for site in sites if brute_force.is_valid_coordinate(site.lat, site.lng)
    ]
    site_positions = brute_force.position(
        *np.array([(site.lat, site.lng) for site in sites]).T
    )

    def find_nearest(point: tuple) -> tuple:
        if not brute_force.is_valid_coordinate(*point):
            return (None,) * (1 + len(columns))
        distances = geodesic_metres(
            np.tile(brute_force.position(*point), (len(sites), 1)), site_positions
        )
        return pytest.approx(distances.min()), *(
            sites[distances.argmin()][name] for name in columns
        )

    return find_nearest


def make_amenity_finder(tables, kind: str, *columns: str):
    """Return a nearest-site finder for amenities of the given kind, breaking ties by lowest ID."""
    amenities_df = tables["amenities"].where(f"kind = '{kind}'").orderBy("amenity_id")
    return make_nearest_site_finder(amenities_df.collect(), *columns)
