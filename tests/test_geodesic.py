"""Test geodesic distances against numerically integrated paths and known values."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellscope.functions.geodesic import geodesic_metres
from tests.brute_force import WGS84_SEMI_AXES, position, integrate_geodesic

HALF_MERIDIAN = 20_003_931.4586

points = st.tuples(st.floats(-89.999, 89.999), st.floats(-180, 180))


def metres(a, b) -> float:
    return geodesic_metres(position(*a)[None], position(*b)[None])[0]


def test_matches_numerical_integration_from_one_metre_to_near_antipode():
    rng = np.random.default_rng(0)
    lengths = np.concatenate(
        [np.geomspace(1, 19e6, 300), np.linspace(19e6, 19.96e6, 100)]
    )
    start = position(
        rng.uniform(-89, 89, len(lengths)), rng.uniform(-180, 180, len(lengths))
    )
    end = integrate_geodesic(start, rng.normal(size=start.shape), lengths)
    assert geodesic_metres(start, end) == pytest.approx(lengths, rel=1e-9, abs=1e-6)


@pytest.mark.parametrize(
    ("a", "b", "expected"),
    [
        ((1.3, 163.8), (1.3, 163.8), 0.0),
        ((0, 179.5), (0, -179.5), np.radians(1) * WGS84_SEMI_AXES[0]),
        ((0, 0), (0, 179), np.radians(179) * WGS84_SEMI_AXES[0]),
        ((0, 0), (0, 180), HALF_MERIDIAN),
        ((1.35, 163.8), (-1.35, -16.2), HALF_MERIDIAN),
        # The nearly antipodal example in Karney, "Algorithms for geodesics" (2013).
        ((-30, 0), (29.9, 179.8), 19_989_832.8276),
    ],
)
def test_known_distances(a, b, expected):
    assert metres(a, b) == pytest.approx(expected, rel=1e-9)


@settings(deadline=None, derandomize=True, database=None)
@given(points, st.floats(-0.7, 0.7), st.floats(-0.7, 0.7), points)
def test_symmetry_and_triangle_inequality_near_antipode(
    a, lat_offset, lng_offset, waypoint
):
    b = (np.clip(lat_offset - a[0], -90, 90), a[1] + 180 + lng_offset)
    assert metres(a, b) == pytest.approx(metres(b, a), abs=0.05)
    assert (
        metres(a, b)
        <= min(metres(a, waypoint) + metres(waypoint, b), HALF_MERIDIAN) + 0.05
    )
