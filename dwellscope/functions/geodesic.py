"""Geodesic distances on the WGS-84 ellipsoid, vectorised for use on Arrow batches.

Points are earth-centred, earth-fixed (ECEF) coordinates in arrays of shape ``(n, 3)``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, asin, when

from dwellscope.functions.geo import EQUATORIAL_RADIUS, FLATTENING, POLAR_RADIUS

# Up to this chord length, a circular arc approximates the geodesic to within 0.1 mm.
_SHORT_CHORD_METRES = 100_000.0
_SEMI_AXES = np.array([EQUATORIAL_RADIUS, EQUATORIAL_RADIUS, POLAR_RADIUS])
_MIN_CURVATURE_RADIUS = POLAR_RADIUS**2 / EQUATORIAL_RADIUS


def geodesic_metres(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Compute the geodesic distance in metres for each pair of points, including antipodes."""
    delta = end - start
    metres = np.linalg.norm(delta, axis=1)
    is_short = (metres > 0) & (metres <= _SHORT_CHORD_METRES)
    is_long = metres > _SHORT_CHORD_METRES

    chord = metres[is_short]
    midpoint = (start[is_short] + end[is_short]) / 2
    normal = np.linalg.norm(midpoint / _SEMI_AXES**2, axis=1) / np.linalg.norm(
        midpoint / _SEMI_AXES, axis=1
    )
    curvature = ((delta[is_short] / _SEMI_AXES) ** 2).sum(axis=1) / (chord**2 * normal)
    metres[is_short] = 2 / curvature * np.arcsin(curvature * chord / 2)

    if is_long.any():
        metres[is_long] = _vincenty_metres(
            start[is_long] / _SEMI_AXES, end[is_long] / _SEMI_AXES
        )
    return metres


def _vincenty_metres(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Apply Vincenty's inverse method (1975) to unit vectors on the auxiliary sphere."""
    lat1, lat2 = (np.arctan2(p[:, 2], np.hypot(p[:, 0], p[:, 1])) for p in (start, end))
    dlng = np.abs(
        np.angle((end[:, 0] + 1j * end[:, 1]) * (start[:, 0] - 1j * start[:, 1]))
    )

    sphere_dlng = dlng
    for _ in range(6):
        sphere_dlng = np.minimum(
            dlng + _evaluate_auxiliary_arc(lat1, lat2, sphere_dlng)[0], np.pi
        )
    lng_correction, metres = _evaluate_auxiliary_arc(lat1, lat2, sphere_dlng)

    unconverged = np.abs(dlng + lng_correction - sphere_dlng) > 1e-12
    if unconverged.any():
        metres[unconverged] = _antipodal_metres(
            lat1[unconverged], lat2[unconverged], dlng[unconverged]
        )
    return metres


def _antipodal_metres(
    lat1: np.ndarray, lat2: np.ndarray, dlng: np.ndarray
) -> np.ndarray:
    """Solve Vincenty's equation by bisection for near-antipodal points, where iteration diverges."""
    # The azimuth is undefined for exactly opposite latitudes, so offset one by a few millimetres.
    lat2 = np.where(np.abs(lat1 + lat2) < 5e-10, 5e-10 - lat1, lat2)
    low = dlng
    high = np.minimum(dlng + FLATTENING * np.pi, np.pi)
    for _ in range(48):
        mid = (low + high) / 2
        lng_correction, metres = _evaluate_auxiliary_arc(lat1, lat2, mid)
        overshoots = mid - lng_correction > dlng
        low = np.where(overshoots, low, mid)
        high = np.where(overshoots, mid, high)
    return metres


def _evaluate_auxiliary_arc(
    lat1: np.ndarray, lat2: np.ndarray, dlng: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longitude correction and geodesic length for an arc on the auxiliary sphere."""
    sin1 = np.sin(lat1)
    cos1 = np.cos(lat1)
    sin2 = np.sin(lat2)
    cos2 = np.cos(lat2)
    east = cos2 * np.sin(dlng)
    north = cos1 * sin2 - sin1 * cos2 * np.cos(dlng)
    sin_arc = np.hypot(east, north)
    cos_arc = sin1 * sin2 + cos1 * cos2 * np.cos(dlng)
    arc = np.arctan2(sin_arc, cos_arc)
    azimuth = np.arctan2(east, north)

    sin_alpha = cos1 * np.sin(azimuth)
    cos_sq_alpha = 1 - sin_alpha**2
    cos_mid = np.cos(2 * np.arctan2(sin1, cos1 * np.cos(azimuth)) + arc)
    second_order = cos_arc * (2 * cos_mid**2 - 1)
    third_order = cos_mid * (4 * sin_arc**2 - 3) * (4 * cos_mid**2 - 3)

    c = FLATTENING / 16 * cos_sq_alpha * (4 + FLATTENING * (4 - 3 * cos_sq_alpha))
    lng_correction = (
        (1 - c)
        * FLATTENING
        * sin_alpha
        * (arc + c * sin_arc * (cos_mid + c * second_order))
    )

    scale = np.sqrt(1 + cos_sq_alpha * (EQUATORIAL_RADIUS**2 / POLAR_RADIUS**2 - 1))
    k = (scale - 1) / (scale + 1)
    a = (1 + k**2 / 4) / (1 - k)
    b = k * (1 - 3 / 8 * k**2)
    arc_correction = (
        b * sin_arc * (cos_mid + b / 4 * (second_order - b / 6 * third_order))
    )
    return lng_correction, POLAR_RADIUS * a * (arc - arc_correction)


def geodesic_distance(start: list[Column], end: list[Column]) -> Column:
    """Return the geodesic distance in metres between two ECEF positions."""

    def compute_distances(*axes: pa.Array) -> pa.Array:
        positions = np.column_stack(
            [axis.to_numpy(zero_copy_only=False) for axis in axes]
        )
        return pa.array(
            geodesic_metres(positions[:, :3], positions[:, 3:]), from_pandas=True
        )

    return arrow_udf(compute_distances, "double")(*start, *end)


def geodesic_upper_bound(chord: Column) -> Column:
    """Return an upper bound on the geodesic distance for a chord, or null if it is too long.

    The bound holds because no geodesic has greater curvature than a meridian at the equator.
    """
    arc = 2 * _MIN_CURVATURE_RADIUS * asin(chord / (2 * _MIN_CURVATURE_RADIUS))
    return when(chord < _MIN_CURVATURE_RADIUS, arc)
