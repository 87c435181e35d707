"""Coordinate validation and conversions for Web Mercator (EPSG:3857) and WGS-84 ECEF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan,
    coalesce,
    conv,
    cos,
    degrees,
    hypot,
    lit,
    log1p,
    pmod,
    radians,
    rint,
    signum,
    sin,
    sinh,
    sqrt,
    tan,
)

from dwellscope.functions.columns import ColumnOrName, as_column

# WGS-84 ellipsoid parameters, with radii in metres.
EQUATORIAL_RADIUS = 6378137.0
FLATTENING = 1 / 298.257223563
POLAR_RADIUS = EQUATORIAL_RADIUS * (1 - FLATTENING)
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)


def is_valid_coordinate(lat: ColumnOrName = "lat", lng: ColumnOrName = "lng") -> Column:
    """Check that coordinates in degrees are in range, excluding the poles. Never returns null."""
    return coalesce((F.abs(lat) < 90) & (F.abs(lng) <= 180), lit(False))


def mercator_x(lng: ColumnOrName = "lng") -> Column:
    """Convert a longitude to a Web Mercator easting."""
    return radians(lng) * EQUATORIAL_RADIUS


def mercator_y(lat: ColumnOrName = "lat") -> Column:
    """Return the Web Mercator northing, ``R ln tan(pi/4 + lat/2)``, numerically stable near 0."""
    abs_tan = F.abs(tan(radians(lat)))
    arcsinh = log1p(abs_tan + abs_tan * abs_tan / (hypot(abs_tan, lit(1.0)) + 1))
    return signum(lat) * arcsinh * EQUATORIAL_RADIUS


def mercator_lng(x: ColumnOrName) -> Column:
    """Convert a Web Mercator easting to a longitude."""
    return degrees(as_column(x) / EQUATORIAL_RADIUS)


def mercator_lat(y: ColumnOrName) -> Column:
    """Convert a Web Mercator northing to a latitude."""
    return degrees(atan(sinh(as_column(y) / EQUATORIAL_RADIUS)))


def to_ecef(lat: ColumnOrName = "lat", lng: ColumnOrName = "lng") -> list[Column]:
    """Convert a point on the ellipsoid to earth-centred, earth-fixed coordinates in metres."""
    lat, lng = radians(lat), radians(lng)
    prime_vertical_radius = EQUATORIAL_RADIUS / sqrt(
        1 - ECCENTRICITY_SQUARED * sin(lat) ** 2
    )
    axis_distance = prime_vertical_radius * cos(lat)
    z = prime_vertical_radius * (1 - ECCENTRICITY_SQUARED) * sin(lat)
    return [axis_distance * cos(lng), axis_distance * sin(lng), z]


def z_order(x: ColumnOrName, y: ColumnOrName, resolution: float) -> Column:
    """Interleave grid cell bits into a Z-order (Morton) sort key that mostly preserves locality."""

    def spread_bits(value: ColumnOrName) -> Column:
        cell = pmod(rint(as_column(value) / resolution), lit(2.0**31)).try_cast("long")
        # Parsing the binary string as base 4 inserts a zero before each bit.
        return conv(F.bin(cell), 4, 10).cast("long")

    return spread_bits(x) * 2 + spread_bits(y)
