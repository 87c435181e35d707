"""Radius search for facilities near each row, measured in the Web Mercator plane."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from dwellscope.functions.geo import (
    mercator_x,
    mercator_y,
    is_valid_coordinate,
    z_order,
)
from dwellscope.operators.block_search import BlockIndex
from dwellscope.operators.joins import join_lookup
from dwellscope.workspace import materialize

MAX_BROADCAST_FACILITIES = 1000

_AXES = ("x", "y")
_CURVE_RESOLUTION = 0.1


def with_facility_distance(
    rows: DataFrame,
    facilities: DataFrame,
    radius: float,
    by: Sequence[str] = (),
    *,
    spread_by: Sequence[str],
    near_enough: float = 0.0,
) -> DataFrame:
    """Add ``facility_distance`` for the nearest facility strictly within ``radius``, or null.

    Both inputs need ``lat`` and ``lng``. A row only matches facilities with the same ``by`` values,
    and invalid coordinates never match. The search may stop early at any facility closer than
    ``near_enough``.

    Up to ``MAX_BROADCAST_FACILITIES`` distinct locations are broadcast to avoid shuffling ``rows``.
    Above that, both sides stay distributed.
    """
    if radius <= 0:
        raise ValueError(f"The radius must be above 0, not {radius}.")
    keys = [*by, *_AXES]
    facility_points = (
        _with_mercator_coordinates(facilities).select(*keys).dropna().distinct()
    )
    points = _with_mercator_coordinates(rows)

    collected_facilities = facility_points.limit(MAX_BROADCAST_FACILITIES + 1).toArrow()
    if len(collected_facilities) <= MAX_BROADCAST_FACILITIES:
        facility_points = rows.sparkSession.createDataFrame(
            collected_facilities, facility_points.schema
        )
        with_distances = _scan_cells(points, facility_points, radius, by)
    else:
        points = materialize(points)
        nearest = materialize(
            _search_blocks(points, facility_points, radius, near_enough, by)
        )
        with_distances = join_lookup(points, nearest, keys, spread_by=spread_by)
    distance_in_range = when(col("_nearest") < radius, col("_nearest"))
    return with_distances.select(
        *rows.columns, distance_in_range.alias("facility_distance")
    )


def _with_mercator_coordinates(df: DataFrame) -> DataFrame:
    is_valid = is_valid_coordinate()
    return df.withColumns(
        {"x": when(is_valid, mercator_x()), "y": when(is_valid, mercator_y())}
    )


def _search_blocks(
    points: DataFrame,
    facilities: DataFrame,
    radius: float,
    near_enough: float,
    by: Sequence[str],
) -> DataFrame:
    """Search a block index, returning one row per distinct point with a facility within ``radius``."""
    keys = [*by, *_AXES]
    curve = z_order(*_AXES, _CURVE_RESOLUTION)
    index = BlockIndex.build(facilities.withColumn("weight", lit(1)), _AXES, curve, by)
    pairs = index.search(
        points.dropna(subset=keys),
        index.euclidean_bounds(1),
        within=radius,
        effort=lambda bound: when(bound < near_enough, -math.inf).otherwise(bound),
    )
    nearest = pairs.groupBy(*index.query_key).agg(F.min("distance").alias("_nearest"))
    return nearest.select(*keys, "_nearest")


def _scan_cells(
    points: DataFrame, facilities: DataFrame, radius: float, by: Sequence[str]
) -> DataFrame:
    """Compare each point with the facilities in the surrounding 3x3 grid of radius-wide cells."""
    cells = {f"_cell_{axis}": floor(col(axis) / radius) for axis in _AXES}
    for name, cell in cells.items():
        facilities = facilities.withColumn(name, explode(sequence(cell - 1, cell + 1)))
    facilities_by_cell = facilities.groupBy(*by, *cells).agg(
        collect_list(struct(*_AXES)).alias("_nearby")
    )

    def squared_distance(facility: Column) -> Column:
        dx = facility["x"] - col("x")
        dy = facility["y"] - col("y")
        return dx * dx + dy * dy

    joined = points.withColumns(cells).join(
        broadcast(facilities_by_cell), [*by, *cells], "left"
    )
    return joined.withColumn(
        "_nearest", sqrt(array_min(transform("_nearby", squared_distance)))
    )
