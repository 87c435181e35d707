"""Find each row's nearest site of each kind, by geodesic distance on the WGS-84 ellipsoid."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    atan2,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
)

from dwellscope.functions.geo import (
    EQUATORIAL_RADIUS,
    to_ecef,
    is_valid_coordinate,
    z_order,
)
from dwellscope.functions.geodesic import (
    geodesic_distance,
    geodesic_metres,
    geodesic_upper_bound,
)
from dwellscope.functions.numbers import rounded_sort_key
from dwellscope.operators.block_search import BlockIndex
from dwellscope.operators.joins import join_lookup
from dwellscope.operators.ranking import top_k
from dwellscope.sources.schemas import DOUBLE, schema
from dwellscope.workspace import materialize

MAX_BROADCAST_SITES = 5000

_AXES = ("x", "y", "z")
# Distances equal to the nearest micrometre are treated as ties.
_METRE_DECIMALS = 6
_CURVE_RESOLUTION_METRES = 0.1
_NEARBY_METRES = 100_000.0
_MAX_MATRIX_CELLS = 250_000


def with_nearest_sites(
    rows: DataFrame,
    sites: DataFrame,
    kinds: Sequence[str],
    tie_break: str,
    id_column: str,
) -> DataFrame:
    """Add a ``nearest_<kind>`` struct per kind, with the ``site`` and its distance in ``metres``.

    Both inputs need ``lat`` and ``lng``. ``sites`` also needs ``kind``, and its other columns are
    nested under ``site``. Ties are resolved by the lowest ``tie_break``. The struct is null if the
    row has invalid coordinates or no site of that kind has valid ones.

    Up to ``MAX_BROADCAST_SITES`` deduplicated sites are broadcast to avoid shuffling ``rows``.
    Above that, both sides stay distributed and each distinct point is searched once.
    """
    detail_columns = [
        name for name in sites.columns if name not in ("kind", "lat", "lng")
    ]
    valid_sites = sites.where(is_valid_coordinate() & col("kind").isin(*kinds))
    unique_sites = _with_cartesian_coordinates(
        top_k(valid_sites, ["kind", "lat", "lng"], [tie_break], 1)
    )
    unique_sites = unique_sites.select(
        "kind", *_AXES, struct(*detail_columns).alias("site")
    )
    points = _with_cartesian_coordinates(rows)

    collected_sites = (
        unique_sites.orderBy(f"site.{tie_break}")
        .limit(MAX_BROADCAST_SITES + 1)
        .toArrow()
    )
    if len(collected_sites) <= MAX_BROADCAST_SITES:
        match_schema = schema(site=unique_sites.schema["site"].dataType, metres=DOUBLE)
        search_udf = arrow_udf(
            _make_brute_force_search(collected_sites, kinds),
            schema(**{f"nearest_{kind}": match_schema for kind in kinds}),
        )
        return points.withColumn("_found", search_udf(*_AXES)).select(
            *rows.columns, "_found.*"
        )
    points = materialize(points)
    nearest = materialize(_search_blocks(points, unique_sites, kinds, tie_break))
    joined = join_lookup(points, nearest, _AXES, spread_by=[id_column])
    return joined.select(*rows.columns, *(f"nearest_{kind}" for kind in kinds))


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    is_valid = is_valid_coordinate()
    coords = to_ecef(when(is_valid, col("lat")), when(is_valid, col("lng")))
    return df.withColumns(dict(zip(_AXES, coords, strict=True)))


def _search_blocks(
    points: DataFrame, sites: DataFrame, kinds: Sequence[str], tie_break: str
) -> DataFrame:
    """Find the nearest sites using a block index, returning one row per distinct point.

    At short range, chord length approximates geodesic distance well enough to prune all but one
    or two sites. Points with no nearby site are searched again using geodesics at every level.
    """
    curve = z_order(atan2("y", "x") * EQUATORIAL_RADIUS, "z", _CURVE_RESOLUTION_METRES)
    index = BlockIndex.build(
        sites.withColumn("weight", lit(1)), _AXES, curve, by=["kind"]
    )
    member_geodesic = geodesic_distance(
        [col(a) for a in _AXES], [col(f"at_{a}") for a in _AXES]
    )

    def with_chord_bounds(pairs: DataFrame) -> DataFrame:
        upper_bound = geodesic_upper_bound(index.member_distance())
        return pairs.withColumns(
            {"distance": index.box_distance(), "enough": upper_bound}
        )

    def with_geodesic_bounds(pairs: DataFrame) -> DataFrame:
        # By the triangle inequality, no site in the block can be closer than this.
        lower_bound = coalesce(
            col("enough") - geodesic_upper_bound(index.box_diagonal()), lit(0.0)
        )
        return pairs.withColumn("enough", member_geodesic).withColumn(
            "distance", lower_bound
        )

    def select_nearest(pairs: DataFrame) -> DataFrame:
        order_by = [rounded_sort_key("metres", _METRE_DECIMALS), f"site.{tie_break}"]
        nearest = top_k(
            pairs.withColumn("metres", member_geodesic), index.query_key, order_by, 1
        )
        return nearest.select("kind", *_AXES, struct("site", "metres").alias("found"))

    unique_points = materialize(points.select(*_AXES).dropna().distinct())
    queries = unique_points.withColumn("kind", explode(lit(list(kinds))))
    near_matches = select_nearest(
        index.search(queries, with_chord_bounds, within=_NEARBY_METRES)
    )
    near_matches = materialize(
        near_matches.where(col("found.metres") <= _NEARBY_METRES)
    )
    unmatched_queries = materialize(
        queries.join(near_matches, ["kind", *_AXES], "left_anti")
    )
    far_matches = select_nearest(
        index.search(unmatched_queries, with_chord_bounds, refine=with_geodesic_bounds)
    )

    by_kind = (
        near_matches.union(far_matches)
        .groupBy(*_AXES)
        .pivot("kind", list(kinds))
        .agg(F.max("found"))
    )
    return by_kind.toDF(*_AXES, *(f"nearest_{kind}" for kind in kinds))


def _make_brute_force_search(
    all_sites: pa.Table, kinds: Sequence[str]
) -> Callable[..., pa.Array]:
    """Build the function for an Arrow UDF that compares a batch of points with every site."""
    sites_by_kind = {kind: all_sites.filter(pc.field("kind") == kind) for kind in kinds}

    def search_batch(*axes: pa.Array) -> pa.Array:
        points = np.column_stack([axis.to_numpy(zero_copy_only=False) for axis in axes])
        is_valid = ~np.isnan(points[:, 0])
        unique_points, inverse = np.unique(
            points[is_valid], axis=0, return_inverse=True
        )
        result_idx = np.zeros(len(points), dtype=np.int64)
        result_idx[is_valid] = inverse.ravel()
        columns = [
            _find_nearest_sites(unique_points, sites).take(
                pa.array(result_idx, mask=~is_valid)
            )
            for sites in sites_by_kind.values()
        ]
        return pa.StructArray.from_arrays(
            columns, [f"nearest_{kind}" for kind in sites_by_kind]
        )

    return search_batch


def _find_nearest_sites(points: np.ndarray, sites: pa.Table) -> pa.Array:
    details = sites["site"].combine_chunks()
    if not len(sites) or not len(points):
        return pa.nulls(
            len(points), pa.struct({"site": details.type, "metres": pa.float64()})
        )
    site_coords = np.column_stack([sites[axis].to_numpy() for axis in _AXES])
    chunk_size = _MAX_MATRIX_CELLS // len(site_coords)
    chunks = (
        points[start : start + chunk_size]
        for start in range(0, len(points), chunk_size)
    )
    site_idx, metres = map(
        np.concatenate,
        zip(*(_find_nearest_by_geodesic(chunk, site_coords) for chunk in chunks)),
    )
    return pa.StructArray.from_arrays(
        [details.take(site_idx), metres], ["site", "metres"]
    )


def _find_nearest_by_geodesic(
    points: np.ndarray, site_coords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance of each point's nearest site, taking the lowest index on ties.

    A geodesic is never shorter than its chord. The geodesic to the site with the shortest chord
    therefore serves as a cutoff: only sites whose chord is within it need to be measured.
    """
    # Squared chord lengths minus the point's squared norm. Rounding error is under a square metre.
    chord_scores = points @ (-2 * site_coords.T)
    chord_scores += (site_coords**2).sum(axis=1)
    upper_bound = (
        geodesic_metres(points, site_coords[chord_scores.argmin(axis=1)])
        + 10.0**-_METRE_DECIMALS
    )
    candidates = np.flatnonzero(
        chord_scores <= (upper_bound**2 + 1 - (points**2).sum(axis=1))[:, None]
    )
    point_idx, site_idx = np.divmod(candidates, len(site_coords))

    metres = geodesic_metres(points[point_idx], site_coords[site_idx])
    order = np.lexsort((site_idx, metres.round(_METRE_DECIMALS), point_idx))
    nearest_idx = order[np.searchsorted(point_idx, np.arange(len(points)))]
    return site_idx[nearest_idx], metres[nearest_idx]
