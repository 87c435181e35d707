"""Exact grid-based DBSCAN in two dimensions (Gunawan, 2013; Gan and Tao, 2015).

Grid cells are small enough that all points in a cell are neighbours. If a cell has at least
``min_points`` rows, all of them are core points and no distances are computed. Only points in
sparse cells need a neighbour search, and any neighbourhood contains a bounded number of them, so
the number of candidate pairs grows linearly regardless of density. Clusters are then computed as
connected components of cells rather than of points.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    lit,
    rint,
)

from dwellscope.functions.geo import z_order
from dwellscope.operators.block_search import BlockIndex
from dwellscope.operators.clustering.components import connected_components
from dwellscope.operators.joins import join_lookup
from dwellscope.operators.ranking import top_k
from dwellscope.workspace import materialize

NOISE = -1

_AXES = ["x", "y"]
_CELL_COLUMNS = ["cell_x", "cell_y"]


@dataclass(frozen=True)
class Dbscan:
    """DBSCAN clustering of ``rows``, which need ``id_column`` and non-null doubles ``x``, ``y``.

    A row is a core point if at least ``min_points`` rows, including itself, are within ``eps``.
    """

    rows: DataFrame
    id_column: str
    eps: float
    min_points: int

    def clusters(self) -> DataFrame:
        """Return each row's ``cluster`` and ``role`` (core, border or noise).

        The cluster id is the lowest id among its core points. A border point is assigned the
        lowest cluster id among its core neighbours.
        """
        cell_clusters = self._cell_clusters()
        core_points = join_lookup(
            self._core_points, cell_clusters, _CELL_COLUMNS, spread_by=["point_id"]
        )
        border_points = (
            self._border_links.join(cell_clusters, _CELL_COLUMNS)
            .groupBy(col("probe_x").alias("x"), col("probe_y").alias("y"))
            .agg(F.min("cluster").alias("cluster"))
        )
        labels = materialize(
            core_points.select(*_AXES, "cluster", lit("core").alias("role")).union(
                border_points.withColumn("role", lit("border"))
            )
        )
        labelled = join_lookup(self.rows, labels, _AXES, spread_by=[self.id_column])
        return labelled.fillna({"cluster": NOISE, "role": "noise"}).select(
            self.id_column, "cluster", "role"
        )

    def noise_counts(self) -> DataFrame:
        """Count noise (``label`` -1) and clustered (0) rows without computing cluster ids."""
        border_ids = self._border_links.selectExpr("probe_id AS point_id")
        noise_ids = self._loose_ids.join(border_ids, "point_id", "left_anti")
        noise_labels = noise_ids.withColumn("label", lit(NOISE))
        labelled = self._points.join(noise_labels, "point_id", "left").fillna(
            {"label": 0}
        )
        return labelled.groupBy("label").agg(F.sum("weight").alias("count"))

    @property
    def _cell_width(self) -> float:
        """Grid cell width, rounded down to a power of two so that division is exact."""
        return 2.0 ** math.floor(math.log2(self.eps / math.sqrt(2)))

    def _within_eps(self, dx: Column, dy: Column) -> Column:
        return dx * dx + dy * dy <= self.eps**2

    @cached_property
    def _points(self) -> DataFrame:
        """Deduplicated points with their ``weight``, grid cell and lowest id as ``point_id``."""
        points = self.rows.groupBy(*_AXES).agg(
            count("*").alias("weight"), F.min(self.id_column).alias("point_id")
        )
        cell_keys = {
            f"cell_{axis}": rint(col(axis) / self._cell_width) for axis in _AXES
        }
        return materialize(points.withColumns(cell_keys))

    def _groups_below_min(self, points: DataFrame, by: list[str]) -> DataFrame:
        """Keep groups with total weight below ``min_points``, without shuffling large groups."""
        top_rows = top_k(points, by, ["point_id"], self.min_points)
        with_totals = top_rows.withColumn(
            "_weight", F.sum("weight").over(Window.partitionBy(*by))
        )
        return with_totals.where(col("_weight") < self.min_points).drop("_weight")

    @cached_property
    def _loose_pairs(self) -> DataFrame:
        """Each non-core point (``probe``) paired with all its neighbours, including itself."""
        # A circle of radius eps overlaps at most 2x2 tiles of this width.
        tile_width = 2.5 * self.eps
        radius = 1.001 * self.eps
        probes = self._groups_below_min(self._points, _CELL_COLUMNS)
        for axis in _AXES:
            bounds = (
                rint((col(axis) + offset) / tile_width) + 0.0
                for offset in (-radius, radius)
            )
            probes = probes.withColumn(
                f"tile_{axis}", explode(array_distinct(array(*bounds)))
            )
        tile_keys = {f"tile_{axis}": rint(col(axis) / tile_width) for axis in _AXES}
        probes = probes.selectExpr(
            *tile_keys, "point_id AS probe_id", "x AS probe_x", "y AS probe_y"
        )

        tiled = self._points.withColumns(tile_keys)
        pairs = join_lookup(
            tiled, materialize(probes), list(tile_keys), "inner", spread_by=["point_id"]
        )
        is_neighbour = self._within_eps(
            col("x") - col("probe_x"), col("y") - col("probe_y")
        )
        neighbours = pairs.where(is_neighbour).drop(*tile_keys, *_AXES)
        return materialize(self._groups_below_min(neighbours, ["probe_id"]))

    @property
    def _loose_ids(self) -> DataFrame:
        return self._loose_pairs.where("probe_id = point_id").select("point_id")

    @property
    def _core_points(self) -> DataFrame:
        return self._points.join(self._loose_ids, "point_id", "left_anti")

    @property
    def _border_links(self) -> DataFrame:
        """Each border point (``probe``) paired with the cells of its core neighbours."""
        return self._loose_pairs.join(self._loose_ids, "point_id", "left_anti")

    def _cell_clusters(self) -> DataFrame:
        """Assign a ``cluster`` to every cell that contains a core point."""
        cells = self._core_cells()
        pairs = self._adjacent_cells(cells)
        edges = pairs.where("linked").select("a", "b")
        components = materialize(connected_components(edges))

        unresolved = pairs.where("NOT linked")
        for side in "ab":
            unresolved = unresolved.join(
                components.toDF(side, f"{side}_component"), side, "left"
            )
        unresolved = unresolved.where(
            "coalesce(a_component, a) != coalesce(b_component, b)"
        )
        if not unresolved.isEmpty():
            components = connected_components(
                edges.union(self._search_links(cells, unresolved))
            )

        labelled = cells.join(components.toDF("cell_id", "cluster"), "cell_id", "left")
        return materialize(
            labelled.select(
                *_CELL_COLUMNS, coalesce("cluster", "cell_id").alias("cluster")
            )
        )

    def _core_cells(self) -> DataFrame:
        """Aggregate core points per cell: lowest id, bounding box and extreme points (``rim``)."""
        extreme_points = [
            expr(
                f"{aggregate}(struct({direction} AS along, struct(x, y) AS point)).point"
            )
            for aggregate in ("min", "max")
            for direction in ("x", "y", "x + y", "x - y")
        ]
        bbox_sql = "struct(min(x) AS low_x, max(x) AS high_x, min(y) AS low_y, max(y) AS high_y)"
        return materialize(
            self._core_points.groupBy(*_CELL_COLUMNS).agg(
                F.min("point_id").alias("cell_id"),
                expr(bbox_sql).alias("box"),
                array_distinct(array(*extreme_points)).alias("rim"),
                (count("*") <= 2).alias("rim_is_all"),
            )
        )

    def _adjacent_cells(self, cells: DataFrame) -> DataFrame:
        """Return candidate cell pairs ``a``, ``b`` whose bounding boxes are within ``eps``.

        ``linked`` is true if a pair of their extreme points is also within ``eps``.
        """
        max_offset = math.ceil(self.eps / self._cell_width)
        offsets = range(-max_offset, max_offset + 1)
        forward_offsets = ", ".join(
            str(offset) for offset in product(offsets, offsets) if offset > (0, 0)
        )
        shifted_cells = cells.selectExpr(
            "*", f"inline(array({forward_offsets})) AS (dx, dy)"
        ).selectExpr(
            "cell_x + dx AS cell_x",
            "cell_y + dy AS cell_y",
            "struct(cell_id, box, rim, rim_is_all) AS other",
        )
        gap_sql = "greatest(box.low_{0} - other.box.high_{0}, other.box.low_{0} - box.high_{0}, 0D)"
        gap_x, gap_y = (expr(gap_sql.format(axis)) for axis in _AXES)
        is_linked = exists(
            "rim",
            lambda p: exists(
                "other.rim", lambda q: self._within_eps(p.x - q.x, p.y - q.y)
            ),
        )
        # Force a sort-merge join. Spark's size estimate ignores that each cell is replicated once
        # per offset, so it would otherwise broadcast the exploded side.
        return materialize(
            cells.join(shifted_cells.hint("merge"), _CELL_COLUMNS)
            .where(self._within_eps(gap_x, gap_y))
            .withColumn("linked", is_linked)
            .where("linked OR NOT (rim_is_all AND other.rim_is_all)")
            .selectExpr("cell_id AS a", "other.cell_id AS b", "linked")
        )

    def _search_links(self, cells: DataFrame, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs`` where a core point in ``a`` is within ``eps`` of one in ``b``."""

        def get_core_points(side: str) -> DataFrame:
            side_cells = cells.join(
                pairs.select(col(side).alias("cell_id"), "a", "b"), "cell_id"
            )
            side_cells = materialize(side_cells.select(*_CELL_COLUMNS, "a", "b"))
            points = join_lookup(
                self._core_points,
                side_cells,
                _CELL_COLUMNS,
                "inner",
                spread_by=["point_id"],
            )
            return points.select("a", "b", *_AXES, "weight")

        z_order_key = z_order(*_AXES, self.eps / 2**20)
        index = BlockIndex.build(
            get_core_points("b"), _AXES, z_order_key, by=["a", "b"]
        )
        candidates = index.search(
            get_core_points("a"), index.euclidean_bounds(1), within=self.eps
        )
        return candidates.where(col("distance") <= self.eps).select("a", "b").distinct()
