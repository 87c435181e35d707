"""Deduplicated points from a DataFrame, with a bounded-size summary.

The summary follows BIRCH (Zhang et al., 1996): every point belongs to exactly one small cell,
and each cell stores its weight and mean. Unlike a sample, it includes every outlier and doesn't
depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from dwellscope.functions.columns import ColumnOrName
from dwellscope.sizing import choose_partition_count
from dwellscope.workspace import materialize

# With at most this many distinct points, each point gets its own cell.
CELLS_PER_PASS = 1024
MAX_CELLS = 50_000
SPLITS_PER_PASS = 32
# Refinement stops once the total cell spread is at most FINE_SHARE of the clustering cost with
# FINE_FOR_CLUSTERS centres.
FINE_SHARE = 0.25
FINE_FOR_CLUSTERS = 32

_POINTS_PER_BATCH = 512

PointSums = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Cells:
    """Groups of points with non-overlapping bounding boxes. Each array has one row per cell."""

    weights: np.ndarray
    means: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def __len__(self) -> int:
        return len(self.weights)

    def spreads(self) -> np.ndarray:
        """Return an upper bound on each cell's sum of squares."""
        return self.weights * ((self.highs - self.lows) ** 2).sum(axis=1)

    def is_fine(self) -> bool:
        """Check whether the total spread is small relative to the cost of a greedy clustering."""
        costs = np.inf
        centre_index = self.weights.argmax()
        for _ in range(FINE_FOR_CLUSTERS):
            sq_distances = squared_distances(self.means[[centre_index]], self.means)[0]
            costs = np.minimum(costs, self.weights * sq_distances)
            centre_index = costs.argmax()
        return self.spreads().sum() <= FINE_SHARE * costs.sum()

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the cell index of each point. The points must be covered by the summary.

        Repeatedly bisecting the points quickly prunes the candidate cells.
        """
        cell_indices = np.zeros(len(points), dtype=int)
        stack = [(np.arange(len(points)), np.arange(len(self)))] if len(points) else []
        while stack:
            point_indices, candidates = stack.pop()
            batch = points[point_indices]
            low, high = batch.min(axis=0), batch.max(axis=0)
            candidates = candidates[
                ((self.lows[candidates] <= high) & (self.highs[candidates] >= low)).all(
                    axis=1
                )
            ]
            if len(candidates) > 1 and len(point_indices) > _POINTS_PER_BATCH:
                halves = np.array_split(
                    point_indices[batch[:, (high - low).argmax()].argsort()], 2
                )
                stack += [(half, candidates) for half in halves]
            else:
                in_bounds = (self.lows[candidates] <= batch[:, None]) & (
                    batch[:, None] <= self.highs[candidates]
                )
                cell_indices[point_indices] = candidates[
                    in_bounds.all(axis=2).argmax(axis=1)
                ]
        return cell_indices

    def __getitem__(self, indices: np.ndarray) -> Cells:
        return Cells(*(array[indices] for array in astuple(self)))

    def __add__(self, other: Cells) -> Cells:
        return Cells(
            *map(np.concatenate, zip(astuple(self), astuple(other), strict=True))
        )


@dataclass(frozen=True)
class PointCloud:
    """Deduplicated ``points``, each with a ``weight``, and the ``cells`` that summarise them."""

    points: DataFrame
    columns: Sequence[str]
    size: int
    cells: Cells

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], max_cells: int = MAX_CELLS
    ) -> PointCloud:
        """Build a point cloud from the rows with no nulls in ``columns``, each with weight 1.

        Cells are split until ``Cells.is_fine`` is true. Raises ``ValueError`` if ``max_cells`` is
        reached first.
        """
        coordinates = df.selectExpr(
            *(f"double(`{name}`) AS `{name}`" for name in columns)
        )
        points = materialize(
            coordinates.dropna().groupBy(*columns).agg(count("*").alias("weight"))
        )
        size = points.count()
        if size <= CELLS_PER_PASS:
            return cls(
                points, columns, size, _aggregate_cells(points, columns, columns)
            )

        cells = _aggregate_cells(points, columns, [])
        while not cells.is_fine():
            if len(cells) >= max_cells:
                raise ValueError(
                    f"{max_cells} cells are too few to summarise {list(columns)}."
                )
            spreads = cells.spreads()
            num_splits = min(SPLITS_PER_PASS, np.count_nonzero(spreads))
            to_split, to_keep = np.split(np.argsort(-spreads), [num_splits])
            cells = cells[to_keep] + _split_cells(points, columns, cells[to_split])
        return cls(points, columns, size, cells)

    @property
    def is_exact(self) -> bool:
        """Whether every cell contains exactly one distinct point."""
        return len(self.cells) == self.size

    def total(self, sum_batch: PointSums) -> np.ndarray:
        """Sum the vectors from ``sum_batch(coordinates, weights)`` over all points in one pass."""
        columns = list(self.columns)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                rows = np.column_stack(
                    [batch[name].to_numpy() for name in (*columns, "weight")]
                )
                for start in range(0, len(rows), _POINTS_PER_BATCH):
                    chunk = rows[start : start + _POINTS_PER_BATCH]
                    chunk_sum = sum_batch(chunk[:, :-1], chunk[:, -1])
                    total = chunk_sum if total is None else total + chunk_sum
            if total is not None:
                yield pa.record_batch({"entry": np.arange(len(total)), "value": total})

        points = self.points
        spark = self.points.sparkSession
        num_partitions = choose_partition_count(
            spark, self.size, min_rows=10_000, max_rows=10_000_000
        )
        if points.rdd.getNumPartitions() < num_partitions:
            points = points.repartition(num_partitions, *columns)
        partition_sums = points.mapInArrow(sum_partition, "entry long, value double")
        totals = (
            partition_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
        )
        return totals.sort_by("entry")["value"].to_numpy()


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances without losing precision far from the origin."""
    total = np.zeros((len(points), len(other_points)))
    for axis in range(points.shape[1]):
        offsets = np.subtract.outer(points[:, axis], other_points[:, axis])
        total += np.square(offsets, out=offsets)
    return total


def _split_cells(points: DataFrame, columns: Sequence[str], cells: Cells) -> Cells:
    """Split each cell's bounding box into a grid. Cells with a larger spread get more subcells."""
    extents = np.sqrt(cells.spreads())
    subcell_counts = np.maximum(
        CELLS_PER_PASS * extents / extents.sum(), 2 ** len(columns)
    )
    widths = list(map(_cube_width, cells.highs - cells.lows, subcell_counts))

    def build_when_clause(index: int) -> str:
        bounds = zip(
            columns,
            cells.lows[index].tolist(),
            cells.highs[index].tolist(),
            strict=True,
        )
        conditions = (
            f"`{name}` >= {low!r}D AND `{name}` <= {high!r}D"
            for name, low, high in bounds
        )
        return f"WHEN {' AND '.join(conditions)} THEN {index}"

    def build_box_lookup(values: Sequence[float]) -> str:
        return f"array({', '.join(f'{value!r}D' for value in values)})[_box]"

    grid_keys = [
        expr(
            f"floor((`{name}` - {build_box_lookup(low)}) / {build_box_lookup(widths)})"
        )
        for name, low in zip(columns, cells.lows.T.tolist(), strict=True)
    ]
    box_index = expr(f"CASE {' '.join(map(build_when_clause, range(len(cells))))} END")
    matched_points = points.withColumn("_box", box_index).where("_box IS NOT NULL")
    return _aggregate_cells(matched_points, columns, ["_box", *grid_keys])


def _cube_width(sides: np.ndarray, parts: float) -> float:
    """Return the smallest candidate width that covers a box with at most ``parts`` cubes.

    Every candidate splits the longest side into at least two intervals.
    """
    widths = sides.max() * 0.55 * 0.9 ** np.arange(80)
    within_limit = (np.floor(sides / widths[:, None]) + 1).prod(axis=1) <= parts
    return float(widths[within_limit].min())


def _aggregate_cells(
    points: DataFrame, columns: Sequence[str], keys: Sequence[ColumnOrName]
) -> Cells:
    """Group points by ``keys`` and collect one cell per group, sorted by lower bounds."""

    def aggregate_per_axis(sql_template: str) -> Column:
        return expr(f"array({', '.join(map(sql_template.format, columns))})")

    cells = points.groupBy(*keys).agg(
        F.sum("weight").alias("weight"),
        aggregate_per_axis("sum(`{}` * weight) / sum(weight)").alias("mean"),
        aggregate_per_axis("min(`{}`)").alias("low"),
        aggregate_per_axis("max(`{}`)").alias("high"),
    )
    rows = sorted(cells.collect(), key=lambda row: row.low)
    weights = np.array([row.weight for row in rows], dtype=float)
    means, lows, highs = (
        np.array([row[name] for row in rows]).reshape(len(rows), len(columns))
        for name in ("mean", "low", "high")
    )
    return Cells(weights, means.clip(lows, highs), lows, highs)
