"""Two-phase hierarchical clustering with Ward linkage.

Exact linkage requires all pairwise distances, so Spark first aggregates the points into a bounded
number of summary cells, which are then merged on the driver. With few distinct points, each cell
is a single point and the result is the exact Ward hierarchy.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit

from dwellscope.operators.clustering.point_cloud import Cells, PointCloud


@dataclass(frozen=True, eq=False)
class DendrogramNode:
    """A cluster in the hierarchy: either a leaf ``cell`` or the merge of two ``children``.

    ``height`` is the standard Ward distance, ``sqrt(2 * increase in the sum of squares)``.
    """

    size: int
    mean: np.ndarray
    height: float = 0.0
    cell: int | None = None
    children: Sequence[DendrogramNode] = ()

    def cells(self) -> list[int]:
        """Return the cell indices of all leaves in this subtree."""
        leaf_cells, stack = [], [self]
        while stack:
            node = stack.pop()
            stack.extend(node.children)
            leaf_cells.extend([] if node.children else [node.cell])
        return leaf_cells


def build_ward_hierarchy(cells: Cells) -> DendrogramNode:
    """Build the dendrogram with the nearest-neighbour chain algorithm and return its root.

    Requires at least one cell.
    """
    means = cells.means.copy()
    weights = cells.weights.copy()
    nodes = {
        i: DendrogramNode(int(weights[i]), cells.means[i], cell=i)
        for i in range(len(cells))
    }
    is_merged = np.zeros(len(cells), dtype=bool)
    chain: list[int] = []
    while len(nodes) > 1:
        chain = chain or [next(iter(nodes))]
        last = chain[-1]
        merge_costs = ((means - means[last]) ** 2).sum(axis=1) / (
            1 / weights + 1 / weights[last]
        )
        merge_costs = np.nan_to_num(merge_costs)
        merge_costs[is_merged], merge_costs[last] = np.inf, np.inf
        if len(chain) == 1 or merge_costs.min() < merge_costs[chain[-2]]:
            chain.append(int(merge_costs.argmin()))
            continue
        source, target = chain.pop(), chain.pop()
        pair = sorted(
            [nodes.pop(source), nodes[target]], key=lambda node: node.mean.tolist()
        )
        weights[target] += weights[source]
        means[target] += (
            (means[source] - means[target]) * weights[source] / weights[target]
        )
        is_merged[source] = True
        height = float(np.sqrt(2 * merge_costs[target]))
        nodes[target] = DendrogramNode(
            int(weights[target]), means[target].copy(), height, children=pair
        )
    return next(iter(nodes.values()))


def cut_dendrogram(
    cells: Cells, num_merges: int
) -> tuple[list[DendrogramNode], list[DendrogramNode]]:
    """Return the last ``num_merges`` merges, highest first, and the clusters below that cut."""
    clusters = [build_ward_hierarchy(cells)] if len(cells) else []
    merges = []
    while len(merges) < min(num_merges, len(cells) - 1):
        clusters.sort(key=lambda node: (bool(node.children), node.height))
        merges.append(clusters.pop())
        clusters.extend(merges[-1].children)
    return merges, clusters


def with_ward_segments(
    rows: DataFrame, cloud: PointCloud, num_segments: int
) -> DataFrame:
    """Add ``segment``, numbered by ascending mean, and ``segment_size`` to the cloud's rows.

    Each point is assigned its cell's segment, so the segments are a cut of the dendrogram
    regardless of data size. Both columns are null for rows with a missing coordinate.
    """
    cells = cloud.cells
    clusters = sorted(
        cut_dendrogram(cells, num_segments - 1)[1], key=lambda node: node.mean.tolist()
    )
    segment_by_cell = np.zeros(len(cells), dtype=np.int32)
    for segment_id, node in enumerate(clusters):
        segment_by_cell[node.cells()] = segment_id

    def assign_segments(points: pa.Array) -> pa.Array:
        coordinates = (
            points.flatten().to_numpy(zero_copy_only=False).reshape(len(points), -1)
        )
        is_complete = ~np.isnan(coordinates).any(axis=1)
        labels = np.zeros(len(points), dtype=np.int32)
        labels[is_complete] = segment_by_cell[cells.locate(coordinates[is_complete])]
        return pa.array(labels, mask=~is_complete)

    point = array(*(col(name).cast("double") for name in cloud.columns))
    sizes = lit([node.size for node in clusters]).cast("array<long>")
    labelled = rows.withColumn("segment", arrow_udf(assign_segments, "int")(point))
    return labelled.withColumn("segment_size", sizes[col("segment")])
