"""Mean silhouette scores using Euclidean distance.

MLlib's ``ClusteringEvaluator`` uses squared distances, which gives a different score. The standard
silhouette needs each point's mean distance to every cluster, which requires all pairwise
distances. This module scores every point against the summary cells instead, so the cost is linear
in the number of points.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from dwellscope.operators.clustering.kmeans import Clustering, sweep_kmeans
from dwellscope.operators.clustering.point_cloud import (
    Cells,
    PointCloud,
    squared_distances,
)
from dwellscope.sources.schemas import DOUBLE, INT, schema
from dwellscope.sources.tables import literal_table

CLUSTER_SWEEP_SCHEMA = schema(
    k=INT, centres=ArrayType(ArrayType(DOUBLE)), wss=DOUBLE, silhouette=DOUBLE
)


def evaluate_cluster_counts(
    cloud: PointCloud, k_values: Iterable[int], seed: int = 0
) -> DataFrame:
    """Return one row per ``k`` with the fitted centres, ``wss`` and mean ``silhouette`` score."""
    clusterings = sweep_kmeans(cloud, k_values, seed)
    rows = [
        (len(model.centres), model.centres.tolist(), model.wss, silhouette)
        for model, silhouette in zip(
            clusterings, mean_silhouettes(cloud, clusterings), strict=True
        )
    ]
    return literal_table(cloud.points.sparkSession, rows, CLUSTER_SWEEP_SCHEMA)


def mean_silhouettes(
    cloud: PointCloud, clusterings: Sequence[Clustering]
) -> list[float | None]:
    """Compute the mean silhouette score of every clustering in a single pass.

    The score is ``None`` when there is only one cluster. A point in a singleton cluster scores 0.
    Results are exact if the summary is exact.
    """
    if not clusterings:
        return []
    centre_sets = [clustering.centres for clustering in clusterings]
    cell_means = cloud.cells.means
    member_weights = np.hstack(
        [_member_weights(cloud.cells, centres) for centres in centre_sets]
    )
    sizes = member_weights.sum(axis=0)
    offsets = np.cumsum([len(centres) for centres in centre_sets])[:-1]

    def sum_scores(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        distance_sums = np.sqrt(squared_distances(points, cell_means)) @ member_weights
        per_fit = zip(
            centre_sets,
            np.split(distance_sums, offsets, axis=1),
            np.split(sizes, offsets),
            strict=True,
        )
        return np.array([weights @ _silhouette_scores(points, *fit) for fit in per_fit])

    scores = cloud.total(sum_scores) / cloud.cells.weights.sum()
    return [
        float(score) if len(centres) > 1 else None
        for score, centres in zip(scores, centre_sets)
    ]


def _member_weights(cells: Cells, centres: np.ndarray) -> np.ndarray:
    """Return a cell-by-cluster matrix with each cell's weight in its nearest cluster, else 0."""
    nearest = squared_distances(cells.means, centres).argmin(axis=1)
    return np.eye(len(centres))[nearest] * cells.weights[:, None]


def _silhouette_scores(
    points: np.ndarray,
    centres: np.ndarray,
    distance_sums: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Compute each point's silhouette score from its summed distances to each cluster's members."""
    centre_distances = np.sqrt(squared_distances(points, centres))
    rows = np.arange(len(points))
    labels = centre_distances.argmin(axis=1)
    intra_distance = distance_sums[rows, labels] / np.maximum(sizes[labels] - 1, 1)
    # Fall back to the centre distance for clusters too small to have a cell assigned.
    mean_distances = np.where(
        sizes > 0, distance_sums / np.maximum(sizes, 1), centre_distances
    )
    mean_distances[rows, labels] = np.inf
    inter_distance = mean_distances.min(axis=1)
    scale = np.maximum(intra_distance, inter_distance)
    is_valid = (sizes[labels] > 1) & (scale > 0) & np.isfinite(scale)
    return np.divide(
        inter_distance - intra_distance,
        scale,
        out=np.zeros(len(points)),
        where=is_valid,
    )
