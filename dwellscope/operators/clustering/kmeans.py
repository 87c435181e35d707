"""K-means for multiple values of k at once, keeping the best of several initialisations for each.

Initial centres are chosen from the point cloud's summary. Lloyd iterations then run over all
points on Spark, with every k sharing the same pass. MLlib's ``KMeans`` doesn't accept initial
centres and samples its own per partition. It would scan the data about thirty times per k and
initialisation, and two jobs reading the same rows could produce different clusters.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, array_position, expr, get, lit

from dwellscope.operators.clustering.point_cloud import (
    Cells,
    PointCloud,
    squared_distances,
)

NUM_INITIALIZATIONS = 10
MAX_ITERATIONS = 300
# A fit has converged when updating the centres would reduce the cost by at most this fraction.
TOLERANCE = 1e-3


@dataclass(frozen=True)
class Clustering:
    """Cluster ``centres`` in ascending order and the within-cluster sum of squares (``wss``)."""

    columns: Sequence[str]
    centres: np.ndarray
    wss: float

    def cluster(self) -> Column:
        """Return the nearest centre's index (lowest on ties), or null if a coordinate is null."""
        if not len(self.centres):
            return lit(None).cast("int")
        distances = _distances_to(self.columns, self.centres)
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def with_centre(
        self, rows: DataFrame, cluster: str, output_columns: Sequence[str]
    ) -> DataFrame:
        """Add the coordinates of the centre whose index is in the ``cluster`` column."""
        axes = (lit(axis).cast("array<double>") for axis in self.centres.T.tolist())
        return rows.withColumns(
            {
                name: get(axis, cluster)
                for name, axis in zip(output_columns, axes, strict=True)
            }
        )


def fit_kmeans(cloud: PointCloud, k: int, seed: int = 0) -> Clustering:
    """Fit ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``."""
    if not cloud.size:
        return Clustering(cloud.columns, np.empty((0, len(cloud.columns))), 0.0)
    return sweep_kmeans(cloud, [min(k, cloud.size)], seed)[0]


def sweep_kmeans(
    cloud: PointCloud, k_values: Iterable[int], seed: int = 0
) -> list[Clustering]:
    """Return one clustering per k, sorted by k, skipping any k above the distinct point count."""
    active_fits = {}
    for k in sorted(k for k in k_values if k <= cloud.size):
        rng = np.random.default_rng([seed, k])
        # Warm-start one run from the k - 1 solution so that the cost doesn't increase with k.
        initial_centres = [active_fits.get(k - 1), *[None] * (NUM_INITIALIZATIONS - 1)]
        runs = [
            _settle(cloud.cells, _init_kmeans_plus_plus(cloud.cells, k, rng, c))
            for c in initial_centres
        ]
        active_fits[k] = min(runs, key=lambda run: run[1])[0]

    clusterings = []
    for iterations_left in reversed(range(MAX_ITERATIONS)):
        if not active_fits:
            break
        for k, sums in zip(
            list(active_fits), _lloyd_pass(cloud, list(active_fits.values()))
        ):
            centres = active_fits[k]
            new_centres, wss, improvement = _update_centres(centres, sums)
            if not sums[:, 0].all():
                new_centres[sums[:, 0].argmin()], improvement = (
                    _farthest_point(cloud, centres),
                    np.inf,
                )
            active_fits[k] = new_centres
            if improvement <= TOLERANCE * wss or not iterations_left:
                clusterings.append(
                    Clustering(cloud.columns, centres[np.lexsort(centres.T[::-1])], wss)
                )
                del active_fits[k]
    return sorted(clusterings, key=lambda clustering: len(clustering.centres))


def cluster_sums(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Sum weights, weighted squared distances and weighted offsets by nearest centre."""
    nearest = squared_distances(points, centres).argmin(axis=1)
    offsets = points - centres[nearest]
    terms = [weights, weights * (offsets**2).sum(axis=1), *(weights * offsets.T)]
    return np.column_stack([np.bincount(nearest, term, len(centres)) for term in terms])


def _lloyd_pass(
    cloud: PointCloud, centre_sets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Compute ``cluster_sums`` for every set of centres in a single pass over all points."""

    def sum_batch(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [cluster_sums(points, weights, centres) for centres in centre_sets]
        ).ravel()

    end_indices = np.cumsum([len(centres) for centres in centre_sets])
    return np.split(
        cloud.total(sum_batch).reshape(end_indices[-1], -1), end_indices[:-1]
    )


def _update_centres(
    centres: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return the updated centres, the cost before the update, and the cost reduction."""
    shifts = sums[:, 2:] / np.maximum(sums[:, :1], 1)
    return (
        centres + shifts,
        float(sums[:, 1].sum()),
        float((sums[:, :1] * shifts**2).sum()),
    )


def _init_kmeans_plus_plus(
    cells: Cells, k: int, rng: np.random.Generator, centres: np.ndarray | None
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007), extending ``centres`` if given."""
    if centres is None:
        centres = cells.means[
            rng.choice(len(cells), 1, p=cells.weights / cells.weights.sum())
        ]
    costs = cells.weights * squared_distances(centres, cells.means).min(axis=0)
    while len(centres) < k:
        draws = rng.random(2 + int(np.log(k))) * costs.sum()
        candidates = cells.means[
            np.searchsorted(np.cumsum(costs)[:-1], draws, side="right")
        ]
        candidate_costs = np.minimum(
            costs, cells.weights * squared_distances(candidates, cells.means)
        )
        best = candidate_costs.sum(axis=1).argmin()
        centres = np.vstack([centres, candidates[best]])
        costs = candidate_costs[best]
    return centres


def _settle(cells: Cells, centres: np.ndarray) -> tuple[np.ndarray, float]:
    """Run Lloyd's algorithm on the summary cells and return the centres and their cost on them."""
    for _ in range(MAX_ITERATIONS):
        centres, wss, improvement = _update_centres(
            centres, cluster_sums(cells.means, cells.weights, centres)
        )
        if improvement <= TOLERANCE / 100 * wss:
            break
    return centres, wss - improvement


def _farthest_point(cloud: PointCloud, centres: np.ndarray) -> list[float]:
    """Return the point farthest from its nearest centre, used to reseed an empty cluster."""
    min_distance = array_min(_distances_to(cloud.columns, centres))
    return list(
        cloud.points.orderBy(min_distance.desc(), *cloud.columns)
        .select(*cloud.columns)
        .first()
    )


def _distances_to(columns: Sequence[str], centres: np.ndarray) -> Column:
    def build_distance_sql(centre: Sequence[float]) -> str:
        offsets = (
            f"(`{name}` - {value!r}D)"
            for name, value in zip(columns, centre, strict=True)
        )
        return " + ".join(f"{offset} * {offset}" for offset in offsets)

    return expr(f"array({', '.join(map(build_distance_sql, centres.tolist()))})")
