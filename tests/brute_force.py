"""Brute-force reference implementations used to verify the library's results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

import numpy as np

WGS84_SEMI_AXES = np.array([6378137.0, 6378137.0, 6356752.314245179])


def position(lat, lng) -> np.ndarray:
    """Convert to Earth-centred (ECEF) coordinates, using latitude as the surface normal's angle."""
    lat, lng = np.radians(lat), np.radians(lng)
    normal = np.stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=-1
    )
    return (
        normal
        * WGS84_SEMI_AXES**2
        / np.linalg.norm(normal * WGS84_SEMI_AXES, axis=-1, keepdims=True)
    )


def integrate_geodesic(
    start: np.ndarray,
    direction: np.ndarray,
    distance_m: np.ndarray,
    num_steps: int = 3000,
) -> np.ndarray:
    """Integrate the geodesic equation on the ellipsoid with RK4 and return the end points."""

    def derivatives(state: np.ndarray) -> np.ndarray:
        point, heading = state
        normal = point / WGS84_SEMI_AXES**2
        curvature_factor = ((heading / WGS84_SEMI_AXES) ** 2).sum(axis=1) / (
            normal**2
        ).sum(axis=1)
        return np.stack([heading, -curvature_factor[:, None] * normal])

    start_normal = start / WGS84_SEMI_AXES**2
    heading = np.cross(start_normal, np.cross(direction, start_normal))
    state = np.stack([start, heading / np.linalg.norm(heading, axis=1, keepdims=True)])
    step_size = distance_m[:, None] / num_steps
    for _ in range(num_steps):
        k1 = derivatives(state)
        k2 = derivatives(state + step_size / 2 * k1)
        k3 = derivatives(state + step_size / 2 * k2)
        state = state + step_size / 6 * (
            k1 + 2 * k2 + 2 * k3 + derivatives(state + step_size * k3)
        )
    return state[0]


def is_valid_coordinate(lat: float | None, lng: float | None) -> bool:
    return lat is not None and lng is not None and abs(lat) < 90 and abs(lng) <= 180


def mercator(lat: float, lng: float) -> tuple[float, float]:
    northing = math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))
    return WGS84_SEMI_AXES[0] * math.radians(lng), WGS84_SEMI_AXES[0] * northing


def cosine_similarity(a: Sequence, b: Sequence) -> float:
    """Return the cosine similarity between the one-hot encodings of two attribute rows."""
    ones_a, ones_b = (
        {entry for entry in enumerate(row) if entry[1] is not None} for row in (a, b)
    )
    return (
        len(ones_a & ones_b) / math.sqrt(len(ones_a) * len(ones_b))
        if ones_a and ones_b
        else 0.0
    )


def sort_by_score(scores: Mapping[int, float]) -> list[tuple[int, float]]:
    """Return (ID, score) pairs by descending score, breaking ties by ascending ID."""
    return sorted(scores.items(), key=lambda entry: (-round(entry[1], 9), entry[0]))


def most_similar(
    query: Sequence, catalog: Mapping[int, Sequence], k: int
) -> list[tuple[int, float]]:
    return sort_by_score(
        {key: cosine_similarity(query, row) for key, row in catalog.items()}
    )[:k]


def pooled_top_k_scores(
    queries: Sequence[Sequence], catalog: Mapping[int, Sequence], k: int
) -> dict[int, float]:
    """Score the union of the queries' top ``k`` matches by mean cosine similarity to all queries."""
    candidates = {
        key for query in set(queries) for key, _ in most_similar(query, catalog, k)
    }
    return {
        key: sum(cosine_similarity(query, catalog[key]) for query in queries)
        / len(queries)
        for key in candidates
    }


def nearest_neighbours(
    point: Sequence, candidates: Mapping[int, Sequence], k: int
) -> list[tuple[int, float]]:
    dists = distances(
        np.array([point], dtype=float), np.array(list(candidates.values()), dtype=float)
    )
    return sorted(
        zip(candidates, dists[0].tolist()),
        key=lambda entry: (round(entry[1], 6), entry[0]),
    )[:k]


def distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def sum_of_squares(points: np.ndarray, labels: Iterable[int]) -> float:
    """Return the within-cluster sum of squared distances to the centroids."""
    labels = np.array(list(labels))
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest within-cluster sum of squares over ten k-means++ runs."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(10):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            weights = distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        labels = None
        while not np.array_equal(
            labels, labels := distances(points, centroids).argmin(axis=1)
        ):
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(sum_of_squares(points, labels))
    return min(costs)


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    membership = labels[:, None] == np.unique(labels)
    distance_sums = distances(points, points) @ membership
    sizes = membership.sum(axis=0)
    scores = []
    for cluster_sums, own_mask in zip(distance_sums, membership):
        num_peers = sizes[own_mask][0] - 1
        intra = cluster_sums[own_mask][0] / max(num_peers, 1)
        inter = (cluster_sums / sizes)[~own_mask].min()
        scores.append((inter - intra) / max(intra, inter) if num_peers else 0)
    return float(np.mean(scores))


def ward(
    points: np.ndarray, num_clusters: int
) -> tuple[set[frozenset[int]], list[float]]:
    """Return Ward clusters as sets of row indices, and each merge's increase in sum of squares."""

    def merge_cost(a: frozenset[int], b: frozenset[int]) -> float:
        centroid_diff = points[list(a)].mean(axis=0) - points[list(b)].mean(axis=0)
        return (
            float(centroid_diff @ centroid_diff) * len(a) * len(b) / (len(a) + len(b))
        )

    clusters, merge_costs = {frozenset([index]) for index in range(len(points))}, []
    pair_costs = {pair: merge_cost(*pair) for pair in combinations(clusters, 2)}
    while len(clusters) > num_clusters:
        a, b = min(pair_costs, key=pair_costs.get)
        merge_costs.append(pair_costs[a, b])
        clusters -= {a, b}
        pair_costs = {
            pair: cost for pair, cost in pair_costs.items() if clusters.issuperset(pair)
        }
        pair_costs |= {(a | b, other): merge_cost(a | b, other) for other in clusters}
        clusters.add(a | b)
    return clusters, merge_costs


def dbscan(
    points: Mapping[int, Sequence], eps: float, min_points: int
) -> dict[int, tuple[int, str]]:
    """Return the DBSCAN cluster label and role (core, border or noise) for each point ID."""
    ids = np.array(list(points))
    coords = np.array(list(points.values()), dtype=float)
    neighbours = {
        key: set(ids[mask].tolist())
        for key, mask in zip(points, distances(coords, coords) <= eps)
    }
    core_ids = {key for key in points if len(neighbours[key]) >= min_points}
    labels = {}
    for seed_id in sorted(core_ids):
        stack = [seed_id]
        while stack:
            key = stack.pop()
            if key not in labels:
                labels[key] = seed_id
                stack.extend(neighbours[key] - labels.keys() if key in core_ids else [])
    roles = dict.fromkeys(labels, "border") | dict.fromkeys(core_ids, "core")
    return {key: (labels.get(key, -1), roles.get(key, "noise")) for key in points}
