"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


@dataclass(frozen=True)
class IsolationForest:
    """Isolation forest stored as arrays with one row per tree and one column per node.

    Node ``n`` has children ``2n`` and ``2n + 1``. Unsplit nodes route all points left, so every
    traversal ends on the last level. ``path_lengths`` is normalized by the mean path length of a
    random tree.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        feature_weights: np.ndarray,
        num_trees: int,
        max_samples: int,
        seed: int,
    ) -> IsolationForest:
        """Fit each tree on up to ``max_samples`` points, sampling features by ``feature_weights``.

        The small subsample is intentional: it prevents anomalies from masking each other.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(max_samples, len(points))
        max_depth = max(sample_size - 1, 1).bit_length()
        shape = (num_trees, 2 << max_depth)
        forest = cls(np.zeros(shape, int), np.full(shape, np.inf), np.zeros(shape))

        def split_node(tree: int, node: int, samples: np.ndarray) -> None:
            depth = node.bit_length() - 1
            if depth < max_depth and len(samples) > 1:
                low = samples.min(axis=0)
                high = samples.max(axis=0)
                if (cum_weights := np.cumsum(feature_weights * (low < high)))[-1]:
                    feature = cum_weights.searchsorted(
                        rng.uniform(0, cum_weights[-1]), "right"
                    )
                    threshold = rng.uniform(low[feature], high[feature])
                    forest.features[tree, node], forest.cuts[tree, node] = (
                        feature,
                        threshold,
                    )
                    split_node(
                        tree, 2 * node, samples[samples[:, feature] <= threshold]
                    )
                    split_node(
                        tree, 2 * node + 1, samples[samples[:, feature] > threshold]
                    )
                    return
            path_length = depth + mean_path_length(len(samples))
            forest.path_lengths[tree, node << (max_depth - depth)] = (
                path_length / mean_path_length(sample_size, 1)
            )

        for tree in range(num_trees):
            split_node(
                tree, 1, points[rng.choice(len(points), sample_size, replace=False)]
            )
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1. Inliers score about 0.5 or less."""
        row_starts = np.arange(len(points)) * points.shape[1]
        values = points.ravel()
        total_path_length = np.zeros(len(points))
        max_depth = self.cuts.shape[1].bit_length() - 2
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            node = np.ones(len(points), int)
            for _ in range(max_depth):
                node = 2 * node + (
                    values[row_starts + features[node]] > thresholds[node]
                )
            total_path_length += path_lengths[node]
        return 2 ** (-total_path_length / len(self.cuts))

    def score(self, features_col: Column) -> Column:
        """Return the anomaly score for an ``array<double>`` feature column."""

        def score_batch(points: pa.Array) -> pa.Array:
            return pa.array(
                self.scores(points.flatten().to_numpy().reshape(len(points), -1))
            )

        return arrow_udf(score_batch, "double")(features_col)


def mean_path_length(rows: int, min_length: float = 0) -> float:
    """Return the mean number of random splits needed to isolate one of ``rows`` points."""
    return max(min_length, 2 * math.fsum(1 / i for i in range(2, rows + 1)))
