"""Score threshold calibration from labelled data."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asinh, count_if, floor

# Bin scores on an asinh scale to keep the number of bins bounded, even for unbounded scores.
_BINS_PER_UNIT = 1000


def find_optimal_threshold(
    rows: DataFrame, score: Column, is_positive: Column
) -> float | None:
    """Return the threshold with the fewest misclassifications, where positives belong above it.

    Uses all rows, without sampling. The threshold lies midway between two binned scores, and ties
    resolve to the middle candidate. Returns an infinite threshold if predicting a single class is
    optimal, or ``None`` if either class is missing.
    """
    histogram = rows.groupBy(floor(asinh(score) * _BINS_PER_UNIT).alias("bin")).agg(
        count_if(is_positive), count_if(~is_positive)
    )
    bins, positives, negatives = (
        np.array(sorted(histogram.collect()), np.int64).reshape(-1, 3).T
    )
    if not (positives.any() and negatives.any()):
        return None
    errors = np.concatenate([[0], np.cumsum(positives - negatives)])
    thresholds = np.concatenate(
        [[-math.inf], (bins[:-1] + 1 + bins[1:]) / 2, [math.inf]]
    )
    best_thresholds = thresholds[errors == errors.min()]
    return math.sinh(best_thresholds[len(best_thresholds) // 2] / _BINS_PER_UNIT)
