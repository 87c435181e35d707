"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead
counts the values, ranks them with a distributed running total and derives quantiles from the ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from dwellscope.operators.ranking import running_totals


def count_values(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each non-null ``value`` in each group."""
    return values.where(col("value").isNotNull()).groupBy(*by, "value").count()


def cumulative_distribution(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``weight_before`` (the number of smaller values) and ``total_weight`` to value counts."""
    return running_totals(counts, by, ["value"], "count")


def quantile(probability: float) -> Column:
    """Build an aggregate expression for a quantile of a ``cumulative_distribution``.

    The result is linearly interpolated at the zero-based position ``probability * (n - 1)``.
    """
    position = (col("total_weight") - 1) * probability
    cumulative_count = col("weight_before") + col("count")
    lower = F.min(when(cumulative_count > floor(position), col("value")))
    upper = F.min(when(cumulative_count > ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))
