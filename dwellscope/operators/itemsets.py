"""Frequent itemsets and association rules for short transactions.

A transaction is an array of distinct tokens in the ``tokens`` column. With only a few tokens per
transaction, subsets can be counted directly in two aggregations. Unlike FP-growth, this supports
a maximum itemset length and avoids the skew of sending every transaction that contains a common
token to one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_intersect,
    array_remove,
    col,
    explode,
    lit,
    sort_array,
    try_divide,
)

from dwellscope.workspace import materialize


@dataclass(frozen=True)
class FrequentItemsets:
    """Itemsets that meet the minimum support, each with its sorted ``items`` and ``count``."""

    itemsets: DataFrame
    transactions: int
    tokens: Sequence[str]

    @classmethod
    def mine(
        cls, rows: DataFrame, min_support: float, max_length: int
    ) -> FrequentItemsets:
        """Mine frequent itemsets using exact counts. The ``min_support`` threshold is inclusive."""
        num_transactions = rows.count()
        min_count = math.ceil(Fraction(str(min_support)) * num_transactions)
        token_counts = rows.select(explode("tokens")).groupBy("col").count()
        # Safe to collect: at most (tokens per transaction) / min_support tokens are frequent.
        tokens = sorted(
            row.col for row in token_counts.where(col("count") >= min_count).collect()
        )

        baskets = rows.groupBy(_build_basket(tokens).alias("basket")).count()
        itemsets = (
            explode_subsets(baskets, max_length)
            .groupBy("items")
            .agg(F.sum("count").alias("count"))
        )
        return cls(
            materialize(itemsets.where(col("count") >= min_count)),
            num_transactions,
            tokens,
        )

    def basket(self) -> Column:
        """Return a transaction's frequent tokens, sorted. Only these can appear in a rule."""
        return _build_basket(self.tokens)

    def rules(self, min_confidence: float) -> DataFrame:
        """Return single-consequent rules ``lhs -> rhs`` with at least ``min_confidence``."""
        antecedents = self.itemsets.selectExpr("items AS lhs", "count AS lhs_count")
        consequents = self.itemsets.where("size(items) = 1")
        consequents = consequents.selectExpr("items[0] AS rhs", "count AS rhs_count")
        candidates = self.itemsets.withColumn("rhs", explode("items"))
        candidates = candidates.withColumn("lhs", array_remove("items", col("rhs")))

        confidence = col("count") / col("lhs_count")
        rhs_support = col("rhs_count") / self.transactions
        return (
            candidates.join(antecedents, "lhs")
            .join(consequents, "rhs")
            .where(confidence >= min_confidence)
            .select(
                "lhs",
                "rhs",
                "items",
                (col("count") / self.transactions).alias("support"),
                confidence.alias("confidence"),
                (confidence / rhs_support).alias("lift"),
                try_divide(1 - rhs_support, 1 - confidence).alias("conviction"),
            )
        )


def explode_subsets(baskets: DataFrame, max_length: int) -> DataFrame:
    """Explode each sorted ``basket`` into non-empty subsets (``items``) up to ``max_length``."""
    rows = baskets.withColumn("_token", explode("basket")).withColumn(
        "items", array("_token")
    )
    for _ in range(max_length - 1):
        # Extend each subset with every later token. A null token marks the subset as complete.
        next_tokens = F.filter("basket", lambda token: token > col("_token"))
        rows = rows.withColumn("_token", explode(array_append(next_tokens, None)))
        rows = rows.withColumn(
            "items", array_compact(array_append("items", col("_token")))
        )
    return rows.drop("_token")


def _build_basket(tokens: Sequence[str]) -> Column:
    return sort_array(
        array_intersect("tokens", lit(list(tokens)).cast("array<string>"))
    )
