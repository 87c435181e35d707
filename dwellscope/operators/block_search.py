"""Exact nearest-neighbour search between two large tables, using a short chain of equi-joins.

Points are sorted along a space-filling curve and grouped into a hierarchy of equal-sized blocks,
each with a bounding box. A query joins the top-level blocks, prunes those that cannot contain a
nearest neighbour, and joins the children of the rest. Unlike a fixed grid, this keeps blocks
balanced regardless of point density, and a query far from all points still visits only a few
blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, least, lit, when, xxhash64

from dwellscope.operators.joins import salted_join
from dwellscope.operators.ranking import with_row_index
from dwellscope.sizing import repartition_for_fanout
from dwellscope.workspace import materialize

BLOCK_SIZE = 16
MAX_BROADCAST_BLOCKS = 250_000

# Keep blocks within these tolerances of a bound, so floating-point error never breaks a tie.
_ABSOLUTE_TOLERANCE = 2e-6
_RELATIVE_TOLERANCE = 1e-9

Bounds = Callable[[DataFrame], DataFrame]
Effort = Callable[[Column], Column]


@dataclass(frozen=True)
class BlockIndex:
    """A spatial index of distinct points in curve order. Searches stay within each ``by`` group.

    ``axes`` names the coordinate columns, and ``weight`` is the number of rows a point represents.
    During a search, a block's bounding box spans ``low_<axis>`` to ``high_<axis>``, and
    ``at_<axis>`` holds the coordinates of its first point.
    """

    points: DataFrame
    size: int
    axes: Sequence[str]
    by: Sequence[str] = ()

    @classmethod
    def build(
        cls,
        points: DataFrame,
        axes: Sequence[str],
        curve: Column,
        by: Sequence[str] = (),
    ) -> BlockIndex:
        """Build an index by sorting ``points`` on ``curve``, which affects search speed but not results."""
        sorted_points, size = with_row_index(
            points.withColumn("_curve", curve), [*by, "_curve", *axes]
        )
        return cls(sorted_points.drop("_curve"), size, axes, by)

    @property
    def query_key(self) -> list[str]:
        """The columns by which search results can be grouped without a shuffle."""
        return ["_query", *self.by, *self.axes]

    def box_distance(self) -> Column:
        """Return the minimum Euclidean distance from a query to a block's bounding box."""
        return self._norm("greatest(low_{0} - {0}, {0} - high_{0}, 0D)")

    def box_diagonal(self) -> Column:
        """Return the bounding box diagonal, an upper bound on Euclidean distances within a block."""
        return self._norm("high_{0} - low_{0}")

    def member_distance(self) -> Column:
        """Return the Euclidean distance from a query to a block's first point."""
        return self._norm("{0} - at_{0}")

    def euclidean_bounds(self, k: int) -> Bounds:
        """Return a bounds function for finding the ``k`` nearest rows by Euclidean distance."""
        max_distance = self._norm("greatest({0} - low_{0}, high_{0} - {0})")
        upper_bound = (
            self.member_distance() if k == 1 else when(col("weight") >= k, max_distance)
        )
        columns = {"distance": self.box_distance(), "enough": upper_bound}
        return lambda pairs: pairs.withColumns(columns)

    def search(
        self,
        queries: DataFrame,
        bounds: Bounds,
        refine: Bounds | None = None,
        within: float = math.inf,
        effort: Effort = lambda radius: radius,
    ) -> DataFrame:
        """Pair each distinct query with a small candidate set that includes its nearest neighbours.

        ``bounds`` adds two columns to each query-block pair: ``distance``, a lower bound on the
        distance to the block's points, and ``enough``, a radius within which the block alone
        satisfies the query. ``refine`` computes tighter, more expensive bounds for the pairs that
        remain after pruning. ``within`` is the maximum search radius.

        ``effort`` maps the radius known to contain a query's result to the radius actually
        searched. Reducing the radius makes the search approximate.
        """
        keys = [*self.by, *self.axes]
        spans = self._spans()
        distinct_queries = (
            queries.select(*keys).distinct().withColumn("_query", xxhash64(*keys))
        )
        top_block = expr(f"explode(sequence(0L, {self.size // spans[0]}L))")
        # Repartition once by query hash so the windows at every level reuse the partitioning.
        pairs = repartition_for_fanout(distinct_queries, "_query")
        pairs = pairs.withColumns({"_reach": lit(within), "block": top_block})

        upper_bound = least(
            "_reach", F.min("enough").over(Window.partitionBy(*self.query_key))
        )
        search_radius = effort(col("_reach"))
        is_candidate = (
            col("distance")
            <= search_radius * (1 + _RELATIVE_TOLERANCE) + _ABSOLUTE_TOLERANCE
        )
        is_candidate |= col("enough") <= col("_reach")

        for span in spans:
            # Join the top-level blocks directly, then the children of the remaining blocks.
            join_key = "block" if span == spans[0] else "parent"
            frontier = pairs.selectExpr(
                *self.query_key, "_reach", f"block AS {join_key}"
            )
            # Pruning with the previous level's upper bound removes most pairs before the window.
            pairs = bounds(self._join_blocks(frontier, span, join_key)).where(
                is_candidate
            )
            pairs = pairs.withColumn("_reach", upper_bound).where(is_candidate)
            if refine:
                pairs = (
                    refine(pairs).withColumn("_reach", upper_bound).where(is_candidate)
                )
        payload_columns = [
            name for name in self.points.columns if name not in (*keys, "position")
        ]
        payload_columns += [f"at_{axis}" for axis in self.axes]
        return pairs.select(*self.query_key, *payload_columns, "distance")

    def _spans(self) -> list[int]:
        """Return the number of points per block at each level, from the top down to single points."""
        spans = [1]
        while spans[0] * BLOCK_SIZE < self.size:
            spans.insert(0, spans[0] * BLOCK_SIZE)
        return spans

    def _join_blocks(self, frontier: DataFrame, span: int, join_key: str) -> DataFrame:
        keys = [*self.by, join_key]
        blocks = self._blocks(span).withColumn(
            "parent", expr(f"block DIV {BLOCK_SIZE}")
        )
        if self._fits_broadcast(span):
            return frontier.join(broadcast(blocks), keys)
        return salted_join(
            materialize(frontier), blocks, keys, "inner", spread_by=self.axes
        )

    def _fits_broadcast(self, span: int) -> bool:
        if self.size <= MAX_BROADCAST_BLOCKS:
            return True
        # A block that spans multiple groups has one row per group.
        return self.size // span + self._group_count <= MAX_BROADCAST_BLOCKS

    @cached_property
    def _group_count(self) -> int:
        return self.points.select(*self.by).distinct().count()

    def _blocks(self, span: int) -> DataFrame:
        if span == 1:
            box_exprs = [
                f"{axis} AS {prefix}_{axis}"
                for prefix in ("low", "high", "at")
                for axis in self.axes
            ]
            points = self.points.selectExpr("*", "position AS block", *box_exprs)
            return points.drop("position", *self.axes)
        return self.points.groupBy(*self.by, expr(f"position DIV {span} AS block")).agg(
            F.sum("weight").alias("weight"),
            *(expr(f"min({axis}) AS low_{axis}") for axis in self.axes),
            *(expr(f"max({axis}) AS high_{axis}") for axis in self.axes),
            *(expr(f"min_by({axis}, position) AS at_{axis}") for axis in self.axes),
        )

    def _norm(self, offset: str) -> Column:
        squares = (f"pow({offset.format(axis)}, 2)" for axis in self.axes)
        return expr(f"sqrt({' + '.join(squares)})")
