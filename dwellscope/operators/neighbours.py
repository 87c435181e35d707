"""K-nearest-neighbour (kNN) joins and graphs using Euclidean distance.

Queries are deduplicated by coordinates, and only the ``k`` lowest ids at each point are kept as
candidates. A heavily skewed point therefore costs no more to search than any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_remove,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    zip_with,
)
from pyspark.sql.types import StructType

from dwellscope.functions.geo import z_order
from dwellscope.functions.numbers import rounded_sort_key
from dwellscope.operators.block_search import BlockIndex
from dwellscope.operators.joins import join_lookup
from dwellscope.operators.ranking import collect_lowest_ids, top_k
from dwellscope.workspace import materialize

# Distances equal to this many decimal places are treated as ties, resolved by the lowest id.
DISTANCE_DECIMALS = 6
CURVE_RESOLUTION = 0.01
# Number of points compared on each side of a query point in an approximate search.
BAND_WIDTH = 48

_BAND_RESULT_SCHEMA = (
    "neighbour_ids array<long>, distances array<double>, proven long, compared long"
)


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds the ``k`` nearest candidates to a query, among those with the same ``by`` values.

    ``points`` holds the distinct candidate points, with their lowest ``ids`` and the number of
    those ids as ``weight``.
    """

    points: DataFrame
    axes: Sequence[str]
    by: Sequence[str]
    k: int

    @classmethod
    def over(
        cls,
        candidates: DataFrame,
        id_column: str,
        axes: Sequence[str],
        k: int,
        by: Sequence[str] = (),
    ) -> NeighbourSearch:
        """Create a search over ``candidates``.

        ``axes`` must be non-null double columns. List the two with the widest range first.
        """
        points = collect_lowest_ids(candidates, [*by, *axes], id_column, k)
        return cls(points.withColumn("weight", size("ids")), axes, by, k)

    @cached_property
    def index(self) -> BlockIndex:
        """The block index for exact searches, built lazily."""
        curve = z_order(self.axes[0], self.axes[1], CURVE_RESOLUTION)
        return BlockIndex.build(self.points, self.axes, curve, self.by)

    def join(self, queries: DataFrame, id_column: str) -> DataFrame:
        """Add ``rank``, ``neighbour_id`` and ``distance``, with one row per query and neighbour."""
        joined = self._attach(queries, id_column, self._lists(queries))
        return _explode_neighbours(joined, col("neighbours"))

    def graph(
        self, nodes: DataFrame, id_column: str, spread_by: str | None = None
    ) -> DataFrame:
        """Build a kNN graph: like ``join``, but each node is a candidate and its own first neighbour.

        If ids are not unique, set ``spread_by`` to a column that distinguishes the rows for salting.
        """
        joined = self._attach(nodes, spread_by or id_column, self._lists(nodes))
        return _explode_neighbours(joined, self._self_first(id_column))

    def approximate_graph(
        self,
        nodes: DataFrame,
        id_column: str,
        min_recall: float,
        band: int = BAND_WIDTH,
    ) -> DataFrame:
        """Approximate ``graph`` for all candidates using ``band_lists``, with one sort and no index.

        If too few edges are proven correct to guarantee ``min_recall``, fall back to an exact
        search for the points with unproven edges.
        """
        neighbour_lists = self.band_lists(band)
        unproven_sum = F.sum(col("weight") * (self.k - col("proven")))
        unproven_count, total_weight = neighbour_lists.agg(
            unproven_sum, F.sum("weight")
        ).first()
        tolerance_per_row = (1 - min_recall) * (self.k - 1)
        # Weights are capped at k rows per point, so count all rows only if this first check fails.
        may_miss_recall = (
            unproven_count and unproven_count > tolerance_per_row * total_weight
        )
        if may_miss_recall and unproven_count > tolerance_per_row * nodes.count():
            is_complete = col("proven") == self.k
            exact_lists = self._lists(neighbour_lists.where(~is_complete))
            neighbour_lists = (
                neighbour_lists.where(is_complete)
                .select(*exact_lists.columns)
                .union(exact_lists)
            )
        joined = self._attach(nodes, id_column, neighbour_lists)
        return _explode_neighbours(joined, self._self_first(id_column))

    def band_lists(self, band: int) -> DataFrame:
        """Find each point's ``neighbours`` among the ``band`` points either side on the first axis.

        ``proven`` counts the neighbours no farther than either end of the band, which are known to
        be correct. ``compared`` counts the pairs checked, and is 0 for a point that has ``k`` rows.
        """
        sorted_points = self.points.select(*self._keys, "weight", "ids").orderBy(
            *self._keys
        )
        output_schema = StructType(
            [*sorted_points.schema[:-1], *StructType.fromDDL(_BAND_RESULT_SCHEMA)]
        )
        matches = sorted_points.mapInArrow(
            partial(_scan_bands, self.by, self.axes, self.k, band), output_schema
        )
        neighbours = sort_array(zip_with("neighbour_ids", "distances", _entry))
        neighbour_lists = matches.withColumn("neighbours", neighbours).drop(
            "neighbour_ids", "distances"
        )
        return materialize(neighbour_lists)

    @property
    def _keys(self) -> list[str]:
        return [*self.by, *self.axes]

    def _lists(self, queries: DataFrame) -> DataFrame:
        """Return a sorted array of exact ``neighbours`` for each distinct query."""
        pairs = self.index.search(queries, self.index.euclidean_bounds(self.k))
        sort_key = rounded_sort_key("distance", DISTANCE_DECIMALS)
        nearest_points = top_k(
            pairs, self.index.query_key, [sort_key, "first_id"], self.k
        )
        entries = collect_list(_entry(col("neighbour_id"), col("distance")))
        return materialize(
            nearest_points.withColumn("neighbour_id", explode("ids"))
            .groupBy(*self.index.query_key)
            .agg(F.slice(sort_array(entries), 1, self.k).alias("neighbours"))
            .select(*self._keys, "neighbours")
        )

    def _attach(
        self, queries: DataFrame, spread_by: str, neighbour_lists: DataFrame
    ) -> DataFrame:
        lookup = neighbour_lists.select(*self._keys, "neighbours")
        return join_lookup(queries, lookup, self._keys, "inner", spread_by=[spread_by])

    def _self_first(self, id_column: str) -> Column:
        self_entry = _entry(col(id_column), lit(0.0))
        return F.slice(
            array_prepend(array_remove("neighbours", self_entry), self_entry), 1, self.k
        )


def _entry(neighbour_id: Column, distance: Column) -> Column:
    sort_key = rounded_sort_key(distance, DISTANCE_DECIMALS).alias("closeness")
    return struct(
        sort_key, neighbour_id.alias("neighbour_id"), distance.alias("distance")
    )


def _explode_neighbours(df: DataFrame, neighbours: Column) -> DataFrame:
    query_columns = [name for name in df.columns if name != "neighbours"]
    return df.select(
        *query_columns, posexplode(neighbours).alias("_place", "_entry")
    ).select(
        *query_columns,
        (col("_place") + 1).alias("rank"),
        "_entry.neighbour_id",
        "_entry.distance",
    )


def _scan_bands(
    by: Sequence[str],
    axes: Sequence[str],
    k: int,
    band: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run the band search on each group in each batch.

    Bands are truncated at batch and group boundaries, which only reduces the radius within which
    neighbours are proven correct.
    """
    for batch in batches:
        group_starts = (
            np.flatnonzero(~batch.select(by).to_pandas().duplicated()) if by else [0]
        )
        for start, end in zip(
            group_starts, [*group_starts[1:], len(batch)], strict=True
        ):
            yield _scan_band(batch.slice(start, end - start), axes, k, band)


def _scan_band(
    points: pa.RecordBatch, axes: Sequence[str], k: int, band: int
) -> pa.RecordBatch:
    num_points = len(points)
    weights = points["weight"].to_numpy()
    has_id = np.arange(k) < weights[:, None]
    ids = np.zeros((num_points, k), np.int64)
    distances = np.where(has_id, 0.0, np.inf)
    ids[has_id] = points["ids"].flatten().to_numpy()

    query_idx = np.flatnonzero(weights < k)
    band_idx = query_idx[:, None] + np.arange(-band, band + 1)
    candidate_idx = band_idx.clip(0, num_points - 1)
    offsets = [
        axis[candidate_idx] - axis[query_idx, None]
        for axis in (points[a].to_numpy() for a in axes)
    ]
    pair_distances = np.where(
        candidate_idx == band_idx, np.sqrt(sum(offset**2 for offset in offsets)), np.inf
    )
    nearest_idx = np.argsort(pair_distances, axis=1, kind="stable")[:, :k]
    candidate_idx, pair_distances = (
        np.take_along_axis(arr, nearest_idx, axis=1)
        for arr in (candidate_idx, pair_distances)
    )
    shape = (len(query_idx), k * nearest_idx.shape[1])
    candidates = ids[candidate_idx].reshape(shape), (
        pair_distances[:, :, None] + distances[candidate_idx]
    ).reshape(shape)
    top_k_idx = np.lexsort(candidates, axis=1)[:, :k]
    ids[query_idx], distances[query_idx] = (
        np.take_along_axis(arr, top_k_idx, axis=1) for arr in candidates
    )

    proven_radius = np.zeros(num_points)
    proven_radius[query_idx] = np.minimum(-offsets[0][:, 0], offsets[0][:, -1])
    is_found = np.isfinite(distances)
    list_offsets = pa.array(np.append(0, is_found.sum(axis=1).cumsum()), pa.int32())
    columns = {name: points[name] for name in points.column_names if name != "ids"}
    columns["neighbour_ids"] = pa.ListArray.from_arrays(list_offsets, ids[is_found])
    columns["distances"] = pa.ListArray.from_arrays(list_offsets, distances[is_found])
    columns["proven"] = (distances <= proven_radius[:, None]).sum(axis=1)
    columns["compared"] = np.where(weights < k, 2 * band, 0)
    return pa.record_batch(columns)
