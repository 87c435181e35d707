"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from dwellscope.operators.joins import join_lookup
from dwellscope.workspace import materialize, releasing_scratch

MAX_EDGES_PER_TASK = 500_000


@releasing_scratch
def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component``, the minimum reachable node ID.

    Each iteration merges every node into a neighbour chosen by hash, which shrinks the graph by a
    constant factor regardless of its diameter. Once at most ``max_task_edges`` edges remain, a
    single task labels the contracted graph in memory.
    """
    labels = materialize(
        _label_components(materialize(edges.select("a", "b")), max_task_edges, step=0)
    )
    component_ids = materialize(
        labels.groupBy("label").agg(F.min("node").alias("component"))
    )
    return join_lookup(labels, component_ids, ["label"], spread_by=["node"]).select(
        "node", "component"
    )


def _label_components(edges: DataFrame, max_task_edges: int, step: int) -> DataFrame:
    """Assign each ``node`` a ``label`` that uniquely identifies its connected component."""
    if edges.count() <= max_task_edges:
        return edges.coalesce(1).mapInArrow(_label_in_memory, "node long, label long")

    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, option)")
    leaders = materialize(
        candidates.groupBy("node").agg(
            expr(f"min_by(option, xxhash64({step}, option)) AS leader")
        )
    )
    for endpoint, other_endpoint in ("ab", "ba"):
        lookup = leaders.toDF(endpoint, f"{endpoint}_leader")
        edges = join_lookup(edges, lookup, [endpoint], spread_by=[other_endpoint])
    contracted = edges.where("a_leader != b_leader").selectExpr(
        "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
    )
    leader_labels = _label_components(
        materialize(contracted.distinct()), max_task_edges, step + 1
    )
    labelled = join_lookup(
        leaders,
        materialize(leader_labels.toDF("leader", "label")),
        ["leader"],
        spread_by=["node"],
    )
    return labelled.select("node", coalesce("label", "leader").alias("label"))


def _label_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoint_indices = np.unique(
        np.concatenate(edge_arrays).ravel(), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (
        needs_merge := np.diff(
            edge_roots := roots[endpoint_indices].reshape(-1, 2)
        ).ravel()
        != 0
    ).any():
        np.minimum.at(
            roots,
            edge_roots[needs_merge].max(axis=1),
            edge_roots[needs_merge].min(axis=1),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "label": nodes[roots]})
