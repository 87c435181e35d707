"""Top-k selection, ranks and running totals that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
)

from dwellscope.functions.columns import ColumnOrName
from dwellscope.sizing import is_tiny
from dwellscope.workspace import materialize

# monotonically_increasing_id stores the row offset in the low 33 bits and the partition id above.
_PARTITION_SHIFT = 33


def top_k(
    rows: DataFrame,
    by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 if ``rank`` gives a column name.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most
    ``k`` rows even for a skewed group.
    """
    rank_column = rank or "_rank"
    ranked = rows.withColumn(
        rank_column, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.where(col(rank_column) <= k).drop("_rank")


def collect_lowest_ids(
    rows: DataFrame, by: Sequence[str], id_column: str, k: int
) -> DataFrame:
    """Return one row per group, with its ``k`` lowest ``ids`` and the minimum as ``first_id``."""
    return (
        top_k(rows.select(*by, id_column), by, [id_column], k)
        .groupBy(*by)
        .agg(
            sort_array(collect_list(id_column)).alias("ids"),
            F.min(id_column).alias("first_id"),
        )
    )


def rank_report(
    report: DataFrame, score: str, tie_break: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank`` by descending ``score``, and flag all rows with the highest score as ``is_top``.

    Intended for aggregated reports, with one row per area, column or model.
    """
    group_window = Window.partitionBy(*(by or [lit(True)]))
    return report.withColumns(
        {
            "rank": row_number().over(group_window.orderBy(desc(score), tie_break)),
            "is_top": col(score) == F.max(score).over(group_window),
        }
    )


def with_row_index(
    rows: DataFrame, order_by: Sequence[ColumnOrName]
) -> tuple[DataFrame, int]:
    """Add a zero-based ``position`` using a distributed sort. Return the result and its row count."""
    sorted_rows = materialize(
        rows.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _PARTITION_SHIFT).cast("int")
    partition_sizes = dict(sorted_rows.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[partition_id]
    position = offset + col("_id") % (1 << _PARTITION_SHIFT)
    return sorted_rows.withColumn("position", position).drop("_id"), sum(
        partition_sizes.values()
    )


def running_totals(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], weight: str
) -> DataFrame:
    """Add running totals within groups of any size. The ``by`` columns must not be null.

    ``rows_before`` and ``weight_before`` cover the group's preceding rows, while ``total_weight``
    and ``max_weight`` cover the whole group. Unless the input is tiny, it is range-partitioned and
    aggregated per partition, so only a group's subtotals are combined in a single task.
    """
    group_window = Window.partitionBy(*by)
    rows = materialize(rows)
    if is_tiny(rows):
        return rows.withColumns(
            _running_total_columns(group_window, order_by, lit(1), weight, weight)
        )

    partitioned = rows.repartitionByRange(*by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    materialized = materialize(partitioned)
    range_keys = [*by, "_range"]
    subtotals = materialized.groupBy(*range_keys).agg(
        count("*").alias("_rows"),
        F.sum(weight).alias("_sum"),
        F.max(weight).alias("_max"),
    )
    global_totals = _running_total_columns(
        group_window, ["_range"], "_rows", "_sum", "_max"
    )
    local_totals = _running_total_columns(
        Window.partitionBy(*range_keys), order_by, lit(1), weight, weight
    )
    offsets = subtotals.withColumns(global_totals).select(*range_keys, *global_totals)
    prefix_sums = {
        name: col(name) + local_totals[name]
        for name in ("rows_before", "weight_before")
    }
    return (
        materialized.join(offsets, range_keys).withColumns(prefix_sums).drop("_range")
    )


def _running_total_columns(
    group_window: WindowSpec,
    order_by: Sequence[ColumnOrName],
    rows: ColumnOrName,
    weight: str,
    max_weight: str,
) -> dict[str, Column]:
    preceding_window = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return {
        "rows_before": coalesce(F.sum(rows).over(preceding_window), lit(0)),
        "weight_before": coalesce(F.sum(weight).over(preceding_window), lit(0)),
        "total_weight": F.sum(weight).over(group_window),
        "max_weight": F.max(max_weight).over(group_window),
    }
