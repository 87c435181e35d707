"""Feature ranking by mutual information with a numeric label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    grouping_id,
    lit,
    log,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType

from dwellscope.operators.quantiles import count_values, cumulative_distribution
from dwellscope.operators.ranking import rank_report
from dwellscope.sources.schemas import INT, TEXT, schema
from dwellscope.sources.tables import literal_table


def mutual_information(
    df: DataFrame, features: Sequence[str], label: str, num_bins: int = 10
) -> DataFrame:
    """Rank features by their mutual information with ``label`` in nats, highest first.

    Each feature is scored on the rows where both it and the label are non-null. Doubles and the
    label are discretised into ``num_bins`` equal-frequency bins over those rows, with ties kept in
    the same bin. Strings and integers are treated as categorical.
    """
    pairs = _feature_label_pairs(df, features, label)

    def assign_bin(column: str) -> Column:
        indicators = (
            f"IF({column} >= get({column}_edges, {edge}), 1, 0)"
            for edge in range(1, num_bins)
        )
        return expr(" + ".join(indicators))

    # The bin edges are safe to broadcast because they have only one row per feature.
    joint_counts = (
        pairs.join(broadcast(_bin_edges(pairs, num_bins)), "index")
        .withColumns(
            {"x": coalesce("whole", assign_bin("number")), "y": assign_bin("label")}
        )
        .groupBy("index", "text", "x", "y")
        .count()
    )
    names = literal_table(
        df.sparkSession, enumerate(features), schema(index=INT, feature=TEXT)
    )
    scores = (
        names.join(_compute_mutual_information(joint_counts), "index", "left")
        .fillna(0)
        .drop("index")
    )
    return rank_report(scores, "mi", "feature").drop("is_top")


def _feature_label_pairs(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Unpivot the features into one row per feature value and ``label``.

    Depending on its type, the value is stored in ``number``, ``whole`` or ``text``.
    """

    def build_value_columns(name: str) -> str:
        data_type = df.schema[name].dataType
        if isinstance(data_type, FractionalType):
            return f"double(`{name}`), bigint(NULL), string(NULL)"
        if isinstance(data_type, IntegralType):
            return f"double(NULL), bigint(`{name}`), string(NULL)"
        return f"double(NULL), bigint(NULL), string(`{name}`)"

    stack_args = ", ".join(
        f"{index}, {build_value_columns(name)}" for index, name in enumerate(features)
    )
    return (
        df.dropna(subset=[label])
        .selectExpr(
            f"double(`{label}`) AS label",
            f"stack({len(features)}, {stack_args}) AS (index, number, whole, text)",
        )
        .dropna(how="all", subset=["number", "whole", "text"])
    )


def _bin_edges(pairs: DataFrame, num_bins: int) -> DataFrame:
    """Return the lower edges of the non-empty ``number`` and ``label`` bins for each feature."""
    keys = ["index", "is_label"]
    values = pairs.selectExpr(
        "index", "stack(2, false, number, true, label) AS (is_label, value)"
    )
    return (
        cumulative_distribution(count_values(values, keys), keys)
        .groupBy(*keys, expr(f"weight_before * {num_bins} DIV total_weight"))
        .agg(F.min("value").alias("edge"))
        .groupBy("index")
        .agg(
            expr(
                "sort_array(collect_list(edge) FILTER (WHERE NOT is_label)) AS number_edges"
            ),
            expr(
                "sort_array(collect_list(edge) FILTER (WHERE is_label)) AS label_edges"
            ),
        )
    )


def _compute_mutual_information(joint_counts: DataFrame) -> DataFrame:
    """Compute ``H(x) + H(y) - H(x, y)``, which avoids joining joint counts to their marginals."""
    joint_keys = ["text", "x", "y"]
    feature_keys = ["text", "x"]
    label_keys = ["y"]
    counts = joint_counts.groupingSets(
        [["index", *keys] for keys in (joint_keys, feature_keys, label_keys)],
        "index",
        *joint_keys,
    ).agg(F.sum("count").alias("n"), (grouping_id() == 0).alias("is_joint"))
    term = col("n") * log("n")
    total = F.sum(when(col("is_joint"), col("n")))
    mi_nats = F.sum(when(col("is_joint"), term).otherwise(-term)) / total + log(total)
    return counts.groupBy("index").agg(
        total.alias("row_count"), F.round(greatest(mi_nats, lit(0.0)), 6).alias("mi")
    )
