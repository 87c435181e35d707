"""Categorical encoding and missing value imputation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    coalesce,
    col,
    count,
    expr,
    grouping_id,
    lit,
)

from dwellscope.functions.columns import ColumnOrName, as_column
from dwellscope.operators.joins import join_lookup
from dwellscope.operators.ranking import running_totals
from dwellscope.workspace import materialize

MAX_VOCABULARY_SIZE = 100_000


def fit_vocabularies(
    df: DataFrame, columns: Sequence[str], max_values: int = MAX_VOCABULARY_SIZE
) -> dict[str, list[str]]:
    """Return each string column's distinct values, sorted by code point.

    The values are collected to the driver, so this raises ``ValueError`` if there are more than
    ``max_values`` in total. Use ``factorize`` for high-cardinality columns.
    """
    values = df.unpivot([], list(columns), "column_name", "value").dropna().distinct()
    rows = values.take(max_values + 1)
    if len(rows) > max_values:
        raise ValueError(
            f"{list(columns)} hold more than {max_values} distinct values."
        )
    return {
        name: sorted(value for column, value in rows if column == name)
        for name in columns
    }


def one_hot(value: ColumnOrName, vocabulary: Sequence) -> Column:
    """One-hot encode ``value`` as an array. Null and unknown values encode to all zeros."""
    if not vocabulary:
        return array().cast("array<int>")
    size = len(vocabulary)
    position = coalesce(array_position(lit(list(vocabulary)), as_column(value)), lit(0))
    # Every encoding is a slice of this constant array, which has a single 1 in the middle.
    template = expr(
        f"concat(array_repeat(0, {size}), array(1), array_repeat(0, {size}))"
    )
    return F.slice(template, (size + 2 - position).cast("int"), size)


def factorize(df: DataFrame, columns: Sequence[str], id_column: str) -> DataFrame:
    """Label-encode each column into ``<column>_code``, with -1 for nulls.

    Codes start at 0 and are ordered by each value's lowest row id. The lookup tables stay
    distributed, so a column can have billions of distinct values.
    """
    values = df.unpivot([id_column], list(columns), "column_name", "value").dropna()
    first_seen = values.groupBy("column_name", "value").agg(
        F.min(id_column).alias("first_id"), count("*").alias("count")
    )
    numbered = running_totals(first_seen, ["column_name"], ["first_id"], "count")
    codes = materialize(numbered.select("column_name", "value", "rows_before"))
    for name in columns:
        lookup = codes.where(col("column_name") == name).select(
            col("value").alias(name), col("rows_before").alias(f"{name}_code")
        )
        df = join_lookup(df, lookup, [name], spread_by=[id_column])
    return df.fillna(-1, [f"{name}_code" for name in columns])


def target_encode_out_of_fold(
    df: DataFrame,
    encodings: Mapping[str, str],
    label: str,
    num_folds: int,
    id_column: str,
) -> DataFrame:
    """Compute out-of-fold target encodings of string keys for every ``fold`` at once.

    ``encodings`` maps each output column to its key column. Each output is an array whose element
    ``f`` is the mean ``label`` for the row's key, excluding fold ``f``. If the key is null or has
    no labels outside that fold, the element falls back to the global out-of-fold mean.
    """
    keys = list(encodings.values())
    means_sql = ", ".join(
        f"avg(IF(fold != {fold}, `{label}`, NULL))" for fold in range(num_folds)
    )
    means = materialize(
        df.groupingSets([[], *([key] for key in keys)], *keys).agg(
            expr(f"array({means_sql})").alias("means"),
            (bit_count(grouping_id()) == len(keys)).alias("is_overall"),
        )
    )
    overall = means.where("is_overall").first()
    fallbacks = overall.means if overall else [None] * num_folds
    for name, key in encodings.items():
        lookup = means.select(key, "means").dropna()
        entries = (
            coalesce(col("means")[f], lit(mean)) for f, mean in enumerate(fallbacks)
        )
        df = join_lookup(df, lookup, [key], spread_by=[id_column])
        df = df.withColumn(name, array(*entries)).drop("means")
    return df


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each column's non-null values, or ``None`` if it has none."""
    mean_exprs = [f"avg(`{name}`) AS `{name}`" for name in columns]
    return df.selectExpr(*mean_exprs).first().asDict() if mean_exprs else {}


def fill_nulls(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls in the given double columns, skipping those whose fill value is ``None``."""
    fill_values = {name: value for name, value in values.items() if value is not None}
    return df.fillna(fill_values) if fill_values else df
