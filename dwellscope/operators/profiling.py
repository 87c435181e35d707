"""Data profiling: table shape, missing values, distributions and value frequencies."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    to_json,
    when,
)
from pyspark.sql.types import NumericType, StructField

from dwellscope.functions.numbers import percentage
from dwellscope.operators.quantiles import (
    count_values,
    cumulative_distribution,
    quantile,
)
from dwellscope.operators.ranking import rank_report, running_totals
from dwellscope.sources.schemas import LONG, TEXT, schema
from dwellscope.sources.tables import literal_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5

_SUMMARY_AGGREGATES = {
    "value_count": "count",
    "mean": "avg",
    "stddev": "stddev",
    "min": "min",
    "max": "max",
}


def numeric_columns(table: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]


def table_info(table: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, non-null count and the table's shape."""

    def build_info_exprs(field: StructField) -> dict[str, str]:
        return {
            "position": str(table.columns.index(field.name)),
            "data_type": f"'{field.dataType.simpleString()}'",
            "is_numeric": str(isinstance(field.dataType, NumericType)),
            "row_count": "count(*)",
            "column_count": str(len(table.columns)),
            "non_null_count": f"count(`{field.name}`)",
        }

    return _aggregate_per_column(table, build_info_exprs)


def missing_values(table: DataFrame) -> DataFrame:
    """Return the null count and percentage of each column with nulls, ranked by descending count."""
    return _rank_missing_values(table_info(table))


def observe_missing_values(
    write: Callable[[DataFrame], object], table: DataFrame
) -> DataFrame:
    """Compute ``missing_values`` from metrics observed during ``write``, avoiding an extra pass."""
    observation = Observation()
    counts = array(F.count("*"), *(F.count(table[name]) for name in table.columns))
    write(table.observe(observation, to_json(counts).alias("counts")))
    row_count, *non_null_counts = json.loads(observation.get["counts"])
    info_schema = schema(column_name=TEXT, row_count=LONG, non_null_count=LONG)
    info = [
        (name, row_count, count)
        for name, count in zip(table.columns, non_null_counts, strict=True)
    ]
    return _rank_missing_values(literal_table(table.sparkSession, info, info_schema))


def _rank_missing_values(info: DataFrame) -> DataFrame:
    null_count = col("row_count") - col("non_null_count")
    columns_with_nulls = info.where(null_count > 0)
    report = columns_with_nulls.select(
        "column_name",
        null_count.alias("missing_count"),
        percentage(null_count, "row_count", decimals=1).alias("missing_pct"),
    )
    return rank_report(report, "missing_count", "column_name").drop("is_top")


def describe(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample stddev, min, max and exact quartiles, ignoring nulls."""

    def build_summary_exprs(field: StructField) -> dict[str, str]:
        return {
            name: f"{function}(`{field.name}`)"
            for name, function in _SUMMARY_AGGREGATES.items()
        }

    quartiles = _compute_quartiles(_compute_distributions(table, columns))
    return (
        _aggregate_per_column(_cast_to_double(table, columns), build_summary_exprs)
        .join(quartiles, "column_name", "left")
        .select(
            "column_name", "value_count", "mean", "stddev", "min", *QUARTILES, "max"
        )
    )


def describe_approx(
    table: DataFrame, columns: Sequence[str], by: str, accuracy: int = 10_000
) -> DataFrame:
    """Summarize each group in one pass. Relative quartile rank error is at most ``1 / accuracy``."""
    values = _unpivot_columns(table, columns, by).dropna(subset=[by, "value"])
    summary = values.groupBy(by, "column_name").agg(
        F.count("*").alias("value_count"),
        avg("value").alias("mean"),
        F.min("value").alias("min"),
        percentile_approx("value", list(QUARTILES.values()), accuracy).alias(
            "quartiles"
        ),
        F.max("value").alias("max"),
    )
    quartiles = [
        col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return summary.select(
        by, "column_name", "value_count", "mean", "min", *quartiles, "max"
    )


def box_stats(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute box plot statistics for each column: quartiles, whiskers and outlier counts."""
    distributions = _compute_distributions(table, columns)
    scaled_iqr = (col("p75") - col("p25")) * WHISKER_IQR_MULTIPLIER
    is_low = col("value") < col("p25") - scaled_iqr
    is_high = col("value") > col("p75") + scaled_iqr
    inlier_value = when(~is_low & ~is_high, col("value"))
    column_names = table.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    # The broadcast has only one row per column. The union keeps all-null columns in the result.
    with_quartiles = distributions.join(
        broadcast(_compute_quartiles(distributions)), "column_name"
    )
    return (
        with_quartiles.unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.max("p25").alias("q1"),
            F.max("p50").alias("median"),
            F.max("p75").alias("q3"),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(when(is_low, col("count")).otherwise(0)).alias("low_outliers"),
            F.sum(when(is_high, col("count")).otherwise(0)).alias("high_outliers"),
        )
    )


def value_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank each column's values by frequency, with percentages and cumulative percentages."""
    values = table.unpivot([], list(columns), "column_name", "value")
    ranked = running_totals(
        count_values(values, ["column_name"]),
        ["column_name"],
        [desc("count"), "value"],
        "count",
    )
    return ranked.select(
        "column_name",
        "value",
        "count",
        (col("rows_before") + 1).alias("rank"),
        percentage("count", "total_weight").alias("share_pct"),
        percentage(col("weight_before") + col("count"), "total_weight").alias(
            "cumulative_pct"
        ),
        (col("count") == col("max_weight")).alias("is_top"),
    )


def _aggregate_per_column(
    table: DataFrame, build_exprs: Callable[[StructField], Mapping[str, str]]
) -> DataFrame:
    """Evaluate each column's named SQL aggregates in one pass, returning one row per column."""
    structs = []
    for field in table.schema:
        exprs = {"column_name": f"'{field.name}'", **build_exprs(field)}
        structs.append(
            f"struct({', '.join(f'{sql} AS {name}' for name, sql in exprs.items())})"
        )
    return table.agg(expr(f"array({', '.join(structs)})").alias("rows")).select(
        inline("rows")
    )


def _cast_to_double(
    table: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    return table.selectExpr(
        *id_columns, *(f"double(`{name}`) AS `{name}`" for name in columns)
    )


def _unpivot_columns(
    table: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    doubles = _cast_to_double(table, columns, *id_columns)
    return doubles.unpivot(list(id_columns), list(columns), "column_name", "value")


def _compute_distributions(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    return cumulative_distribution(
        count_values(_unpivot_columns(table, columns), ["column_name"]), ["column_name"]
    )


def _compute_quartiles(distributions: DataFrame) -> DataFrame:
    quartiles = [
        quantile(probability).alias(name) for name, probability in QUARTILES.items()
    ]
    return distributions.groupBy("column_name").agg(*quartiles)
