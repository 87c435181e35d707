"""Helpers for running DuckDB SQL on a directory of tables and comparing results row by row."""

from __future__ import annotations

import csv
import math
import re
from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Row

from dwellscope.sources.schemas import INPUT_SCHEMAS


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run ``sql`` with each table in ``input_dir`` registered as a view of the same name."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, in any row order and with ``tolerance`` for floats."""
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert _column_type_names(actual) == _column_type_names(expected), (
        _column_type_names(actual),
        _column_type_names(expected),
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert row == expected_row or _is_close(
            row, expected_row, tolerance
        ), f"{row} is not {expected_row}"


def _column_type_names(table: pa.Table) -> list[str]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"[{format_type(data_type.value_type)}]"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [format_type(data_type) for data_type in table.schema.types]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*sorted_table.to_pydict().values()))


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    return actual == expected


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian product, nested loop join or row-wise Python UDF."""
    plan = physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), plan


def collect_ranked_lists(
    rows: Iterable[Row], group_col: str, item_col: str, metric_col: str
) -> dict[int, list[tuple]]:
    """Return each group's (item, metric) pairs by ``rank``, which must be consecutive from 1."""
    rankings = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["rank"]):
        rankings[row[group_col]].append(
            (row[item_col], pytest.approx(row[metric_col], abs=1e-9))
        )
        assert row["rank"] == len(rankings[row[group_col]])
    return dict(rankings)


def read_csv_folder(folder: str | Path) -> list[dict[str, str]]:
    """Read a directory of CSV files with headers using the standard library's parser."""
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows
