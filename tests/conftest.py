"""Fixtures for the Spark session, input directories and forcing the large-data query plans."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from dwellscope import sizing
from dwellscope.operators import block_search, joins, nearest_site, proximity
from dwellscope.session import build_session
from dwellscope.sources.tables import Tables
from tests.comparison import assert_scalable_plan
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        # On tables this small, compiling code takes far longer than running it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to the smallest dataset, unmodified."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Path to a dataset with ten times as many rows, too many to cluster as individual points."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory) -> str:
    """Path to a copy of ``data_dir`` with nulls, duplicates, a hot key and edge-case values."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(Path(data_dir), edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(scope="session")
def odd_tables(spark, odd_dir) -> Tables:
    return Tables(spark, odd_dir)


@pytest.fixture(autouse=True)
def no_plan_pairs_all_rows(monkeypatch):
    """Fail any test that writes Parquet from a plan with a cross join or a row-wise UDF."""
    write_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        return write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower all size thresholds so that small tables use the large-table code paths."""
    monkeypatch.setattr(sizing, "MAX_ONE_TASK_BYTES", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(block_search, "MAX_BROADCAST_BLOCKS", block_search.BLOCK_SIZE)
    monkeypatch.setattr(nearest_site, "MAX_BROADCAST_SITES", 0)
    monkeypatch.setattr(proximity, "MAX_BROADCAST_FACILITIES", 0)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
