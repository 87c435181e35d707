"""Test that per-task data size stays bounded as the input grows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from dwellscope import sizing
from dwellscope.operators import similarity
from dwellscope.operators.clustering import dbscan
from dwellscope.operators.ranking import top_k
from dwellscope.operators.similarity import SimilaritySearch, similarity_sort_order
from dwellscope.plans.browsing import browsed
from dwellscope.workspace import write_and_reload


@pytest.fixture(scope="module")
def search_and_wishes(spark):
    catalog_df = write_and_reload(
        spark.range(300).selectExpr("id", "id % 7 AS a", "id % 11 AS b")
    )
    queries_df = catalog_df.selectExpr("pmod(hash(id), 100) AS owner", "a", "b")
    return SimilaritySearch.over(catalog_df, "id", ["a", "b"], k=10), queries_df


def test_only_top_profiles_per_owner_are_exploded(search_and_wishes):
    search, queries_df = search_and_wishes
    result_df = search.pool(queries_df, "owner", best=5)
    expected_df = top_k(
        search.pool(queries_df, "owner"),
        ["owner"],
        [similarity_sort_order(), "match_id"],
        5,
    )
    assert sorted(result_df.collect()) == sorted(expected_df.collect())
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan.partition("explode(slice(")[2]


def test_adjacent_cell_join_does_not_broadcast(spark, monkeypatch):
    points_df = spark.range(40).selectExpr("id", "id DIV 4 * 0.2D AS x", "0D AS y")
    clustering = dbscan.Dbscan(points_df, "id", eps=0.25, min_points=4)
    core_cells = clustering._core_cells()
    monkeypatch.setattr(dbscan, "materialize", lambda df: df)
    pairs_df = clustering._adjacent_cells(core_cells)
    assert sorted(pairs_df.collect()) == [
        (cell_id + 4, cell_id, True) for cell_id in range(0, 36, 4)
    ]
    assert "Broadcast" not in pairs_df._jdf.queryExecution().executedPlan().toString()


def test_pooled_match_partition_size_is_bounded(search_and_wishes, monkeypatch):
    monkeypatch.setattr(similarity, "MAX_PICKS_PER_TASK", 200)
    search, queries_df = search_and_wishes
    partition_sizes_df = (
        search.pool(queries_df, "owner").groupBy(spark_partition_id()).count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] <= 2 * 200


def test_pooled_scores_are_independent_of_partition_count(
    search_and_wishes, monkeypatch
):
    search, queries_df = search_and_wishes
    baseline_df = search.pool(queries_df, "owner")
    monkeypatch.setattr(similarity, "MAX_PICKS_PER_TASK", 200)
    repartitioned_df = search.pool(queries_df, "owner")
    assert repartitioned_df.rdd.getNumPartitions() > baseline_df.rdd.getNumPartitions()
    scores = [
        {row[:2]: row.sim_score for row in df.collect()}
        for df in (baseline_df, repartitioned_df)
    ]
    assert scores[1] == pytest.approx(scores[0])


def max_partition_rows(rows) -> int:
    return rows.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_view_listing_join_partition_size_is_bounded(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_TASK_ROWS", 100)
    listings_df = write_and_reload(spark.range(1500).toDF("listing_id"))
    views_df = write_and_reload(
        spark.range(2000).selectExpr("id % 10 AS user_id", "id % 1600 AS listing_id")
    )
    viewed_listings_df = browsed(views_df, listings_df)
    assert max_partition_rows(viewed_listings_df) <= 100
    assert sorted(viewed_listings_df.collect()) == [
        (listing_id, listing_id % 10) for listing_id in range(1500)
    ]


def test_query_grouping_partition_size_is_bounded(search_and_wishes, monkeypatch):
    search, queries_df = search_and_wishes
    expected = {
        row[:2]: row.sim_score for row in search.pool(queries_df, "owner").collect()
    }
    materialized_dfs = []
    monkeypatch.setattr(sizing, "MAX_TASK_ROWS", 15)
    monkeypatch.setattr(
        similarity,
        "materialize",
        lambda rows: materialized_dfs.append(rows) or write_and_reload(rows),
    )
    matches = search.pool(queries_df, "owner", row_count=queries_df.count()).collect()
    assert max_partition_rows(materialized_dfs[0]) <= 2 * 15
    assert {row[:2]: row.sim_score for row in matches} == pytest.approx(expected)
