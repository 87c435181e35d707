"""Test joins, ranking, quantiles, encodings, splits and itemsets on small synthetic tables."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from dwellscope.operators import encoding, profiling
from dwellscope.operators.information import mutual_information
from dwellscope.operators.itemsets import FrequentItemsets
from dwellscope.operators.joins import MAX_BROADCAST_ROWS, fits_broadcast, join_lookup
from dwellscope.operators.ranking import running_totals, top_k, with_row_index
from dwellscope.plans.encodings import out_of_fold_price_encoding
from dwellscope.plans.profiles import describe_listings_approx
from dwellscope.workspace import materialize
from tests.comparison import physical_plan


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows: half with one hot key, a sixth with null keys and the rest unique."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id END AS key"
    return spark.range(6000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_matches_standard_join(spark, skewed, at_any_size, how):
    lookup_df = spark.range(4000).selectExpr("int(id % 3000) AS key", "id AS value")
    joined_df = join_lookup(skewed, lookup_df, ["key"], how, spread_by=["id"])
    assert Counter(joined_df.collect()) == Counter(
        skewed.join(lookup_df, "key", how).collect()
    )


def test_hot_keys_are_distributed_across_partitions(spark, skewed, as_if_large):
    joined_df = join_lookup(
        skewed, spark.range(6000).toDF("key"), ["key"], spread_by=["id"]
    )
    assert "Broadcast" not in physical_plan(joined_df)
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 6000 / 3


def test_small_file_above_row_limit_is_not_broadcast(spark):
    assert fits_broadcast(materialize(spark.range(400_000)))
    assert not fits_broadcast(materialize(spark.range(MAX_BROADCAST_ROWS + 1)))


def test_top_k_limits_groups_before_the_shuffle(skewed):
    assert "row_number(), 3, Partial" in physical_plan(
        top_k(skewed, ["key"], ["id"], 3)
    )


def test_running_totals(spark, at_any_size):
    df = spark.range(300).selectExpr(
        "IF(id < 3, 'rare', 'hot') AS g", "id", "id % 7 AS weight"
    )
    actual = running_totals(df, ["g"], [desc("id")], "weight").collect()
    assert len(actual) == 300
    for row in actual:
        group = [other for other in actual if other.g == row.g]
        preceding_weights = [other.weight for other in group if other.id > row.id]
        assert (row.rows_before, row.weight_before) == (
            len(preceding_weights),
            sum(preceding_weights),
        )
        assert row.total_weight == sum(other.weight for other in group)
        assert row.max_weight == max(other.weight for other in group)


def test_row_index_follows_sort_order(spark, at_any_size):
    indexed_df, count = with_row_index(spark.range(500), [desc("id")])
    assert count == 500
    assert dict(indexed_df.collect()) == {n: 499 - n for n in range(500)}


def test_profiling_includes_all_null_columns(spark):
    df = spark.createDataFrame(
        [(None, 0.1, 1.0), (None, 0.1, None)], "a double, b double, c double"
    )
    assert sorted(profiling.describe(df, df.columns).collect()) == [
        ("a", 0, *[None] * 7),
        ("b", 2, 0.1, 0.0, *[0.1] * 5),
        ("c", 1, 1.0, None, *[1.0] * 5),
    ]
    assert profiling.box_stats(df, ["a"]).collect() == [("a", *[None] * 5, 0, 0)]
    assert mutual_information(df, ["a", "b"], "c").collect() == [
        ("a", 0, 0, 1),
        ("b", 1, 0, 2),
    ]
    assert [
        row.non_null_count for row in profiling.table_info(df.limit(0)).collect()
    ] == [0] * 3


def test_mutual_information_of_perfect_predictor_equals_label_entropy(spark):
    df = spark.range(1000).selectExpr(
        "double(id) AS label", "-double(id) AS same", "id % 2 AS coin"
    )
    scores = {
        row.feature: row.mi
        for row in mutual_information(df, ["same", "coin"], "label").collect()
    }
    assert scores == {"same": round(math.log(10), 6), "coin": 0}


def test_approximate_quartiles_are_within_rank_tolerance(spark, odd_dir, odd_tables):
    listings_pdf = odd_tables["listings"].toPandas().drop(columns="listing_id")
    summaries = describe_listings_approx(spark, odd_dir).collect()
    numeric_by_area = listings_pdf.select_dtypes("number").groupby(
        listings_pdf["planning_area"]
    )
    assert len(summaries) == (numeric_by_area.count() > 0).sum().sum()
    for row in summaries:
        values = numeric_by_area.get_group(row.planning_area)[row.column_name].dropna()
        assert (row.value_count, row.min, row.max) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.mean == pytest.approx(values.mean())
        for name, quantile in profiling.QUARTILES.items():
            assert (values < row[name]).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.001) * len(values) - 1


def test_one_hot_with_empty_vocabulary(spark):
    assert spark.range(1).select(encoding.one_hot("id", [])).first()[0] == []


def test_vocabulary_exceeding_max_values_raises(spark):
    with pytest.raises(ValueError, match="more than 5"):
        encoding.fit_vocabularies(
            spark.range(6).selectExpr("string(id)"), ["id"], max_values=5
        )


def test_itemsets_use_inclusive_thresholds_and_respect_max_length(spark):
    baskets = [list("abcd")] * 3 + [["a"]] * 3 + [["e"]] * 2 + [[]] * 22
    baskets_df = spark.createDataFrame(
        [(basket,) for basket in baskets], "tokens array<string>"
    )
    model = FrequentItemsets.mine(baskets_df, min_support=0.1, max_length=3)
    counts = {"".join(items): count for items, count in model.itemsets.collect()}
    assert counts == {"a": 6} | dict.fromkeys(
        "b c d ab ac ad bc bd cd abc abd acd bcd".split(), 3
    )

    rules = {
        ("".join(rule.lhs), rule.rhs): rule[3:] for rule in model.rules(0.5).collect()
    }
    assert len(rules) == 24
    assert rules["a", "b"] == pytest.approx((0.1, 0.5, 5.0, 1.8))
    assert rules["bc", "a"] == pytest.approx((0.1, 1.0, 5.0, None))
