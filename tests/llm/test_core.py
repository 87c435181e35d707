"""Tests for ragged arrays, word hashing, corpus preparation, aggregation, sampling and thresholds."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from dwellscope.llm.core import tallies
from dwellscope.llm.core.arrays import RaggedArray
from dwellscope.llm.core.calibration import find_optimal_threshold
from dwellscope.llm.core.corpus import prepare_corpus, prepare_labels
from dwellscope.llm.core.groups import join_skewed_groups
from dwellscope.llm.core.sampling import hash_sample, uniform
from dwellscope.llm.core.words import ngram_hashes, word_hashes
from dwellscope.workspace import write_and_reload
from tests.llm.brute_force import words_of
from tests.llm.conftest import EDGE_CASE_TEXTS


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0é \n", max_size=40), max_size=6),
    st.integers(1, 4),
    st.booleans(),
)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, n, keep_short):
    batch = pa.array(["ignored", *texts], pa.string())[1:]
    hashes = ngram_hashes(word_hashes(RaggedArray.of_bytes(batch)), n, keep_short)
    ngrams = [
        [
            tuple(words[i : i + n])
            for i in range(max(len(words) - n + 1, keep_short and bool(words)))
        ]
        for words in map(words_of, texts)
    ]
    assert list(hashes.lengths) == list(map(len, ngrams))
    pairs = set(
        zip(
            hashes.values,
            (ngram for doc_ngrams in ngrams for ngram in doc_ngrams),
            strict=True,
        )
    )
    assert len(pairs) == len(set(hashes.values)) == len({ngram for _, ngram in pairs})


@given(st.lists(st.lists(st.integers(-3, 3))))
def test_ragged_array_operations_match_python_lists(lists):
    ragged = RaggedArray.of_lists(pa.array(lists, pa.list_(pa.int64())))
    assert ragged.as_sets().to_lists().to_pylist() == [
        sorted(set(values)) for values in lists
    ]
    assert list(ragged.sums()) == list(map(sum, lists))
    assert list(ragged.count(ragged.values == 1)) == [
        values.count(1) for values in lists
    ]
    assert (
        ragged.take(np.arange(len(lists))[::-1]).to_lists().to_pylist() == lists[::-1]
    )


def test_prepare_corpus_and_labels_handle_duplicates_and_nulls(odd_docs, odd_labels):
    assert sorted(prepare_corpus(odd_docs).collect()) == [
        (n, t or "") for n, t in EDGE_CASE_TEXTS.items()
    ]
    assert sorted(prepare_labels(odd_labels, "toxic").collect()) == [
        (3, 0),
        (5, 1),
        (99, 1),
    ]


def test_partial_aggregates_are_summed_across_task_groups(spark, monkeypatch):
    monkeypatch.setattr(tallies, "_TASKS_PER_GROUP", 2)
    df = spark.range(9000, numPartitions=5)
    df = df.selectExpr("id % 3 AS a", "id % 700 AS b", "'' AS text")

    def update_counts(counts, batch):
        np.add.at(counts, (batch["a"].to_numpy(), batch["b"].to_numpy()), 1)

    expected = np.zeros((3, 1500), int)
    update_counts(expected, df.toArrow())
    assert (
        tallies.aggregate_text_batches(df, update_counts, expected.shape) == expected
    ).all()


def test_skewed_join_spreads_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(36_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, -1, id DIV 2) AS key"
    )
    group_sizes = write_and_reload(df.groupBy("key").count())
    joined = join_skewed_groups(df, group_sizes, "key", "count").withColumn(
        "task", spark_partition_id()
    )
    actual = joined.toPandas()
    assert sorted(actual["doc_id"]) == list(range(36_000))
    assert (actual["count"] == actual.groupby("key")["key"].transform("size")).all()
    assert actual["task"].value_counts().max() < 1.2 * 36_000 / 8


def test_hash_sample_selects_rows_with_smallest_hashes(spark):
    df = spark.range(5000).toDF("doc_id")
    assert set(hash_sample(df.repartition(7), 40).collect()) == set(
        df.orderBy(uniform(0)).take(40)
    )


@pytest.mark.parametrize(
    ("low", "high", "bounds"),
    [
        ([-900, 1, 2, 50], [4, 5, 6, 1e6], (2, 4)),
        ([9], [1, 2], (-math.inf, -math.inf)),
        ([3, 3], [3], (math.inf, math.inf)),
        ([], [1], None),
    ],
)
def test_optimal_threshold_minimises_misclassifications(spark, low, high, bounds):
    scores = [
        (float(x), is_high) for is_high, xs in ((False, low), (True, high)) for x in xs
    ]
    df = spark.createDataFrame(scores, "score double, is_high boolean")
    threshold = find_optimal_threshold(df, col("score"), col("is_high"))
    assert bounds[0] <= threshold <= bounds[1] if bounds else threshold is None
