"""Tests for quality rule statistics, the isolation forest and importance resampling."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from dwellscope.llm import queries
from dwellscope.llm.quality import statistics
from dwellscope.llm.quality.importance import (
    SMOOTHING,
    ImportanceModel,
    gumbel_top_k,
    hashed_ngrams,
    resample_by_importance,
)
from dwellscope.llm.quality.isolation_forest import IsolationForest
from dwellscope.llm.quality.rules import judge_quality
from dwellscope.llm.queries_sql import RULE_COUNTS
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.conftest import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    run_sql,
)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aé#  \n\n\r\xa0", max_size=60), min_size=1, max_size=5))
def test_rule_counts_match_brute_force(texts):
    actual = statistics._count(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    )
    for i, expected in enumerate(map(brute_force.rule_counts, texts)):
        assert {name: actual[name][i] for name in expected} == expected


def test_base_rule_thresholds_are_inclusive(spark, odd_labels):
    words = [f"w{n}" for n in range(60)]
    texts = [
        words[:49],
        words[:50],
        [*words[:45], *words[:15]],
        [*words[:44], *words[:15]],
    ]
    docs = documents(spark, dict(enumerate(map(" ".join, texts))))
    rows = judge_quality(docs, odd_labels.limit(0)).orderBy("doc_id").collect()
    assert [row.base_failed for row in rows] == [True, False, False, True]
    assert [row.kept for row in rows] == [False, True, True, False]


def test_isolation_forest_scores_outliers_highest_and_identical_points_neutral():
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(500, 2)), [[9, 9], [-9, 8]]]
    )
    scores = IsolationForest.grow(points, np.ones(2), 100, 256, seed=0).scores(points)
    assert scores[-2:].min() > scores[:-2].max() and np.median(scores) < 0.5
    identical_points = np.ones((50, 2))
    forest = IsolationForest.grow(identical_points, np.ones(2), 10, 256, seed=0)
    assert forest.scores(identical_points) == pytest.approx(0.5)


@pytest.mark.parametrize("judge", [judge_quality, resample_by_importance])
def test_separates_held_out_documents_by_quality(spark, larger_dir, judge):
    docs, labels = (
        queries.read_table(spark, larger_dir, n) for n in ("documents", "labels")
    )
    predictions = judge(docs, labels.where("doc_id % 2 = 0"))
    held_out = predictions.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    is_long_enough = held_out.get("n_words", 50) >= 50
    assert held_out["kept"][(held_out["quality"] == 1) & is_long_enough].mean() >= 0.97
    assert held_out["kept"][held_out["quality"] == 0].mean() <= 0.1


def test_rules_handle_edge_cases_and_empty_input(odd_docs, odd_labels):
    rows = collect_by_doc_id(judge_quality(odd_docs, odd_labels))
    assert rows.keys() == EDGE_CASE_TEXTS.keys()
    for doc_id, text in EDGE_CASE_TEXTS.items():
        assert brute_force.rule_counts(text).items() <= rows[doc_id].asDict().items()
    assert {n for n, row in rows.items() if not row.base_failed} == {
        -(2**62),
        3,
        4,
        2**62,
    }
    assert rows[3][1:] == rows[-(2**62)][1:] and not rows[0].kept
    assert judge_quality(odd_docs.limit(0), odd_labels).collect() == []


def test_rule_query_matches_sql(spark, data_dir):
    actual = queries.quality_verdicts(spark, data_dir).drop("kept", "anomaly_score")
    docs = queries.read_table(spark, data_dir, "documents")
    assert_same_rows(actual.toArrow(), run_sql(RULE_COUNTS, documents=docs))


def test_log_weight_is_target_to_raw_log_likelihood_ratio(spark):
    texts = {
        n: random_text(60, n) if n % 3 else random_text(60, n).upper()
        for n in range(30)
    }
    corpus = documents(spark, texts).withColumn("is_target", col("doc_id") % 3 == 1)
    actual = collect_by_doc_id(ImportanceModel.fit(corpus, bits=8).weigh(corpus))

    features = (
        [ngrams.values for ngrams in hashed_ngrams(pa.array([t]), 8)]
        for t in texts.values()
    )
    counts = np.array(
        [np.bincount(np.concatenate(buckets), minlength=256) for buckets in features]
    )
    target_counts = counts[1::3].sum(axis=0)
    raw_counts = counts.sum(axis=0) / 3
    expected = counts @ np.log((target_counts + SMOOTHING) / (raw_counts + SMOOTHING))
    assert [actual[n].log_weight for n in texts] == pytest.approx(list(expected))
    assert all((actual[n].log_weight > 0) == bool(n % 3) for n in texts)


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    weights = spark.range(40_000).selectExpr(
        "id AS doc_id", "ln(1 + id % 2 * 3) AS log_weight"
    )
    sample = gumbel_top_k(weights, 1000).where("kept").collect()
    assert len(sample) == 1000
    assert sum(row.doc_id % 2 for row in sample) == pytest.approx(800, abs=45)
    assert set(
        gumbel_top_k(weights.repartition(5), 1000).where("kept").collect()
    ) == set(sample)


def test_resampling_handles_edge_cases_and_empty_input(odd_docs, odd_labels):
    rows = collect_by_doc_id(resample_by_importance(odd_docs, odd_labels, k=4))
    assert (
        rows.keys() == EDGE_CASE_TEXTS.keys()
        and sum(row.kept for row in rows.values()) == 4
    )
    assert [rows[n].log_weight for n in (0, 1, 2, 3)] == [
        0,
        0,
        0,
        rows[-(2**62)].log_weight,
    ]
    assert (
        resample_by_importance(odd_docs, odd_labels.limit(0))
        .where("NOT kept")
        .isEmpty()
    )
    assert resample_by_importance(odd_docs.limit(0), odd_labels).collect() == []
