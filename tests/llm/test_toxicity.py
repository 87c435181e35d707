"""Test ordinal regression on data simulated from the model and on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from dwellscope.llm import queries
from dwellscope.llm.core.arrays import RaggedArray
from dwellscope.llm.toxicity import ordinal, severity
from dwellscope.llm.toxicity.ordinal import OrdinalModel, penalised_loss
from dwellscope.llm.toxicity.severity import fit_severity_model
from tests.llm.conftest import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_labels_df,
    random_text,
)

WEIGHTS = np.array([2.0, -1.0, 0.0, 3.0])
THRESHOLDS = np.array([0.5, 2.0, 4.0])
# Nonsense words used as placeholders for toxic terms.
TOXIC_WORDS = ["zwoxk", "kwyzzle", "vyxwoz", "jwokky", "qyzzvix", "wuzzjyk"]


def simulate_training_data(n_samples: int) -> tuple[RaggedArray, np.ndarray]:
    rng = np.random.default_rng(0)
    feature_mask = rng.random((n_samples, len(WEIGHTS))) < 0.4
    ranks = THRESHOLDS.searchsorted(
        feature_mask @ WEIGHTS + rng.logistic(size=n_samples)
    )
    return (
        RaggedArray.of_lists(pa.array([np.flatnonzero(row) for row in feature_mask])),
        ranks,
    )


def test_gradient_matches_finite_differences():
    features, ranks = simulate_training_data(200)
    params = np.random.default_rng(1).normal(size=7)

    def loss(x):
        return penalised_loss(x[:4], x[4:], features, ranks, lasso=0.5)

    numerical_grad = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert loss(params)[1] == pytest.approx(numerical_grad, abs=1e-4)


def test_fit_recovers_shared_weights_and_thresholds():
    features, ranks = simulate_training_data(20_000)
    model = OrdinalModel.fit(
        features, np.array([0, 1, 5, 9])[ranks], len(WEIGHTS), lasso=0.2
    )
    assert list(model.grades) == [0, 1, 5, 9]
    assert model.weights == pytest.approx(WEIGHTS, abs=0.1)
    assert model.thresholds == pytest.approx(THRESHOLDS, abs=0.1)


def test_predicts_grades_for_held_out_documents(spark):
    rng = random.Random(0)
    grades = {n: rng.choice([0, 0, 0, 1, 2, 3]) for n in range(900)}
    texts = {
        n: " ".join([random_text(40, n), *rng.sample(TOXIC_WORDS, 2 * g)])
        for n, g in grades.items()
    }
    labels = create_labels_df(spark, "harm", {n: grades[n] for n in range(700)})
    model = fit_severity_model(documents(spark, texts), labels, "harm", max_rows=500)
    uppercase_texts = {n: f"{texts[n].upper()}!!" for n in range(700, 900)}
    rows = collect_by_doc_id(model.grade(documents(spark, uppercase_texts)))
    assert sum(row.grade == grades[n] for n, row in rows.items()) >= 0.97 * len(rows)
    assert np.mean([abs(row.severity - grades[n]) for n, row in rows.items()]) < 0.1
    assert all(row.is_toxic == (row.grade > 0) for row in rows.values())


def generate_toxic_texts(grades: dict[int, int]) -> dict[int, str]:
    return {
        n: " ".join([random_text(40, n), *random.Random(n).sample(TOXIC_WORDS, grade)])
        for n, grade in grades.items()
    }


@pytest.mark.parametrize("ending", ["", " page {}"], ids=["exact", "near"])
def test_labelled_duplicates_do_not_displace_toxic_terms(spark, ending):
    grades = {n: int(n % 3 == 0) for n in range(900)}
    texts = generate_toxic_texts(grades)
    base_text = f"{random_text(1000, 'copied')} {TOXIC_WORDS[0]}"
    held_out = {n: texts.pop(n) for n in range(700, 900)}
    duplicates = {n: base_text + ending.format(n) for n in range(1000, 1100)}
    labels = create_labels_df(spark, "toxic", grades | dict.fromkeys(duplicates, 1))
    model = fit_severity_model(documents(spark, texts | duplicates), labels)
    rows = collect_by_doc_id(model.grade(documents(spark, held_out)))
    assert np.mean([row.is_toxic for n, row in rows.items() if grades[n]]) >= 0.95
    assert np.mean([row.is_toxic for n, row in rows.items() if not grades[n]]) <= 0.03
    assert len(model.terms) > 2000 if ending else len(model.terms) < 100


def test_distributed_fit_matches_driver_fit(spark, monkeypatch):
    # A few iterations are enough to compare the two code paths.
    monkeypatch.setattr(ordinal, "_MAX_ITERATIONS", 4)
    grades = {n: 2 * (n % 3) for n in range(200)} | {200: 5}
    docs = documents(spark, generate_toxic_texts(grades))
    labels = create_labels_df(spark, "toxic", grades)
    driver_model = fit_severity_model(docs, labels).regression
    monkeypatch.setattr(severity, "MAX_COLLECTED_USES", 0)
    distributed_model = fit_severity_model(docs.repartition(3), labels).regression
    assert (
        list(distributed_model.grades) == [0, 2, 4, 5]
        and distributed_model.weights.any()
    )
    assert distributed_model.weights == pytest.approx(driver_model.weights)
    assert distributed_model.thresholds == pytest.approx(driver_model.thresholds)


def test_flags_toxic_held_out_documents(spark, larger_dir):
    docs, labels = (
        queries.read_table(spark, larger_dir, n) for n in ("documents", "labels")
    )
    english_docs = docs.where("lang = 'en'")
    predictions = fit_severity_model(docs, labels.where("doc_id % 3 > 0")).grade(
        english_docs
    )
    held_out = predictions.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert held_out["is_toxic"][held_out["toxic"] == 1].mean() >= 0.8
    assert held_out["is_toxic"][held_out["toxic"] == 0].mean() <= 0.03


def test_handles_edge_cases_and_empty_input(odd_docs, odd_labels):
    rows = collect_by_doc_id(fit_severity_model(odd_docs, odd_labels).grade(odd_docs))
    assert rows.keys() == EDGE_CASE_TEXTS.keys()
    assert (
        rows[0][1:] == rows[1][1:] == (False, pytest.approx(0.5), 0, pytest.approx(0.5))
    )
    untrained = fit_severity_model(odd_docs.limit(0), odd_labels.limit(0))
    assert {row[1:] for row in untrained.grade(odd_docs).collect()} == {
        (False, 0, 0, 0)
    }
    assert untrained.grade(odd_docs.limit(0)).collect() == []
