"""Quality filtering with two fixed rules and an isolation forest over the rule statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, lit, regr_r2

from dwellscope.llm.core.calibration import find_optimal_threshold
from dwellscope.llm.core.corpus import prepare_labels
from dwellscope.llm.core.sampling import hash_sample
from dwellscope.llm.quality.isolation_forest import IsolationForest
from dwellscope.llm.quality.statistics import compute_rule_statistics
from dwellscope.workspace import releasing_scratch, write_and_reload

# Isolation forest features, as (numerator, denominator) column pairs.
_RATIO_COLUMNS = (
    ("n_symbols", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_words", "word_chars"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)
_MIN_SPLIT_WEIGHT = 0.02


@dataclass(frozen=True)
class QualityRules:
    """Rule thresholds, forest size, and the score threshold used if labels can't calibrate one."""

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 200
    tree_rows: int = 256
    uncalibrated_limit: float = 0.6
    seed: int = 0


@releasing_scratch
def judge_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules | None = None
) -> DataFrame:
    """Return the output of ``compute_rule_statistics`` with anomaly scores and quality flags.

    ``base_failed`` flags texts that are too short (including null and empty) or too repetitive.
    The rest are ``kept`` unless their ``anomaly_score`` exceeds the threshold that best separates
    ``quality`` 0 from 1 across all passing documents in ``labels``. Identical texts get identical
    results.
    """
    rules = rules or QualityRules()
    is_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    statistics = write_and_reload(
        compute_rule_statistics(docs).withColumn(
            "base_failed", is_short | is_repetitive
        )
    )

    quality_labels = prepare_labels(labels, "quality")
    is_low_quality = col("label") <= 0
    passing = statistics.where("NOT base_failed")
    features_col = array(*_ratio_features())
    feature_weights = _compute_split_weights(
        passing.join(quality_labels, "doc_id"), is_low_quality
    )
    sample = hash_sample(
        passing.select("doc_id", features_col),
        rules.trees * rules.tree_rows,
        rules.seed,
    )
    points = np.array([ratios for _, ratios in sorted(sample.collect())])
    forest = IsolationForest.grow(
        points, feature_weights, rules.trees, rules.tree_rows, rules.seed
    )
    scored = write_and_reload(
        statistics.withColumn("anomaly_score", forest.score(features_col))
    )

    labelled = scored.where("NOT base_failed").join(quality_labels, "doc_id")
    threshold = find_optimal_threshold(labelled, col("anomaly_score"), is_low_quality)
    is_inlier = col("anomaly_score") <= (
        rules.uncalibrated_limit if threshold is None else threshold
    )
    return scored.withColumn("kept", ~col("base_failed") & is_inlier)


def _ratio_features() -> list[Column]:
    return [
        col(numerator) / greatest(denominator, lit(1))
        for numerator, denominator in _RATIO_COLUMNS
    ]


def _compute_split_weights(labelled: DataFrame, is_low_quality: Column) -> np.ndarray:
    """Weight features by R-squared with the quality label, so benign outliers matter less."""
    r2_scores = labelled.agg(
        *(regr_r2(ratio, is_low_quality.cast("int")) for ratio in _ratio_features())
    )
    return np.array([r2 or 0 for r2 in r2_scores.first()]) + _MIN_SPLIT_WEIGHT
