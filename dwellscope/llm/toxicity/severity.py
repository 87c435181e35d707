"""Toxicity severity scoring using ordinal regression on bag-of-words features."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    sha2,
    sort_array,
    stddev_pop,
    unhex,
)

from dwellscope.llm.core.arrays import (
    RaggedArray,
    hash_buckets,
    mix64,
    concat_ranges,
    find_run_starts,
)
from dwellscope.llm.core.corpus import (
    Columns,
    prepare_corpus,
    prepare_labels,
    map_text_batches,
)
from dwellscope.llm.core.sampling import hash_sample
from dwellscope.llm.core.tallies import aggregate_text_batches
from dwellscope.llm.core.words import (
    PUNCTUATION,
    WHITESPACE,
    sliding_uint64,
    keep_low_bytes,
    hash_spans,
    find_token_spans,
)
from dwellscope.llm.toxicity.ordinal import OrdinalModel, log_loss
from dwellscope.workspace import scratch_scope, write_and_reload

MAX_TRAINING_ROWS = 100_000
# Maximum term occurrences (four bytes each) to collect to the driver. Above this, Spark computes the loss.
MAX_COLLECTED_USES = 48_000_000
BUCKET_BITS = 21
STEM_BYTES = (4, 5, 6, 7)
# Per-document term frequencies are capped at this value.
MAX_TERM_FREQUENCY = 3
L1_PENALTY = 0.2

_MIN_Z_SCORE = 3.5
_ROWS_PER_BATCH = 512
_THREADS = 6
_EXAMPLE_SCHEMA = "doc_id long, label int, features array<int>"
_PREDICTION_SCHEMA = "doc_id long, is_toxic boolean, toxic_probability double, grade int, severity double"


@dataclass(frozen=True)
class SeverityModel:
    """The hash buckets of the selected ``terms`` and the ordinal ``regression`` fitted on them."""

    terms: np.ndarray
    regression: OrdinalModel

    def grade(self, docs: DataFrame) -> DataFrame:
        """Predict the median ``grade`` and expected ``severity`` per document, after ``prepare_corpus``.

        ``toxic_probability`` is the probability of a grade above 0, and ``is_toxic`` is true when it
        exceeds 0.5. Texts with no known terms, including empty ones, are scored from the thresholds alone.
        """
        return map_text_batches(prepare_corpus(docs), self._grade, _PREDICTION_SCHEMA)

    def _grade(self, docs: pa.RecordBatch) -> Columns:
        grades = self.regression.grades
        exceedance_probs = self.regression.exceedances(
            _extract_features(docs["text"], self.terms)
        )
        grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1, append=0)
        toxic_probability = np.minimum(grade_probs @ (grades > 0), 1)
        return {
            "doc_id": docs["doc_id"],
            "is_toxic": toxic_probability > 0.5,
            "toxic_probability": toxic_probability,
            "grade": grades[(exceedance_probs > 0.5).sum(axis=1)],
            "severity": grade_probs @ grades,
        }


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> SeverityModel:
    """Fit a severity model on a sample of at most ``max_rows`` labelled documents.

    Grades are integers on any ordinal scale starting at 0 (non-toxic), including binary 0/1 labels.
    Documents are deduplicated by text and grade. Feature selection uses counts computed on Spark to
    keep every term significantly associated with toxicity. Null labels and labels with no matching
    document are ignored.
    """
    with scratch_scope(docs.sparkSession):
        corpus = prepare_corpus(docs)
        labelled = corpus.join(prepare_labels(labels, grade_column), "doc_id")
        duplicate_groups = labelled.groupBy(unhex(sha2("text", 256)), "label")
        deduplicated = write_and_reload(
            duplicate_groups.agg(F.min("doc_id").alias("doc_id")).select(
                "doc_id", "label"
            )
        )
        sample = corpus.join(
            broadcast(write_and_reload(hash_sample(deduplicated, max_rows, seed))),
            "doc_id",
        )
        terms = _select_toxic_terms(sample)
        examples = write_and_reload(
            map_text_batches(sample, partial(_featurize_batch, terms), _EXAMPLE_SCHEMA)
        )
        return SeverityModel(terms, _fit_regression(examples, len(terms)))


def _fit_regression(examples: DataFrame, features: int) -> OrdinalModel:
    occurrences_by_grade = dict(
        examples.groupBy("label").agg(F.sum(F.size("features"))).collect()
    )
    grades = np.array(sorted(occurrences_by_grade))
    if sum(occurrences_by_grade.values()) > MAX_COLLECTED_USES:
        loss_fn = partial(_distributed_loss, examples, grades)
    else:
        loss_fn = partial(_local_loss, examples.orderBy("doc_id").toArrow(), grades)
    return OrdinalModel.minimising(loss_fn, grades, features, L1_PENALTY)


def _loss_and_gradient(
    batch: pa.RecordBatch, grades: np.ndarray, weights: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    ranks = grades.searchsorted(batch["label"].to_numpy())
    return np.append(
        *log_loss(weights, steps, RaggedArray.of_lists(batch["features"]), ranks)
    )


def _local_loss(
    examples: pa.Table, grades: np.ndarray, weights: np.ndarray, steps: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute ``log_loss`` over all examples on the driver, in batches to limit memory use."""

    def compute_batch_loss(start: int) -> np.ndarray:
        (batch,) = examples.slice(start, _ROWS_PER_BATCH).combine_chunks().to_batches()
        return _loss_and_gradient(batch, grades, weights, steps)

    with ThreadPoolExecutor(_THREADS) as pool:
        totals = sum(
            pool.map(compute_batch_loss, range(0, len(examples), _ROWS_PER_BATCH))
        )
    return totals[0], totals[1:]


def _distributed_loss(
    examples: DataFrame, grades: np.ndarray, weights: np.ndarray, steps: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute ``log_loss`` over all examples on the executors, collecting only the totals."""
    size = 1 + len(weights) + len(steps)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            sums += _loss_and_gradient(batch, grades, weights, steps)
        yield pa.record_batch({"place": np.arange(size), "part": sums})

    # Sort before summing: the line search needs identical rounding regardless of task completion order.
    total = aggregate(
        sort_array(collect_list("part")), lit(0.0), lambda acc, x: acc + x
    )
    partial_sums = examples.mapInArrow(
        sum_partition, "place long, part double"
    ).groupBy("place")
    totals = (
        partial_sums.agg(total.alias("total"))
        .toArrow()
        .sort_by("place")["total"]
        .to_numpy()
    )
    return totals[0], totals[1:]


def _hash_terms(texts: pa.Array) -> RaggedArray:
    """Hash each word and its prefix stems into buckets, ignoring case and punctuation."""
    text_bytes = RaggedArray.of_bytes(pc.utf8_lower(texts))
    starts, lengths = find_token_spans(text_bytes, WHITESPACE + PUNCTUATION)
    prefixes = sliding_uint64(text_bytes.values)[starts.values]
    stem_hashes = [mix64(keep_low_bytes(prefixes, size)) for size in STEM_BYTES]
    hashes = np.column_stack(
        [hash_spans(text_bytes.values, starts.values, lengths), *stem_hashes]
    )
    terms = RaggedArray(
        hash_buckets(hashes.ravel(), BUCKET_BITS), hashes.shape[1] * starts.offsets
    )
    return terms.where(
        np.column_stack([lengths >= size for size in (1, *STEM_BYTES)]).ravel()
    )


def _select_toxic_terms(sample: DataFrame) -> np.ndarray:
    """Return the buckets of terms that are significantly overrepresented in toxic documents."""
    labelled = sample.select("text", (col("label") > 0).cast("int").alias("toxic"))
    toxic_rate, stddev = labelled.agg(avg("toxic"), stddev_pop("toxic")).first()
    if not stddev:
        return np.zeros(0, np.int64)
    n_benign, n_toxic = aggregate_text_batches(
        labelled, _add_document_frequencies, (2, 1 << BUCKET_BITS), np.int32
    )
    z_scores = ((1 - toxic_rate) * n_toxic - toxic_rate * n_benign) / (
        stddev * np.sqrt(n_benign + n_toxic + 1)
    )
    return np.flatnonzero(z_scores >= _MIN_Z_SCORE)


def _add_document_frequencies(counts: np.ndarray, docs: pa.RecordBatch) -> None:
    terms = _hash_terms(docs["text"]).as_sets()
    row_offsets = np.repeat(docs["toxic"].to_numpy() << BUCKET_BITS, terms.lengths)
    np.add.at(counts.ravel(), row_offsets + terms.values, np.int32(1))


def _extract_features(texts: pa.Array, terms: np.ndarray) -> RaggedArray:
    """Return each text's indices into ``terms``, repeated per occurrence up to ``MAX_TERM_FREQUENCY``."""
    buckets = _hash_terms(texts)
    term_indices = pc.index_in(buckets.values, pa.array(terms)).fill_null(-1).to_numpy()
    features = buckets.holding(term_indices).where(term_indices >= 0)
    features = features.holding(
        features.values[np.lexsort((features.values, features.owners))]
    )
    term_frequencies = np.diff(
        find_run_starts(features.owners, features.values), append=len(features.values)
    )
    return features.where(concat_ranges(0, term_frequencies) < MAX_TERM_FREQUENCY)


def _featurize_batch(terms: np.ndarray, docs: pa.RecordBatch) -> Columns:
    features = _extract_features(docs["text"], terms).to_lists()
    return {"doc_id": docs["doc_id"], "label": docs["label"], "features": features}
