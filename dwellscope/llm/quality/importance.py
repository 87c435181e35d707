"""Select documents by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two hashed bag-of-n-grams models are fitted: one on known high-quality documents and one on the
full corpus. A document's importance weight is its likelihood ratio under the two models. Adding
Gumbel noise to the log weights and taking the top k gives a weighted sample without replacement.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, log

from dwellscope.llm.core.arrays import RaggedArray, hash_buckets
from dwellscope.llm.core.calibration import find_optimal_threshold
from dwellscope.llm.core.corpus import (
    Columns,
    prepare_corpus,
    prepare_labels,
    lean_execution,
    map_text_batches,
)
from dwellscope.llm.core.sampling import uniform
from dwellscope.llm.core.tallies import aggregate_text_batches
from dwellscope.llm.core.words import (
    WHITESPACE,
    hash_spans,
    ngram_hashes,
    find_token_spans,
)
from dwellscope.operators.ranking import with_row_index
from dwellscope.workspace import releasing_scratch, write_and_reload

BUCKET_BITS = 18
# Pseudocount added to both counts of a bucket to shrink the ratios of rare buckets towards 1.
SMOOTHING = 30.0

# A word's shape is the character class of its first and last byte. Punctuation maps to itself.
_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_SAME_AGAIN = 1 << 16


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log probability ratios of the target corpus to the raw corpus."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, corpus: DataFrame, bits: int = BUCKET_BITS) -> ImportanceModel:
        """Fit both models in one pass over ``text``. ``is_target`` flags the target documents."""
        texts = corpus.select("text", "is_target")
        non_target_counts, target_counts = aggregate_text_batches(
            texts, partial(_add_counts, bits), (2, 1 << bits)
        )
        raw_counts = non_target_counts + target_counts
        expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        return cls(np.log((target_counts + SMOOTHING) / (expected_counts + SMOOTHING)))

    def weigh(self, corpus: DataFrame) -> DataFrame:
        """Return the ``log_weight`` for each ``doc_id``."""
        return map_text_batches(corpus, self._weigh, "doc_id long, log_weight double")

    def _weigh(self, docs: pa.RecordBatch) -> Columns:
        features = hashed_ngrams(docs["text"], len(self.log_ratios).bit_length() - 1)
        log_ratio_sums = [
            buckets.holding(self.log_ratios.take(buckets.values)).sums()
            for buckets in features
        ]
        return {"doc_id": docs["doc_id"], "log_weight": sum(log_ratio_sums)}


def hashed_ngrams(texts: pa.Array, bits: int) -> list[RaggedArray]:
    """Return hash buckets for the unigrams and bigrams of each text's words and word shapes.

    Shapes capture all-caps text, symbol runs and repetition in words too rare to have counts.
    """
    text_bytes = RaggedArray.of_bytes(texts)
    starts, lengths = find_token_spans(text_bytes, WHITESPACE)
    word_hashes = hash_spans(text_bytes.values, starts.values, lengths)
    char_classes = np.frombuffer(_CHAR_CLASS_TABLE, np.uint8).astype(np.uint64)
    first_bytes = text_bytes.values[starts.values]
    last_bytes = text_bytes.values[starts.values + lengths - 1]
    is_repeat = np.zeros(len(word_hashes) + 1, bool)
    is_repeat[1:-1] = word_hashes[1:] == word_hashes[:-1]
    is_repeat[starts.offsets] = False
    shapes = np.where(
        is_repeat[:-1],
        _SAME_AGAIN,
        char_classes.take(first_bytes) << 8 | char_classes.take(last_bytes),
    )
    ngrams = [
        ngram_hashes(starts.holding(tokens), n)
        for tokens in (word_hashes, shapes)
        for n in (1, 2)
    ]
    return [hashes.holding(hash_buckets(hashes.values, bits)) for hashes in ngrams]


@releasing_scratch
def resample_by_importance(
    docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return a ``log_weight`` and ``kept`` flag for each document from ``prepare_corpus``.

    The target corpus is the documents with ``quality`` 1 in ``labels``. ``k`` defaults to the
    number of documents above the weight threshold that best separates quality 1 from 0, or to all
    documents if either class is missing. A text without words gets the neutral log weight 0.
    Identical texts get the same weight but independent noise.
    """
    corpus = prepare_corpus(docs)
    quality_labels = prepare_labels(labels, "quality")
    is_target = coalesce(col("label") > 0, lit(False))
    flagged_corpus = corpus.join(quality_labels, "doc_id", "left").withColumn(
        "is_target", is_target
    )
    with lean_execution(docs.sparkSession):
        weights = write_and_reload(ImportanceModel.fit(flagged_corpus).weigh(corpus))
    if k is None:
        threshold = find_optimal_threshold(
            weights.join(quality_labels, "doc_id"), col("log_weight"), is_target
        )
        k = (
            weights
            if threshold is None
            else weights.where(col("log_weight") > threshold)
        ).count()
    return gumbel_top_k(weights, k, seed)


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Flag exactly the top ``k`` rows by ``log_weight`` plus Gumbel noise as ``kept``.

    Rows are ranked with a distributed sort because ``k`` may cover most of the corpus.
    """
    noisy_log_weight = col("log_weight") - log(-log(uniform(seed)))
    ranked, _ = with_row_index(weights, [noisy_log_weight.desc(), "doc_id"])
    return ranked.select("doc_id", "log_weight", (col("position") < k).alias("kept"))


def _add_counts(bits: int, counts: np.ndarray, docs: pa.RecordBatch) -> None:
    is_target = docs["is_target"].to_numpy(zero_copy_only=False)
    for buckets in hashed_ngrams(docs["text"], bits):
        row_offsets = np.repeat(is_target.astype(int) << bits, buckets.lengths)
        np.add.at(counts.ravel(), row_offsets + buckets.values, 1)
