"""Language identification for documents that may mix several languages.

Each language is modelled as a distribution over hashed byte n-grams, and each text as a sequence
of short monolingual segments. Expectation-maximisation (EM) estimates the maximum-likelihood
mixture weights, and a penalty per additional language determines how many languages are selected.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dwellscope.llm.core.arrays import RaggedArray, lengths_to_offsets
from dwellscope.llm.core.corpus import Columns, prepare_corpus, map_text_batches
from dwellscope.llm.core.tallies import aggregate_text_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 256
BUCKET_BITS = 16
NGRAM_BYTES = (2, 4)
SEGMENT_BYTES = 64
EM_ITERATIONS = 12

# Interpolation weight of a language's own distribution against the pooled one for all languages.
_LANGUAGE_WEIGHT = 0.99
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Non-letter ASCII characters map to zero, and an all-zero n-gram hashes to bucket 0.
_LETTERS = bytes(
    b if b >= 128 or chr(b) in string.ascii_letters else 0 for b in range(256)
)
_PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, languages array<string>, shares array<double>"


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model whose ``log_probabilities`` has a row per bucket and a column per language."""

    languages: Sequence[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_languages: int = MAX_LANGUAGES) -> LanguageModel:
        """Fit on n-gram counts from documents with a non-null ``lang``, after ``prepare_corpus``."""
        labelled_docs = docs.where(col("lang").isNotNull())
        training_docs = prepare_corpus(labelled_docs, "lang").select(
            "text", col("lang").cast("string")
        )
        language_rows = (
            labelled_docs.select(col("lang").cast("string"))
            .distinct()
            .take(max_languages + 1)
        )
        if len(language_rows) > max_languages:
            raise ValueError(
                f"lang has more than max_languages={max_languages} values."
            )
        languages = sorted(name for name, in language_rows)
        shape = (1 << BUCKET_BITS, len(languages))
        counts = aggregate_text_batches(
            training_docs, partial(_add_counts, languages), shape
        )
        counts[0] = 0
        has_letters = counts.any(axis=0)
        counts = counts[:, has_letters]
        pooled_probs = (counts.sum(axis=1, keepdims=True) + 1) / (
            counts.sum() + len(counts)
        )
        log_probs = np.log(
            _LANGUAGE_WEIGHT * counts / counts.sum(axis=0)
            + (1 - _LANGUAGE_WEIGHT) * pooled_probs
        )
        log_probs[0] = 0
        return cls(
            [*np.array(languages, object)[has_letters]], log_probs.astype(np.float32)
        )

    def identify(
        self,
        docs: DataFrame,
        max_doc_languages: int | None = None,
        penalty: float = 1.0,
    ) -> DataFrame:
        """Predict ``languages`` and ``shares``, largest first, per document from ``prepare_corpus``.

        Each additional language must raise the log likelihood by ``penalty`` times the log of the
        text length. The number of languages is otherwise limited only by ``max_doc_languages``.
        ``lang_pred`` is the top language, with ties broken by name.
        ``score`` is its share times the probability that no other single language explains the text
        better. If the text has no letters or the model has no languages, they are ``und`` and 0.
        """
        max_doc_languages = (
            len(self.languages) if max_doc_languages is None else max_doc_languages
        )
        return map_text_batches(
            prepare_corpus(docs),
            partial(self._identify, max_doc_languages, penalty),
            _PREDICTION_SCHEMA,
        )

    def _identify(
        self, max_doc_languages: int, penalty: float, docs: pa.RecordBatch
    ) -> Columns:
        has_letter = pc.match_substring_regex(docs["text"], r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        shares = np.zeros((len(docs), len(self.languages) + 1))
        confidence = np.zeros(len(docs))
        if self.languages and has_letter.any():
            segments = self._log_likelihoods(docs["text"].filter(has_letter))
            shares[has_letter, 1:], confidence[has_letter] = _select_best_mixtures(
                segments, max_doc_languages, penalty
            )
        labels = np.array([UNDETERMINED, *self.languages], object)
        order = np.argsort(-shares, axis=1, kind="stable")
        shares = np.take_along_axis(shares, order, axis=1)
        nonzero_shares = RaggedArray(
            shares[shares > 0], lengths_to_offsets((shares > 0).sum(axis=1))
        )
        return {
            "doc_id": docs["doc_id"],
            "lang_pred": labels[order[:, 0]],
            "score": np.minimum(shares[:, 0] * confidence, 1),
            "languages": nonzero_shares.holding(labels[order[shares > 0]]).to_lists(),
            "shares": nonzero_shares.to_lists(),
        }

    def _log_likelihoods(self, texts: pa.Array) -> RaggedArray:
        """Return each text's log likelihoods: a row per segment with letters, a column per language."""
        offsets, ngram_buckets = _segment_buckets(texts)
        log_prob_sums = np.zeros((offsets[-1], len(self.languages)), np.float32)
        for buckets in ngram_buckets:
            for position_buckets in buckets.T:
                log_prob_sums += self.log_probabilities.take(position_buckets, axis=0)
        # Each byte appears in several n-grams, so rescale to count it only once.
        return RaggedArray(log_prob_sums / sum(NGRAM_BYTES), offsets).where(
            log_prob_sums[:, 0] < 0
        )


def _segment_buckets(texts: pa.Array) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return each text's segment offsets and, per n-gram length, hash buckets with a row per segment."""
    padding = bytes(max(NGRAM_BYTES) - 1)
    lowercased = [
        padding + text for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    ]
    counts = [-(-len(text) // SEGMENT_BYTES) for text in lowercased]
    padded = (
        text.ljust(n * SEGMENT_BYTES)
        for text, n in zip(lowercased, counts, strict=True)
    )
    data = b"".join([*padded, padding]).translate(_LETTERS)
    four_grams = np.ndarray(
        (sum(counts), SEGMENT_BYTES), "<u4", data, strides=(SEGMENT_BYTES, 1)
    ).copy()
    ngrams = (four_grams & np.uint32((1 << 8 * length) - 1) for length in NGRAM_BYTES)
    return lengths_to_offsets(counts), (
        ngram * _HASH_MULTIPLIER >> (32 - BUCKET_BITS) for ngram in ngrams
    )


def _add_counts(languages: list[str], counts: np.ndarray, docs: pa.RecordBatch) -> None:
    offsets, ngram_buckets = _segment_buckets(docs["text"])
    language_ids = pc.index_in(docs["lang"], pa.array(languages)).to_numpy().astype(int)
    segment_language_ids = np.repeat(language_ids, np.diff(offsets))[:, None]
    for buckets in ngram_buckets:
        np.add.at(
            counts.ravel(), (buckets * len(languages) + segment_language_ids).ravel(), 1
        )


def _select_best_mixtures(
    segments: RaggedArray, max_doc_languages: int, penalty: float
) -> tuple[np.ndarray, ...]:
    """Select the best set of languages for each text and return its mixture weights and confidence.

    The candidate sets are the top-k languages from a fit over all languages.
    """
    log_likelihoods = (
        segments.values - segments.values.max(axis=1, keepdims=True)
    ).T.astype(float, order="C")
    monolingual_scores = np.add.reduceat(log_likelihoods, segments.starts, axis=1)
    likelihoods = np.exp(log_likelihoods)
    unconstrained_shares, _ = _run_em(
        likelihoods, segments, np.ones_like(monolingual_scores)
    )
    ranks = np.argsort(np.argsort(-unconstrained_shares, axis=0, kind="stable"), axis=0)
    language_penalty = penalty * np.log(segments.lengths * SEGMENT_BYTES)

    best_shares = (ranks == 0).astype(float)
    best_score = (monolingual_scores * best_shares).sum(axis=0)
    for k in range(2, min(max_doc_languages, len(log_likelihoods)) + 1):
        # Log likelihoods are at most 0, so other texts can't offset the penalty for k or more languages.
        text_idx = np.flatnonzero(best_score < -(k - 1) * language_penalty)
        if not len(text_idx):
            break
        segment_idx = segments.holding(np.arange(log_likelihoods.shape[1])).take(
            text_idx
        )
        top_k_mask = (ranks[:, text_idx] < k).astype(float)
        shares, mixture_log_likelihood = _run_em(
            likelihoods.take(segment_idx.values, axis=1), segment_idx, top_k_mask
        )
        score = mixture_log_likelihood - (k - 1) * language_penalty[text_idx]
        is_better = score > best_score[text_idx]
        best_shares[:, text_idx[is_better]], best_score[text_idx[is_better]] = (
            shares[:, is_better],
            score[is_better],
        )
    best_excluded_score = np.where(best_shares > 0, -np.inf, monolingual_scores).max(
        axis=0
    )
    return best_shares.T, np.exp(-np.logaddexp(0, best_excluded_score - best_score))


def _run_em(
    likelihoods: np.ndarray, segments: RaggedArray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from initial ``shares`` (a column per text); return fitted shares and log likelihoods."""
    lengths = segments.lengths
    for _ in range(EM_ITERATIONS):
        joint = likelihoods * np.repeat(shares, lengths, axis=1)
        shares = (
            np.add.reduceat(joint / joint.sum(axis=0), segments.starts, axis=1)
            / lengths
        )
        # Flush tiny shares to zero, since underflow would slow down the arithmetic.
        shares[shares < 1e-9] = 0
    mixture_likelihoods = (likelihoods * np.repeat(shares, lengths, axis=1)).sum(axis=0)
    return shares, np.add.reduceat(np.log(mixture_likelihoods), segments.starts)
