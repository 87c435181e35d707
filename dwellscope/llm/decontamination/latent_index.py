"""A latent semantic index of benchmark passages, built with a randomised SVD on Spark.

The matrix has an L2-normalised TF-IDF row for every corpus and benchmark passage. Both sources get
equal total weight, as the much larger corpus would otherwise dominate the latent dimensions.
The vocabulary is limited to the benchmark's top-weighted terms, which bounds the index size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dwellscope.llm.core.arrays import RaggedArray
from dwellscope.llm.core.tallies import aggregate_text_batches
from dwellscope.llm.core.words import normalized_word_hashes
from dwellscope.llm.decontamination.passages import (
    SparseRows,
    TermWeights,
    split_passages,
)

OVERSAMPLING = 16
# Index each passage's top-weighted terms until they cover this fraction of its squared norm.
INDEXED_SHARE = 0.9

_COSINE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class RetrievalConfig:
    """The SVD ``rank``, the number of ``passes`` over the corpus, and the candidate thresholds.

    A two-passage window is a candidate if its cosine similarity to a benchmark passage is at least
    ``min_cosine``, or at least ``min_share_of_copy`` times what an exact copy in it would score.
    """

    rank: int = 256
    passes: int = 2
    min_cosine: float = 0.3
    min_share_of_copy: float = 0.45
    seed: int = 0


@dataclass(frozen=True)
class LatentIndex:
    """Benchmark passages projected onto ``basis``, the right singular vectors."""

    weights: TermWeights
    vocabulary: np.ndarray
    basis: np.ndarray
    passages: np.ndarray
    item_of_passage: np.ndarray
    retrieval: RetrievalConfig

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        items: RaggedArray,
        weights: TermWeights,
        config: RetrievalConfig,
    ) -> LatentIndex:
        """Fit the SVD on passages from both the corpus and the tokenised benchmark ``items``."""
        passages, item_of_passage = split_passages(items, evenly=True)
        tfidf = weights.matrix(passages)
        vocabulary = _top_weighted_terms(tfidf)
        indexed = tfidf.over(vocabulary)

        def gram_matmul(vectors: np.ndarray) -> np.ndarray:
            add = partial(_add_corpus_products, weights, vocabulary, vectors)
            corpus_sum = aggregate_text_batches(
                corpus.select("text"), add, vectors.shape, np.float32
            )
            benchmark_sum = np.zeros_like(vectors)
            _add_gram_product(benchmark_sum, indexed.scaled(1 / tfidf.norms()), vectors)
            return corpus_sum / max(weights.passages, 1) + benchmark_sum / len(passages)

        _, basis = randomised_svd(gram_matmul, len(vocabulary), config)
        return cls(weights, vocabulary, basis, indexed @ basis, item_of_passage, config)

    def candidates(self, words: RaggedArray) -> np.ndarray:
        """Return (text index, item index, start word, end word) for windows similar to an item.

        Windows span two passages with a stride of one, so a copied passage fits entirely in one.
        Cosine similarity uses the window's full norm, including out-of-vocabulary terms.
        """
        passages, text_idx = split_passages(words)
        tfidf = self.weights.matrix(passages)
        embeddings = tfidf.over(self.vocabulary) @ self.basis
        squared_norms = tfidf.norms() ** 2
        has_next = np.append(text_idx[1:] == text_idx[:-1], False)[: len(text_idx)]
        embeddings[:-1] += embeddings[1:] * has_next[:-1, None]
        squared_norms[:-1] += squared_norms[1:] * has_next[:-1]

        window, passage = self._similar_pairs(embeddings, np.sqrt(squared_norms))
        bounds = passages.offsets[[window, window + 1 + has_next[window]]]
        columns = [
            text_idx[window],
            self.item_of_passage[passage],
            *bounds - words.starts[text_idx[window]],
        ]
        return np.unique(np.column_stack(columns), axis=0)

    def _similar_pairs(self, embeddings: np.ndarray, norms: np.ndarray) -> np.ndarray:
        passage_norms = (
            np.linalg.norm(self.passages, axis=1) + np.finfo(np.float32).tiny
        )
        unit_vectors = self.passages.T / passage_norms
        pairs = [np.zeros((0, 2), int)]
        batch_size = max(1, _COSINE_BATCH_SIZE // len(passage_norms))
        for start in range(0, len(embeddings), batch_size):
            # Leave the cosine scaled by the window norm to avoid an element-wise division.
            scores = embeddings[start : start + batch_size] @ unit_vectors
            is_similar = (
                scores
                >= self.retrieval.min_cosine * norms[start : start + batch_size, None]
            )
            is_similar |= scores >= self.retrieval.min_share_of_copy * passage_norms
            window, passage = np.divmod(np.flatnonzero(is_similar), len(passage_norms))
            pairs.append(np.column_stack([window + start, passage]))
        return np.concatenate(pairs).T


def randomised_svd(
    gram_matmul: Callable[[np.ndarray], np.ndarray],
    num_columns: int,
    config: RetrievalConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the top singular values and right singular vectors of ``A``, given ``X -> A'AX``.

    Finds the range by randomised subspace iteration, then applies the Nystrom approximation to
    the last product (Halko, Martinsson and Tropp, 2011). ``A`` is read once per pass.
    """
    sketch_size = min(config.rank + OVERSAMPLING, num_columns)
    sketch = np.random.default_rng(config.seed).standard_normal(
        (num_columns, sketch_size), np.float32
    )
    for _ in range(max(config.passes, 1)):
        basis = np.ascontiguousarray(np.linalg.qr(sketch).Q)
        sketch = gram_matmul(basis)
    eigvals, eigvecs = np.linalg.eigh((basis.T @ sketch).astype(float))
    above_tol = eigvals > 1e-6 * eigvals[-1]
    factor = sketch @ (eigvecs[:, above_tol] / np.sqrt(eigvals[above_tol])).astype(
        np.float32
    )
    vectors, values, _ = np.linalg.svd(factor, full_matrices=False)
    return values[: config.rank], np.ascontiguousarray(vectors[:, : config.rank])


def _top_weighted_terms(matrix: SparseRows) -> np.ndarray:
    terms = []
    for columns, squared_weights in zip(
        matrix.columns, matrix.columns.holding(matrix.weights**2)
    ):
        order = np.argsort(-squared_weights, kind="stable")
        prefix_sums = np.cumsum(squared_weights[order]) - squared_weights[order]
        terms.append(
            columns[order[prefix_sums < INDEXED_SHARE * squared_weights.sum()]]
        )
    return np.unique(np.concatenate(terms))


def _add_corpus_products(
    weights: TermWeights,
    vocabulary: np.ndarray,
    vectors: np.ndarray,
    totals: np.ndarray,
    docs: pa.RecordBatch,
) -> None:
    tfidf = weights.matrix(split_passages(normalized_word_hashes(docs["text"]))[0])
    _add_gram_product(totals, tfidf.over(vocabulary).scaled(1 / tfidf.norms()), vectors)


def _add_gram_product(
    totals: np.ndarray, matrix: SparseRows, vectors: np.ndarray
) -> None:
    columns, transposed = matrix.transposed()
    totals[columns] += transposed @ (matrix @ vectors)
