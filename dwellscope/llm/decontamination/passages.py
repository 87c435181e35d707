"""Sparse TF-IDF matrices with one row per text passage."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dwellscope.llm.core.arrays import (
    RaggedArray,
    hash_buckets,
    concat_ranges,
    find_run_starts,
)
from dwellscope.llm.core.tallies import aggregate_text_batches
from dwellscope.llm.core.words import normalized_word_hashes

PASSAGE_WORDS = 32

_IDF_BITS = 18
# A term id is the leading bits of a word hash, leaving room to pack a passage index above it.
_TERM_BITS = 40
_CELL_BATCH_SIZE = 512


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix: indices in ``columns``, values in ``weights``."""

    columns: RaggedArray
    weights: np.ndarray

    def norms(self) -> np.ndarray:
        """Return the L2 norm of each row."""
        return np.sqrt(self.columns.holding(self.weights**2).sums())

    def scaled(self, factors: np.ndarray) -> SparseRows:
        """Multiply each row by its scale factor."""
        return SparseRows(
            self.columns, self.weights * np.repeat(factors, self.columns.lengths)
        )

    def over(self, vocabulary: np.ndarray) -> SparseRows:
        """Select the columns in ``vocabulary`` and reindex them by their position in it."""
        indices = (
            pc.index_in(self.columns.values, pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        in_vocab = indices >= 0
        return SparseRows(
            self.columns.holding(indices).where(in_vocab), self.weights[in_vocab]
        )

    def transposed(self) -> tuple[np.ndarray, SparseRows]:
        """Return the indices of the non-empty columns and the transpose of those columns."""
        order = np.argsort(self.columns.values, kind="stable")
        run_starts = find_run_starts(self.columns.values[order])
        rows = RaggedArray(
            self.columns.owners[order], np.append(run_starts, len(order))
        )
        return self.columns.values[order[run_starts]], SparseRows(
            rows, self.weights[order]
        )

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows with the same number of non-zero entries."""
        product = np.zeros((len(self.columns), dense.shape[1]), dense.dtype)
        lengths = self.columns.lengths
        order = np.argsort(lengths, kind="stable")
        for group_start, group_end in pairwise(
            [*find_run_starts(lengths[order]), len(order)]
        ):
            entry_offsets = np.arange(lengths[order[group_start]])
            batch_size = max(1, _CELL_BATCH_SIZE // max(1, len(entry_offsets)))
            for start in range(group_start, group_end, batch_size):
                rows = order[start : min(start + batch_size, group_end)]
                entry_idx = self.columns.offsets[rows, None] + entry_offsets
                dense_batch = dense.take(self.columns.values[entry_idx], axis=0)
                product[rows] = (self.weights[entry_idx][:, None, :] @ dense_batch)[
                    :, 0
                ]
        return product


def split_passages(
    words: RaggedArray, evenly: bool = False
) -> tuple[RaggedArray, np.ndarray]:
    """Split each text into passages of up to ``PASSAGE_WORDS`` words.

    With ``evenly``, the number of passages is the same but their lengths are balanced.
    Returns the words of each passage and the index of its source text.
    """
    counts = -(-words.lengths // PASSAGE_WORDS)
    text_idx = np.repeat(np.arange(len(words)), counts)
    ordinal = concat_ranges(0, counts)
    offsets = (
        ordinal * words.lengths[text_idx] // counts[text_idx]
        if evenly
        else ordinal * PASSAGE_WORDS
    )
    return (
        RaggedArray(
            words.values, np.append(words.starts[text_idx] + offsets, len(words.values))
        ),
        text_idx,
    )


@dataclass(frozen=True)
class TermWeights:
    """Passage-level IDF weights for hashed terms, and the number of ``passages`` counted."""

    idf: np.ndarray
    passages: int

    @classmethod
    def fit(cls, corpus: DataFrame) -> TermWeights:
        """Compute IDF weights over all passages of the ``text`` column."""
        totals = aggregate_text_batches(
            corpus.select("text"), _add_frequencies, ((1 << _IDF_BITS) + 1,)
        )
        num_passages = int(totals[-1])
        return cls(
            np.log1p((num_passages + 1) / (totals[:-1] + 1)).astype(np.float32),
            num_passages,
        )

    def rarity(self, words: np.ndarray) -> np.ndarray:
        """Return the IDF weight of each word hash."""
        return self.idf.take(hash_buckets(words, _IDF_BITS))

    def matrix(self, passages: RaggedArray) -> SparseRows:
        """Build the TF-IDF matrix, with one row per passage and one column per term."""
        terms, counts = _count_terms(passages)
        idf = self.idf.take(terms.values >> (_TERM_BITS - _IDF_BITS))
        return SparseRows(terms, np.sqrt(counts, dtype=np.float32) * idf)


def _count_terms(passages: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the distinct terms of each passage and their term frequencies."""
    keys = np.sort(
        passages.owners << _TERM_BITS | hash_buckets(passages.values, _TERM_BITS)
    )
    starts = find_run_starts(keys)
    terms = RaggedArray(
        keys[starts] & ((1 << _TERM_BITS) - 1), starts.searchsorted(passages.offsets)
    )
    return terms, np.diff(starts, append=len(keys))


def _add_frequencies(totals: np.ndarray, docs: pa.RecordBatch) -> None:
    terms, _ = _count_terms(split_passages(normalized_word_hashes(docs["text"]))[0])
    np.add.at(totals, terms.values >> (_TERM_BITS - _IDF_BITS), 1)
    totals[-1] += len(terms)
