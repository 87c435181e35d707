"""A lossless candidate filter for text windows that may have enough word overlap with a phrase.

A window containing ``n`` of a phrase's words still has at least ``n - m`` after the ``m`` most
common are skipped. Only the rarer words need to be looked up, with no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dwellscope.llm.core.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from dwellscope.llm.decontamination.passages import TermWeights

# These two settings only affect runtime and memory usage, never which matches are found.
_SKIPPED_WORD_FRACTION = 0.6
_HIT_BATCH_SIZE = 1 << 20
# A hit packs a term or phrase index (high bits) with a word's position in the batch (low bits).
_POSITION_BITS = 36
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _min_distinct_terms(words: np.ndarray, hits: int) -> int:
    """Return the minimum number of distinct terms among any ``hits`` entries of ``words``."""
    counts = np.sort(np.unique(words, return_counts=True)[1])[::-1]
    return int(counts.cumsum().searchsorted(hits)) + 1


@dataclass(frozen=True)
class SharedWordIndex:
    """An index of each phrase's rarer ``terms``, for retrieving candidates by word overlap.

    A window of ``spans`` words needs at least ``hits`` hits on at least ``distinct`` unique terms.
    """

    vocabulary: np.ndarray
    terms: RaggedArray
    hits: np.ndarray
    distinct: np.ndarray
    spans: np.ndarray

    @classmethod
    def of(
        cls,
        phrases: RaggedArray,
        min_overlap: np.ndarray,
        spans: np.ndarray,
        weights: TermWeights,
    ) -> SharedWordIndex:
        """Index phrases to find windows of length ``spans`` that share ``min_overlap`` words."""
        idf_order = np.lexsort((weights.rarity(phrases.values), phrases.owners))
        num_skipped = (min_overlap * _SKIPPED_WORD_FRACTION).astype(int)
        is_rare = concat_ranges(0, phrases.lengths) >= num_skipped[phrases.owners]
        rare_words = phrases.holding(phrases.values[idf_order]).where(is_rare)
        min_hits = min_overlap - num_skipped
        min_distinct = np.array([*map(_min_distinct_terms, rare_words, min_hits)], int)
        rare_words = rare_words.as_sets()
        vocabulary, term_idx = np.unique(rare_words.values, return_inverse=True)
        return cls(
            vocabulary, rare_words.holding(term_idx), min_hits, min_distinct, spans
        )

    def candidates(self, words: RaggedArray) -> np.ndarray:
        """Return ranges of candidate window starts as (text index, phrase index, first, end)."""
        term_idx = (
            pc.index_in(words.values, pa.array(self.vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero(term_idx >= 0)
        counts = np.bincount(term_idx[positions], minlength=len(self.vocabulary))
        term_hits = np.sort(
            term_idx[positions].astype(np.int64) << _POSITION_BITS | positions
        )
        postings = RaggedArray(term_hits & _POSITION_MASK, lengths_to_offsets(counts))

        offsets = lengths_to_offsets(counts[self.terms.values])[self.terms.starts]
        ranges = [np.zeros((0, 4), int)]
        for start, end in pairwise(
            [*find_run_starts(offsets // _HIT_BATCH_SIZE), len(self.terms)]
        ):
            terms = self.terms.take(np.arange(start, end))
            phrase_idx = np.repeat(start + terms.owners, counts[terms.values])
            hits = np.sort(
                phrase_idx << _POSITION_BITS | postings.take(terms.values).values
            )
            ranges.append(self._crowded(hits, words.holding(term_idx)))
        return np.concatenate(ranges)

    def _crowded(self, hits: np.ndarray, words: RaggedArray) -> np.ndarray:
        """Find windows with enough of the sorted ``hits`` and merge their starts into ranges."""
        phrase_idx = hits >> _POSITION_BITS
        last_hit = np.arange(len(hits)) + self.hits[phrase_idx] - 1
        slack = self.spans[phrase_idx] - 1 - (hits.take(last_hit, mode="clip") - hits)
        valid = np.flatnonzero((slack >= 0) & (last_hit < len(hits)))
        phrase_idx = phrase_idx[valid]
        positions = hits[valid] & _POSITION_MASK
        text_idx = words.offsets.searchsorted(positions, side="right") - 1
        positions -= words.starts[text_idx]
        first = np.maximum(positions - slack[valid], 0)
        end = positions + 1
        offsets = find_run_starts(
            phrase_idx, text_idx, np.cumsum(first > np.roll(end, 1))
        )
        ends = np.maximum.reduceat(end, offsets)
        ranges = np.column_stack(
            [text_idx[offsets], phrase_idx[offsets], first[offsets], ends]
        )

        bounds = (
            hits[valid[offsets]]
            - positions[offsets]
            + [first[offsets], ends + self.spans[phrase_idx[offsets]]]
        )
        low, high = hits.searchsorted(bounds)
        hit_terms = words.values[hits[concat_ranges(low, high - low)] & _POSITION_MASK]
        keys = np.sort(
            np.repeat(np.arange(len(ranges)), high - low) << _POSITION_BITS | hit_terms
        )
        num_distinct = np.bincount(
            keys[find_run_starts(keys)] >> _POSITION_BITS, minlength=len(ranges)
        )
        return ranges[num_distinct >= self.distinct[phrase_idx[offsets]]]


@dataclass(frozen=True)
class RunIndex:
    """An index of phrase chunks half a run long, so every verbatim run contains a full chunk."""

    pieces: SharedWordIndex
    phrase_of_piece: np.ndarray

    @classmethod
    def of(
        cls, phrases: RaggedArray, run_length: int, weights: TermWeights
    ) -> RunIndex:
        """Index phrases to find verbatim copies of ``run_length`` consecutive words."""
        size = (run_length + 1) // 2
        counts = phrases.lengths // size * (phrases.lengths >= run_length)
        phrase_idx = np.repeat(np.arange(len(phrases)), counts)
        sizes = np.full(len(phrase_idx), size)
        spans = np.full(len(phrase_idx), run_length)
        chunks = phrases.slices(
            phrases.starts[phrase_idx] + size * concat_ranges(0, counts), sizes
        )
        return cls(SharedWordIndex.of(chunks, sizes, spans, weights), phrase_idx)

    def candidates(self, words: RaggedArray) -> np.ndarray:
        """Return ranges of candidate run starts as (text index, phrase index, first, end)."""
        ranges = self.pieces.candidates(words)
        ranges[:, 1] = self.phrase_of_piece[ranges[:, 1]]
        return ranges
