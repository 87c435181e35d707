"""Bottom-k sketches of shingle sets (Broder, 1997) and similarity matching within small batches."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dwellscope.llm.core.arrays import RaggedArray, concat_ranges
from dwellscope.llm.core.words import ngram_hashes, word_hashes

_SENTINEL = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for matching documents whose shingle Jaccard similarity is at least ``threshold``.

    A sketch keeps the ``sketch_size`` smallest hashes of a set. ``miss_chance`` bounds the
    false-negative probability for a pair exactly at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        if not self.least_agreement():
            raise ValueError(
                "The sketches are too small for this threshold and miss chance."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold's decimal value as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_agreement(self) -> int:
        """Return the minimum number of shared values required in a full union sketch.

        A matching pair falls below this count with probability at most ``miss_chance``.
        """
        size, p = self.sketch_size, self.ratio
        binomial_pmf = (
            math.comb(size, n) * p**n * (1 - p) ** (size - n) for n in range(size)
        )
        return sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's sorted, distinct shingle hashes after ASCII lowercasing."""
        words = word_hashes(RaggedArray.of_bytes(pc.ascii_lower(texts)))
        return ngram_hashes(words, self.shingle_words, keep_short=True).as_sets()

    def sketches(self, shingle_sets: RaggedArray) -> RaggedArray:
        """Return the bottom-k sketch of each sorted set."""
        return shingle_sets.slices(
            shingle_sets.starts, np.minimum(shingle_sets.lengths, self.sketch_size)
        )


class SimilarityMatcher:
    """Matches sets in a bounded batch by sketch overlap, then estimated and exact Jaccard."""

    def __init__(self, config: MinHashConfig):
        self.likeness = config
        self.size = config.sketch_size
        self.agreement = config.least_agreement()
        self.ratio = config.ratio

    def links(
        self, shingle_sets: RaggedArray, components: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs of matching sets that form a spanning forest over ``components``."""
        unique_hashes, codes = np.unique(shingle_sets.values, return_inverse=True)
        shingle_sets = shingle_sets.holding(codes.astype(np.int32))
        components = components.copy()
        sketches = self.likeness.sketches(shingle_sets)
        sketch_matrix = np.full((len(shingle_sets), self.size), _SENTINEL, np.int32)
        sketch_matrix[sketches.owners, concat_ranges(0, sketches.lengths)] = (
            sketches.values
        )
        by_value = np.argsort(sketches.values)
        posting_values = sketches.values[by_value]
        posting_ids = sketches.owners[by_value]
        in_query = np.zeros(len(unique_hashes), bool)

        for query_id in range(len(shingle_sets) - 1):
            is_eligible = components != components[query_id]
            is_eligible[:query_id] = False
            if not is_eligible.any():
                continue
            starts, ends = (
                posting_values.searchsorted(sketches[query_id], side)
                for side in ("left", "right")
            )
            overlaps = np.bincount(
                posting_ids[concat_ranges(starts, ends - starts)],
                minlength=len(shingle_sets),
            )
            candidate_ids = np.flatnonzero(
                is_eligible & self._agree(overlaps, len(sketches[query_id]))
            )
            candidate_ids = candidate_ids[
                self._agree(
                    *self._union_sketches(
                        sketch_matrix[query_id], sketch_matrix[candidate_ids]
                    )
                )
            ]

            candidates = shingle_sets.take(candidate_ids)
            in_query[shingle_sets[query_id]] = True
            intersection = candidates.count(in_query[candidates.values])
            in_query[shingle_sets[query_id]] = False
            union = len(shingle_sets[query_id]) + candidates.lengths - intersection
            for match_id in candidate_ids[
                intersection * self.ratio.denominator >= union * self.ratio.numerator
            ]:
                if components[match_id] != components[query_id]:
                    components[components == components[match_id]] = components[
                        query_id
                    ]
                    yield query_id, match_id

    def _agree(self, n_shared: np.ndarray, n_compared: np.ndarray | int) -> np.ndarray:
        return n_shared * self.size >= n_compared * self.agreement

    def _union_sketches(
        self, query: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the shared and total values in each candidate's union sketch with ``query``."""
        merged = np.sort(
            np.hstack([np.broadcast_to(query, candidates.shape), candidates]), axis=1
        )
        is_valid = merged != _SENTINEL
        is_first = is_valid & (np.diff(merged, axis=1, prepend=-1) != 0)
        in_sketch = is_valid & (is_first.cumsum(axis=1, dtype=np.int32) <= self.size)
        return (in_sketch & ~is_first).sum(axis=1), (in_sketch & is_first).sum(axis=1)
