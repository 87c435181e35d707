"""Benchmark matching: latent semantic and lexical candidate retrieval, then verification."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from dwellscope.llm.core.arrays import RaggedArray
from dwellscope.llm.core.corpus import (
    Columns,
    prepare_corpus,
    lean_execution,
    map_text_batches,
)
from dwellscope.llm.core.words import normalized_word_hashes
from dwellscope.llm.decontamination.latent_index import LatentIndex, RetrievalConfig
from dwellscope.llm.decontamination.passages import PASSAGE_WORDS, TermWeights
from dwellscope.llm.decontamination.shared_words import RunIndex, SharedWordIndex
from dwellscope.sources.tables import literal_table
from dwellscope.workspace import releasing_scratch, write_and_reload

# Index the benchmark in blocks of about this many text bytes to bound the data sent to each task.
BLOCK_BYTES = 512 * 1024

_MATCH_SCHEMA = "doc_id long, item_id long, lcs_share double, has_answer boolean"


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a benchmark item against a document window twice its length.

    Their longest common subsequence (LCS) must cover at least ``min_words`` and ``min_share`` of
    the item's words. ``min_share_with_answer`` suffices if the answer appears verbatim in or just
    after the window. Items without an answer are treated as completion tasks, with their last
    ``closing_words`` words as the answer. A run of ``verbatim_words`` words copied from the item
    is a match on its own, regardless of item length.
    """

    min_words: int = 6
    min_share: float = 0.65
    min_share_with_answer: float = 0.45
    closing_words: int = 5
    verbatim_words: int = PASSAGE_WORDS

    @property
    def run_words(self) -> int:
        """The number of consecutive words required for a verbatim match."""
        return max(1, self.min_words, self.verbatim_words)

    def words_needed(self, item_length: int, has_answer: bool) -> int:
        """Return the minimum LCS length required for a match."""
        ratio = (
            min(self.min_share, self.min_share_with_answer)
            if has_answer
            else self.min_share
        )
        return max(1, self.min_words, math.ceil(ratio * item_length))


@releasing_scratch
def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig | None = None,
    evidence: MatchCriteria | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each (``doc_id``, ``item_id``) pair where the document quotes or paraphrases the item.

    The corpus rule applies to ``docs``. ``benchmark`` has ``item_id``, ``text`` and optionally
    ``answer``. Matching ignores case and ASCII punctuation. ``lcs_share`` and ``has_answer`` are
    the maximum values found for the pair. Items that are null or shorter than ``min_words`` never
    match, and repeated items are deduplicated.
    """
    retrieval = retrieval or RetrievalConfig()
    evidence = evidence or MatchCriteria()
    corpus = prepare_corpus(docs)
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.where("text IS NOT NULL").select(
        col("item_id").cast("long"),
        col("text").cast("string"),
        coalesce(answer.cast("string"), lit("")).alias("answer"),
    )
    items = write_and_reload(items.distinct())
    total_bytes = (
        items.agg(F.sum(octet_length(concat("text", "answer")))).first()[0] or 0
    )
    num_blocks = math.ceil(total_bytes / block_bytes)

    match_dfs = [
        literal_table(docs.sparkSession, [], StructType.fromDDL(_MATCH_SCHEMA))
    ]
    with lean_execution(docs.sparkSession):
        weights = TermWeights.fit(corpus)
        for block_id in range(num_blocks):
            in_block = pmod(xxhash64(*items.columns), lit(num_blocks)) == block_id
            block = _BenchmarkBlock.of(items.where(in_block).toArrow(), evidence)
            if len(block.words.values):
                latent_index = LatentIndex.fit(corpus, block.words, weights, retrieval)
                word_index, run_index = block.word_index(weights), block.run_index(
                    weights
                )
                matcher = partial(block.find, latent_index, word_index, run_index)
                match_dfs.append(
                    write_and_reload(map_text_batches(corpus, matcher, _MATCH_SCHEMA))
                )
    max_exprs = [F.max(name).alias(name) for name in ("lcs_share", "has_answer")]
    return (
        reduce(DataFrame.union, match_dfs).groupBy("doc_id", "item_id").agg(*max_exprs)
    )


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each document's ``contaminated`` flag, matched ``item_ids`` and max ``lcs_share``."""
    matches_by_doc = matches.groupBy("doc_id").agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.max("lcs_share").alias("lcs_share"),
    )
    doc_ids = docs.select(col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(matches_by_doc, "doc_id", "left").select(
        "doc_id",
        col("lcs_share").isNotNull().alias("contaminated"),
        coalesce("lcs_share", lit(0.0)).alias("lcs_share"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Compute the longest common subsequence length with a bit-parallel algorithm (Hyyro, 2004)."""
    return _lcs_length_from_masks(_build_position_masks(first), len(first), second)


def _build_position_masks(words: Sequence[int]) -> dict[int, int]:
    masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(words):
        masks[word] |= 1 << position
    return masks


def _lcs_length_from_masks(
    masks: dict[int, int], length: int, other: Sequence[int]
) -> int:
    row = all_ones = (1 << length) - 1
    for word_mask in filter(None, map(masks.get, other)):
        matched = row & word_mask
        row = ((row + matched) | (row - matched)) & all_ones
    return length - row.bit_count()


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of tokenised benchmark items that is sent to each task."""

    ids: Sequence[int | None]
    words: RaggedArray
    answers: RaggedArray
    evidence: MatchCriteria

    @classmethod
    def of(cls, block: pa.Table, evidence: MatchCriteria) -> _BenchmarkBlock:
        block = block.sort_by([(name, "ascending") for name in block.column_names])
        words, answers = (
            normalized_word_hashes(block[name].combine_chunks())
            for name in ("text", "answer")
        )
        return cls(block["item_id"].to_pylist(), words, answers, evidence)

    @cached_property
    def _checks(self) -> list[_MatchVerifier]:
        return [
            _MatchVerifier(*item, self.evidence)
            for item in zip(self.words, self.answers, strict=True)
        ]

    def word_index(self, weights: TermWeights) -> SharedWordIndex:
        """Build an index that retrieves every window with enough word overlap to match an item."""
        min_overlap = [
            self.evidence.words_needed(len(words), has_answer=True)
            for words in self.words
        ]
        return SharedWordIndex.of(
            self.words, np.array(min_overlap), 2 * self.words.lengths, weights
        )

    def run_index(self, weights: TermWeights) -> RunIndex:
        """Build an index that retrieves every verbatim run long enough to match an item."""
        return RunIndex.of(self.words, self.evidence.run_words, weights)

    def find(
        self,
        latent: LatentIndex,
        lexical: SharedWordIndex,
        runs: RunIndex,
        docs: pa.RecordBatch,
    ) -> Columns:
        """Verify the semantic, word-overlap and verbatim candidates, and return the matches."""
        texts = normalized_word_hashes(docs["text"])
        similar = latent.candidates(texts)
        similar[:, 2] = np.maximum(similar[:, 2] - self.words.lengths[similar[:, 1]], 0)
        candidates = np.concatenate([similar, lexical.candidates(texts)])
        checks = [
            (_MatchVerifier.stretches, candidates),
            (_MatchVerifier.runs, runs.candidates(texts)),
        ]
        rows = [
            (docs["doc_id"][text_idx].as_py(), self.ids[item_idx], *match)
            for verify, start_ranges in checks
            for text_idx, item_idx, first, end in start_ranges.tolist()
            for match in verify(self._checks[item_idx], texts[text_idx], first, end)
        ]
        column_names = ("doc_id", "item_id", "lcs_share", "has_answer")
        return {name: [row[i] for row in rows] for i, name in enumerate(column_names)}


class _MatchVerifier:
    """Verifies candidates for one item, yielding ``(lcs_share, has_answer)`` for matches."""

    def __init__(
        self, words: np.ndarray, answer: np.ndarray, evidence: MatchCriteria
    ) -> None:
        self.words = words.tolist()
        self.evidence = evidence
        self.answer = answer.tolist() or self.words[-evidence.closing_words :]
        self.places = _build_position_masks(self.words)
        self.needed = {
            answered: evidence.words_needed(len(words), answered)
            for answered in (False, True)
        }

    def stretches(
        self, text: np.ndarray, first: int, end: int
    ) -> Iterator[tuple[float, bool]]:
        """Yield successively better matches among the windows that start in ``[first, end)``.

        Uses branch and bound: the combined span of a range of windows gives an upper bound for
        each one, so a range is split only if it could match and improve on the best so far.
        """
        best_lcs = 0
        answer_found = False
        stack = [range(first, end)]
        while stack:
            starts = stack.pop()
            if not starts or (lcs := self._common(text, starts)) < self.needed[True]:
                continue
            has_answer = self._has_answer(text, starts)
            if lcs < self.needed[has_answer] or (
                lcs <= best_lcs and has_answer <= answer_found
            ):
                continue
            if middle := len(starts) // 2:
                stack += [
                    starts[:middle],
                    starts[middle + 1 :],
                    starts[middle : middle + 1],
                ]
            else:
                best_lcs = max(best_lcs, lcs)
                answer_found = answer_found or has_answer
                yield lcs / len(self.words), has_answer

    def runs(
        self, text: np.ndarray, first: int, end: int
    ) -> Iterator[tuple[float, bool]]:
        """Score the window around the first verbatim run that starts in ``[first, end)``."""
        run_length = self.evidence.run_words
        for start in range(first, min(end, len(text) - run_length + 1)):
            if self._is_copied(text[start : start + run_length].tolist()):
                window_start = max(0, start - len(self.words))
                starts = range(window_start, window_start + 1)
                yield self._common(text, starts) / len(self.words), self._has_answer(
                    text, starts
                )
                return

    def _is_copied(self, run: list[int]) -> bool:
        next_mask = -1
        for word in run:
            if not (next_mask := (next_mask & self.places.get(word, 0)) << 1):
                return False
        return True

    def _common(self, text: np.ndarray, starts: range) -> int:
        span = text[starts[0] : starts[-1] + 2 * len(self.words)]
        return _lcs_length_from_masks(self.places, len(self.words), span.tolist())

    def _has_answer(self, text: np.ndarray, starts: range) -> bool:
        span = text[starts[0] : starts[-1] + 3 * len(self.words) + len(self.answer)]
        return _contains_phrase(span.tolist(), self.answer)


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    starts = (position for position, word in enumerate(words) if word == phrase[0])
    return any(words[start : start + len(phrase)] == phrase for start in starts)
