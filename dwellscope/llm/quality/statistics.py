"""Per-document text statistics used by the quality rules."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dwellscope.llm.core.arrays import GOLDEN_GAMMA, RaggedArray
from dwellscope.llm.core.corpus import Columns, prepare_corpus, map_text_batches
from dwellscope.llm.core.words import (
    PUNCTUATION,
    WHITESPACE,
    bytes_isin,
    hash_spans,
    ngram_hashes,
    find_token_spans,
)

REPEAT_WINDOW_WORDS = 3

# Maps each output column to the characters it counts.
_CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": PUNCTUATION,
    "n_capitals": string.ascii_uppercase.encode(),
}
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_CHARACTERS,
)


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Compute full-text counts for each document from ``prepare_corpus``. Empty texts get zeros.

    - ``n_words`` and ``word_chars``: words delimited by ASCII whitespace, and their code points.
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    - ``n_symbols``, ``n_punctuation`` and ``n_capitals``: ASCII characters in each class.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *_COUNT_COLUMNS))
    return map_text_batches(prepare_corpus(docs), _count, schema)


def _count(docs: pa.RecordBatch) -> Columns:
    texts = RaggedArray.of_bytes(docs["text"])
    starts, lengths = find_token_spans(texts, WHITESPACE)
    words = starts.holding(hash_spans(texts.values, starts.values, lengths))
    continuation_bytes = texts.count((texts.values & 0xC0) == 0x80)
    lines = _hash_nonblank_lines(texts, starts.values)
    return {
        "doc_id": docs["doc_id"],
        "n_words": words.lengths,
        "word_chars": words.holding(lengths).sums() - continuation_bytes,
        "n_lines": lines.lengths,
        "n_dup_lines": lines.lengths - lines.as_sets().lengths,
        "n_repeat_words": words.count(_in_repeated_window(words)),
        **{
            name: texts.count(bytes_isin(texts.values, chars))
            for name, chars in _CHARACTERS.items()
        },
    }


def _hash_nonblank_lines(texts: RaggedArray, word_starts: np.ndarray) -> RaggedArray:
    starts, lengths = find_token_spans(texts, b"\n")
    first_word_idx, end_word_idx = word_starts.searchsorted(
        [starts.values, starts.values + lengths]
    )
    return starts.holding(hash_spans(texts.values, starts.values, lengths)).where(
        first_word_idx < end_word_idx
    )


def _in_repeated_window(words: RaggedArray) -> np.ndarray:
    windows = ngram_hashes(words, REPEAT_WINDOW_WORDS)
    doc_idx = windows.owners
    keys = windows.values + doc_idx.view(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_windows = order[np.concatenate([duplicate_idx, duplicate_idx + 1])]
    first_word_idx = (
        repeated_windows + (words.starts - windows.starts)[doc_idx[repeated_windows]]
    )
    is_covered = np.zeros(len(words.values), bool)
    is_covered[first_word_idx[:, None] + np.arange(REPEAT_WINDOW_WORDS)] = True
    return is_covered
