"""Vectorised tokenisation of text batches into 64-bit word and n-gram hashes."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dwellscope.llm.core.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def bytes_isin(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``members``."""
    lookup_table = np.zeros(256, np.uint8)
    lookup_table[list(members)] = 1
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), bool)


def find_token_spans(
    texts: RaggedArray, separators: bytes, split_offsets: np.ndarray | int = 0
) -> tuple[RaggedArray, np.ndarray]:
    """Split on ``separators`` and return token start offsets, grouped by text, and token lengths.

    Tokens are also split just before each position in ``split_offsets``.
    """
    in_token = ~bytes_isin(texts.values, separators)
    is_continuation = np.zeros(len(in_token) + 1, bool)
    np.logical_and(in_token[:-1], in_token[1:], out=is_continuation[1:-1])
    is_continuation[texts.offsets] = is_continuation[split_offsets] = False
    starts = np.flatnonzero(in_token & ~is_continuation[:-1])
    inclusive_ends = np.flatnonzero(in_token & ~is_continuation[1:])
    return (
        RaggedArray(starts, np.searchsorted(starts, texts.offsets)),
        inclusive_ends - starts + 1,
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def keep_low_bytes(values: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Mask each uint64 to its ``num_bytes`` least significant bytes."""
    return values & _LOW_BYTE_MASKS.take(num_bytes, mode="clip")


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    chunks = sliding_uint64(data)

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            keep_low_bytes(chunks[offsets], remaining)
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, tail_counts)
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = hash_chunks(
        starts[span_idx] + tail_offsets, lengths[span_idx] - tail_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes


def word_hashes(texts: RaggedArray, separators: bytes = WHITESPACE) -> RaggedArray:
    """Tokenise each text and return its word hashes in order."""
    starts, lengths = find_token_spans(texts, separators)
    return starts.holding(hash_spans(texts.values, starts.values, lengths))


def normalized_word_hashes(texts: pa.Array) -> RaggedArray:
    """Hash the words of each lowercased text, splitting on whitespace and ASCII punctuation."""
    return word_hashes(
        RaggedArray.of_bytes(pc.utf8_lower(texts)), WHITESPACE + PUNCTUATION
    )


def ngram_hashes(words: RaggedArray, n: int, keep_short: bool = False) -> RaggedArray:
    """Hash word n-grams. With ``keep_short``, a non-empty text under ``n`` words is one n-gram."""
    lengths = words.lengths
    ngram_counts = np.maximum(lengths - n + 1, (lengths > 0) & keep_short)
    hashes = mix64(words.values)
    for shift in range(1, n):
        short_text_starts = words.starts[(lengths > 0) & (lengths <= shift)]
        short_text_hashes = hashes[short_text_starts]
        hashes[:-shift] = mix64(hashes[:-shift] * GOLDEN_GAMMA + words.values[shift:])
        hashes[short_text_starts] = short_text_hashes
    return words.holding(hashes).slices(words.starts, ngram_counts)
