"""Cache token IDs per word, since most words in a corpus are repeats."""

from __future__ import annotations

import json
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from dwellscope.llm.core.arrays import (
    RaggedArray,
    hash_buckets,
    lengths_to_offsets,
    concat_ranges,
)
from dwellscope.llm.core.words import (
    WHITESPACE,
    bytes_isin,
    hash_spans,
    find_token_spans,
)

TOKEN_ID = np.dtype("<u4")

_SLOT_BITS = 22
_POOLED_IDS = 1 << 23
_WORDS_PER_CALL = 256
_CACHE_ENTRY_DTYPE = np.dtype(
    [("word", np.uint64), ("start", np.int32), ("length", np.int32)]
)

# Tokenizer settings under which no token spans whitespace, or a letter followed by "." or ",".
_STOPS = b".,"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def supports_word_caching(tokenizer: Tokenizer) -> bool:
    """Return whether the config guarantees that per-word and full-text encoding match."""
    config = json.loads(tokenizer.to_str())
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    added_token_text = "".join(token["content"] for token in config["added_tokens"])
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and first_step == _WORD_SPLITTER
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and set(added_token_text.encode()).isdisjoint(WHITESPACE + _STOPS)
        and not config["model"].get("dropout")
    )


class WordCache:
    """Direct-mapped cache of token IDs, keyed by 64-bit word hash.

    Uses about 100 MB. On a slot collision, the new word evicts the existing entry.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._clear()

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return each text's token IDs. The tokenizer must satisfy ``supports_word_caching``."""
        if self.used > _POOLED_IDS:
            self._clear()
        punct_positions = np.flatnonzero(bytes_isin(texts.values, _STOPS))
        follows_letter = bytes_isin(
            texts.values[punct_positions - 1], string.ascii_letters.encode()
        )
        word_starts, lengths = find_token_spans(
            texts, WHITESPACE, punct_positions[follows_letter]
        )
        hashes = hash_spans(texts.values, word_starts.values, lengths)
        entries = self.entries.take(hash_buckets(hashes, _SLOT_BITS))

        misses = np.flatnonzero(entries["word"] != hashes)
        new_hashes, first_idx, inverse_idx = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_words = texts.slices(
            word_starts.values[misses[first_idx]], lengths[misses[first_idx]]
        )
        entries[misses] = self._learn(
            new_hashes, new_words.to_binary().cast(pa.string())
        )[inverse_idx]

        token_ids = self.pool.take(concat_ranges(entries["start"], entries["length"]))
        return RaggedArray(
            token_ids, lengths_to_offsets(entries["length"])[word_starts.offsets]
        )

    def _learn(self, hashes: np.ndarray, words: pa.Array) -> np.ndarray:
        entries = np.zeros(len(words), _CACHE_ENTRY_DTYPE)
        token_ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_counts = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            )
            entries["length"][start : start + len(batch)] = token_counts
            token_ids += encoding.ids
        entries["word"], entries["start"] = (
            hashes,
            self.used + lengths_to_offsets(entries["length"])[:-1],
        )
        self.entries[hash_buckets(hashes, _SLOT_BITS)] = entries
        self.used += len(token_ids)
        if self.used > len(self.pool):
            self.pool = np.resize(self.pool, self.used)
        self.pool[self.used - len(token_ids) : self.used] = token_ids
        return entries

    def _clear(self) -> None:
        self.entries = np.zeros(1 << _SLOT_BITS, _CACHE_ENTRY_DTYPE)
        self.pool, self.used = np.zeros(_POOLED_IDS, TOKEN_ID), 0
