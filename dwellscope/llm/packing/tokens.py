"""Tokenize documents and split them into pieces that fit in a sequence."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from dwellscope.llm.core.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from dwellscope.llm.core.corpus import Columns, prepare_corpus, map_text_batches
from dwellscope.llm.packing.word_cache import TOKEN_ID, WordCache, supports_word_caching

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result every ``capacity`` tokens.

    Applies ``prepare_corpus`` first. Returns one row per zero-based ``piece``, with its ``start``
    offset in the document and its ``length``, both in tokens. ``token_ids`` is encoded as
    little-endian uint32. An empty text yields one piece containing only ``end_id``. The tokenizer
    is loaded on the driver and broadcast.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    state = {"tokenizer": tokenizer, "by_word": supports_word_caching(tokenizer)}
    shared = docs.sparkSession.sparkContext.broadcast(state)
    return map_text_batches(
        prepare_corpus(docs),
        partial(_tokenize_batch, shared, capacity, end_id),
        _PIECE_SCHEMA,
    )


def _tokenize_batch(
    shared: Broadcast, capacity: int, end_id: int, docs: pa.RecordBatch
) -> Columns:
    encoded = _encode(shared.value, docs["text"])
    token_ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
    doc_lengths = encoded.lengths + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(docs)), piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    piece_lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    return {
        "doc_id": docs["doc_id"].take(doc_idx),
        "piece": piece_idx,
        "start": piece_idx * capacity,
        "length": piece_lengths,
        "token_ids": RaggedArray(
            token_ids.view(np.uint8),
            lengths_to_offsets(piece_lengths) * TOKEN_ID.itemsize,
        ).to_binary(),
    }


def _encode(state: dict, texts: pa.Array) -> RaggedArray:
    tokenizer = state["tokenizer"]
    if not state["by_word"]:
        token_ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return RaggedArray.of_lists(pa.array(token_ids, pa.list_(pa.uint32())))
    # Workers reuse their copy of a broadcast value, so the cache persists across tasks.
    if "cache" not in state:
        state["cache"] = WordCache(tokenizer)
    return state["cache"].encode(RaggedArray.of_bytes(texts))
