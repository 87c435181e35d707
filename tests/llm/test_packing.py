"""Test token pieces against direct tokenizer output, and bin packing against exhaustive search."""

import math
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dwellscope.llm import queries
from dwellscope.llm.core.arrays import RaggedArray
from dwellscope.llm.packing import word_cache
from dwellscope.llm.packing.bin_completion import best_fit_decreasing, pack_sizes
from dwellscope.llm.packing.sequences import assemble_sequences, pack_pieces
from dwellscope.llm.packing.tokens import tokenize_documents
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_TEXTS

EDGE_CASE_FRAGMENTS = [*"aZ.,'s1!Σİ<| \n\x1c\x85\xa0́漢🙂", "<|endoftext|>", "'ll"]


def expected_pieces(texts, tokenizer_file, capacity=2048) -> dict[tuple, bytes]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    pieces = {}
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = np.array(token_ids[start : start + capacity], "<u4")
            pieces[doc_id, piece_index, start, len(piece_tokens)] = (
                piece_tokens.tobytes()
            )
    return pieces


def group_by_sequence(rows, capacity=2048) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, end = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and end <= capacity
    return sequences


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 30), max_size=10)
    | st.lists(st.integers(6, 16), max_size=11)
)
def test_bin_completion_finds_the_optimum(sizes):
    bins = pack_sizes(sizes, 30, max_steps=10**7)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(sum(bin_items) <= 30 for bin_items in bins)
    assert len(bins) == brute_force.min_bin_count(sorted(sizes, reverse=True), 30)


def test_bin_completion_beats_best_fit_and_falls_back_at_step_limit():
    sizes = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert len(best_fit_decreasing(sizes, 100)) == 110
    assert len(pack_sizes(sizes, 100, max_steps=10_000)) == 90
    assert pack_sizes(sizes, 100, max_steps=5) == best_fit_decreasing(sizes, 100)


def test_word_cache_matches_full_text_encoding(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(word_cache, "_SLOT_BITS", 5)
    monkeypatch.setattr(word_cache, "_POOLED_IDS", 100)
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))
    assert word_cache.supports_word_caching(tokenizer)
    cache = word_cache.WordCache(tokenizer)

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            max_size=5,
        )
    )
    def assert_matches_tokenizer(texts):
        actual = cache.encode(RaggedArray.of_bytes(pa.array(texts, pa.string())))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert actual.to_lists().to_pylist() == expected

    assert_matches_tokenizer()


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_through_packing(odd_docs, tokenizer_dir, name):
    packed = pack_pieces(tokenize_documents(odd_docs, str(tokenizer_dir / name)))
    assembled = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    actual = {}
    for sequence_id, pieces in group_by_sequence(packed.collect()).items():
        assert assembled[sequence_id].offsets == [row.offset for row in pieces]
        for row in pieces:
            actual[row[:4]] = assembled[sequence_id].token_ids[4 * row.offset :][
                : 4 * row.length
            ]
    assert actual == expected_pieces(EDGE_CASE_TEXTS, tokenizer_dir / name)


def test_handles_empty_input(odd_docs):
    assert pack_pieces(queries.pieces_with_checksums(odd_docs.limit(0))).collect() == []


def test_sharded_packing_is_near_optimal_and_independent_of_partitioning(spark):
    length_expr = "IF(id % 3 = 0, 7, 1 + pmod(xxhash64(id), 70)) AS length"
    pieces = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", length_expr, "'old' AS offset"
    )
    rows = pack_pieces(pieces, capacity=100, shard_pieces=100).collect()
    assert sorted(row.doc_id for row in rows) == list(range(3000))
    assert (
        len(group_by_sequence(rows, 100))
        <= 1.005 * sum(row.length for row in rows) / 100
    )
    assert set(
        pack_pieces(pieces.repartition(5), 100, shard_pieces=100).collect()
    ) == set(rows)


def test_query_matches_tokenizer_and_packs_near_optimally(
    spark, data_dir, tokenizer_dir
):
    texts = dict(
        queries.read_table(spark, data_dir, "documents")["doc_id", "text"].collect()
    )
    expected = expected_pieces(texts, tokenizer_dir / queries.TOKENIZER_FILE)
    rows = queries.packed_sequences(spark, data_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(
        (*key, zlib.crc32(token_ids)) for key, token_ids in expected.items()
    )
    assert (
        len(group_by_sequence(rows))
        <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )
