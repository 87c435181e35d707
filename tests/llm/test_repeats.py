"""Test substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellscope.llm import queries
from dwellscope.llm.dedup.repeats import remove_repeats, deduplicate_substrings
from dwellscope.llm.dedup.suffix_array import longest_previous_factors
from tests.llm import brute_force
from tests.llm.conftest import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
)


def assert_matches_brute_force(result, texts, min_bytes):
    actual = {
        n: (list(map(tuple, row.spans)), row.remainder)
        for n, row in collect_by_doc_id(result).items()
    }
    assert actual == brute_force.find_repeated_spans(texts, min_bytes)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"\0a\xff"), min_size=8), st.integers(1, 8), st.randoms()
)
def test_longest_previous_factors(data, depth, rng):
    starts = rng.sample(range(len(data) - depth + 1), len(data) - depth + 1)
    suffixes = [bytes(data[start : start + depth]) for start in starts]
    expected = [
        max((len(commonprefix([suffix, other])) for other in suffixes[:i]), default=0)
        for i, suffix in enumerate(suffixes)
    ]
    actual = longest_previous_factors(np.array(data, np.uint8), np.array(starts), depth)
    assert list(actual) == expected


def test_default_min_repeat_length_is_100_bytes(spark):
    passage = random_text(40, "passage")[:100]
    texts = {1: f"<{passage}>", 2: f"({passage[:99]})", 3: f"[{passage}]"}
    texts |= {4: passage[:50], 5: passage[50:], 6: "z" * 150}
    actual = collect_by_doc_id(remove_repeats(documents(spark, texts)))
    assert {n: row.remainder.decode() for n, row in actual.items()} == texts | {
        3: "[]",
        6: "z",
    }


@pytest.mark.parametrize("min_bytes", [1, 14])
def test_random_strings_over_binary_alphabet_match_brute_force(spark, min_bytes):
    rng = random.Random(min_bytes)
    texts = {-n: "".join(rng.choices("ab", k=rng.randrange(90))) for n in range(80)}
    assert_matches_brute_force(
        remove_repeats(documents(spark, texts), min_bytes), texts, min_bytes
    )


def test_sharding_hot_passages_and_lines_preserves_results(spark, small_groups_are_hot):
    passage = random_text(50, "passage")
    line = random_text(14, "line")
    texts = {
        n: f"{random_text(n % 7, n % 20)} {line} {random_text(20, n)} {passage[: 150 + n]}"
        for n in range(150)
    }
    texts |= dict.fromkeys(range(-60, 0), random_text(40, "copied"))
    assert_matches_brute_force(
        remove_repeats(documents(spark, texts), shard_runs=12), texts, 100
    )


def test_handles_edge_cases_and_empty_input(odd_docs):
    assert_matches_brute_force(remove_repeats(odd_docs), EDGE_CASE_TEXTS, 100)
    assert remove_repeats(odd_docs.limit(0)).collect() == []


def test_deduplication_preserves_valid_utf8_and_drops_emptied_documents(spark):
    passage = random_text(30, "passage")
    # In UTF-8, the two leading accented letters share a last byte and the trailing two a first byte.
    texts = {1: f"é{passage}é", 2: f"aũ{passage}èb", 3: passage, 4: None, 5: ""}
    deduped = dict(deduplicate_substrings(documents(spark, texts)).collect())
    assert deduped == {1: texts[1], 2: "ab", 4: None, 5: ""}


def test_query_matches_brute_force(spark, data_dir):
    texts = dict(
        queries.read_table(spark, data_dir, "documents")["doc_id", "text"].collect()
    )
    assert sorted(queries.repeated_passages(spark, data_dir).collect()) == [
        (
            n,
            size,
            size - len(remainder),
            len(spans),
            hashlib.sha256(remainder).hexdigest(),
        )
        for n, (spans, remainder) in brute_force.find_repeated_spans(texts, 100).items()
        for size in [len(texts[n].encode())]
    ]
