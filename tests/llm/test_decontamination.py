"""Test detection of copied and paraphrased benchmark items, and check linear algebra against NumPy."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dwellscope.llm import queries
from dwellscope.llm.core.arrays import RaggedArray, lengths_to_offsets
from dwellscope.llm.decontamination.latent_index import RetrievalConfig, randomised_svd
from dwellscope.llm.decontamination.matches import (
    benchmark_matches,
    lcs_length,
    flag_contaminated,
)
from dwellscope.llm.decontamination.passages import SparseRows
from tests.llm import brute_force
from tests.llm.conftest import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_words,
    random_text,
)

ITEM_SCHEMA = "item_id long, text string, answer string"


def embed_in_random_text(passage: str, seed: int) -> str:
    return f"{random_text(seed % 70, seed)} {passage} {random_text(seed % 45, -seed)}"


def pairs(matches) -> set[tuple[int, int]]:
    return {(row.doc_id, row.item_id) for row in matches.collect()}


@given(*[st.lists(st.integers(0, 4), max_size=80)] * 2)
def test_lcs_length_matches_brute_force(first, second):
    expected = brute_force.common_subsequence_length(first, second)
    assert lcs_length(first, second) == expected


def test_sparse_matmul_and_svd_match_dense_results():
    rng = np.random.default_rng(0)
    dense = (
        rng.random((900, 60)) * (rng.random((900, 60)) < 0.05) * 0.8 ** np.arange(60)
    )
    columns = RaggedArray(
        dense.nonzero()[1], lengths_to_offsets((dense > 0).sum(axis=1))
    )
    sparse = SparseRows(columns, dense[dense > 0])
    vectors = rng.random((60, 7))
    assert sparse @ vectors == pytest.approx(dense @ vectors)

    _, transposed = sparse.transposed()
    singular_values, basis = randomised_svd(
        lambda x: transposed @ (sparse @ x), 60, RetrievalConfig(rank=5)
    )
    _, expected_values, expected_basis = np.linalg.svd(dense)
    assert singular_values == pytest.approx(expected_values[:5], rel=1e-3)
    assert abs(expected_basis[:5] @ basis) == pytest.approx(np.eye(5), abs=1e-2)


@pytest.mark.parametrize(("rank", "block_bytes"), [(256, 20_000), (96, 10**6)])
def test_detects_copies_and_paraphrases_at_any_offset(spark, rank, block_bytes):
    items = {n: random_text(12 + n % 70, f"item {n}") for n in range(120)}
    texts = {n: embed_in_random_text(item, n) for n, item in items.items()}
    for n, item in items.items():
        words = item.split()
        paraphrase = replace_words(item, len(words) // 6, n).upper().replace(" ", ", ")
        texts[1000 + n] = embed_in_random_text(paraphrase, 7 * n)
        texts[2000 + n] = embed_in_random_text(" ".join(words[: len(words) // 4]), n)
        texts[3000 + n] = embed_in_random_text(" ".join(sorted(words)), n)
    benchmark = documents(spark, items).toDF("item_id", "text")
    docs = documents(spark, texts)
    actual = pairs(
        benchmark_matches(
            docs, benchmark, RetrievalConfig(rank), block_bytes=block_bytes
        )
    )
    assert actual == {(doc_id, doc_id % 1000) for doc_id in texts if doc_id < 2000}


def test_loose_paraphrase_matches_only_when_answer_is_present(spark):
    question = [f"term{n}" for n in range(30)]
    paraphrase = " ".join(
        word if n % 5 < 3 else "other" for n, word in enumerate(question)
    )
    texts = {
        1: f"{paraphrase} It is Forty-Two.",
        2: f"{paraphrase} It is two, forty.",
        3: "forty two",
    }
    texts |= {n: random_text(100, n) for n in range(4, 40)}
    benchmark = spark.createDataFrame(
        [(7, " ".join(question), "forty two")], ITEM_SCHEMA
    )
    assert benchmark_matches(documents(spark, texts), benchmark).collect() == [
        (1, 7, 0.6, True)
    ]


@pytest.mark.parametrize(("kept", "answer"), [(26, ""), (18, "forty two")])
def test_detects_paraphrases_at_threshold_without_rare_words(spark, kept, answer):
    rng = np.random.default_rng(0)
    common_words = [f"word{n}" for n in range(300)]
    texts = {n: " ".join(rng.choice(common_words, 200)) for n in range(1000, 1100)}
    items = []
    for n in range(30):
        words = rng.choice(common_words, kept, replace=False).tolist()
        rare_words = [f"rare{n}x{i}" for i in range(40 - kept)]
        items.append((n, " ".join(words + rare_words), "forty two"))
        # Boundary cases: the retained words span a full 80-word window or exceed it by one word.
        for doc_id, span in ((n, 40), (100 + n, 80), (200 + n, 81)):
            paraphrase = [
                *words[:9],
                random_text(span - kept, doc_id),
                *words[9:],
                answer,
            ]
            texts[doc_id] = embed_in_random_text(" ".join(paraphrase), n)
        texts[300 + n] = embed_in_random_text(" ".join([*words[1:], answer]), n)
    actual = pairs(
        benchmark_matches(
            documents(spark, texts), spark.createDataFrame(items, ITEM_SCHEMA)
        )
    )
    assert actual == {(doc_id, doc_id % 100) for doc_id in texts if doc_id < 200}


def test_long_verbatim_run_matches_regardless_of_item_length(spark):
    items = {size: random_text(size, f"item {size}") for size in (59, 500)}
    runs = [(59, 0, 38), (500, 0, 300), (500, 468, 32)]
    runs += [(500, start, length) for start in range(100, 117) for length in (31, 32)]
    quotes = [
        " ".join(items[size].split()[start:][:length]) for size, start, length in runs
    ]
    # The padding words appear in no benchmark item, so lcs_share reflects only the quoted run.
    texts = {
        n: f"{random_text(n, n, 'jkqvwxyz')} {quote} unquote"
        for n, quote in enumerate(quotes)
    }
    texts[2] = quotes[2]
    benchmark = documents(spark, items).toDF("item_id", "text")
    rows = collect_by_doc_id(benchmark_matches(documents(spark, texts), benchmark))
    assert {n: (row.item_id, row.lcs_share) for n, row in rows.items()} == {
        n: (size, length / size)
        for n, (size, _, length) in enumerate(runs)
        if length >= 32
    }


def test_handles_edge_cases_and_empty_input(spark, odd_docs):
    suffix = " ".join(EDGE_CASE_TEXTS[4].split()[-20:])
    items = [
        (1, suffix),
        (1, suffix),
        (None, EDGE_CASE_TEXTS[3]),
        (3, None),
        (4, ""),
        (5, "12 34"),
    ]
    benchmark = spark.createDataFrame([(*item, None) for item in items], ITEM_SCHEMA)
    rows = collect_by_doc_id(
        flag_contaminated(odd_docs, benchmark_matches(odd_docs, benchmark))
    )
    assert rows.keys() == EDGE_CASE_TEXTS.keys()
    flagged = {n: row.item_ids for n, row in rows.items() if row.contaminated}
    assert flagged == {4: [1], 3: [], -(2**62): []}
    assert benchmark_matches(odd_docs, benchmark.limit(0)).collect() == []
    assert benchmark_matches(odd_docs.limit(0), benchmark).collect() == []
    assert (
        benchmark_matches(odd_docs.where("doc_id IN (0, 1, 2)"), benchmark).collect()
        == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, larger_dir):
    items = [
        row.text for row in queries.read_table(spark, larger_dir, "benchmark").collect()
    ]
    docs = queries.read_table(spark, larger_dir, "documents").collect()
    expected_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    rows = collect_by_doc_id(queries.benchmark_contamination(spark, larger_dir))
    assert len(rows) == len(docs)
    assert {n for n, row in rows.items() if row.contaminated} == expected_ids != set()
