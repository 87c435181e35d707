"""Test near-duplicate grouping against exact pairwise Jaccard similarity."""

import random

import pytest

from dwellscope.llm import queries
from dwellscope.llm.dedup import near_duplicates
from dwellscope.llm.dedup.near_duplicates import near_duplicate_groups
from dwellscope.llm.dedup.sketches import MinHashConfig
from tests.llm import brute_force
from tests.llm.conftest import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_words,
    random_text,
)


def assert_matches_brute_force(result, texts, threshold_pct):
    rows = collect_by_doc_id(result)
    expected = brute_force.find_near_duplicates(texts, threshold_pct)
    assert {
        n: (row.n_shingles, row.component_id) for n, row in rows.items()
    } == expected
    assert all(row.kept == (row.component_id == n) for n, row in rows.items())


def test_threshold_boundary_case_folding_and_short_texts(spark):
    def make_numbered_text(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    texts = {
        1: make_numbered_text("a", 1004),
        2: make_numbered_text("a", 854),
        3: make_numbered_text("b", 1004),
    }
    texts |= {
        4: make_numbered_text("b", 853),
        5: "Two  WORDS",
        6: "two\nwords",
        7: "É",
        8: "é",
    }
    texts |= {9: "", 10: ""}
    actual = near_duplicate_groups(
        documents(spark, texts), MinHashConfig(0.85)
    ).orderBy("doc_id")
    assert [row.component_id for row in actual.collect()] == [
        1,
        1,
        3,
        4,
        5,
        5,
        7,
        8,
        9,
        10,
    ]


@pytest.mark.usefixtures("small_groups_are_hot")
@pytest.mark.parametrize(("percent", "block_documents"), [(80, 8), (85, 256)])
def test_dense_clusters_and_transitive_chains_near_threshold(
    spark, percent, block_documents
):
    rng = random.Random(percent)
    base = random_text(200, "base")
    boilerplate = random_text(60, "boilerplate")
    variants = [replace_words(base, rng.randrange(8), n) for n in range(90)]
    variants += [
        replace_words(rng.choice(variants), rng.randrange(4), -n) for n in range(90)
    ]
    chain = [random_text(150, "chain")]
    for step in range(40):
        chain.append(replace_words(chain[-1], 2, step))
    templated = [f"{boilerplate} {random_text(n % 20, n)}" for n in range(60)]
    all_texts = [*variants, *chain, *templated, *[base] * 30]
    texts = dict(zip(rng.sample(range(10**6), len(all_texts)), all_texts, strict=True))
    actual = near_duplicate_groups(
        documents(spark, texts), MinHashConfig(percent / 100), block_documents
    )
    assert_matches_brute_force(actual, texts, percent)


def test_large_group_with_outliers_skips_block_pair_comparison(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_block_pairs")
    base = random_text(300, "base")
    texts = {0: base} | {
        n: replace_words(base, 1 if n % 4 else 12, n) for n in range(1, 400)
    }
    assert_matches_brute_force(
        near_duplicate_groups(documents(spark, texts), block_documents=16), texts, 80
    )


def test_handles_edge_cases_and_empty_input(odd_docs):
    assert_matches_brute_force(near_duplicate_groups(odd_docs), EDGE_CASE_TEXTS, 80)
    assert near_duplicate_groups(odd_docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"threshold": 0.1, "sketch_size": 16}]
)
def test_rejects_config_with_insufficient_recall(settings):
    with pytest.raises(ValueError):
        MinHashConfig(**settings)


def test_query_matches_brute_force(spark, data_dir):
    texts = dict(
        queries.read_table(spark, data_dir, "documents")["doc_id", "text"].collect()
    )
    assert_matches_brute_force(queries.near_duplicates(spark, data_dir), texts, 85)
