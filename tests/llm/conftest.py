"""Fixtures and helpers for small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from dwellscope.llm.core import groups
from dwellscope.sources.schemas import INT, LONG, TEXT, schema
from dwellscope.sources.tables import literal_table

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "label",
    "spans",
    "offset",
    "count",
    "kept",
    "piece",
    "score",
    "id",
    "row",
    "_rank",
)


def random_text(
    n_words: int, seed: object, alphabet: str = "abcdefghilmnoprstu"
) -> str:
    """Generate random words, drawing about a third from a small set of common words."""
    rng = random.Random(f"{seed}")
    common_words = [
        alphabet[:2],
        alphabet[2:5],
        alphabet[5:7],
        alphabet[1:4],
        alphabet[4:8],
    ]

    def sample_word() -> str:
        is_common = rng.random() < 1 / 3
        return (
            rng.choice(common_words)
            if is_common
            else "".join(rng.choices(alphabet, k=6))
        )

    return " ".join(sample_word() for _ in range(n_words))


def replace_words(text: str, n_replacements: int, seed: object) -> str:
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    rng = random.Random(f"{seed}")
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return literal_table(spark, texts.items(), schema(doc_id=LONG, text=TEXT))


def create_labels_df(
    spark: SparkSession, column: str, labels: Mapping[int, int | None]
) -> DataFrame:
    return literal_table(spark, labels.items(), schema(doc_id=LONG, **{column: INT}))


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


EDGE_CASE_TEXTS = {
    -(2**62): random_text(80, "first"),
    0: None,
    1: "",
    2: " \t\n\v\f\r ",
    3: random_text(80, "first"),
    4: random_text(120_000, "longer than a slice"),
    5: "x" * 30_000,
    6: "Ünïcödé\N{NO-BREAK SPACE}ΣΊΣΥΦΟΣ 漢字 🙂 \0 e\N{COMBINING ACUTE ACCENT}\r\n"
    * 9,
    7: "12 34 !?",
    2**62: random_text(70, "last"),
}


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """``EDGE_CASE_TEXTS`` as a DataFrame, plus duplicate rows and IDs, a null ID and extra columns."""
    rows = [
        *EDGE_CASE_TEXTS.items(),
        (3, EDGE_CASE_TEXTS[3]),
        (7, None),
        (7, "0 lesser text"),
        (None, "no id"),
    ]
    df = literal_table(spark, rows, schema(doc_id=LONG, text=TEXT))
    extra_columns = [
        "IF(doc_id % 2 = 0, 'xx', NULL) AS lang",
        "bigint(NULL) AS n_chars",
    ]
    return df.selectExpr(
        "*", *extra_columns, *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    )


@pytest.fixture(scope="session")
def odd_labels(spark) -> DataFrame:
    rows = [(0, None, None), (3, 1, 0), (3, 1, 0), (5, 0, 1), (5, None, 0)]
    rows += [(None, 1, 1), (99, 0, 1)]
    return literal_table(spark, rows, schema(doc_id=LONG, quality=INT, toxic=INT))


@pytest.fixture
def small_groups_are_hot(monkeypatch):
    """Lower the hot-key threshold so that small test groups trigger salting."""
    monkeypatch.setattr(groups, "HOT_GROUP_ROWS", 10)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder of the tokenizer files.", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


def run_sql(sql: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as conn:
        for name, df in tables.items():
            conn.register(name, df.toArrow())
        return conn.sql(sql).to_arrow_table()
