"""Run each corpus operator with its production settings on the tables in an input directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size, when

from dwellscope.llm.decontamination.matches import benchmark_matches, flag_contaminated
from dwellscope.llm.dedup.near_duplicates import near_duplicate_groups
from dwellscope.llm.dedup.repeats import remove_repeats, count_removed_bytes
from dwellscope.llm.dedup.sketches import MinHashConfig
from dwellscope.llm.languages import LanguageModel
from dwellscope.llm.packing.sequences import pack_pieces
from dwellscope.llm.packing.tokens import tokenize_documents
from dwellscope.llm.quality.importance import resample_by_importance
from dwellscope.llm.quality.rules import judge_quality
from dwellscope.llm.web.url_rules import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    create_rule_table,
    site_rule,
)

TOKENIZER_FILE = "word_bpe_49k.json"

SITE_RULES = (
    site_rule(ALLOW, "com", "/"),
    site_rule(BLOCK, "example.com", "/en/"),
    site_rule(ALLOW, "www.example.com", "/en/"),
    site_rule(BLOCK, "net", "/es/"),
    site_rule(BLOCK, "net", "/fr/"),
)
# Blocklist for URLs that match no site rule: advertising, adult, gambling, pharmacy and spam
# hosts, followed by login pages and downloads.
UNWANTED_PATTERNS = (
    "||ads.",
    "||ads-",
    "||adult-",
    "||casino-",
    "||free-bets.",
    "||cheap-pills.",
    "||spam-",
    "/wp-login.php^",
    "/download/*.exe|",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 100+ bytes; return per-document counts and the remainder's hash."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        count_removed_bytes(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
    )


def pieces_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return token pieces with checksums. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_documents(docs, tokenizer_file).withColumn(
        "ids_crc32", crc32("token_ids")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece in the 2,048-token training sequences."""
    pieces = pieces_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("token_ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    result_cols = ("base_failed", "kept", "anomaly_score")
    return judge_quality(docs, labels).select("doc_id", *count_cols, *result_cols)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, with 25% of documents ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = LanguageModel.fit(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by site ``rule``, falling back to a blocklist ``pattern``."""
    pattern_rules = (UrlRule(pattern, pattern, BLOCK) for pattern in UNWANTED_PATTERNS)
    rules = create_rule_table(spark, [*SITE_RULES, *pattern_rules])
    is_site_rule = col("priority") > 0
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("pattern"),
    )


def importance_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return importance weights and selection flags, using high-quality documents as the target."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resample_by_importance(docs, labels)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote or paraphrase benchmark items, and report the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark_matches(docs, benchmark))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at a Jaccard threshold of 0.85 and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHashConfig(threshold=0.85)
    )
