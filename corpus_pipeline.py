"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT OUTPUT

Every stage normalises its input as defined in ``dwellscope.llm.core.corpus``: rows with a null id
are dropped, rows are deduplicated by id, and null text is treated as empty. All stages except the
last preserve the input columns, regardless of their names. Every stage accepts an empty table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dwellscope.llm.core.corpus import lean_execution, exclude_documents
from dwellscope.llm.decontamination.matches import benchmark_matches
from dwellscope.llm.dedup.near_duplicates import near_duplicate_groups
from dwellscope.llm.dedup.repeats import deduplicate_substrings
from dwellscope.llm.packing.sequences import pack_pieces
from dwellscope.llm.quality.importance import resample_by_importance
from dwellscope.llm.queries import pieces_with_checksums, read_table
from dwellscope.session import build_session
from dwellscope.workspace import releasing_scratch, write_and_reload


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, targeting those labelled as high quality."""
    resampled = resample_by_importance(docs, read_table(spark, sf_dir, "labels"))
    return exclude_documents(docs, resampled.where("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate group (5-word shingles, similarity threshold 0.8)."""
    return exclude_documents(docs, near_duplicate_groups(docs).where("NOT kept"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 100 bytes and recompute ``n_chars`` if present."""
    deduplicated = deduplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that quote or paraphrase a benchmark item."""
    return exclude_documents(
        docs, benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_pieces(pieces_with_checksums(docs))


STAGES = [
    ("quality_classifier", select_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


@releasing_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with lean_execution(spark):
        for _, stage in STAGES:
            docs = write_and_reload(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument(
        "input", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
