"""Exact substring deduplication using longest-previous-factor (LPF) arrays.

A byte is removed if it lies in a window of ``min_bytes`` that also occurs earlier, either in a
document with a smaller id or at a lower offset in the same document. Windows are evaluated on the
original input and never cross document boundaries.

This needs no corpus-wide suffix array. Suffixes whose first ``min_bytes`` match have the same
anchor, so the corpus is partitioned into small suffix arrays, one per bucket of anchors, and text
whose anchor occurs only once is skipped. An anchor too frequent for one array is sharded across
several. Repeats within a shard are resolved immediately, and the first occurrences are compared in
another pass, using longer anchors that distinguish their contexts.
Hashes are used only for partitioning. Every match is found by comparing bytes.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dwellscope.llm.core.arrays import RaggedArray, concat_ranges, find_run_starts
from dwellscope.llm.core.corpus import (
    Columns,
    prepare_corpus,
    lean_execution,
    map_groups,
    map_text_batches,
    deduplicate_by_id,
)
from dwellscope.llm.core.groups import join_skewed_groups
from dwellscope.llm.dedup.anchors import find_anchor_runs
from dwellscope.llm.dedup.suffix_array import longest_previous_factors
from dwellscope.workspace import releasing_scratch, write_and_reload

MIN_BYTES = 100
# Target number of runs of one anchor per suffix array, and the typical size of a suffix array.
SHARD_RUNS = 2048
BUCKET_SUFFIXES = 16_384

_RUN_SCHEMA = (
    "doc_id long, offset long, start int, windows int, anchor long, periodic boolean"
)
_EXCERPT_SCHEMA = "bucket long, doc_id long, offset long, text binary"
_SPAN_SCHEMA = "doc_id long, offset long, length int, text binary"


@releasing_scratch
def repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_runs: int = SHARD_RUNS
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for the documents from ``prepare_corpus`` that contain repeats.

    ``spans`` lists the maximal byte ranges to remove, in order, from ``start`` to ``end`` exclusive.
    ``shard_runs`` bounds the work per task and does not affect the result.
    """
    if min_bytes < 1 or shard_runs < 2:
        raise ValueError("min_bytes must be at least 1, and shard_runs at least 2.")
    pieces = prepare_corpus(docs).selectExpr(
        "doc_id", "0L AS offset", "binary(text) AS text"
    )
    repeats_by_level = []
    with lean_execution(docs.sparkSession):
        for level in count():
            level_spans = _find_repeated_spans(pieces, min_bytes, level, shard_runs)
            repeats_by_level.append(level_spans.where("text IS NULL").drop("text"))
            pieces = level_spans.where("text IS NOT NULL").drop("length")
            if not pieces.count():
                return write_and_reload(
                    _merge_spans(reduce(DataFrame.union, repeats_by_level))
                )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_runs: int = SHARD_RUNS
) -> DataFrame:
    """Return ``n_bytes``, removed ``spans`` and ``remainder`` per document from ``prepare_corpus``.

    The remainder is binary because a span may split a multi-byte character. Texts shorter than
    ``min_bytes`` are unchanged. Among identical texts, the smallest id is the first occurrence.
    """
    spans = repeated_spans(docs, min_bytes, shard_runs)
    with_spans = prepare_corpus(docs).join(spans, "doc_id", "left")
    return with_spans.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        arrow_udf(_remaining_bytes, "binary")("text", "spans").alias("remainder"),
    )


def deduplicate_substrings(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Deduplicate documents by id and remove repeated substrings from ``text``, keeping all columns.

    Characters split by a span boundary are also removed. Documents that become empty are dropped,
    while texts that were already null or empty are left unchanged.
    """
    spans = repeated_spans(docs, min_bytes)
    unique_docs = deduplicate_by_id(docs)
    with_spans = unique_docs.join(
        spans, unique_docs["doc_id"] == spans["doc_id"], "left"
    )
    deduplicated_text = arrow_udf(_remaining_text, "string")(
        unique_docs["text"], spans["spans"]
    )
    is_fully_removed = count_removed_bytes(spans["spans"]) == octet_length(
        unique_docs["text"]
    )
    retained_docs = with_spans.where(~coalesce(is_fully_removed, lit(False)))
    return retained_docs.withColumn("text", deduplicated_text).drop(
        spans["doc_id"], spans["spans"]
    )


def count_removed_bytes(spans: Column) -> Column:
    """Return the total length in bytes of an array of spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )


@releasing_scratch
def _find_repeated_spans(
    pieces: DataFrame, min_bytes: int, level: int, shard_runs: int
) -> DataFrame:
    """Run one detection pass over ``text`` fragments keyed by ``doc_id`` and ``offset``.

    Returns repeated spans with a null ``text``, and unresolved spans with their ``text``.
    """
    anchor_bytes = min_bytes - 2 * min_bytes // 3 // 9**level
    runs = map_text_batches(
        pieces, partial(_find_runs, min_bytes, anchor_bytes, level), _RUN_SCHEMA
    )
    repeated_anchors = write_and_reload(
        runs.groupBy("anchor")
        .agg(
            F.count("*").alias("runs"),
            F.sum("windows").alias("suffixes"),
            F.max("periodic"),
        )
        .where("runs > 1 OR `max(periodic)`")
        .select(
            "anchor", "runs", "suffixes", ceil(col("runs") / shard_runs).alias("shards")
        )
    )
    n_buckets = math.ceil(
        (repeated_anchors.agg(F.sum("suffixes")).first()[0] or 1) / BUCKET_SUFFIXES
    )

    # Each shard of a hot anchor gets its own bucket, marked by a negative bucket id.
    shard = pmod(xxhash64("doc_id", "offset", "start", lit(level)), "shards")
    bucket = when(
        col("shards") == 1, pmod(xxhash64("anchor"), lit(n_buckets))
    ).otherwise(xxhash64("anchor", shard).bitwiseOR(lit(-(2**63))))
    candidate_runs = write_and_reload(
        join_skewed_groups(
            runs,
            repeated_anchors,
            "anchor",
            "runs",
            spread_by=("doc_id", "offset", "start"),
        )
        .groupBy("doc_id", "offset")
        .agg(
            collect_list(struct("start", "windows", bucket.alias("bucket"))).alias(
                "runs"
            )
        )
    )
    excerpts = map_text_batches(
        pieces.join(candidate_runs, ["doc_id", "offset"]),
        partial(_extract_excerpts, min_bytes),
        _EXCERPT_SCHEMA,
    )
    return write_and_reload(
        map_groups(
            excerpts, "bucket", partial(_find_bucket_repeats, min_bytes), _SPAN_SCHEMA
        )
    )


def _find_runs(
    min_bytes: int, anchor_bytes: int, seed: int, pieces: pa.RecordBatch
) -> Columns:
    runs = find_anchor_runs(
        RaggedArray.of_bytes(pieces["text"]), min_bytes, anchor_bytes, seed
    )
    key_columns = {name: pieces[name].take(runs.text) for name in ("doc_id", "offset")}
    return runs._asdict() | key_columns


def _extract_excerpts(min_bytes: int, pieces: pa.RecordBatch) -> Columns:
    """Extract the bytes covered by each candidate run's windows."""
    texts = RaggedArray.of_bytes(pieces["text"])
    piece_idx = pieces["runs"].value_parent_indices().to_numpy()
    start, n_windows, bucket = (
        field.to_numpy() for field in pieces["runs"].flatten().flatten()
    )
    return {
        "bucket": bucket,
        "doc_id": pieces["doc_id"].take(piece_idx),
        "offset": pieces["offset"].to_numpy()[piece_idx] + start,
        "text": texts.slices(
            texts.starts[piece_idx] + start, n_windows + min_bytes - 1
        ).to_binary(),
    }


def _find_bucket_repeats(min_bytes: int, excerpts: pa.RecordBatch) -> Columns:
    """Build one bucket's suffix array and use its LPF array to find repeated windows."""
    excerpts = excerpts.sort_by([("doc_id", "ascending"), ("offset", "ascending")])
    texts = RaggedArray.of_bytes(excerpts["text"])
    n_windows = texts.lengths - min_bytes + 1
    starts = concat_ranges(texts.starts, n_windows)
    excerpt_idx = np.repeat(np.arange(len(texts)), n_windows)
    is_repeat = longest_previous_factors(texts.values, starts, min_bytes) >= min_bytes

    run_starts = find_run_starts(excerpt_idx, is_repeat)
    lengths = np.diff(run_starts, append=len(starts)) + min_bytes - 1
    should_emit = is_repeat[run_starts] | (excerpts["bucket"][0].as_py() < 0)
    run_starts = run_starts[should_emit]
    lengths = lengths[should_emit]
    starts = starts[run_starts]
    excerpt_idx = excerpt_idx[run_starts]
    is_repeat = is_repeat[run_starts]
    unresolved_texts = texts.slices(starts, np.where(is_repeat, 0, lengths)).to_binary()
    return {
        "doc_id": excerpts["doc_id"].take(excerpt_idx),
        "offset": excerpts["offset"].to_numpy()[excerpt_idx]
        + starts
        - texts.starts[excerpt_idx],
        "length": lengths,
        "text": unresolved_texts.take(
            pa.array(np.arange(len(run_starts)), mask=is_repeat)
        ),
    }


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.selectExpr("doc_id", "offset AS start", "offset + length AS end")
        .withColumn("after_gap", col("start") > max_previous_end)
        .withColumn("span", count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _split_around_spans(texts: pa.Array, spans: pa.Array) -> list[list[bytes]]:
    parts = []
    for text, doc_spans in zip(
        texts.cast(pa.binary()).to_pylist(), spans.to_pylist(), strict=True
    ):
        bounds = [
            0,
            *(bound for span in doc_spans or () for bound in span.values()),
            len(text),
        ]
        parts.append([text[start:end] for start, end in zip(bounds[::2], bounds[1::2])])
    return parts


def _remaining_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _split_around_spans(texts, spans)), pa.binary())


def _remaining_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    remaining = [
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in _split_around_spans(texts.fill_null(""), spans)
    ]
    return pa.array(remaining, pa.string(), mask=texts.is_null())
