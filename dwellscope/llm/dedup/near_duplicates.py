"""Near-duplicate document clustering with bottom-k MinHash.

1. Hash each document's shingles once and keep the smallest hashes as its sketch. Documents with
   identical shingle sets are collapsed to one representative.
2. Build an inverted index with prefix filtering: index just enough of each document's rarest
   sketch values that any two documents with sufficient sketch overlap share a posting list.
3. Group documents by hub, the most typical member of their posting lists, into bounded blocks.
   Within a block, generate candidate pairs by sketch overlap, filter them by union sketch and
   verify them with exact Jaccard similarity.
4. This resolves a cluster of duplicates in linear time. For posting lists that still span several
   components, prune documents with too many unique shingles, then compare blocks pairwise.

No step enumerates all pairs in a cluster, and posting lists are never truncated. Hot values, hubs
and digests are aggregated before any shuffle, and salted when their totals are joined back.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    mode,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dwellscope.llm.core.corpus import (
    Columns,
    prepare_corpus,
    lean_execution,
    map_groups,
    map_text_batches,
)
from dwellscope.llm.core.groups import join_skewed_groups
from dwellscope.llm.dedup.sketches import MinHashConfig, SimilarityMatcher
from dwellscope.operators.clustering.components import connected_components
from dwellscope.operators.joins import broadcast_if_small
from dwellscope.workspace import releasing_scratch, write_and_reload

BLOCK_DOCUMENTS = 128
# Long documents count more toward the block size: one slot per this many shingles.
_SHINGLES_PER_PLACE = 2000

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, sketch array<long>"


@releasing_scratch
def near_duplicate_groups(
    docs: DataFrame,
    likeness: MinHashConfig | None = None,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` per document from ``prepare_corpus``.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Words are split on ASCII whitespace. A text shorter than a shingle counts as one shingle, and
    a text without words has no shingles and matches nothing. The similarity threshold is
    inclusive. ``block_documents`` bounds the work per task and does not affect the result.
    """
    likeness = likeness or MinHashConfig()
    corpus = prepare_corpus(docs)
    with lean_execution(docs.sparkSession):
        sketches = write_and_reload(
            map_text_batches(
                corpus, partial(_compute_sketches, likeness), _SKETCH_SCHEMA
            )
        )
        by_digest = sketches.where("n_shingles > 0").groupBy("digest", "n_shingles")
        representatives = write_and_reload(
            by_digest.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )
        postings = _build_postings(sketches, representatives, likeness)
        components = _find_components(corpus, postings, likeness, block_documents)
        digest_components = write_and_reload(
            _with_component(representatives, components).drop("doc_id", "n_shingles")
        )
    clustered_docs = join_skewed_groups(
        sketches.where("n_shingles > 0"), digest_components, "digest", "copies"
    )
    empty_docs = sketches.where("n_shingles = 0").withColumn("component", col("doc_id"))
    result = clustered_docs.unionByName(
        empty_docs, allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "component = doc_id AS kept",
    )
    return write_and_reload(result)


def _compute_sketches(likeness: MinHashConfig, docs: pa.RecordBatch) -> Columns:
    shingle_sets = likeness.shingle_sets(docs["text"])
    return {
        "doc_id": docs["doc_id"],
        "n_shingles": shingle_sets.lengths,
        "digest": [hashlib.sha256(hashes).digest() for hashes in shingle_sets],
        "sketch": likeness.sketches(
            shingle_sets.holding(shingle_sets.values.view(np.int64))
        ).to_lists(),
    }


def _build_postings(
    sketches: DataFrame, representatives: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Build posting lists with multiple representatives: ``value``, ``doc_id`` and the list's ``hub``.

    Sketches that share ``m`` values still share one after each drops its ``m - 1`` most frequent
    values. This prefix filter keeps common phrases out of the index without losing candidates.
    """
    sketch_values = sketches.select("doc_id", explode("sketch").alias("value"))
    shared_values = write_and_reload(
        sketch_values.groupBy("value").count().where("count > 1")
    )
    # Partial aggregation before the shuffle would only widen the rows, as each task sees few values
    # per document. The aggregation and the following join share this single shuffle.
    ranked = (
        join_skewed_groups(sketch_values, shared_values, "value", "count")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("count", "value")))["value"].alias(
                "by_rarity"
            ),
            F.sum("count").alias("holders"),
        )
    )
    sketch_length = least("n_shingles", lit(likeness.sketch_size))
    overlap_slack = F.size("by_rarity") - ceil(
        sketch_length * likeness.least_agreement() / likeness.sketch_size
    )
    postings = write_and_reload(
        ranked.join(representatives.select("doc_id", "n_shingles"), "doc_id")
        .where(overlap_slack >= 0)
        .select(
            "doc_id",
            "n_shingles",
            (col("holders") / sketch_length).alias("typicality"),
            explode(F.slice("by_rarity", 1, overlap_slack + 1)).alias("value"),
        )
    )
    list_stats = postings.groupBy("value").agg(
        count("*").alias("members"), F.max(struct("typicality", "doc_id")).alias("hub")
    )
    multi_doc_lists = write_and_reload(list_stats.where("members > 1"))
    with_hub = join_skewed_groups(postings, multi_doc_lists, "value", "members")
    return write_and_reload(with_hub.select("value", "doc_id", "n_shingles", "hub"))


def _find_components(
    corpus: DataFrame,
    postings: DataFrame,
    likeness: MinHashConfig,
    block_documents: int,
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a near-duplicate."""
    members = postings.groupBy("doc_id", "n_shingles").agg(
        F.max("hub")["doc_id"].alias("hub")
    )
    members = _assign_blocks(members, col("hub"), block_documents)
    texts = write_and_reload(
        corpus.join(broadcast_if_small(members.select("doc_id")), "doc_id")
    )
    tile_assignments = members.select(
        col("block").alias("tile"), explode(array("doc_id", "hub")).alias("doc_id")
    )
    edges = _link_tiles(
        tile_assignments.withColumn("component", col("doc_id")), texts, likeness
    )
    components = write_and_reload(connected_components(edges))

    members = _materialize_lookup(_with_component(members, components))
    labelled_postings = write_and_reload(
        postings.select("value", "doc_id").join(members, "doc_id")
    )
    unresolved = _filter_spanning_postings(labelled_postings, "component", "block")
    if not unresolved.isEmpty():
        unresolved = _filter_spanning_postings(
            _prune_by_overlap(unresolved, texts, likeness), "component", "block"
        )
    if unresolved.isEmpty():
        return components
    extra_edges = _link_tiles(
        _block_pairs(unresolved, block_documents), texts, likeness
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(edges.union(extra_edges))
    )


def _materialize_lookup(rows: DataFrame) -> DataFrame:
    return broadcast_if_small(write_and_reload(rows))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return labelled.withColumn("component", coalesce("component", "doc_id"))


def _assign_blocks(
    members: DataFrame, blocking_key: Column, block_documents: int
) -> DataFrame:
    """Hash-partition each blocking key's documents into as few ``block``s as their size allows."""
    members = write_and_reload(members.withColumn("family", blocking_key))
    n_slots = F.sum(ceil(col("n_shingles") / _SHINGLES_PER_PLACE)).alias("places")
    with_slots = join_skewed_groups(
        members,
        write_and_reload(members.groupBy("family").agg(n_slots)),
        "family",
        "places",
    )
    n_blocks = ceil(col("places") / block_documents)
    block_id = xxhash64("family", pmod(xxhash64("doc_id"), n_blocks))
    return write_and_reload(
        with_slots.withColumn("block", block_id).drop("family", "places")
    )


def _filter_spanning_postings(postings: DataFrame, *columns: str) -> DataFrame:
    """Keep the posting lists that have multiple distinct values in each of ``columns``.

    Adds ``smallest``, the size of the smallest shingle set in the list.
    """
    list_stats = postings.groupBy("value").agg(
        count("*").alias("members"),
        F.min("n_shingles").alias("smallest"),
        expr(" AND ".join(f"min({name}) < max({name})" for name in columns)).alias(
            "spans"
        ),
    )
    spanning_lists = _materialize_lookup(list_stats.where("spans").drop("spans"))
    joined = join_skewed_groups(
        postings.drop("smallest"), spanning_lists, "value", "members"
    )
    return write_and_reload(joined.drop("members"))


def _prune_by_overlap(
    postings: DataFrame, texts: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Drop postings whose document shares too few shingles to match any other in the list.

    At threshold ``t``, a match needs an overlap of ``t / (1 + t)`` times the sum of both set sizes.
    Shingles that occur in only one candidate document cannot contribute to that overlap.
    """
    candidate_texts = texts.join(
        _materialize_lookup(postings.select("doc_id").distinct()), "doc_id"
    )
    shingles = map_text_batches(
        candidate_texts,
        partial(_explode_shingles, likeness),
        "doc_id long, shingle long",
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        count("*").alias("n"), F.min("doc_id").alias("doc_id")
    )
    unique_counts = (
        shingle_counts.where("n = 1").groupBy("doc_id").agg(count("*").alias("own"))
    )
    numerator, denominator = likeness.ratio.as_integer_ratio()
    size = col("n_shingles")
    max_overlap = size - coalesce("own", lit(0))
    min_match_size = greatest("smallest", floor(size * numerator / denominator))
    can_match = (
        max_overlap * (numerator + denominator) >= (size + min_match_size) * numerator
    )
    return write_and_reload(
        postings.join(_materialize_lookup(unique_counts), "doc_id", "left")
        .where(can_match)
        .drop("own")
    )


def _explode_shingles(likeness: MinHashConfig, docs: pa.RecordBatch) -> Columns:
    shingle_sets = likeness.shingle_sets(docs["text"])
    return {
        "doc_id": docs["doc_id"].take(shingle_sets.owners),
        "shingle": shingle_sets.values.view(np.int64),
    }


def _block_pairs(postings: DataFrame, block_documents: int) -> DataFrame:
    """Assign two blocks' documents to one ``tile`` whenever a posting list spans their components.

    A large component gets dedicated blocks, which never need to be compared with each other.
    """
    members = write_and_reload(
        postings.select("doc_id", "n_shingles", "hub", "component").distinct()
    )
    component_sizes = write_and_reload(members.groupBy("component").count())
    is_large = col("count") > block_documents
    blocking_key = xxhash64(
        is_large, when(is_large, col("component")).otherwise(col("hub"))
    )
    members = _assign_blocks(
        join_skewed_groups(members, component_sizes, "component", "count"),
        blocking_key,
        block_documents,
    )
    block_postings = write_and_reload(
        postings.select("value", "doc_id")
        .join(members, "doc_id")
        .select("value", "block", when(is_large, col("component")).alias("large"))
        .distinct()
    )
    # Keep one large component per list on the right side only, to avoid joining it with itself.
    largest_components = write_and_reload(
        block_postings.groupBy("value").agg(mode("large", True).alias("largest"))
    )
    left = block_postings.join(largest_components, "value").where(
        "large IS NULL OR large != largest"
    )
    right = block_postings.toDF("value", "other", "other_large")
    pairs = (
        left.join(right, "value")
        .where("(large = other_large) IS NOT TRUE")
        .select(sort_array(array("block", "other")).alias("blocks"))
        .distinct()
    )
    tiles = pairs.select(
        xxhash64("blocks").alias("tile"), explode("blocks").alias("block")
    )
    return tiles.join(members, "block").select("tile", "doc_id", "component")


def _link_tiles(
    tile_assignments: DataFrame, texts: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Return the edges ``(a, b)`` that connect components within each ``tile``."""
    tile_texts = texts.join(_materialize_lookup(tile_assignments.distinct()), "doc_id")
    return write_and_reload(
        map_groups(
            tile_texts,
            "tile",
            partial(_find_tile_links, SimilarityMatcher(likeness)),
            "a long, b long",
        )
    )


def _find_tile_links(linker: SimilarityMatcher, tile: pa.RecordBatch) -> Columns:
    shingle_sets = linker.likeness.shingle_sets(tile["text"])
    pairs = np.array(
        list(linker.links(shingle_sets, tile["component"].to_numpy())), int
    ).reshape(-1, 2)
    return dict(zip("ab", tile["doc_id"].to_numpy()[pairs.T], strict=True))
