"""Pack document pieces into as few sequences as possible without splitting them further.

Pieces are hash-partitioned into shards, so each shard follows the corpus's length distribution.
Each shard is packed by bin completion, with best fit as the initial solution. The least-filled
sequences from all shards are then reshuffled and repacked in progressively smaller passes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from dwellscope.llm.core.arrays import RaggedArray, lengths_to_offsets
from dwellscope.llm.core.corpus import Columns, lean_execution, map_groups
from dwellscope.llm.packing.bin_completion import pack_sizes
from dwellscope.llm.packing.tokens import SEQUENCE_TOKENS
from dwellscope.workspace import releasing_scratch, write_and_reload

SHARD_PIECES = 8192
SEARCH_STEPS_PER_PIECE = 20
# Maximum fraction of a shard's pieces that can be carried over to the next pass.
SPARE_SHARE = 0.2

_PIECE_KEY = ["doc_id", "piece"]
_PLACEMENT_SCHEMA = "doc_id long, piece int, length long, sequence_id long, offset long, is_spare boolean"


@releasing_scratch
def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = SHARD_PIECES,
    steps_per_piece: int = SEARCH_STEPS_PER_PIECE,
) -> DataFrame:
    """Assign each row from ``tokenize_documents`` a ``sequence_id`` and an ``offset`` within it.

    Offsets start at 0 and leave no gaps. Sequence IDs are unique but not consecutive. Pieces of
    equal length are placed in ID order, so the result doesn't depend on partitioning. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all other columns are preserved.
    """
    with lean_execution(pieces.sparkSession):
        pieces = write_and_reload(pieces.drop("sequence_id", "offset"))
    pending = pieces.select(
        *_PIECE_KEY, "length", xxhash64(*_PIECE_KEY).alias("sequence_id")
    )
    pack_fn = partial(_pack_shard, capacity, steps_per_piece)
    finalized = []
    first_shard = 0
    while True:
        num_shards = math.ceil(pending.count() / shard_pieces) or 1
        shard = first_shard + pmod(xxhash64("sequence_id"), lit(num_shards))
        placements = write_and_reload(
            map_groups(
                pending.withColumn("shard", shard), "shard", pack_fn, _PLACEMENT_SCHEMA
            )
        )
        if num_shards == 1:
            placements = reduce(DataFrame.union, finalized, placements)
            return pieces.join(
                placements.select(*_PIECE_KEY, "sequence_id", "offset"), _PIECE_KEY
            )
        finalized.append(placements.where("NOT is_spare"))
        pending = placements.where("is_spare")
        first_shard = first_shard + num_shards


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and its pieces' start ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "token_ids")))
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _pack_shard(capacity: int, steps_per_piece: int, pieces: pa.RecordBatch) -> Columns:
    """Pack one shard without increasing its sequence count, which starts at one per piece."""
    pieces = pieces.sort_by([(name, "ascending") for name in ("length", *_PIECE_KEY)])
    lengths = pieces["length"].to_pylist()
    if not 0 < lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"Every piece must hold from 1 to {capacity} tokens.")
    bins = pack_sizes(lengths, capacity, steps_per_piece * max(len(pieces), 1000))
    input_bins = defaultdict(list)
    for sequence_id, length in zip(
        pieces["sequence_id"].to_pylist(), lengths, strict=True
    ):
        input_bins[sequence_id].append(length)
    if len(input_bins) < len(bins) and max(map(sum, input_bins.values())) <= capacity:
        bins = input_bins.values()

    bins_by_slack_per_piece = sorted(
        bins, key=lambda sizes: (sum(sizes) - capacity) / len(sizes)
    )
    slots = RaggedArray.of_lists(pa.array(bins_by_slack_per_piece))
    is_spare = (slots.sums() < capacity) & (
        slots.offsets[1:] <= SPARE_SHARE * len(pieces)
    )
    token_offsets = lengths_to_offsets(slots.values)
    length_order = np.argsort(slots.values, kind="stable")
    sequence_idx = slots.owners[length_order]
    return {
        **{name: pieces[name] for name in (*_PIECE_KEY, "length")},
        "sequence_id": (pieces["shard"][0].as_py() << 32) + sequence_idx,
        "offset": token_offsets[length_order]
        - token_offsets[slots.starts[sequence_idx]],
        "is_spare": is_spare[sequence_idx],
    }
