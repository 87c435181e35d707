"""Minimizer anchors for grouping identical text windows without hashing every window.

A window's anchor is its minimizer: the substring of length ``anchor_bytes`` with the smallest
hash (Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same anchor, and consecutive
windows usually share one, so a text has far fewer *runs* of the same anchor than it has windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from dwellscope.llm.core.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    concat_ranges,
    find_run_starts,
)
from dwellscope.llm.core.words import sliding_uint64, keep_low_bytes

_BLOCK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)
# Periodic text keeps the same anchor throughout, so its runs are split at this window interval.
_RUN_WINDOWS = 256


class AnchorRuns(NamedTuple):
    """Consecutive windows sharing an anchor. Only ``periodic`` runs can contain duplicate windows."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def find_anchor_runs(
    texts: RaggedArray, window_bytes: int, anchor_bytes: int, seed: int
) -> AnchorRuns:
    """Group each text's sliding windows of length ``window_bytes`` into runs by anchor."""
    boundaries, anchors = _find_anchor_changes(
        texts.values, window_bytes, anchor_bytes, seed
    )
    eligible_idx = np.flatnonzero(texts.lengths >= window_bytes)
    text_starts = texts.starts
    window_stops = texts.offsets[1:] - window_bytes + 1
    first_boundary = np.searchsorted(boundaries, text_starts[eligible_idx], "right") - 1
    counts = np.searchsorted(boundaries, window_stops[eligible_idx]) - first_boundary
    text_idx = np.repeat(eligible_idx, counts)
    boundary_idx = concat_ranges(first_boundary, counts)
    start = np.maximum(boundaries[boundary_idx], text_starts[text_idx])
    n_windows = (
        np.minimum(
            np.append(boundaries, len(texts.values))[boundary_idx + 1],
            window_stops[text_idx],
        )
        - start
    )
    start = start - text_starts[text_idx]
    anchors = anchors[boundary_idx].view(np.int64)

    run_starts = find_run_starts(text_idx, anchors, start // _RUN_WINDOWS)
    is_periodic = np.diff(run_starts, append=len(text_idx)) > 1
    return AnchorRuns(
        text_idx[run_starts],
        start[run_starts],
        np.add.reduceat(n_windows, run_starts),
        anchors[run_starts],
        is_periodic,
    )


def _find_anchor_changes(
    data: np.ndarray, window_bytes: int, anchor_bytes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the leftmost anchor changes position, and the anchor hashes."""
    block_results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for block_start in range(0, len(data) - window_bytes + 1, _BLOCK_WINDOWS):
        block = data[block_start : block_start + _BLOCK_WINDOWS + window_bytes - 1]
        hashes = _sliding_hashes(block, anchor_bytes, seed)
        packed_keys = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(packed_keys, window_bytes - anchor_bytes + 1)
        run_starts = find_run_starts(minimizers)
        positions = (minimizers[run_starts] & _POSITION_MASK).view(np.int64)
        block_results.append(
            (run_starts + block_start, positions + block_start, hashes[positions])
        )
    boundaries, positions, anchors = map(
        np.concatenate, zip(*block_results, strict=True)
    )
    run_starts = find_run_starts(positions)
    return boundaries[run_starts], anchors[run_starts]


def _sliding_hashes(data: np.ndarray, width: int, seed: int) -> np.ndarray:
    covered = min(width, 8)
    hashes = keep_low_bytes(sliding_uint64(data), covered)[: len(data) - covered + 1]
    hashes += np.uint64(seed)
    hashes *= GOLDEN_GAMMA
    while covered < width:
        step = min(covered, width - covered)
        hashes ^= hashes >> 29
        hashes = hashes[:-step] * GOLDEN_GAMMA + hashes[step:]
        hashes *= GOLDEN_GAMMA
        covered += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
