"""Longest previous factors (LPF) from a suffix array (Crochemore and Ilie, 2008)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with any earlier one, capped at ``depth``.

    ``starts`` lists suffix offsets in ``data``, earliest first; each suffix must have at least
    ``depth`` bytes. The best earlier match is one of the two nearest in suffix array order: the
    previous or the next smaller position.
    """
    order, lcp = build_suffix_array(data, starts, depth)
    previous_lcp = _match_with_previous_smaller(order, lcp)
    next_lcp = _match_with_previous_smaller(order[::-1], lcp[::-1])[::-1]
    lpf = np.empty(len(starts), np.int32)
    lpf[order] = np.maximum(previous_lcp, next_lcp)
    return lpf


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix order and longest common prefix (LCP) array, using the first ``depth`` bytes."""
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes.take(order, axis=0)
    is_mismatch = np.ones((len(order) - 1, depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=is_mismatch[:, :depth])
    return order.astype(np.int32), is_mismatch.argmax(axis=1).astype(np.int32)


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with the nearest preceding suffix that has a smaller position.

    Uses vectorized binary lifting to skip blocks of halving size that contain only larger positions.
    A leading sentinel, which matches nothing, stops the search when there is no smaller position.
    """
    positions = np.concatenate([[-1], positions], dtype=np.int32)
    lcp = np.concatenate([[0, 0], lcp], dtype=np.int32)
    sparse_table = [(1, positions, lcp)]
    while (size := sparse_table[-1][0]) * 2 < len(positions):
        sparse_table.append(
            (
                2 * size,
                *(_double_min_window(minima, size) for minima in sparse_table[-1][1:]),
            )
        )

    cursors = np.arange(len(positions) - 1)
    match_lengths = lcp[1:].copy()
    for size, min_position, min_lcp in reversed(sparse_table):
        active_idx = np.flatnonzero(min_position.take(cursors) > positions[1:])
        match_lengths[active_idx] = np.minimum(
            match_lengths[active_idx], min_lcp[cursors[active_idx]]
        )
        cursors[active_idx] -= size
    return match_lengths


def _double_min_window(minima: np.ndarray, size: int) -> np.ndarray:
    """Extend trailing-window minima from width ``size`` to width ``2 * size``."""
    return np.concatenate([minima[:size], np.minimum(minima[size:], minima[:-size])])
