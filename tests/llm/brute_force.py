"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import cache

Texts = Mapping[int, str | None]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def find_repeated_spans(
    texts: Texts, min_bytes: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return each document's spans covered by previously seen windows, and the remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(data[start : start + min_bytes])
        remainder = bytes(byte for byte, masked in zip(data, mask) if not masked)
        result[doc_id] = [run.span() for run in re.finditer(b"x+", mask)], remainder
    return result


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = [word.encode().lower() for word in words_of(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_near_duplicates(
    texts: Texts, threshold_pct: int
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and the minimum ID in its connected component."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, doc_shingles in shingle_sets.items():
        for b, overlap in Counter(
            b for shingle in doc_shingles for b in inverted_index[shingle]
        ).items():
            if (
                100 * overlap
                >= threshold_pct * (len(doc_shingles) + len(shingle_sets[b]) - overlap)
                and b not in components[a]
            ):
                components |= dict.fromkeys(
                    merged := components[a] | components[b], merged
                )
        for shingle in doc_shingles:
            inverted_index[shingle].append(a)
    return {
        doc_id: (len(shingle_sets[doc_id]), min(components[doc_id])) for doc_id in texts
    }


def rule_counts(text: str | None) -> dict[str, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def min_bin_count(sizes: Sequence[int], capacity: int) -> int:
    @cache
    def search(index: int, loads: tuple[int, ...]) -> int:
        if index == len(sizes):
            return len(loads)
        size, bins = sizes[index], enumerate((*loads, 0))
        candidates = [(*loads[:i], load + size, *loads[i + 1 :]) for i, load in bins]
        return min(
            search(index + 1, tuple(sorted(c)))
            for c in candidates
            if max(c) <= capacity
        )

    return search(0, ())


def common_subsequence_length(first: Sequence, second: Sequence) -> int:
    row = [0] * (len(second) + 1)
    for a in first:
        prev_row, row = row, [0]
        for j, b in enumerate(second):
            row.append(prev_row[j] + 1 if a == b else max(prev_row[j + 1], row[j]))
    return row[-1]
