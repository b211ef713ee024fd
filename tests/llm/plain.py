"""Naive pure-Python reference implementations of the corpus operators."""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping


def find_repeated_spans(
    texts: Mapping[int, str | None], length: int
) -> dict[int, list[tuple[int, int]]]:
    """Return each document's maximal byte spans covered by previously seen windows."""
    seen, spans_by_doc = set(), {}
    for doc_id in sorted(texts):
        data, spans = (texts[doc_id] or "").encode(), []
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window not in seen:
                seen.add(window)
            elif spans and spans[-1][1] >= start:
                spans[-1] = (spans[-1][0], start + length)
            else:
                spans.append((start, start + length))
        spans_by_doc[doc_id] = spans
    return spans_by_doc


def remove_spans(text: str | None, spans: Iterable[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in sorted(spans, reverse=True):
        del data[start:end]
    return bytes(data)


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def components(
    texts: Mapping[int, str | None], width: int, percent: int
) -> dict[int, int]:
    """Map each document to the smallest ID in its connected component of near-duplicates.

    Computes the exact Jaccard similarity of every pair that shares a shingle.
    """
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    parents = {doc_id: doc_id for doc_id in texts}
    postings = defaultdict(list)

    def find_root(doc_id: int) -> int:
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            match for shingle in doc_shingles for match in postings[shingle]
        ).items():
            if 100 * overlap >= percent * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ):
                low, high = sorted((find_root(doc_id), find_root(other_id)))
                parents[high] = low
        for shingle in doc_shingles:
            postings[shingle].append(doc_id)
    return {doc_id: find_root(doc_id) for doc_id in texts}


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> int:
    """Return the number of sequences used by sequential best-fit-decreasing bin packing."""
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best_fit) if best_fit < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def normalize_text(text: str | None) -> str:
    """Return the lowercased words, separated and surrounded by single spaces."""
    return f" {' '.join(re.findall(r'[^\W_]+', (text or '').lower()))} "
