"""Brute-force reference implementations of the deduplication operators."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations, groupby

from tests.llm.corpora import Docs


def sliding_windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple((text or "").encode().split())


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run)
        for is_set, run in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def coverage_mask(size: int, window_matches: list[bool], width: int) -> list[bool]:
    mask = [False] * size
    for start, end in mask_to_spans(window_matches):
        mask[start : end + width - 1] = [True] * (end + width - 1 - start)
    return mask


def without_earlier_windows(docs: Docs, width: int) -> list[tuple]:
    min_rank, result = {}, []
    ranked_docs = [
        (math.inf if i is None else i, i, split_words(text)) for i, text in docs
    ]
    for rank, _, words in ranked_docs:
        for window in sliding_windows(words, width):
            min_rank[window] = min(min_rank.get(window, rank), rank)
    for rank, doc_id, words in ranked_docs:
        duplicate_mask = coverage_mask(
            len(words),
            [min_rank[w] < rank for w in sliding_windows(words, width)],
            width,
        )
        deduplicated = b" ".join(
            word
            for word, is_duplicate in zip(words, duplicate_mask, strict=True)
            if not is_duplicate
        )
        result.append(
            (
                doc_id,
                len(words),
                sum(duplicate_mask),
                deduplicated.decode(),
                mask_to_spans(duplicate_mask),
            )
        )
    return result


def without_repeated_bytes(docs: Docs, length: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    result = []
    counts = Counter(
        hash(window)
        for _, text in encoded_docs
        for window in sliding_windows(text, length)
    )
    for doc_id, text in encoded_docs:
        duplicate_mask = coverage_mask(
            len(text),
            [counts[hash(w)] > 1 for w in sliding_windows(text, length)],
            length,
        )
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        result.append(
            (
                doc_id,
                len(text),
                sum(duplicate_mask),
                deduplicated,
                mask_to_spans(duplicate_mask),
            )
        )
    return result


def shingle_set(text: str | None, width: int) -> frozenset:
    words = tuple(word.lower() for word in split_words(text))
    return frozenset(sliding_windows(words, min(width, len(words))) if words else ())


def meets_jaccard_threshold(a: frozenset, b: frozenset, threshold_pct: int) -> bool:
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)


def components(docs: Docs, width: int = 5, threshold_pct: int = 75) -> list[tuple]:
    shingles = [shingle_set(text, width) for _, text in docs]
    clusters = [{row} for row in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        if clusters[a] is not clusters[b] and meets_jaccard_threshold(
            shingles[a], shingles[b], threshold_pct
        ):
            merged = clusters[a] | clusters[b]
            for row in merged:
                clusters[row] = merged
    component_ids = [
        min({docs[row][0] for row in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (docs[row][0], len(shingles[row]), component_ids[row])
        for row in range(len(docs))
    ]
