"""Detect documents that contain a benchmark item or a near-duplicate of one.

A sliding window of roughly the item's length is evaluated at every word of a document. Windows
whose SimHash is within a Hamming radius of the item's become candidates, which are verified by the
exact weighted fraction of the item's shingles found at that position. Items share a small set of
window widths, so the cost per word is nearly independent of item length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from scorewright.llm.arrays import (
    hash_pairs,
    owners,
    slice_by_size,
    concat_ranges,
    run_start_mask,
    sliding_window_reduce,
)
from scorewright.llm.simhash import (
    BLOCKS,
    HammingIndex,
    cumulative_bit_counts,
    simhash_fingerprints,
)
from scorewright.llm.tables import materialize_and_free_shuffles, share
from scorewright.llm.text import WordSpans, apply_text_udf, sanitize_text
from scorewright.operators.skew import lookup

# Each item uses the widest window that fits in it. Widths are odd to avoid SimHash bit ties.
WINDOW_WIDTHS = np.array([1, 3, 5, 7, 9, 13, 17, 23, 31, 41, 55, 73, 97, 127, 181, 255])
WINDOWS_PER_BATCH = 1 << 15
SHINGLES_PER_BATCH = 1 << 20
# Index size for one block of items. Blocks are collected and broadcast one at a time.
INDEX_BYTES = 64 << 20
BYTES_PER_SHINGLE = 32

MATCHES_TYPE = "array<struct<item_id: bigint, first_word: bigint, similarity: double>>"
ITEM_SUMMARY_SCHEMA = "shingles array<bigint>, windows bigint"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document against a benchmark item.

    A match requires an item window and a document window whose fingerprints differ in at most
    ``radius`` of 64 bits, at a position containing at least ``similarity`` of the item's total
    shingle weight. Shingles are ``shingle_words`` words long. A shingle shared by k items has weight
    1 / sqrt(k), which downweights benchmark boilerplate. A smaller radius is faster but lowers
    recall on edited copies.
    """

    shingle_words: int = 5
    similarity: float = 0.75
    radius: int = 11


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add a ``matches`` column listing the benchmark items found anywhere in each row's ``text``.

    ``benchmark`` has columns ``item_id`` and ``text``. Each match holds the ``item_id``, its
    approximate ``first_word`` position in the document, and its ``similarity``. Each item is listed
    once, at its best-scoring position. Words are lowercased runs of letters and digits, so a copy
    that differs only in case, whitespace or punctuation is always found.

    Null items and items shorter than one shingle never match. Items with identical text are
    deduplicated to the smallest id. Null or empty documents have no matches. No other column is
    read, duplicate rows get the same result, and an existing ``matches`` column is replaced.

    Documents are not shuffled if the item index fits in ``index_bytes``. A larger benchmark is
    searched block by block, with the same result.
    """
    items = _weight_item_shingles(benchmark, config)
    num_blocks = math.ceil((items.agg(F.sum("bytes")).first()[0] or 1) / index_bytes)

    def match_block(block_id: int) -> Column:
        block_items = items.filter(pmod(xxhash64("text"), lit(num_blocks)) == block_id)
        index = share(docs.sparkSession, _ItemIndex(block_items.toArrow(), config))
        return apply_text_udf(
            docs, lambda texts: index.value.matches(texts), MATCHES_TYPE
        )

    if num_blocks == 1:
        return docs.withColumn("matches", sort_array(match_block(0)))
    digest = sha2(sanitize_text("text"), 256).alias("digest")
    matches = [
        materialize_and_free_shuffles(
            docs.select(digest, explode(match_block(b)).alias("m"))
        )
        for b in range(num_blocks)
    ]
    matches = (
        reduce(DataFrame.union, matches)
        .groupBy("digest")
        .agg(collect_set("m").alias("m"))
    )
    keyed_docs = docs.drop("matches").select(digest, struct("*").alias("doc"))
    sorted_matches = sort_array(coalesce("m", array())).alias("matches")
    return lookup(keyed_docs, matches, "digest", how="left").select(
        "doc.*", sorted_matches
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, with all their columns."""
    nested_docs = docs.select("text", struct("*").alias("doc"))
    return (
        find_contamination(nested_docs, benchmark, config)
        .filter("size(matches) = 0")
        .select("doc.*")
    )


def _weight_item_shingles(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each distinct item with its weighted ``shingles`` and its index size in ``bytes``."""
    width = config.shingle_words
    by_text = benchmark.groupBy(sanitize_text("text").alias("text"))
    items = materialize_and_free_shuffles(
        by_text.agg(F.min("item_id").cast("bigint").alias("item_id"))
        .withColumn(
            "summary",
            apply_text_udf(
                benchmark,
                lambda texts: _summarize_items(texts, width),
                ITEM_SUMMARY_SCHEMA,
            ),
        )
        .select(
            monotonically_increasing_id().alias("item"), "item_id", "text", "summary.*"
        )
    )
    item_shingles = items.select(
        "item", explode(array_distinct("shingles")).alias("shingle")
    )
    weights = item_shingles.groupBy("shingle").agg(expr("1 / sqrt(count(*)) AS weight"))
    weighted = lookup(item_shingles, weights, "shingle").groupBy("item")
    weighted = weighted.agg(collect_list(struct("shingle", "weight")).alias("shingles"))
    window_bytes = 5 * BLOCKS * len(HammingIndex.flips(config.radius))
    size_expr = f"octet_length(text) + {BYTES_PER_SHINGLE}L * size(shingles) + {window_bytes} * windows"
    return materialize_and_free_shuffles(
        items.drop("shingles")
        .join(weighted, "item")
        .withColumn("bytes", expr(size_expr))
    )


def _summarize_items(texts: pa.Array, width: int) -> pa.Array:
    words = WordSpans.folded(texts)
    starts = np.flatnonzero(words.window_fits(width))
    shingles = sliding_window_reduce(words.hashes(), width)[starts].view(np.int64)
    shingle_lists = pa.ListArray.from_arrays(
        np.searchsorted(starts, words.offsets), shingles
    )
    return pa.StructArray.from_arrays(
        [shingle_lists, _plan_windows(words.counts)[1]], ["shingles", "windows"]
    )


def _plan_windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's window width and the window count to cover it at a quarter-width stride."""
    widths = WINDOW_WIDTHS[np.searchsorted(WINDOW_WIDTHS, lengths.clip(1), "right") - 1]
    return widths, 1 + np.ceil(4 * (lengths - widths).clip(0) / widths).astype(np.int64)


class _ItemIndex:
    """Index of the window fingerprints and weighted shingles for one block of benchmark items."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self.matching = config
        self.ids = items["item_id"].combine_chunks()
        words = WordSpans.folded(items["text"])
        self.lengths = words.counts
        widths, window_counts = _plan_windows(self.lengths)
        item_idx = owners(window_counts)
        bit_counts = cumulative_bit_counts(words.hashes())
        window_idx = concat_ranges(np.zeros_like(window_counts), window_counts)
        window_offsets = (
            window_idx
            * (self.lengths - widths)[item_idx]
            // (window_counts[item_idx] - 1).clip(1)
        )
        self.by_width = {}
        for width in np.unique(widths).tolist():
            has_width = widths[item_idx] == width
            starts = words.offsets[item_idx[has_width]] + window_offsets[has_width]
            fingerprints = simhash_fingerprints(
                bit_counts[starts], bit_counts[starts + width], width
            )
            self.by_width[width] = (
                HammingIndex(fingerprints, config.radius),
                item_idx[has_width],
                window_offsets[has_width],
            )

        shingles = items["shingles"].combine_chunks()
        parent_idx = shingles.value_parent_indices().to_numpy()
        hashes, weights = (field.to_numpy() for field in shingles.flatten().flatten())
        keys = hash_pairs(hashes.view(np.uint64), parent_idx.view(np.uint64))
        order = np.argsort(keys)
        self.keys = keys[order]
        self.shares = (weights / np.bincount(parent_idx, weights)[parent_idx])[order]

    def matches(self, texts: pa.Array) -> pa.Array:
        words = WordSpans.folded(texts)
        hashes = words.hashes()
        shingles = sliding_window_reduce(hashes, self.matching.shingle_words)
        verified = [np.zeros((3, 0), np.int64)]
        scores = [np.zeros(0)]
        for candidates in self._candidates(words, hashes):
            for batch in slice_by_size(self.lengths[candidates[1]], SHINGLES_PER_BATCH):
                similarity = self._similarity(words, shingles, *candidates[:, batch])
                is_match = similarity >= self.matching.similarity
                verified.append(candidates[:, batch][:, is_match])
                scores.append(similarity[is_match])
        (doc_idx, item_idx, starts), similarity = np.hstack(verified), np.concatenate(
            scores
        )
        order = np.lexsort((starts, -similarity, item_idx, doc_idx))
        best = order[run_start_mask(doc_idx[order]) | run_start_mask(item_idx[order])]
        first_word = (starts[best] - words.offsets[doc_idx[best]]).clip(0)
        best_matches = pa.StructArray.from_arrays(
            [self.ids.take(item_idx[best]), first_word, similarity[best]],
            ["item_id", "first_word", "similarity"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(doc_idx[best], range(len(texts) + 1)), best_matches
        )

    def _candidates(self, words: WordSpans, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of distinct (document index, item index, start word) candidates."""
        for batch_start in range(0, len(hashes), WINDOWS_PER_BATCH):
            bit_counts, candidates = (
                cumulative_bit_counts(
                    hashes[
                        batch_start : batch_start
                        + WINDOWS_PER_BATCH
                        + WINDOW_WIDTHS[-1]
                    ]
                ),
                [],
            )
            for width, (index, item_idx, window_offsets) in self.by_width.items():
                end_counts = bit_counts[width : width + WINDOWS_PER_BATCH]
                neighbors = list(
                    index.search(
                        simhash_fingerprints(
                            bit_counts[: len(end_counts)], end_counts, width
                        )
                    )
                )
                doc_window, item_window = np.hstack(
                    [np.zeros((2, 0), np.int64), *neighbors]
                )
                doc_idx = (
                    np.searchsorted(words.offsets, batch_start + doc_window, "right")
                    - 1
                )
                in_bounds = (
                    batch_start + doc_window + width <= words.offsets[doc_idx + 1]
                )
                if in_bounds.any():
                    starts = batch_start + doc_window - window_offsets[item_window]
                    candidates.append(
                        np.stack([doc_idx, item_idx[item_window], starts])[:, in_bounds]
                    )
            if candidates:
                candidates = np.hstack(candidates)
                candidates = candidates[:, np.lexsort(candidates)]
                yield candidates[
                    :, np.any([run_start_mask(values) for values in candidates], axis=0)
                ]

    def _similarity(
        self,
        words: WordSpans,
        shingles: np.ndarray,
        doc_idx: np.ndarray,
        item_idx: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Sum the normalized weights of the item's shingles found in each padded candidate span."""
        lengths = self.lengths[item_idx]
        padding = 2 + lengths // 8
        span_starts = np.maximum(starts - padding, words.offsets[doc_idx])
        span_ends = np.minimum(starts + lengths + padding, words.offsets[doc_idx + 1])
        counts = (span_ends - span_starts - self.matching.shingle_words + 1).clip(0)
        candidate_idx = owners(counts)
        keys = hash_pairs(
            shingles[concat_ranges(span_starts, counts)],
            item_idx[candidate_idx].view(np.uint64),
        )
        key_idx = np.searchsorted(self.keys, keys, "right") - 1
        hits = np.unique(
            (candidate_idx * len(self.keys) + key_idx)[self.keys[key_idx] == keys]
        )
        candidate_idx, key_idx = np.divmod(hits, len(self.keys))
        return np.bincount(candidate_idx, self.shares[key_idx], len(doc_idx)).round(9)
