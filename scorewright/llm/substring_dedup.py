"""Remove passages that also occur in an earlier document, using level-wise window doubling.

A window can repeat only if both of its halves do. The first level counts all short windows. Each
subsequent level counts only the windows, up to twice as long, whose halves were repeated at the
previous level. The first level prunes most of the text and shuffles four bytes per word.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorewright.llm.arrays import (
    SPANS_TYPE,
    find_indices,
    hash_pairs,
    merge_spans,
    owners,
    segment_sums,
    sliding_window_reduce,
    to_span_lists,
    span_mask,
)
from scorewright.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    DistributedHashCounter,
    MessageFormat,
    hash_to_bucket,
    apply_per_receiver,
)
from scorewright.llm.tables import materialize_and_free_shuffles
from scorewright.llm.text import WordSpans

# Nearly all shorter windows repeat in a large corpus, so counting them would prune nothing.
INITIAL_WIDTH = 4

CLAIM_MESSAGES = MessageFormat(key=np.uint64, doc_id=np.int64)
LOST_CLAIM_MESSAGES = MessageFormat(key=np.uint64)
RESULT_SCHEMA = f"doc_id bigint, n_words bigint, n_removed bigint, kept_text string, removed {SPANS_TYPE}"


def remove_repeated_windows(
    docs: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    in the original input. Doubling stops at ``window``, because windows of that size cover every
    longer repeat. At that size, windows are compared by bucket and 64-bit hash, with a false
    positive rate of at most one in 10^13.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the
    remaining words joined by single spaces) and ``removed`` (end-exclusive spans of word
    positions). A null or empty text has no words, and texts are never truncated. Repeats within a
    document are kept, as are repeats between rows with the same id, such as duplicate rows. Null
    ids sort last. Other columns are ignored, and an empty input produces an empty result.
    """
    if window < 2:
        raise ValueError("A window has at least two words.")
    blocks = DocumentBlocks(docs.select("doc_id", "text"), block_bytes)
    level, hash_counts = _build_first_level(blocks, min(INITIAL_WIDTH, window - 1))
    while 2 * level.width < window:
        level, hash_counts = _build_next_level(blocks, level, hash_counts)
    claims = blocks.receive(
        hash_counts, partial(level.claim, window), CLAIM_MESSAGES.schema
    )
    lost_claims = apply_per_receiver(
        claims, _resolve_claims, LOST_CLAIM_MESSAGES.schema
    )
    return blocks.receive(
        lost_claims, partial(_remove_duplicate_windows, level, window), RESULT_SCHEMA
    )


def profile_repeat_lengths(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Profile the repeat lengths in a corpus by doubling the width until no candidates remain.

    Returns one row for each ``width`` (4, 8, 16, ...) that has repeats, with counts of ``windows``
    and ``documents``. Use it to choose a window size. Repeats within a single document are
    included, and the counts may be overestimated by a few parts in ten thousand.
    """
    blocks = DocumentBlocks(docs.select("doc_id", "text"), block_bytes)
    schema = "width bigint, windows bigint, documents bigint"
    profile = docs.sparkSession.createDataFrame([], schema)
    level, hash_counts = _build_first_level(blocks, INITIAL_WIDTH)
    while not (hash_counts := materialize_and_free_shuffles(hash_counts)).isEmpty():
        profile = profile.union(blocks.receive(hash_counts, level.measure, schema))
        level, hash_counts = _build_next_level(blocks, level, hash_counts)
    return profile.groupBy("width").sum("windows", "documents").toDF(*profile.columns)


class _DoublingLevel:
    """Per-block steps that request and consume the repeat counts for windows of ``width`` words."""

    def __init__(self, width: int, counter: DistributedHashCounter):
        self.width, self.census = width, counter

    def ask_all(self, block: int, docs: pa.Table) -> pa.Table:
        words = WordSpans(docs["text"])
        hashes = sliding_window_reduce(words.hashes(), self.width)
        return self.census.ask(block, hashes[words.window_fits(self.width)])

    def ask_doubled(
        self, block: int, docs: pa.Table, hash_counts: pa.Table
    ) -> pa.Table:
        _, left, right = self._extend(
            WordSpans(docs["text"]), hash_counts, 2 * self.width
        )
        return self.census.ask(block, hash_pairs(left, right))

    def claim(
        self, window: int, block: int, docs: pa.Table, hash_counts: pa.Table
    ) -> pa.Table:
        """Claim each full-length candidate window for the block's first document that contains it.

        Claims are sent in text order so that their document ids compress well.
        """
        words = WordSpans(docs["text"])
        starts, left, right = self._extend(words, hash_counts, window)
        keys = hash_pairs(left, right)
        first_idx = np.sort(np.unique(keys, return_index=True)[1])
        buckets = hash_to_bucket(
            hash_pairs(right[first_idx], ~left[first_idx]), self.census.buckets
        )
        doc_ids = _ids(docs)[owners(words.counts)[starts[first_idx]]]
        return CLAIM_MESSAGES.pack(block, buckets, key=keys[first_idx], doc_id=doc_ids)

    def measure(self, block: int, docs: pa.Table, hash_counts: pa.Table) -> pa.Table:
        words = WordSpans(docs["text"])
        starts, _, _ = self._extend(words, hash_counts, self.width)
        n_docs = np.count_nonzero(np.diff(np.searchsorted(starts, words.offsets)))
        return pa.table(
            {"width": [self.width], "windows": [len(starts)], "documents": [n_docs]}
        )

    def _extend(
        self, words: WordSpans, hash_counts: pa.Table, width: int
    ) -> tuple[np.ndarray, ...]:
        """Return the starts and half hashes of windows of ``width`` whose halves both repeat."""
        hashes = sliding_window_reduce(words.hashes(), self.width)
        step = width - self.width
        is_repeated = self.census.counts(hashes, hash_counts) > 1
        in_bounds = words.window_fits(width)
        starts = np.flatnonzero(
            in_bounds & is_repeated[: len(in_bounds)] & is_repeated[step:]
        )
        return starts, hashes[starts], hashes[starts + step]


def _build_first_level(
    blocks: DocumentBlocks, width: int
) -> tuple[_DoublingLevel, DataFrame]:
    counter = DistributedHashCounter(blocks.count, ceiling=2)
    level = _DoublingLevel(width, counter)
    return level, counter.total(blocks.map(level.ask_all, counter.schema))


def _build_next_level(
    blocks: DocumentBlocks, level: _DoublingLevel, hash_counts: DataFrame
) -> tuple[_DoublingLevel, DataFrame]:
    counter = level.census
    count_requests = blocks.receive(hash_counts, level.ask_doubled, counter.schema)
    return _DoublingLevel(2 * level.width, counter), counter.total(count_requests)


def _resolve_claims(bucket: int, rows: pa.Table) -> pa.Table:
    """Notify each block of its windows that were also claimed by a document with a smaller id."""
    claims = CLAIM_MESSAGES.unpack(rows)
    is_lost = _has_smaller_id(claims.key, claims.doc_id)
    return LOST_CLAIM_MESSAGES.pack(
        bucket, claims.sender[is_lost], key=claims.key[is_lost]
    )


def _remove_duplicate_windows(
    level: _DoublingLevel, window: int, block: int, docs: pa.Table, lost: pa.Table
) -> pa.Table:
    """Remove windows that first occur in another block or in an earlier document of this block."""
    words = WordSpans(docs["text"])
    starts = np.flatnonzero(words.window_fits(window))
    keys = sliding_window_reduce(
        sliding_window_reduce(words.hashes(), level.width), window, covered=level.width
    )[starts]
    is_duplicate = _has_smaller_id(keys, np.repeat(_ids(docs), words.counts)[starts])
    is_duplicate |= find_indices(keys, LOST_CLAIM_MESSAGES.unpack(lost).key) >= 0
    spans = merge_spans(
        starts[is_duplicate], starts[is_duplicate] + window, words.offsets
    )
    is_removed = span_mask(*spans, words.offsets[-1])
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": words.counts,
            "n_removed": segment_sums(is_removed, words.offsets),
            "kept_text": words.joined(~is_removed),
            "removed": to_span_lists(*spans, words.offsets),
        }
    )


def _has_smaller_id(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a mask of the records whose key also occurs with a smaller id."""
    unique_keys, group_idx = np.unique(keys, return_inverse=True)
    min_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, group_idx, ids)
    return ids > min_ids[group_idx]


def _ids(docs: pa.Table) -> np.ndarray:
    return docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
