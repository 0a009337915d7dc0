"""Remove long byte strings that occur more than once, using a sharded suffix array.

A string's anchor (its minimizer) is the minimum rolling hash within it, so equal strings have equal
anchors. Consecutive strings with the same anchor form a segment. A segment with a unique anchor
contains no repeats and is not shuffled. The remaining segments, which are highly repetitive, are
partitioned into shards by anchor. Each shard sorts their suffixes with prefix-free parsing
(``suffix_order``), which makes equal strings adjacent.

To handle skew, a hot anchor (one too frequent for a single shard) is split: its strings are
distributed individually across all shards and compared by shard and 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorewright.llm.arrays import (
    SPANS_TYPE,
    pack_binary,
    find_indices,
    hash_pairs,
    merge_spans,
    mix64,
    lengths_to_offsets,
    owners,
    segment_sums,
    slice_by_size,
    concat_ranges,
    find_runs,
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
from scorewright.llm.suffix_order import sort_suffixes
from scorewright.llm.text import TextBuffer

ANCHOR_BYTES = 64
# Batch size for computing anchors, which also caps the number of strings in a segment.
STRINGS_PER_BATCH = 1 << 15
# Bytes suffix-sorted per batch, which also caps the text that one anchor may send to a shard.
SORT_BYTES = 512 << 10

# A segment is sent with its text, as the hash of its single string, or flagged as a known repeat.
WITH_TEXT, HASHED, REPEATED = range(3)
SEGMENT_MESSAGES = MessageFormat(
    key=np.uint64, start=np.uint32, strings=np.uint32, form=np.uint8, text=np.uint8
)
REPEAT_MESSAGES = MessageFormat(start=np.uint32, strings=np.uint32)
RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, n_removed bigint, kept binary, removed {SPANS_TYPE}"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    block_bytes: int = BLOCK_BYTES,
    sort_bytes: int = SORT_BYTES,
) -> DataFrame:
    """Remove every run of ``length`` UTF-8 bytes that also occurs at any other position.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross document boundaries. Duplicates are detected in the original input.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, ``kept`` (the
    remaining bytes, possibly with split characters) and ``removed`` (maximal end-exclusive spans).
    A null text is treated as empty, and texts are never truncated. Ids do not affect matching, so
    they may be null or non-unique, and duplicate rows are treated like any other repeat. Other
    columns are ignored, and an empty input produces an empty result.
    """
    if length < 8:
        raise ValueError("Strings have at least eight bytes.")
    blocks = DocumentBlocks(docs.select("doc_id", "text"), block_bytes)
    counter = DistributedHashCounter(blocks.count)
    finder = _RepeatFinder(length, sort_bytes, counter)
    anchor_counts = counter.total(blocks.map(finder.count_anchors, counter.schema))
    segments = blocks.receive(
        anchor_counts, finder.send_pieces, SEGMENT_MESSAGES.schema
    )
    repeats = apply_per_receiver(segments, finder.find_repeats, REPEAT_MESSAGES.schema)
    return blocks.receive(
        repeats, partial(_remove_duplicate_spans, length), RESULT_SCHEMA
    )


@dataclass
class _Segments:
    """Runs of consecutive strings, each with a key, block, in-block offset and string count."""

    key: np.ndarray
    block: np.ndarray
    start: np.ndarray
    strings: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> _Segments:
        return _Segments(*(values[index] for values in vars(self).values()))

    def parts(self, texts: TextBuffer, positions: np.ndarray) -> _Segments:
        """Group sorted positions in these segments' texts into runs of consecutive strings."""
        run_starts, n_strings = find_runs(positions - np.arange(len(positions)))
        segment_idx = np.searchsorted(texts.offsets, positions[run_starts], "right") - 1
        start = (
            self.start[segment_idx] + positions[run_starts] - texts.offsets[segment_idx]
        )
        return replace(self[segment_idx], start=start, strings=n_strings)


class _RepeatFinder:
    """Per-block and per-shard steps for finding repeated strings."""

    def __init__(self, length: int, sort_bytes: int, counter: DistributedHashCounter):
        self.length = length
        self.sort_bytes = sort_bytes
        self.census = counter

    def count_anchors(self, block: int, docs: pa.Table) -> pa.Table:
        segments, weights = self._cut(block, TextBuffer(docs["text"]))
        return self.census.ask(block, np.repeat(segments.key, weights))

    def send_pieces(
        self, block: int, docs: pa.Table, anchor_counts: pa.Table
    ) -> pa.Table:
        """Deduplicate the segments with non-unique anchors and send them to their shards."""
        texts = TextBuffer(docs["text"])
        segments, _ = self._cut(block, texts)
        weights = self.census.counts(segments.key, anchor_counts)
        segments = segments[weights > 1]
        weights = weights[weights > 1]
        content = texts.cut(segments.start, segments.strings + self.length - 1)
        first_idx, is_duplicate = _find_duplicates(content)
        hot = weights[first_idx] * 2 * self.length > self.sort_bytes
        regular, hot = first_idx[~hot], first_idx[hot]
        messages = [
            self._pack(block, segments[is_duplicate], REPEATED),
            self._pack(block, segments[regular], WITH_TEXT, text=content.take(regular)),
        ]
        for batch in slice_by_size(
            segments.strings[hot] + self.length, self.sort_bytes
        ):
            batch_idx = hot[batch]
            messages += self._spread(
                block, segments[batch_idx], TextBuffer(content.take(batch_idx))
            )
        return pa.concat_tables(messages)

    def find_repeats(self, shard: int, rows: pa.Table) -> pa.Table:
        """Find the repeated strings in a shard and report them to their source blocks."""
        received = SEGMENT_MESSAGES.unpack(rows)
        segments = _Segments(
            received.key,
            received.sender,
            received.start.astype(int),
            received.strings.astype(int),
        )
        hashed = segments[received.form == HASHED]
        with_text = segments[received.form == WITH_TEXT]
        content = pack_binary(
            received.text, lengths_to_offsets(with_text.strings + self.length - 1)
        )
        repeats = [
            segments[received.form == REPEATED],
            hashed[_find_duplicates(pa.array(hashed.key))[1]],
            *self._sorted_repeats(with_text, content),
        ]
        return REPEAT_MESSAGES.pack(
            shard,
            np.concatenate([part.block for part in repeats]),
            start=np.concatenate([part.start for part in repeats]),
            strings=np.concatenate([part.strings for part in repeats]),
        )

    def _cut(self, block: int, texts: TextBuffer) -> tuple[_Segments, np.ndarray]:
        """Split texts into segments, each weighted by its size in units of ``2 * length``.

        A segment that contains its anchor more than once may have an internal repeat, so its
        weight is at least 2.
        """
        anchor_bytes = min(ANCHOR_BYTES, self.length)
        text_starts = texts.offsets[:-1]
        n_candidates = self.length - anchor_bytes + 1
        grams = texts.grams()
        in_bounds = span_mask(
            text_starts,
            text_starts + np.maximum(texts.lengths - self.length + 1, 0),
            len(grams),
        )
        batches = [(np.zeros(0, np.uint64), *np.zeros((3, 0), int))]
        for offset in range(0, len(grams) - self.length + 1, STRINGS_PER_BATCH):
            batch_grams = grams[
                offset : min(offset + STRINGS_PER_BATCH + self.length - 1, len(grams))
                - 7
            ]
            hashes = (
                sliding_window_reduce(mix64(batch_grams), anchor_bytes, covered=8) | 1
            )
            anchors = sliding_window_reduce(hashes, n_candidates, np.minimum)
            anchor_recurs = np.append(False, hashes[n_candidates:] == anchors[:-1])
            anchors = anchors * in_bounds[offset : offset + len(anchors)]
            starts, n_strings = find_runs(anchors)
            weights = (
                1
                + np.logical_or.reduceat(anchor_recurs, starts)
                + n_strings // (2 * self.length)
            )
            batches.append((anchors[starts], offset + starts, n_strings, weights))
        anchors, starts, n_strings, weights = map(
            np.concatenate, zip(*batches, strict=True)
        )
        segments = _Segments(
            mix64(anchors), np.full(len(starts), block), starts, n_strings
        )
        return segments[anchors > 0], weights[anchors > 0]

    def _spread(
        self, block: int, segments: _Segments, texts: TextBuffer
    ) -> list[pa.Table]:
        """Hash-partition the distinct strings of the given segments across all shards."""
        positions = concat_ranges(texts.offsets[:-1], segments.strings)
        segment_idx = owners(segments.strings)
        hashes = sliding_window_reduce(mix64(texts.grams()), self.length, covered=8)[
            positions
        ]
        first_idx, is_duplicate = _find_duplicates(pa.array(hashes))
        starts = concat_ranges(segments.start, segments.strings)
        distinct_strings = _Segments(
            hashes, segments.block[segment_idx], starts, np.ones_like(starts)
        )[first_idx]
        routes = hash_pairs(distinct_strings.key, segments.key[segment_idx[first_idx]])
        return [
            self._pack(block, segments.parts(texts, positions[is_duplicate]), REPEATED),
            self._pack(block, distinct_strings, HASHED, routes=routes),
        ]

    def _pack(
        self,
        block: int,
        segments: _Segments,
        form: int,
        text: pa.Array | None = None,
        routes: np.ndarray | None = None,
    ) -> pa.Table:
        """Pack segments, partitioned by key or ``routes``. Known repeats use the block's shard."""
        shards = hash_to_bucket(
            segments.key if routes is None else routes, self.census.buckets
        )
        return SEGMENT_MESSAGES.pack(
            block,
            segments.block if form == REPEATED else shards,
            key=segments.key,
            start=segments.start,
            strings=segments.strings,
            form=np.full(len(shards), form),
            text=pa.nulls(len(shards), pa.binary()) if text is None else text,
        )

    def _sorted_repeats(
        self, segments: _Segments, content: pa.Array
    ) -> Iterator[_Segments]:
        """Yield duplicate segments, then the repeats found by suffix-sorting the distinct ones.

        The sort skips anchors whose segments are all duplicates.
        """
        first_idx, is_duplicate = _find_duplicates(content)
        yield segments[is_duplicate]
        first_idx = first_idx[
            find_indices(segments.key[first_idx], segments.key[~is_duplicate]) >= 0
        ]
        first_idx = first_idx[np.argsort(segments.key[first_idx])]
        anchor_offsets = np.append(
            find_runs(segments.key[first_idx])[0], len(first_idx)
        )
        sizes = segment_sums(segments.strings[first_idx] + self.length, anchor_offsets)
        for batch in slice_by_size(sizes, self.sort_bytes):
            batch_idx = first_idx[
                anchor_offsets[batch.start] : anchor_offsets[batch.stop]
            ]
            texts = TextBuffer(content.take(batch_idx))
            positions, equals_prev = sort_suffixes(texts, self.length)
            yield segments[batch_idx].parts(
                texts, np.sort(positions[equals_prev | np.roll(equals_prev, -1)])
            )


def _find_duplicates(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct value and a mask of all duplicated values."""
    codes = values.dictionary_encode().indices.to_numpy()
    _, first_idx, counts = np.unique(codes, return_index=True, return_counts=True)
    return first_idx, counts[codes] > 1


def _remove_duplicate_spans(
    length: int, block: int, docs: pa.Table, rows: pa.Table
) -> pa.Table:
    texts = TextBuffer(docs["text"])
    repeats = REPEAT_MESSAGES.unpack(rows)
    starts = repeats.start.astype(int)
    starts, ends = merge_spans(
        starts, starts + repeats.strings + length - 1, texts.offsets
    )
    n_removed = segment_sums(ends - starts, np.searchsorted(starts, texts.offsets))
    kept_bytes = texts.data[~span_mask(starts, ends, len(texts.data))]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": texts.lengths,
            "n_removed": n_removed,
            "kept": pack_binary(
                kept_bytes, lengths_to_offsets(texts.lengths - n_removed)
            ),
            "removed": to_span_lists(starts, ends, texts.offsets),
        }
    )
