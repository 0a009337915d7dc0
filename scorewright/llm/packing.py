"""Pack documents into fixed-length training sequences using best-fit decreasing bin packing.

A document is split only if it is longer than a sequence. See Ding et al., "Fewer truncations
improve language modeling" (2024).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from scorewright.llm.arrays import (
    pack_binary,
    lengths_to_offsets,
    owners,
    slice_by_size,
    concat_ranges,
)
from scorewright.llm.tables import share, use_small_batches
from scorewright.llm.text import sanitize_text
from scorewright.llm.tokens import TokenEncoder
from scorewright.operators.sizes import shuffle_partitions

TOKENIZE_BATCH_BYTES = 4 << 20
# Bounds on documents per shard. Within them, there is one shard per shuffle partition.
SMALLEST_SHARD, LARGEST_SHARD = 25_000, 2_000_000

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Only the first piece of a document can be shorter than ``capacity``. Returns one row per piece
    with ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). A null or empty text yields just ``end_id``. Every row is
    treated as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")
    broadcast_encoder = share(
        docs.sparkSession,
        TokenEncoder(Path(tokenizer_file).read_text(encoding="utf-8")),
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for row_slice in slice_by_size(sizes, TOKENIZE_BATCH_BYTES):
                ids, offsets = broadcast_encoder.value.encode(batch["text"][row_slice])
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                yield _cut(
                    batch["doc_id"][row_slice],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    capacity,
                )

    use_small_batches(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(tokenize_partition, PIECES_SCHEMA)


def choose_shard_count(docs: DataFrame) -> int:
    """Choose a shard count that keeps the waste from each shard's last, partial sequence negligible."""
    num_docs = max(docs.count(), 1)
    max_shards, min_shards = (
        math.ceil(num_docs / size) for size in (SMALLEST_SHARD, LARGEST_SHARD)
    )
    return max(min(shuffle_partitions(docs.sparkSession), max_shards), min_shards)


def pack_pieces(pieces: DataFrame, shards: int, capacity: int = 2048) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into ``shards``, so all shards have a similar length distribution.
    Spark sorts each shard, and a task streams through it with only the open bins in memory. Offsets
    in a sequence start at 0 and leave no gaps. Ties in length are broken by id. Existing
    ``sequence_id`` and ``offset`` columns are overwritten, and all others are passed through.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = BinCapacityTree(capacity)
        for batch in batches:
            lengths = batch["carried"].field("length").to_pylist()
            bin_ids, offsets = np.array([bins.place(length) for length in lengths]).T
            sequence_ids = (batch["shard"][0].as_py() << 32) + bin_ids
            yield pa.record_batch(
                [batch["carried"], sequence_ids, offsets], names=schema.names
            )

    nested_df = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("carried")
    )
    schema = nested_df.selectExpr("carried", "0L AS sequence_id", "0L AS offset").schema
    row_hash = xxhash64("carried")
    return (
        nested_df.withColumns(
            {"draw": row_hash, "shard": pmod(row_hash, lit(shards)).cast("int")}
        )
        .repartitionById(shards, "shard")
        .sortWithinPartitions(
            desc("carried.length"), "carried.doc_id", "carried.piece", "draw"
        )
        .mapInArrow(pack_partition, schema)
        .select("carried.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``ids`` and piece ``lengths``.

    Each aggregation group is bounded by the size of one sequence.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "parts"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
            "parts.length AS lengths",
        )
    )


class BinCapacityTree:
    """Segment tree that indexes bins by remaining capacity.

    Leaf r stores r if some bin has exactly that capacity left, and 0 otherwise. Each internal node
    stores the maximum of its children, so one root-to-leaf traversal finds the best-fit bin.
    """

    def __init__(self, capacity: int):
        self.capacity, self.count = capacity, 0
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the best-fit bin or a new one, and return the bin id and item offset."""
        if not 0 < size <= self.capacity:
            raise ValueError(
                f"A piece of {size} tokens fits no sequence of {self.capacity}."
            )
        if self._tree[1] < size:
            remaining, bin_id = self.capacity, self.count
            self.count += 1
        else:
            remaining = self._least_room(size)
            bin_id = self._bins[remaining].pop()
            self._refresh(remaining)
        self._bins[remaining - size].append(bin_id)
        self._refresh(remaining - size)
        return bin_id, self.capacity - remaining

    def _least_room(self, size: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < size)
        return node - self._leaves

    def _refresh(self, remaining: int) -> None:
        tree, node = self._tree, self._leaves + remaining
        value = remaining if self._bins[remaining] else 0
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2


def _cut(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = owners(piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    starts = (ends - capacity).clip(0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pack_binary(
                token_ids.astype("<u4", copy=False), lengths_to_offsets(ends - starts)
            ),
        }
    )
