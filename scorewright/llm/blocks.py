"""Document blocks that exchange per-key data through packed messages.

Deduplication needs a key for every word in the corpus, and one Spark row per key would be several
times the size of the text. Instead, documents are shuffled once into blocks of bounded size. Each
block pre-aggregates its keys and sends them to hash buckets as packed arrays, one row per bucket,
and the responses are cogrouped with the block. Within a query, Spark reuses the text shuffle.
A bucket receives each key at most once per block, so hot keys cause little skew.

Packing is most effective when a block has many more keys than there are buckets. Beyond a few
terabytes, increase the block size; otherwise the cost approaches that of one row per key.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from scorewright.llm.arrays import (
    pack_binary,
    unpack_binary,
    find_indices,
    release_memory,
    find_runs,
)
from scorewright.llm.text import ROW_BYTES
from scorewright.operators.sizes import shuffle_partitions

# Average text size of a block. A task needs roughly 20 times this much memory.
BLOCK_BYTES = 6 << 20
# Use more partitions than the session default if each would hold more blocks than this.
BLOCKS_PER_PARTITION = 16


class MessageFormat:
    """Message row format: receiver (``to``), ``sender``, and one packed array per field."""

    def __init__(self, **fields: type):
        self.fields = fields
        self.schema = ", ".join(
            ["to int, sender bigint", *(f"{field} binary" for field in fields)]
        )

    def pack(
        self, sender: int, receiver_ids: np.ndarray, **records: np.ndarray | pa.Array
    ) -> pa.Table:
        """Pack records into one row per receiver. Binary arrays are sent as concatenated bytes."""
        order = np.argsort(receiver_ids, kind="stable")
        receiver_ids = receiver_ids[order].astype(np.int32)
        starts, _ = find_runs(receiver_ids)
        boundaries = np.append(starts, len(receiver_ids))
        columns = {"to": receiver_ids[starts], "sender": np.full(len(starts), sender)}
        for name, dtype in self.fields.items():
            if isinstance(records[name], pa.Array):
                values, offsets = unpack_binary(records[name].take(order), dtype)
                columns[name] = pack_binary(values, offsets[boundaries])
            else:
                columns[name] = pack_binary(
                    records[name].astype(dtype, copy=False)[order], boundaries
                )
        return pa.table(columns)

    def unpack(self, messages: pa.Table) -> SimpleNamespace:
        """Unpack messages into one array per field plus ``sender``, ordered by sender."""
        messages = messages.sort_by("sender")
        unpacked = {
            name: unpack_binary(messages[name], dtype)
            for name, dtype in self.fields.items()
        }
        _, offsets = next(iter(unpacked.values()))
        sender = np.repeat(messages["sender"].to_numpy(), np.diff(offsets))
        return SimpleNamespace(
            sender=sender, **{name: field[0] for name, field in unpacked.items()}
        )


def apply_per_receiver(
    messages: DataFrame, func: Callable[[int, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group messages by receiver and apply ``func(receiver_id, rows)`` to each group."""
    return messages.groupBy("to").applyInArrow(
        lambda key, rows: _run_step(func, key, rows), schema
    )


def _run_step(
    func: Callable[..., pa.Table], key: tuple[pa.Scalar], *tables: pa.Table
) -> pa.Table:
    release_memory()
    result = func(key[0].as_py(), *tables)
    release_memory()
    return result


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return (hashes >> 32) * np.uint64(num_buckets) >> 32


class DocumentBlocks:
    """Rows with ``doc_id`` and ``text``, hash-partitioned into ``count`` blocks.

    Each block is sorted by id (nulls last) and then by text before a function is applied to it.
    Row positions within a block are therefore stable across stages and task retries.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        spark = docs.sparkSession
        docs = docs.withColumns(
            {"doc_id": col("doc_id").cast("bigint"), "text": coalesce("text", lit(""))}
        )
        total_bytes = (
            docs.agg(F.sum(octet_length("text").cast("bigint") + ROW_BYTES)).first()[0]
            or 0
        )
        self.count = max(
            math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
        )
        target_partitions = max(
            shuffle_partitions(spark), self.count // BLOCKS_PER_PARTITION
        )
        self._partitions = min(target_partitions, self.count)
        block_id = pmod(xxhash64("doc_id", "text"), lit(self.count)).cast("int")
        self._blocks = self._dealt(docs.withColumn("block", block_id), "block")

    def map(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func(block_id, docs)`` to each block."""
        return self._blocks.applyInArrow(
            lambda key, docs: _run_step(func, key, _sort_docs(docs)), schema
        )

    def receive(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its messages and apply ``func(block_id, docs, rows)``."""
        return self._blocks.cogroup(self._dealt(messages, "to")).applyInArrow(
            lambda key, docs, rows: _run_step(func, key, _sort_docs(docs), rows), schema
        )

    def _dealt(self, df: DataFrame, block_col: str) -> GroupedData:
        """Group by block, partitioned round-robin. Hashing block ids would skew the partitions."""
        return df.repartitionById(self._partitions, block_col).groupBy(block_col)


def _sort_docs(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


class DistributedHashCounter:
    """Counts hash occurrences across all blocks, shuffling four bytes per key.

    A hash is identified by its bucket plus 32 more bits. The bucket count grows with the corpus, so
    at any scale collisions inflate a few counts in 10,000. Counts are never underestimated, and
    every block sees the same count for a given hash. Counts are capped at ``ceiling``; with a low
    cap they compress to almost nothing.
    """

    def __init__(self, num_buckets: int, ceiling: int = np.iinfo(np.uint32).max):
        self.buckets, self.ceiling = num_buckets, ceiling
        self.packets = MessageFormat(key=np.uint32, count=np.uint32)
        self.schema = self.packets.schema

    def ask(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        """Build the requests that send a block's count of each distinct hash to its bucket."""
        keys = np.sort(self._labels(hashes))
        starts, counts = find_runs(keys)
        keys = keys[starts]
        counts = np.minimum(counts, self.ceiling)
        return self.packets.pack(block_id, keys >> 32, key=keys, count=counts)

    def total(self, requests: DataFrame) -> DataFrame:
        """Respond to each block with the global counts of its hashes that occur more than once."""

        def sum_counts(bucket_id: int, messages: pa.Table) -> pa.Table:
            records = self.packets.unpack(messages)
            _, group_ids = np.unique(records.key, return_inverse=True)
            totals = np.minimum(np.bincount(group_ids, records.count), self.ceiling)[
                group_ids
            ]
            is_repeated = totals > 1
            return self.packets.pack(
                bucket_id,
                records.sender[is_repeated],
                key=records.key[is_repeated],
                count=totals[is_repeated],
            )

        return apply_per_receiver(requests, sum_counts, self.schema)

    def counts(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Look up the global counts of a block's hashes, defaulting to 1 if not in the responses."""
        records = self.packets.unpack(responses)
        indices = find_indices(
            self._labels(hashes), records.sender.astype(np.uint64) << 32 | records.key
        )
        return np.append(records.count, 1)[indices]

    def _labels(self, hashes: np.ndarray) -> np.ndarray:
        return hash_to_bucket(hashes, self.buckets) << 32 | hashes & 0xFFFFFFFF
