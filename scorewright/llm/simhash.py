"""SimHash fingerprints of word windows, and an index for exact Hamming radius search.

See Charikar, "Similarity estimation techniques from rounding algorithms" (2002), and Norouzi et
al., "Fast search in Hamming space with multi-index hashing" (2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from scorewright.llm.arrays import lengths_to_offsets

BLOCKS, BLOCK_BITS = 4, 16
# Each per-bit count must fit in one byte.
MAX_WINDOW_WIDTH = 255


def cumulative_bit_counts(hashes: np.ndarray) -> np.ndarray:
    """Compute exclusive prefix sums of how many word hashes have each bit set.

    Eight counters are packed into each uint64. They overflow into each other, but the overflow
    cancels when subtracting two positions that are at most ``MAX_WINDOW_WIDTH`` apart.
    """
    counts = np.zeros((len(hashes) + 1, 8), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    np.cumsum(bits, axis=0, out=counts[1:])
    return counts


def simhash_fingerprints(
    start_counts: np.ndarray, end_counts: np.ndarray, width: int
) -> np.ndarray:
    """Compute each window's bitwise majority from the cumulative bit counts at its start and end."""
    return np.packbits((end_counts - start_counts).view(np.uint8) > width // 2).view(
        np.uint64
    )


class HammingIndex:
    """Multi-index hash for finding all stored fingerprints within ``radius`` bits of a query.

    A matching pair differs by at most ``radius // BLOCKS`` bits in at least one block. Each block
    therefore has a table that indexes a fingerprint under every block value within that distance.
    """

    def __init__(self, stored: np.ndarray, radius: int):
        self.stored = stored
        self.radius = radius
        self.tables = []
        flip_masks = self.flips(radius)
        for block_values in _blocks(stored):
            bucket_keys = (block_values[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(bucket_keys, minlength=1 << BLOCK_BITS)
            entries = (
                np.argsort(bucket_keys, kind="stable") // len(flip_masks)
            ).astype(np.int32)
            offsets = lengths_to_offsets(bucket_sizes).astype(np.int32)
            has_next = np.ones(len(entries), bool)
            has_next[offsets[1:][bucket_sizes > 0] - 1] = False
            self.tables.append((bucket_sizes > 0, offsets, entries, has_next))

    @staticmethod
    def flips(radius: int) -> np.ndarray:
        """Return all XOR masks for one block that have at most ``radius // BLOCKS`` bits set."""
        masks = np.arange(1 << BLOCK_BITS).astype(np.uint16)
        return masks[np.bitwise_count(masks) <= radius // BLOCKS]

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, stored indices) of matches. The same pair may appear repeatedly."""
        for block_values, table in zip(_blocks(queries), self.tables, strict=True):
            is_occupied, offsets, entries, has_next = table
            query_idx = np.flatnonzero(is_occupied.take(block_values))
            positions = offsets.take(block_values[query_idx]).astype(np.intp)
            while len(query_idx):
                stored_idx = entries.take(positions)
                distances = np.bitwise_count(
                    queries.take(query_idx) ^ self.stored.take(stored_idx)
                )
                matches = np.flatnonzero(distances <= self.radius)
                yield query_idx[matches], stored_idx[matches]
                active = np.flatnonzero(has_next.take(positions))
                query_idx = query_idx[active]
                positions = positions[active] + 1


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, BLOCKS).T
