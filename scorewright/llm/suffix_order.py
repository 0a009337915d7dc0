"""Suffix sorting for repetitive texts using prefix-free parsing.

A trigger is an eight-byte window whose hash is a multiple of ``TRIGGER_MODULUS``. A phrase runs
from one trigger to the end of the next, so repetitive text yields few distinct phrases. Only the
dictionary of distinct phrases and the parse (the sequence of phrases) are suffix-sorted.
Since no phrase suffix is a proper prefix of another, two text suffixes can be compared by their
phrase suffixes first, and then by the parse suffixes that follow.

See Boucher et al., "Prefix-free parsing for building big BWTs" (2019).
"""

from __future__ import annotations

import numpy as np

from scorewright.llm.arrays import mix64, owners, run_start_mask
from scorewright.llm.text import LOW_BYTE_MASKS, TextBuffer

TRIGGER_BYTES = 8
# The average distance between triggers.
TRIGGER_MODULUS = 32


class PrefixFreeParse:
    """Texts parsed into phrases, with each phrase's start position and dictionary offset."""

    def __init__(self, texts: TextBuffer):
        self.grams = texts.grams()
        self.remaining = texts.remaining()
        is_phrase_start = (mix64(self.grams) % TRIGGER_MODULUS == 0) & (
            self.remaining >= TRIGGER_BYTES
        )
        is_phrase_start[texts.offsets[:-1][texts.lengths > 0]] = True
        self.starts = np.flatnonzero(is_phrase_start)
        self.strides = np.diff(self.starts, append=len(is_phrase_start))
        self.ends_text = self.strides == self.remaining[self.starts]
        lengths = self.strides + TRIGGER_BYTES * ~self.ends_text
        phrases = texts.cut(self.starts, lengths).dictionary_encode()
        self.dictionary = TextBuffer(phrases.dictionary)
        self.entries = self.dictionary.offsets[phrases.indices.to_numpy()]


def sort_suffixes(texts: TextBuffer, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes of at least ``length`` bytes by their first ``length`` bytes.

    Returns the sorted positions and a mask of the suffixes that match their predecessor in those
    bytes.
    """
    parse = PrefixFreeParse(texts)
    dict_ranks = _rank_dictionary_suffixes(parse.dictionary, length)
    parse_order = _build_parse_suffix_array(
        dict_ranks[parse.entries], parse.ends_text, length
    )
    parse_ranks = np.append(np.argsort(parse_order), 0)

    positions = np.flatnonzero(parse.remaining >= length)
    phrase_idx = owners(parse.strides)[positions]
    phrase_offsets = positions - parse.starts[phrase_idx]
    suffix_ranks = dict_ranks[parse.entries[phrase_idx] + phrase_offsets]
    next_ranks = parse_ranks[phrase_idx + 1]
    order = np.argsort(suffix_ranks * len(parse_ranks) + next_ranks)
    next_ranks = next_ranks[order]
    bytes_to_next = (parse.strides[phrase_idx] - phrase_offsets)[order]

    equals_prev = ~run_start_mask(suffix_ranks[order])
    unresolved = np.flatnonzero(equals_prev & (bytes_to_next + TRIGGER_BYTES < length))
    lcp = _common_prefix_lengths(parse, parse.starts[parse_order], length)
    next_lcp = _range_minima(lcp, next_ranks[unresolved - 1], next_ranks[unresolved])
    equals_prev[unresolved] = bytes_to_next[unresolved] + next_lcp >= length
    return positions[order], equals_prev


def _rank_dictionary_suffixes(dictionary: TextBuffer, depth: int) -> np.ndarray:
    """Rank all phrase suffixes, using their first seven bytes as the initial sort key."""
    remaining = dictionary.remaining()
    key_lengths = np.minimum(remaining, 7)
    keys = (
        dictionary.grams() & LOW_BYTE_MASKS[key_lengths]
    ).byteswap() | key_lengths.astype(np.uint64)
    return _rank_suffixes(keys, remaining, 7, depth)


def _build_parse_suffix_array(
    phrase_ranks: np.ndarray, ends_text: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffix array of the parse."""
    ends = np.flatnonzero(ends_text) + 1
    remaining = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(ends_text))
    return np.argsort(_rank_suffixes(phrase_ranks, remaining, 1, depth))


def _rank_suffixes(
    keys: np.ndarray, remaining: np.ndarray, prefix_len: int, depth: int
) -> np.ndarray:
    """Rank suffixes by their first ``depth`` symbols using prefix doubling.

    ``keys`` must order the suffixes by their first ``prefix_len`` symbols. Each pass doubles the
    prefix length and sorts only the suffixes that are still tied.
    """
    size = len(keys)
    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    sorted_positions = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        ranks[tied] = np.maximum.accumulate(sorted_positions * is_run_start)
        if prefix_len >= depth:
            break
        still_tied = ~(is_run_start & np.roll(is_run_start, -1)) & (
            remaining[tied] >= prefix_len
        )
        tied = tied[still_tied]
        sorted_positions = sorted_positions[still_tied]
        step = min(prefix_len, depth - prefix_len)
        next_ranks = (ranks.take(tied + step, mode="clip") + 1) * (
            remaining[tied] > step
        )
        keys = ranks[tied] * (size + 1) + next_ranks
        prefix_len = prefix_len + step
    return ranks


def _common_prefix_lengths(
    parse: PrefixFreeParse, positions: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) of adjacent suffixes in bytes, capped at ``limit``."""
    left, right = positions[:-1], positions[1:]
    lcp = np.minimum(np.minimum(parse.remaining[left], parse.remaining[right]), limit)
    pairs = np.arange(len(left))
    for offset in range(0, limit, 8):
        pairs = pairs[lcp[pairs] > offset]
        diff_bits = (
            parse.grams[left[pairs] + offset] ^ parse.grams[right[pairs] + offset]
        )
        differs = diff_bits != 0
        mismatched = pairs[differs]
        pairs = pairs[~differs]
        diff_bits = diff_bits[differs]
        equal_bits = np.bitwise_count(~diff_bits & (diff_bits - 1)).astype(np.int64)
        lcp[mismatched] = np.minimum(lcp[mismatched], offset + equal_bits // 8)
    return lcp


def _range_minima(
    values: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return ``min(values[low:high])`` for each range, building a sparse table level by level."""
    minima = np.zeros(len(lows), np.int64)
    pending = np.arange(len(lows))
    width = 1
    while len(pending):
        is_ready = highs[pending] - lows[pending] < 2 * width
        ready = pending[is_ready]
        pending = pending[~is_ready]
        minima[ready] = np.minimum(values[lows[ready]], values[highs[ready] - width])
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
