"""Batches of texts as flat byte and word arrays, for vectorized processing within tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from scorewright.llm.arrays import (
    pack_binary,
    unpack_binary,
    hash_pairs,
    mix64,
    lengths_to_offsets,
    segment_sums,
    slice_by_size,
    concat_ranges,
    span_mask,
)
from scorewright.llm.tables import use_small_batches

# Texts are processed in slices of about this size, which fit in the CPU cache.
SLICE_BYTES = 128 << 10
# Per-row overhead added to the text size, so that empty texts also count toward a slice or block.
ROW_BYTES = 64

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
SPACE_BYTE = 0x20


class TextBuffer:
    """Texts in one contiguous byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        self.data, self.offsets = unpack_binary(column, np.uint8)
        self.lengths = np.diff(self.offsets)

    def grams(self) -> np.ndarray:
        """Return a view of the eight bytes at each position as a little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def remaining(self) -> np.ndarray:
        """Return the number of bytes from each position to the end of its text."""
        return np.repeat(self.offsets[1:], self.lengths) - np.arange(len(self.data))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each byte span to 64 bits, eight bytes at a time. Spans must be non-empty."""
        grams = self.grams()
        hashes = mix64(grams[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
        chunk_lengths = np.minimum(lengths[span_idx] - chunk_offsets, 8)
        chunk_hashes = mix64(
            grams[starts[span_idx] + chunk_offsets] & LOW_BYTE_MASKS[chunk_lengths]
        )
        chunk_hashes = hash_pairs(chunk_hashes, chunk_offsets.view(np.uint64))
        hashes[long_spans] += segment_sums(
            chunk_hashes, lengths_to_offsets(n_extra_chunks), np.uint64
        )
        return hash_pairs(hashes, lengths.view(np.uint64))

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Copy the given byte spans, which may overlap, into a binary array."""
        data = self.data.tobytes()
        bounds = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
        return pa.array([data[start:end] for start, end in bounds], pa.binary())


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, tab, LF, VT, FF or CR)."""
    return (data != SPACE_BYTE) & (data - np.uint8(0x09) > 4)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of a-z and non-ASCII bytes, except Latin-1, general and CJK punctuation."""
    letter_mask = (data - np.uint8(ord("a")) < 26) | (data >= 0x80)
    lead_idx = np.flatnonzero((data[:-1] == 0xC2) | (data[:-1] - np.uint8(0xE2) < 2))
    prefixes = data[lead_idx].astype(np.int64) << 8 | data[lead_idx + 1]
    widths = np.select(
        [prefixes >> 8 == 0xC2, np.isin(prefixes, (0xE280, 0xE281, 0xE380))], [2, 3]
    )
    letter_mask[concat_ranges(lead_idx, widths)] = False
    return letter_mask


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    return is_letter(data) | (data - np.uint8(ord("0")) < 10)


class WordSpans:
    """Maximal runs of word bytes in a batch of texts. Text ``i`` starts at word ``offsets[i]``."""

    def __init__(
        self, column: pa.Array | pa.ChunkedArray, is_word_byte: Callable = is_not_space
    ):
        binary = column.cast(pa.binary())
        self.texts = TextBuffer(pc.binary_join_element_wise(binary, b"", b" "))
        boundaries = np.flatnonzero(
            np.diff(is_word_byte(self.texts.data), prepend=False)
        )
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(boundaries, self.texts.offsets) // 2
        self.counts = np.diff(self.offsets)

    @classmethod
    def folded(cls, column: pa.Array | pa.ChunkedArray) -> WordSpans:
        """Split texts into lowercase alphanumeric words, so that formatting is ignored."""
        return cls(pc.utf8_lower(column), is_alphanumeric)

    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends - self.starts)

    def window_fits(self, width: int) -> np.ndarray:
        """Return a mask of the windows of ``width`` words that lie within a single text."""
        text_starts = self.offsets[:-1]
        n_words = self.offsets[-1]
        in_bounds = span_mask(
            text_starts, text_starts + np.maximum(self.counts - width + 1, 0), n_words
        )
        return in_bounds[: max(n_words - width + 1, 0)]

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Join each text's words selected by ``keep_mask`` with single spaces."""
        starts = self.starts[keep_mask]
        ends = self.ends[keep_mask] + 1
        data = self.texts.data.copy()
        data[ends - 1] = SPACE_BYTE
        word_offsets = np.searchsorted(starts, self.texts.offsets)
        ends[word_offsets[1:][np.diff(word_offsets) > 0] - 1] -= 1
        data = data[span_mask(starts, ends, len(data))]
        return pack_binary(data, lengths_to_offsets(ends - starts)[word_offsets]).view(
            pa.string()
        )


def iter_text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Split a text column at row boundaries into slices of about ``SLICE_BYTES``."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy() + ROW_BYTES
    return (column[row_slice] for row_slice in slice_by_size(sizes, SLICE_BYTES))


def apply_text_udf(
    df: DataFrame, func: Callable[[pa.Array], pa.Array], schema: str
) -> Column:
    """Return a column that applies ``func`` to the ``text`` column of ``df`` as an Arrow UDF.

    ``func`` receives an array of valid UTF-8 texts and must return one value per text.
    """

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    use_small_batches(df.sparkSession)
    return arrow_udf(apply_in_slices, schema)(sanitize_text("text"))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with the empty string and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))
