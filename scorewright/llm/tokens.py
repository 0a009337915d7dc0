"""Encode texts as token ids, with a cache so that each distinct word is tokenized only once."""

from __future__ import annotations

import json
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scorewright.llm.arrays import (
    pack_binary,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
)
from scorewright.llm.text import TextBuffer, is_not_space

# A worker clears its word cache once the cache exceeds this size.
MEMO_BYTES = 64 << 20
ENTRY_BYTES = 16
ENCODE_BATCH_BYTES = 16 << 10

# Lookup table for whether a byte pair ends with a one- or two-byte UTF-8 letter.
ENDS_LETTER = np.zeros((256, 256), bool)
ENDS_LETTER[:, :0x80] = [chr(code).isalpha() for code in range(0x80)]
ENDS_LETTER[0xC2:0xE0, 0x80:0xC0].flat = [
    chr(code).isalpha() for code in range(0x80, 0x800)
]


class TokenEncoder:
    """Encodes texts with a ``tokenizers`` definition, without adding special tokens.

    With a byte-level tokenizer, a token never spans a word and the whitespace or punctuation after
    it. Texts are therefore split at those boundaries, and each word's token ids are cached. Any
    other tokenizer encodes whole texts.
    """

    def __init__(self, definition: str):
        self.definition = definition
        config = json.loads(definition)
        self.by_word = _splits_on_whitespace(config)
        reserved_chars = "".join(
            token["content"] for token in config.get("added_tokens", [])
        )
        punctuation = set(string.punctuation) - set(reserved_chars)
        self._is_mark = np.array([chr(byte) in punctuation for byte in range(256)])
        self._forget()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self.by_word:
            encode = self.tokenizer.encode
            ids = [
                np.uint32(encode(t, add_special_tokens=False).ids)
                for t in column.to_pylist()
            ]
            return np.concatenate(ids), lengths_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        texts = TextBuffer(column)
        starts = _find_word_starts(texts, self._is_mark)
        words = pack_binary(texts.data, np.append(starts, len(texts.data))).view(
            pa.string()
        )
        words = words.dictionary_encode()
        cache_idx = self._entries(words.dictionary)
        word_idx = words.indices.to_numpy().astype(np.intp)
        token_starts = self._offsets[cache_idx]
        token_starts, token_counts = (
            token_starts[word_idx],
            (self._offsets[cache_idx + 1] - token_starts)[word_idx],
        )
        offsets = lengths_to_offsets(token_counts)[
            np.searchsorted(starts, texts.offsets)
        ]
        return self._ids[concat_ranges(token_starts, token_counts)], offsets

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, adding any that are not yet cached."""
        if (
            self._words.nbytes + self._ids.nbytes + ENTRY_BYTES * len(self._words)
            > MEMO_BYTES
        ):
            self._forget()
        texts = TextBuffer(words)
        hashes = texts.hashes(texts.offsets[:-1], texts.lengths)
        order = np.argsort(hashes)
        insert_idx, cache_idx = np.empty((2, len(words)), np.intp)
        insert_idx[order] = np.searchsorted(self._hashes, hashes[order], "right")
        cache_idx[:] = self._by_hash[insert_idx - 1]
        misses = order[
            pc.not_equal(self._words.take(cache_idx), words).to_numpy(False)[order]
        ]
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, insert_idx[misses], hashes[misses])
        self._by_hash = np.insert(self._by_hash, insert_idx[misses], cache_idx[misses])
        self._learn(words.take(misses))
        return cache_idx

    def _learn(self, words: pa.Array) -> None:
        ids, offsets = [self._ids], [self._offsets]
        for batch in slice_by_size(TextBuffer(words).lengths, ENCODE_BATCH_BYTES):
            batch_words = words[batch].to_pylist()
            encoding = self.tokenizer.encode(
                batch_words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            token_counts = np.bincount(encoding.word_ids, minlength=len(batch_words))
            offsets.append(offsets[-1][-1] + np.cumsum(token_counts, dtype=np.int32))
        self._words, self._ids = pa.concat_arrays([self._words, words]), np.concatenate(
            ids
        )
        self._offsets = np.concatenate(offsets)

    def _forget(self) -> None:
        """Reset the cache to an empty-word sentinel at hash 0, so every lookup finds an entry."""
        self._words = pa.array([""])
        self._hashes, self._by_hash = np.zeros(1, np.uint64), np.zeros(1, np.int32)
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(2, np.int32)


def _splits_on_whitespace(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in config.get("added_tokens", [])
        )
    )


def _find_word_starts(texts: TextBuffer, is_punctuation: np.ndarray) -> np.ndarray:
    """Return the start of each text and the positions that are guaranteed token boundaries.

    These are ASCII whitespace after a letter or printable ASCII, and punctuation after a letter.
    Only one- and two-byte letters are recognised, since a missed boundary just makes a longer word.
    """
    data = texts.data
    candidates = (
        np.flatnonzero(is_punctuation.take(data[2:]) | ~is_not_space(data[2:])) + 2
    )
    lead_bytes = data[candidates - 2]
    prev_bytes = data[candidates - 1]
    after_letter = ENDS_LETTER[lead_bytes, prev_bytes]
    after_printable = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    is_word_start = np.zeros(len(data), bool)
    is_word_start[candidates] = after_letter | (
        after_printable & ~is_punctuation.take(data[candidates])
    )
    is_word_start[texts.offsets[:-1][texts.lengths > 0]] = True
    return np.flatnonzero(is_word_start)
