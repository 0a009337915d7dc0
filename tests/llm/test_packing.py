from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorewright.llm import queries, tokens
from scorewright.llm.packing import (
    BinCapacityTree,
    assemble_sequences,
    pack_pieces,
    tokenize_pieces,
)
from scorewright.llm.tokens import TokenEncoder
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    make_corpus_with_duplicates,
)
from tests.support import assert_same_rows, collect_tuples

EDGE_CASE_STRINGS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000",
    *"aZ7.é漢😀\0'",
    "'s",
    "  ",
    "<|endoftext|>",
]


def tokenizer_file(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def coder(request) -> TokenEncoder:
    return TokenEncoder(Path(tokenizer_file(request.param)).read_text())


def assert_encoding_matches_tokenizer(encoder: TokenEncoder, texts: list[str]) -> None:
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def expected_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def sequence_lengths(packed_df) -> list[int]:
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(coder, texts):
    assert_encoding_matches_tokenizer(coder, texts)


def test_encoding_is_correct_after_full_cache_resets(coder, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 500)
    for seed in range(4):
        assert_encoding_matches_tokenizer(
            coder, [random_text(random.Random(seed), 5000)]
        )


@given(
    st.integers(1, 70).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_capacity_tree_selects_best_fit_bin(case):
    (capacity, sizes), remaining_by_bin = case, {}
    tree = BinCapacityTree(capacity)
    for size in sizes:
        best_fit = min(
            (remaining for remaining in remaining_by_bin.values() if remaining >= size),
            default=capacity,
        )
        bin_id, offset = tree.place(size)
        assert remaining_by_bin.get(bin_id, capacity) == best_fit == capacity - offset
        remaining_by_bin[bin_id] = best_fit - size


def test_packing_preserves_all_tokens_of_edge_case_rows_across_shards(spark):
    rows = [
        *make_corpus_with_duplicates(seed=0),
        (7000, " a" * 63),
        (7001, " a" * 64),
        (7002, " a" * 127),
    ]
    pieces_df = tokenize_pieces(
        make_documents_df(spark, rows), tokenizer_file(), capacity=64
    )
    packed_df = pack_pieces(pieces_df, shards=5, capacity=64)
    assert max(sequence_lengths(packed_df)) == 64
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    unpacked = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    ]
    assert_same_rows(unpacked, expected_pieces(rows, 64))


def test_sample_packing_is_within_one_percent_of_optimal(spark, sample_dir):
    packed_df = queries.packed_documents(spark, sample_dir)
    rows = collect_tuples(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 2048)
    ]
    assert_same_rows(collect_tuples(packed_df.drop("sequence_id", "offset")), expected)
    lengths = sequence_lengths(packed_df)
    assert max(lengths) == 2048 and sum(lengths) >= 0.99 * 2048 * len(lengths)


def test_empty_input_returns_empty_result(spark):
    assert queries.pack_documents(make_documents_df(spark, [])).count() == 0
