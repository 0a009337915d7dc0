from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorewright.llm.suffix_dedup import SORT_BYTES, remove_repeated_bytes
from scorewright.llm.suffix_order import sort_suffixes
from scorewright.llm.text import TextBuffer
from tests.llm.brute_force import sliding_windows, without_repeated_bytes
from tests.llm.corpora import make_documents_df, make_corpus_with_duplicates
from tests.support import assert_same_rows


def collect_results(df):
    return [(*row[:-1], [tuple(span) for span in row.removed]) for row in df.collect()]


@st.composite
def repetitive_texts(draw):
    fragments = st.sampled_from(
        draw(st.lists(st.binary(max_size=90), min_size=1, max_size=5))
    )
    return draw(
        st.lists(st.lists(fragments, max_size=12).map(b"".join), min_size=1, max_size=6)
    )


@settings(max_examples=300, deadline=None)
@given(repetitive_texts(), st.integers(8, 120))
def test_suffix_order_matches_naive_substring_sort(texts, length):
    positions, equals_previous = sort_suffixes(
        TextBuffer(pa.array(texts, pa.binary())), length
    )
    data = b"".join(texts)
    actual = [data[start : start + length] for start in positions]
    assert actual == sorted(
        substring for text in texts for substring in sliding_windows(text, length)
    )
    assert list(equals_previous) == [
        i > 0 and actual[i] == actual[i - 1] for i in range(len(actual))
    ]


@pytest.mark.parametrize(
    "length, sort_bytes",
    [(400, SORT_BYTES), (400, 4000), (400, 1), (70, 9000), (8, SORT_BYTES)],
)
def test_dedup_matches_brute_force_regardless_of_anchor_partitioning(
    spark, length, sort_bytes
):
    rows = make_corpus_with_duplicates(seed=length + sort_bytes)
    result_df = remove_repeated_bytes(
        make_documents_df(spark, rows), length, 20_000, sort_bytes
    )
    assert_same_rows(collect_results(result_df), without_repeated_bytes(rows, length))


def test_removes_overlapping_repeats_and_substrings_do_not_span_documents(spark):
    rows = [(1, "abcde"), (2, "fghij"), (3, "abcdefghij"), (4, "<" + "x" * 11 + ">")]
    assert sorted(
        collect_results(remove_repeated_bytes(make_documents_df(spark, rows), 10))
    ) == [
        (1, 5, 0, b"abcde", []),
        (2, 5, 0, b"fghij", []),
        (3, 10, 0, b"abcdefghij", []),
        (4, 13, 11, b"<>", [(1, 12)]),
    ]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).count() == 0
