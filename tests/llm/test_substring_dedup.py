from __future__ import annotations

import random

import pytest

from scorewright.llm.substring_dedup import (
    profile_repeat_lengths,
    remove_repeated_windows,
)
from tests.llm.brute_force import without_earlier_windows
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    make_corpus_with_duplicates,
)
from tests.support import assert_same_rows, get_executed_plan, collect_tuples


def collect_results(df):
    return [(*row[:-1], [tuple(span) for span in row.removed]) for row in df.collect()]


@pytest.mark.parametrize("window", [2, 4, 13, 16, 50])
def test_dedup_matches_brute_force(spark, window):
    rows = make_corpus_with_duplicates(seed=window)
    result_df = remove_repeated_windows(
        make_documents_df(spark, rows), window, block_bytes=20_000
    )
    assert_same_rows(collect_results(result_df), without_earlier_windows(rows, window))


def test_windows_do_not_span_documents_and_lowest_doc_id_is_kept(spark):
    rows = [(1, "a b"), (2, "c d"), (3, "a b c d a b c"), (4, "x\ta b  c\ny")]
    assert sorted(
        collect_results(remove_repeated_windows(make_documents_df(spark, rows), 3))
    ) == [
        (1, 2, 0, "a b", []),
        (2, 2, 0, "c d", []),
        (3, 7, 0, "a b c d a b c", []),
        (4, 5, 3, "x y", [(1, 4)]),
    ]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_windows(make_documents_df(spark, [])).count() == 0
    assert profile_repeat_lengths(make_documents_df(spark, [])).count() == 0


def test_all_levels_reuse_a_single_shuffle_of_the_input(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_executed_plan(remove_repeated_windows(docs_df)).split("Initial Plan")[0]
    assert plan.count("FileScan") == 1


def test_profile_doubles_window_until_no_repeats_remain(spark):
    passage = random_text(random.Random(0), 40)
    docs_df = make_documents_df(
        spark, [(1, f"first {passage}"), (2, f"{passage} last"), (3, "other")]
    )
    assert sorted(collect_tuples(profile_repeat_lengths(docs_df))) == [
        (w, 2 * (41 - w), 2) for w in (4, 8, 16, 32)
    ]
