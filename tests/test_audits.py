"""Tests for data quality audits on the stored tables, including primary key checks."""

from __future__ import annotations

from scorewright.operators import audits, plausibility
from tests.support import assert_same_rows, dataset, make_ratings, collect_tuples


def test_reports_nulls_in_keys_and_required_columns(spark):
    invalid_data = dataset(
        spark, llm_models=[(None, "alpha"), (2, "")], prompts=[(1, None, None)]
    )
    assert_same_rows(
        collect_tuples(
            audits.check_not_null(invalid_data), "table_name", "column_name", "row_id"
        ),
        [
            ("llm_models", "model_id", None),
            ("prompts", "prompt_text", 1),
            ("prompts", "category", 1),
        ],
    )


def test_reports_duplicate_primary_unique_and_composite_keys(spark):
    invalid_data = dataset(
        spark,
        llm_models=[(1, "a"), (1, "b"), (None, "c"), (None, "d")],
        evaluation_criteria=[
            (1, "tone"),
            (2, "tone"),
            (3, "Tone"),
            (4, None),
            (5, None),
        ],
        evaluations=[(7, 1, 1, 1), (8, 1, 1, 1), (9, 1, 1, 2)],
    )
    assert_same_rows(
        collect_tuples(
            audits.check_unique_keys(invalid_data),
            "table_name",
            "rule",
            "row_id",
            "num_rows",
        ),
        [
            ("llm_models", "primary_key", 1, 2),
            ("evaluation_criteria", "unique", 1, 2),
            ("evaluation_criteria", "unique", 2, 2),
            ("evaluations", "unique", 7, 2),
            ("evaluations", "unique", 8, 2),
        ],
    )


def test_score_range_is_inclusive_and_configurable(spark):
    data = dataset(spark, evaluations=make_ratings({1: [0.9, 1, 10, 10.1, None]}))
    assert sorted(
        collect_tuples(audits.out_of_range_scores(data), "evaluation_id")
    ) == [(1,), (4,)]
    assert audits.out_of_range_scores(data, low=0.9, high=9.9).count() == 2


def test_prompt_variants_differ_in_case_or_whitespace_and_exclude_exact_duplicates(
    spark,
):
    texts = [
        "Été chaud",
        "été\t CHAUD\N{NO-BREAK SPACE}",
        "Été chaud",
        "étéchaud",
        "",
        "\n",
    ]
    data = dataset(spark, prompts=[(n, text, "code") for n, text in enumerate(texts)])
    assert sorted(collect_tuples(plausibility.prompt_variants(data))) == [
        (1, 0),
        (5, 4),
    ]
