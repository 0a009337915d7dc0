"""Tests that reports sharing a single scan of the ratings match their standalone results."""

from __future__ import annotations

import pytest

from scorewright import Store
from scorewright.operators import audits, facts, skew
from scorewright.plans import loading, runs
from scorewright.plans.sql import get_statement
from scorewright.reports import models
from tests.support import (
    assert_same_rows,
    dataset,
    get_explain_plan,
    make_ratings,
    sql_rows,
    collect_tuples,
)

# Synthetic rows covering null, duplicate and orphaned IDs across the tables.
EDGE_CASE_TABLES = {
    "llm_models": [(1, "alpha"), (2, "beta"), (2, "beta"), (3, None), (None, "gamma")],
    "prompts": [
        (1, "a", "code"),
        (2, "b", " Math"),
        (2, "c", "prose"),
        (3, None),
        (None, "d"),
    ],
    "ai_responses": [
        *[
            (1, 1, 1),
            (2, 2, 2),
            (2, 2, 2),
            (3, 3, 3),
            (4, 9, 1),
            (5, 1, 9),
            (6, None, None),
        ],
        *[(7, 1, 2), (8, 2, 1), (8, 2, 1), (None, 1, 1)],
    ],
    "evaluation_criteria": [(1, "truth")],
    "evaluations": make_ratings(
        {
            1: [4, 7.5] * 20,
            2: [9, None],
            3: [2],
            4: [6],
            5: [3],
            6: [8],
            7: [None],
            9: [5],
        }
        | {None: [1]}
    ),
}


@pytest.mark.parametrize("tables", [EDGE_CASE_TABLES, {}], ids=["odd", "empty"])
def test_shared_totals_preserve_report_results(big_spark, tables):
    baseline = dataset(big_spark, **tables)
    with_totals = facts.precompute_shared_totals(baseline)
    assert facts.SHARED_TOTALS in with_totals.precomputed and not baseline.precomputed
    final_reports = [models.category_totals, audits.unevaluated_responses]
    for report in [*loading.STARTER_REPORTS.values(), *final_reports]:
        actual_df = report(with_totals)
        expected_df = report(baseline)
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(collect_tuples(actual_df), collect_tuples(expected_df))


def test_hot_response_key_is_salted_without_sampling_ratings(big_spark, monkeypatch):
    with_totals = facts.precompute_shared_totals(dataset(big_spark, **EDGE_CASE_TABLES))
    monkeypatch.setattr(skew, "hot_keys", lambda *_: {})
    assert "_salt" in get_explain_plan(models.model_criterion_scores(with_totals))


def test_only_reports_needing_row_level_ratings_scan_evaluations(
    big_spark, awkward_dir, tmp_path, monkeypatch
):
    original_write_all = Store.write_all
    evaluation_readers = set()

    def spy_write_all(store, tables):
        for name, df in tables.items():
            if any("/evaluations/" in path for path in df.inputFiles()):
                evaluation_readers.add(name)
        return original_write_all(store, tables)

    monkeypatch.setattr(Store, "write_all", spy_write_all)
    ranking_df = runs.end_to_end_run(big_spark, awkward_dir, str(tmp_path))
    assert evaluation_readers == {"model_criterion_scores", "score_out_of_range"}
    assert_same_rows(
        collect_tuples(ranking_df),
        sql_rows(awkward_dir, get_statement("end_to_end_run")),
    )
