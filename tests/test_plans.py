"""Tests that query plans scale: join strategy, column pruning and predicate pushdown."""

from __future__ import annotations

import re

import pytest

from scorewright import clean, load_tables
from scorewright.operators.audits import incomplete_responses, validate
from scorewright.plans import audits, reports
from scorewright.plans.catalog import all_jobs
from scorewright.reports.latency import approx_latency_percentiles
from scorewright.reports.trends import difficulty_trend
from tests.support import get_explain_plan

TEXT_READING_REPORTS = {"table_preview", "repeated_responses", "response_details"}
REPORTS = {
    name: job for name, job in all_jobs().items() if job.__module__ == reports.__name__
}


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_row_udfs_and_prune_text_columns(
    spark, awkward_dir, name
):
    plan = get_explain_plan(REPORTS[name](spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    if name not in TEXT_READING_REPORTS:
        assert not get_scanned_columns(plan) & {"response_text", "comments"}


@pytest.mark.parametrize(
    "name", ["model_rank_in_category", "model_leaderboard", "difficulty_trend"]
)
def test_salted_joins_prune_columns_and_preaggregate_ratings(
    big_spark, awkward_dir, name
):
    plan = get_explain_plan(REPORTS[name](big_spark, awkward_dir))
    assert "SPARK_PARTITION_ID" in plan
    assert not get_scanned_columns(plan) & {
        "response_text",
        "comments",
        "latency_ms",
        "evaluator_id",
    }
    assert re.search(
        r"Keys \[1\]: \[response_id#\d+L\]\nFunctions \[\d\]: \[partial_", plan
    )


def test_audit_filters_are_pushed_down(big_spark, awkward_dir):
    plan = get_explain_plan(audits.out_of_range_scores(big_spark, awkward_dir))
    assert re.search(r"PushedFilters: .*LessThan\(score,1.0\)", plan)


@pytest.mark.parametrize(
    "job", [audits.incomplete_responses, audits.check_foreign_keys]
)
def test_audits_do_not_shuffle_text_columns_with_hot_prompt_key(
    big_spark, awkward_dir, job
):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)",
        get_explain_plan(job(big_spark, awkward_dir)),
    )
    assert shuffle_inputs and not any("_text" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(
    "report, filters",
    [
        (incomplete_responses, ["[IsNull(latency_ms)", "IsNull(response_text)"]),
        (validate, ["[IsNull(latency_ms)", "IsNull(response_text)"]),
        (difficulty_trend, ["IsNotNull(generated_at)"]),
        (approx_latency_percentiles, ["IsNotNull(latency_ms)"]),
    ],
)
def test_response_filters_are_pushed_through_salted_join(
    big_spark, awkward_dir, report, filters
):
    plan = get_explain_plan(report(clean(load_tables(big_spark, awkward_dir))))
    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*)", plan))
    assert all(predicate in pushed_filters for predicate in filters)
