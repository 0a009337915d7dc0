"""Tests that pipeline runs write correct reports and skip completed stages on restart."""

from __future__ import annotations

import pytest

from scorewright import Store, schema
from scorewright.plans import dashboards, loading, runs
from scorewright.plans.sql import get_statement, list_statement_names
from scorewright.reports import models
from scorewright.reports.summary import SUMMARY_VIEW
from tests.support import (
    arrow_rows,
    assert_same_rows,
    make_ratings,
    sql_rows,
    collect_tuples,
    write_tables,
)


def interrupt(*_):
    raise InterruptedError


def test_analysis_run_completes_all_reports_after_partial_and_interrupted_runs(
    spark, awkward_dir, tmp_path, monkeypatch
):
    out = str(tmp_path)
    single_section_df = runs.analysis_run(spark, awkward_dir, out, sections=[10])
    assert collect_tuples(single_section_df, "section", "report") == [
        (10, SUMMARY_VIEW),
        (10, "summary_page"),
    ]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(runs.SECTIONS, 6, {"above_average_responses": interrupt})
        runs.analysis_run(spark, awkward_dir, out)
    completed_reports = Store(spark, f"{out}/reports").tables
    assert (
        "weak_model_categories" in completed_reports
        and "response_quality_tiers" not in completed_reports
    )

    new_session = spark.newSession()
    assert runs.analysis_run(new_session, awkward_dir, out).count() == 17
    report_store = Store(spark, f"{out}/reports")
    assert {
        name: report_store.tables[name] for name in completed_reports
    } == completed_reports
    assert (
        new_session.table(SUMMARY_VIEW).count()
        == report_store.table(SUMMARY_VIEW).count()
    )
    for name in report_store.tables.keys() & set(list_statement_names()):
        rows = arrow_rows(report_store.table(name).toArrow())
        assert_same_rows(rows, sql_rows(awkward_dir, get_statement(name)))


def test_analysis_run_rejects_unknown_section(spark, awkward_dir):
    with pytest.raises(ValueError, match="Choose sections"):
        runs.analysis_run(spark, awkward_dir, sections=[11])


def test_end_to_end_run_skips_completed_stages_on_restart(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def get_stage_versions():
        return [
            Store(spark, f"{tmp_path}/{stage}").version
            for stage in ("store", "cleaned")
        ]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(models, "rank_totals", interrupt)
        runs.end_to_end_run(spark, awkward_dir, str(tmp_path))
    versions_before = get_stage_versions()
    ranking_df = runs.end_to_end_run(spark, awkward_dir, str(tmp_path))
    assert get_stage_versions() == versions_before
    assert_same_rows(
        collect_tuples(ranking_df),
        sql_rows(awkward_dir, get_statement("end_to_end_run")),
    )

    cleaned = Store(spark, f"{tmp_path}/cleaned").dataset()
    assert (
        sum(row.num_evaluations for row in ranking_df.collect())
        == cleaned.evaluations.count()
    )
    assert Store(spark, f"{tmp_path}/reports").table("orphan_response").isEmpty()
    rejected_tables = {
        f"rejected_{table.name}" for table in schema.STORED_TABLES + schema.FEEDS
    }
    assert rejected_tables <= Store(spark, f"{tmp_path}/store").tables.keys()


def test_summary_refresh_is_incremental_and_rebuilds_after_corrections(spark, tmp_path):
    def write_inputs(stored_score, incoming_rows):
        return write_tables(
            tmp_path / "in",
            llm_models=[(1, "alpha")],
            prompts=[(1, "text", "code")],
            ai_responses=[(1, 1, 1, "")],
            evaluators=[(1, "ann"), (2, "bo"), (3, "cy")],
            evaluation_criteria=[(1, "truth")],
            evaluations=make_ratings({1: [stored_score]}),
            incoming_evaluations=incoming_rows,
        )

    def refresh(data_dir):
        summary_df = dashboards.refresh_summary(spark, data_dir, out)
        return collect_tuples(summary_df, "avg_score", "num_evaluations")

    out = str(tmp_path / "out")
    data_dir = write_inputs(2, [(1, 1, 2, 1, 4)])
    assert refresh(data_dir) == refresh(data_dir) == [(3.0, 2)]
    # Overwrite the stored score outside the Store API to verify that it is not read again.
    assert refresh(write_inputs(8, [(2, 1, 3, 1, 9)])) == [(5.0, 3)]
    loading.merge_score_corrections(spark, data_dir, out)
    assert refresh(data_dir) == [(7.0, 3)]
