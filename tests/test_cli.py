"""Check that the CLI exposes every job and forwards its options."""

from __future__ import annotations

from datetime import datetime

import pytest

from scorewright.cli import build_parser, main, sql
from scorewright.plans.catalog import all_jobs
from scorewright.plans.sql import get_statement, list_statement_names
from tests.support import (
    assert_same_rows,
    dataset,
    make_ratings,
    sql_rows,
    collect_tuples,
)


def test_every_job_has_a_command_with_help():
    assert set(list_statement_names()) <= all_jobs().keys()
    help_text = build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


def test_options_are_parsed_by_parameter_type():
    parse = build_parser().parse_args
    assert parse(["analysis_run", "in", "--sections", "2", "5"]).sections == [2, 5]
    assert parse(["initial_load", "in", "--strict"]).strict
    assert parse(["load_prompt_batch", "in"]).load_time is None
    assert parse(
        ["bulk_load", "in", "--load-time", "2026-03-01"]
    ).load_time == datetime(2026, 3, 1)
    with pytest.raises(SystemExit):
        parse(["export_csv", "in"])


def test_sql_command_reads_job_output_tables(spark, awkward_dir, tmp_path, capsys):
    main(
        ["validate_dataset", awkward_dir, "--output-dir", str(tmp_path), "--show", "0"]
    )
    main(["sql", str(tmp_path), "--query", "SELECT max(score) FROM score_out_of_range"])
    assert "99.9" in capsys.readouterr().out


def test_follow_command_processes_available_files(spark, tmp_path, capsys):
    incoming_df = dataset(spark, evaluations=make_ratings({4711: [1, 9]})).evaluations
    incoming_df.write.parquet(str(tmp_path / "evaluations"))
    dir_args = ["--arrivals", str(tmp_path), "--output-dir", str(tmp_path / "out")]
    main(["follow", str(tmp_path), "--stream", "disagreement_queue", *dir_args])
    assert "4711" in capsys.readouterr().out


def test_summary_view_on_raw_data_uses_cleaned_tables(spark, awkward_dir):
    rows = collect_tuples(
        sql(spark, awkward_dir, "SELECT * FROM model_performance_summary")
    )
    assert_same_rows(
        rows, sql_rows(awkward_dir, get_statement("model_performance_summary"))
    )
