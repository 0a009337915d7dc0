"""Tests for deduplication, cascading deletes and resuming an interrupted cleaning run."""

from __future__ import annotations

import pytest

from scorewright import Store, clean, load_tables, schema
from scorewright.operators import audits
from scorewright.plans.cleaning import clean_dataset, write_cleaned
from scorewright.plans.sql import get_statement
from scorewright.sources.store import MissingTableError
from scorewright.workspace import scratch_space
from tests.support import (
    arrow_rows,
    assert_same_rows,
    dataset,
    make_ratings,
    sql_rows,
    collect_tuples,
    write_tables,
)


def test_removes_only_exact_duplicates_and_cascades_to_child_rows(spark):
    texts = {3: "same", 1: "same", 2: "same", 4: "Same", 5: "same "}
    cleaned = clean(
        dataset(
            spark,
            prompts=[(prompt_id, text, "code") for prompt_id, text in texts.items()],
            ai_responses=[
                (10 + prompt_id, prompt_id, 1, "text") for prompt_id in (1, 2, 3, 4, 9)
            ],
            evaluations=make_ratings(
                {response_id: [5] for response_id in (11, 12, 13, 19, 77)}
            ),
        )
    )
    assert sorted(collect_tuples(cleaned.prompts, "prompt_id")) == [(1,), (4,), (5,)]
    assert sorted(collect_tuples(cleaned.responses, "response_id")) == [
        (11,),
        (14,),
        (19,),
    ]
    assert sorted(collect_tuples(cleaned.evaluations, "response_id")) == [
        (11,),
        (19,),
        (77,),
    ]
    assert collect_tuples(audits.orphan_responses(cleaned), "response_id") == [(19,)]


def test_cleaning_creates_no_orphans_and_is_idempotent(spark, awkward_dir, tmp_path):
    cleaned_dir = str(tmp_path / "once")
    clean_dataset(spark, awkward_dir, cleaned_dir)
    orphans_before, orphans_after = (
        set(collect_tuples(audits.check_foreign_keys(load_tables(spark, data_dir))))
        for data_dir in (awkward_dir, cleaned_dir)
    )
    assert orphans_after and orphans_after <= orphans_before
    rerun_report_df = clean_dataset(spark, cleaned_dir, str(tmp_path / "twice"))
    assert set(collect_tuples(rerun_report_df, "rows_deleted", "rows_changed")) == {
        (0, 0)
    }


def test_restart_reuses_completed_tables_and_ignores_partial_output(
    spark, awkward_dir, tmp_path
):
    interrupted_store = Store(spark, str(tmp_path))
    write_cleaned(interrupted_store, awkward_dir, stop_after=schema.EVALUATIONS)
    interrupted_store.write(
        "ai_responses", load_tables(spark, awkward_dir).responses.limit(3)
    )
    with pytest.raises(MissingTableError):
        load_tables(spark, str(tmp_path), require=[schema.EVALUATIONS])

    write_cleaned(Store(spark, str(tmp_path)), awkward_dir)
    assert len(list((tmp_path / "evaluations").iterdir())) == 1
    published = load_tables(spark, str(tmp_path), require=schema.STORED_TABLES)
    for name in ("prompts", "responses", "evaluations"):
        rows = arrow_rows(getattr(published, name).toArrow())
        assert_same_rows(rows, sql_rows(awkward_dir, get_statement(f"cleaned_{name}")))


def test_restart_recomputes_when_input_changes(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", evaluations=make_ratings({1: [5]}))
    output_dir = str(tmp_path / "out")
    write_cleaned(Store(spark, output_dir), data_dir, stop_after=schema.EVALUATIONS)
    write_tables(tmp_path / "in", evaluations=make_ratings({1: [5, 6, 7]}))
    write_cleaned(Store(spark, output_dir), data_dir)
    assert load_tables(spark, output_dir).evaluations.count() == 3


def test_cleaned_dataset_is_readable_after_scratch_space_cleanup(
    big_spark, awkward_dir
):
    cleaned = clean(load_tables(big_spark, awkward_dir))
    with scratch_space(big_spark):
        row_count = cleaned.evaluations.count()
    assert cleaned.evaluations.count() == row_count


def test_cleaning_rejects_input_dir_as_output_dir(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    with pytest.raises(ValueError, match="another output folder"):
        clean_dataset(spark, data_dir, data_dir)
