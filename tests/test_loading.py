"""Tests that loads quarantine invalid rows, publish atomically and are idempotent."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from scorewright import Store, load_tables, schema
from scorewright.operators.loader import RejectedRowsError, extend_store
from scorewright.plans import loading
from tests.support import (
    assert_same_rows,
    with_sequential_ids,
    collect_tuples,
    write_tables,
)

EARLY, NOON, LATE = (datetime(2026, 1, 5, hour) for hour in (8, 12, 16))

STORED_ROWS = {
    "llm_models": [(1, "alpha")],
    "prompts": [(10, "first", "code", "easy")],
    "ai_responses": [(20, 10, 1, "answer")],
    "evaluators": [(30, "ann", "human"), (31, "bo", "expert")],
    "evaluation_criteria": [(1, "truth"), (2, "tone")],
    "evaluations": [(40, 20, 30, 1, 8, "stored", NOON)],
}
FEED_ROWS = {
    "incoming_evaluators": [(1, "human", "cy"), (2, "robot", "dee")],
    "incoming_prompts": [
        (5, "second", "code"),
        (5, "second", "code"),
        (6, None, "code"),
    ],
    # The second response references prompt 11, which does not exist until this load creates it.
    "incoming_responses": [(1, 10, 1, "again"), (2, 11, 1, "too soon")],
    "incoming_evaluations": [
        (1, 20, 30, 1, 2, "already stored", LATE),
        (2, 20, 31, 1, 10.05, "too high", LATE),
        (3, 20, 31, 1, 0.95, "first valid", EARLY),
        (4, 20, 31, 1, 5, "later", NOON),
        (5, 20, 31, 2, 5, "undated", None),
    ],
}


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "in", **STORED_ROWS, **FEED_ROWS)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def read_store_contents(spark, store_dir):
    store = Store(spark, store_dir)
    return {
        name: sorted(collect_tuples(store.table(name)), key=repr)
        for name in store.tables
    }


def test_initial_load_cascades_rejections_and_records_reasons(spark, tmp_path, out):
    tables = STORED_ROWS | {
        "prompts": [
            (10, "a", "Code "),
            (11, "b", "x", "tricky"),
            (12, "c", "x"),
            (12, "d", "x"),
        ],
        "ai_responses": [
            (20, 10, 1, "kept"),
            (21, 11, 1, "child"),
            (None, 10, 1, "no id"),
        ],
        "evaluations": with_sequential_ids(
            [(20, 30, 1, 8), (21, 30, 1, 8), (20, 31, 1, 0.9), (20, 30, 1, 6)]
        ),
    }
    data_dir = write_tables(tmp_path / "in", **tables)
    with pytest.raises(RejectedRowsError):
        loading.initial_load(spark, data_dir, out, strict=True)
    assert Store(spark, out).version == 0

    counts = collect_tuples(loading.initial_load(spark, data_dir, out))
    store = Store(spark, out)
    rejections = [
        (table.name, *row)
        for table in schema.STORED_TABLES
        for row in collect_tuples(
            store.table(f"rejected_{table.name}"), table.key, "broken_rule"
        )
    ]
    assert_same_rows(
        rejections,
        [
            ("prompts", 11, "allowed_values(difficulty_level)"),
            ("prompts", 12, "primary_key(prompt_id)"),
            ("prompts", 12, "primary_key(prompt_id)"),
            ("ai_responses", 21, "foreign_key(prompt_id)"),
            ("ai_responses", None, "not_null(response_id)"),
            ("evaluations", 2, "foreign_key(response_id)"),
            ("evaluations", 3, "range(score)"),
            ("evaluations", 4, "unique(response_id,evaluator_id,criteria_id)"),
        ],
    )
    assert collect_tuples(store.table("model_leaderboard")) == [("alpha", 8.0, 1)]
    assert collect_tuples(store.table("model_criterion_scores")) == [
        ("alpha", "truth", 8.0)
    ]
    assert collect_tuples(store.table("response_rank_in_category")) == [
        ("code", "alpha", 20, 8.0, 1)
    ]

    assert_same_rows(collect_tuples(loading.initial_load(spark, data_dir, out)), counts)
    assert Store(spark, out).version == store.version
    with pytest.raises(FileExistsError):
        loading.initial_load(
            spark, write_tables(tmp_path / "other", **STORED_ROWS), out
        )


def test_strict_load_accepts_valid_data(spark, data_dir, out):
    counts_df = loading.initial_load(spark, data_dir, out, strict=True)
    assert {row.rows_rejected for row in counts_df.collect()} == {0}


def test_bulk_load_recovers_from_interruption_and_is_idempotent(
    spark, data_dir, out, monkeypatch
):
    original_publish = Store.publish

    def fail_on_append(self, replace=None, append=None, notes=None):
        if append:
            raise InterruptedError
        original_publish(self, replace, append, notes)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "publish", fail_on_append)
        loading.bulk_load(spark, data_dir, out)
    assert {
        name: len(rows) for name, rows in read_store_contents(spark, out).items()
    } == {name: len(rows) for name, rows in STORED_ROWS.items()}

    assert_same_rows(
        collect_tuples(loading.bulk_load(spark, data_dir, out, load_time=LATE)),
        [
            ("evaluators", 2, 1, 0, 1, 3),
            ("prompts", 1, 1, 0, 1, 2),
            ("ai_responses", 1, 1, 0, 1, 2),
            ("evaluations", 1, 1, 2, 2, 3),
        ],
    )
    loaded = read_store_contents(spark, out)
    assert loaded["evaluators"][2] == (32, "cy", "human", None)
    assert loaded["prompts"][1] == (11, "second", "code", None, LATE)
    assert loaded["ai_responses"][1] == (21, 10, 1, "again", None, None, None)
    assert loaded["evaluations"][1] == (
        41,
        20,
        31,
        1,
        Decimal("1.0"),
        "first valid",
        EARLY,
    )
    assert [row[-2:] for row in loaded["rejected_incoming_responses"]] == [
        ("unknown_prompt", "foreign_key(prompt_id)")
    ]

    rerun_df = loading.bulk_load(spark, data_dir, out)
    assert set(collect_tuples(rerun_df, "rows_inserted", "rows_rejected")) == {(0, 0)}
    assert read_store_contents(spark, out) == loaded


def test_overlapping_batch_inserts_only_new_submissions(spark, data_dir, out, tmp_path):
    loading.load_prompt_batch(spark, data_dir, out)
    next_batch_dir = write_tables(
        tmp_path / "later", incoming_prompts=[(5, "second", "code"), (7, "", "")]
    )
    min_created_at = datetime.now().replace(year=datetime.now().year - 1, day=1)
    loaded_df = loading.load_prompt_batch(spark, next_batch_dir, out, load_time=None)
    assert sorted(collect_tuples(loaded_df, "submission_id", "prompt_id")) == [
        (5, 11),
        (7, 12),
    ]
    assert loaded_df.filter("submission_id = 7").first().created_at > min_created_at


def test_score_corrections_upsert_latest_record_and_are_idempotent(
    spark, data_dir, out
):
    merged_df = loading.merge_score_corrections(spark, data_dir, out)
    assert sorted(collect_tuples(merged_df, "evaluation_id", "comments", "action")) == [
        (40, "already stored", "updated"),
        (41, "later", "inserted"),
    ]
    after_first_merge = read_store_contents(spark, out)
    assert [(row[0], row[-2]) for row in after_first_merge["ignored_corrections"]] == [
        (2, "out_of_range"),
        (5, "undated"),
    ]
    rerun_df = loading.merge_score_corrections(spark, data_dir, out)
    assert set(collect_tuples(rerun_df, "action")) == {("kept",)}
    assert read_store_contents(spark, out) == after_first_merge
    assert collect_tuples(
        Store(spark, out, version=1).table("evaluations"), "comments"
    ) == [("stored",)]


def test_adding_model_and_criterion_reprocesses_rejected_rows(spark, tmp_path, out):
    tables = STORED_ROWS | {
        "ai_responses": [
            (20, 10, 1, "answer"),
            (21, 10, 2, "early"),
            (22, 10, 3, "never"),
        ],
        "evaluations": with_sequential_ids(
            [(20, 30, 1, 8), (21, 30, 1, 9), (21, 30, 3, 10), (21, 99, 1, 1)]
        ),
        "incoming_responses": [(1, 10, 1, "accepted"), (2, 10, 2, "sent early")] * 2,
        "incoming_evaluations": [
            (1, 21, 31, 1, 9.5),
            (2, 21, 30, 1, 1),
            (3, 21, 31, 4, 1),
        ],
    }
    data_dir = write_tables(tmp_path / "in", **tables)
    loading.initial_load(spark, data_dir, out)
    loading.bulk_load(spark, data_dir, out)
    additions_dir = write_tables(
        tmp_path / "new",
        llm_models=[(1, "usurper"), (2, "beta")],
        evaluation_criteria=[(0, "truth"), (2, "tone"), (3, "wit")],
    )
    ranking = collect_tuples(loading.extend_store(spark, additions_dir, out))
    assert ranking == [("beta", 9.5, 3), ("alpha", 8.0, 1)]

    store = Store(spark, out)
    response_texts = collect_tuples(
        store.table("ai_responses"), "response_id", "response_text"
    )
    assert sorted(response_texts) == [
        (20, "answer"),
        (21, "early"),
        (23, "accepted"),
        (24, "sent early"),
    ]
    rejections = [
        (table.name, *row)
        for table in schema.STORED_TABLES + schema.FEEDS
        for row in collect_tuples(
            store.table(f"rejected_{table.name}"), table.key, "broken_rule"
        )
    ]
    assert_same_rows(
        rejections,
        [
            ("llm_models", 1, "primary_key(model_id)"),
            ("ai_responses", 22, "foreign_key(model_id)"),
            ("evaluation_criteria", 0, "unique(criteria_name)"),
            ("evaluations", 4, "foreign_key(evaluator_id)"),
            ("incoming_evaluations", 3, "foreign_key(criteria_id)"),
        ],
    )

    version = store.version
    additions = load_tables(spark, additions_dir)
    extend_store(
        store,
        {"llm_models": additions.models, "evaluation_criteria": additions.criteria},
    )
    assert Store(spark, out).version == version
