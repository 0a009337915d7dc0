"""Streaming jobs update their tables incrementally and do not double count after a failure."""

from __future__ import annotations

import os
import re
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from scorewright import Store, cli
from scorewright.plans.loading import load_prompt_batch
from scorewright.streaming import changelog, loads, monitors
from scorewright.streaming.queues import DisagreementQueue, OverdueResponses
from scorewright.streaming.replay import replay
from tests.awkward_data import build_edge_case_tables
from tests.support import (
    make_arrow_table,
    get_explain_plan,
    make_ratings,
    collect_tuples,
    write_tables,
)

START = datetime(2025, 3, 5)


def write_stream_file(base_dir, table_name, rows):
    (base_dir / table_name).mkdir(parents=True, exist_ok=True)
    file_index = len(list((base_dir / table_name).iterdir()))
    pq.write_table(
        make_arrow_table(table_name.removesuffix(".parquet"), rows),
        base_dir / table_name / f"{file_index}.pq",
    )


def run_until_caught_up(spark, job_class, base_dir, data_dir=""):
    """Start a new job instance to simulate a restart, and process all available input."""
    job = job_class(Store(spark, str(base_dir / "out")), data_dir)
    job.start(str(base_dir), state_partitions=2).awaitTermination()
    return job


def read_published_rows(job):
    """Return the job's sorted rows, asserting that a reopened store and the sql command match."""
    spark, root = job.store.spark, job.store.root
    rows = sorted(collect_tuples(job.result()))
    assert sorted(collect_tuples(Store(spark, root).table(job.name))) == rows
    assert (
        sorted(collect_tuples(cli.sql(spark, root, f"SELECT * FROM {job.name}")))
        == rows
    )
    return rows


def test_disagreement_queue_adds_and_removes_responses_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changelog, "COMPACT_AFTER", 2)
    write_stream_file(tmp_path, "evaluations", [])
    job = DisagreementQueue(Store(spark, str(tmp_path / "out")), "")
    original_conf = spark.conf.getAll
    query = job.start(str(tmp_path), interval="0 seconds", state_partitions=2)
    assert spark.conf.getAll == original_conf

    def process_batch(*ratings):
        write_stream_file(
            tmp_path / "staged",
            "evaluations",
            [
                (0, response_id, evaluator_id, 1, score)
                for response_id, evaluator_id, score in ratings
            ],
        )
        (staged_file,) = (tmp_path / "staged" / "evaluations").iterdir()
        staged_file.rename(tmp_path / "evaluations" / f"batch {job.store.version}.pq")
        query.processAllAvailable()
        return read_published_rows(job)

    try:
        query.processAllAvailable()
        assert process_batch((1, 1, 2), (1, 2, 6), (2, 1, 1), (2, 1, 9)) == [
            (1, 2.83, 2)
        ]
        assert process_batch((1, 3, 4), (2, 2, None)) == [(1, 2.0, 3), (2, 5.66, 2)]
        assert process_batch((1, 3, 4)) == [(2, 5.66, 2)]
        assert process_batch((3, 1, 5)) == [(2, 5.66, 2)]
    finally:
        query.stop()
    assert len(job.store.tables[f"{job.name}_log"].folders) == 2
    assert job.store.table(f"{job.name}_log").filter("response_id = 3").isEmpty()


def test_late_arriving_rating_within_deadline_retracts_overdue_response(
    spark, tmp_path
):
    def process_batch(response_ids, rating_times):
        write_stream_file(
            tmp_path,
            "ai_responses",
            [(response_id, 1, 9, "", 1, 1, START) for response_id in response_ids],
        )
        write_stream_file(
            tmp_path,
            "evaluations",
            [
                (0, response_id, 1, 1, None, None, rated_at)
                for response_id, rated_at in rating_times.items()
            ],
        )
        return read_published_rows(
            run_until_caught_up(spark, OverdueResponses, tmp_path)
        )

    deadline = START + timedelta(days=7)
    past_deadline = deadline + timedelta(microseconds=1)
    assert process_batch([1, 2], {3: deadline}) == []
    assert process_batch([3], {2: past_deadline}) == [
        (1, 9, deadline, None),
        (2, 9, deadline, past_deadline),
    ]
    assert process_batch([], {1: deadline}) == [(2, 9, deadline, past_deadline)]


def test_processes_file_with_old_modification_time(spark, tmp_path):
    write_stream_file(tmp_path, "evaluations", make_ratings({1: [1, 9]}))
    run_until_caught_up(spark, DisagreementQueue, tmp_path)
    write_stream_file(tmp_path, "evaluations", make_ratings({2: [1, 9]}))
    os.utime(tmp_path / "evaluations" / "1.pq", (10**9, 10**9))
    assert run_until_caught_up(spark, DisagreementQueue, tmp_path).result().count() == 2


def test_replay_reads_multiple_files_in_place_and_is_idempotent(spark, tmp_path):
    for response_id in range(6):
        write_stream_file(
            tmp_path / "in", "evaluations.parquet", make_ratings({response_id: [1, 9]})
        )

    def run_replay():
        job = DisagreementQueue(
            Store(spark, str(tmp_path / "out")), str(tmp_path / "in")
        )
        return replay(job).count(), job.store.notes[f"{job.name} batch"]

    assert run_replay() == run_replay() == (6, 2)
    assert not (tmp_path / "out" / "_arrivals").exists()
    write_stream_file(tmp_path / "in", "evaluations.parquet", [])
    with pytest.raises(ValueError, match="other input"):
        run_replay()


@pytest.mark.parametrize(
    "job_class",
    [
        loads.EvaluationLoad,
        loads.PromptLoad,
        monitors.CategoryRanking,
        monitors.DailyScores,
    ],
    ids=lambda job_class: job_class.name,
)
def test_micro_batch_avoids_source_table_scans_and_pushes_down_key_range(
    big_spark, awkward_dir, tmp_path, monkeypatch, job_class
):
    plans = []
    original_write = job_class.write
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append(get_explain_plan(writer._df))
        original_parquet(writer, path)

    def write_with_plan_capture(job, batch_df):
        monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
        return original_write(job, batch_df)

    monkeypatch.setattr(job_class, "write", write_with_plan_capture)
    (table,) = job_class.streams
    write_stream_file(tmp_path, table.name, build_edge_case_tables()[table.name][:20])
    run_until_caught_up(big_spark, job_class, tmp_path, awkward_dir)
    assert plans and not re.search(
        r"/(prompts|ai_responses|evaluations)\.parquet", "".join(plans)
    )
    if "response_id" in table.columns:
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(response_id", "".join(plans)
        )


def test_prompt_load_deduplicates_against_batch_loaded_prompts_after_restart(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "in", incoming_prompts=[(2, "by hand", "code")])
    write_stream_file(tmp_path, "incoming_prompts", [(1, "streamed", "code")])
    run_until_caught_up(spark, loads.PromptLoad, tmp_path, data_dir)
    load_prompt_batch(spark, data_dir, str(tmp_path / "out"))
    write_stream_file(
        tmp_path, "incoming_prompts", [(3, "by hand", "code"), (4, "streamed", "code")]
    )
    job = run_until_caught_up(spark, loads.PromptLoad, tmp_path, data_dir)
    assert sorted(collect_tuples(job.result(), "submission_id")) == [(1,), (2,)]
