"""Backfills for the streaming jobs. Each replays a data directory and returns the final table.

To process live data, call ``start`` on the job instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.sources.store import Store
from scorewright.streaming.job import StreamJob
from scorewright.streaming.loads import EvaluationLoad, PromptLoad
from scorewright.streaming.monitors import CategoryRanking, DailyScores, ResponseHealth
from scorewright.streaming.queues import DisagreementQueue, OverdueResponses
from scorewright.streaming.replay import replay
from scorewright.workspace import scratch_space

STREAM_JOBS = (
    EvaluationLoad,
    PromptLoad,
    CategoryRanking,
    DailyScores,
    ResponseHealth,
    DisagreementQueue,
    OverdueResponses,
)


def _backfill(
    job: type[StreamJob], spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    with scratch_space(spark):
        return replay(job(Store.for_output(spark, output_dir, job.name), data_dir))


def stream_load_evaluations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming ratings and insert each new one exactly once."""
    return _backfill(EvaluationLoad, spark, data_dir, output_dir)


def stream_new_prompts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming prompts, deduplicate them by text and insert the new ones."""
    return _backfill(PromptLoad, spark, data_dir, output_dir)


def stream_category_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish the per-category model ranking after each micro-batch of ratings."""
    return _backfill(CategoryRanking, spark, data_dir, output_dir)


def stream_daily_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate submitted scores per model and day, updating past days when data arrives late."""
    return _backfill(DailyScores, spark, data_dir, output_dir)


def stream_response_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track latency and incomplete responses per model over 24-hour sliding windows."""
    return _backfill(ResponseHealth, spark, data_dir, output_dir)


def stream_disagreement_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a queue of responses with high evaluator disagreement."""
    return _backfill(DisagreementQueue, spark, data_dir, output_dir)


def stream_overdue_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a list of responses that were not rated within a week."""
    return _backfill(OverdueResponses, spark, data_dir, output_dir)
