"""Streaming queues of responses that need review. The state per response has a fixed size."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright import schema
from scorewright.functions.columns import named_exprs
from scorewright.functions.dates import timestamp_literal
from scorewright.functions.scores import rounded_stddev, score_totals
from scorewright.operators.rows import union_by_name
from scorewright.streaming.changelog import ChangeLog
from scorewright.streaming.job import StreamJob, BatchUpdate
from scorewright.workspace import materialize

# Arrow batches hold 10,000 rows by default.
BATCHES_PER_DEDUP_GROUP = 100


class ResponseQueue(StreamJob):
    """Base class for jobs that upsert and delete rows in a table keyed by response ID."""

    @property
    def queue(self) -> ChangeLog:
        return ChangeLog(self.store, self.name, "response_id")

    def result(self) -> DataFrame:
        return self.store.table(self.name)


class DisagreementQueue(ResponseQueue):
    """Track responses whose evaluator disagreement is currently at or above the threshold."""

    name = "disagreement_queue"
    streams = (schema.EVALUATIONS.only("response_id", "evaluator_id", "score"),)
    threshold = 2

    def prepare(self, ratings_df: DataFrame) -> DataFrame:
        # Streaming does not support distinct aggregations, so deduplicate first and then count.
        evaluators_df = _deduplicate_within_partitions(
            ratings_df.select("response_id", "evaluator_id")
        ).dropDuplicates()
        events_df = union_by_name(
            [ratings_df.select("response_id", "score"), evaluators_df]
        )
        totals_df = events_df.groupBy("response_id").agg(
            *score_totals(squares=True),
            *named_exprs(num_evaluators="count(evaluator_id)"),
        )
        disagreement_expr = f"{rounded_stddev()} AS score_disagreement"
        return totals_df.selectExpr("response_id", disagreement_expr, "num_evaluators")

    def write(self, batch_df: DataFrame) -> BatchUpdate:
        has_disagreement = (
            f"num_evaluators > 1 AND score_disagreement >= {self.threshold}"
        )
        return self.queue.revise(materialize(batch_df), listed=has_disagreement)


class OverdueResponses(ResponseQueue):
    """Track responses not rated by their deadline, using the latest rating's event time as now.

    A stream-stream join would buffer every rating and could not retract a response when an on-time
    rating arrives late. Instead, both streams are aggregated into one state row per response.
    """

    name = "overdue_responses"
    streams = (
        schema.RESPONSES.only("response_id", "model_id", "generated_at"),
        schema.EVALUATIONS.only("response_id", "evaluated_at"),
    )
    allowance = "INTERVAL 168 HOURS"

    def prepare(self, responses_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
        deadlines_df = responses_df.filter("generated_at IS NOT NULL").selectExpr(
            "response_id", "model_id", f"generated_at + {self.allowance} AS due_at"
        )
        rating_times_df = ratings_df.filter("evaluated_at IS NOT NULL").select(
            "response_id", "evaluated_at"
        )
        agg_exprs = named_exprs(
            model_id="max(model_id)",
            due_at="max(due_at)",
            first_evaluated_at="min(evaluated_at)",
            last_evaluated_at="max(evaluated_at)",
        )
        return (
            union_by_name([deadlines_df, rating_times_df])
            .groupBy("response_id")
            .agg(*agg_exprs)
        )

    def write(self, batch_df: DataFrame) -> BatchUpdate:
        batch_df = materialize(batch_df)
        (batch_max_time,) = batch_df.agg(F.max("last_evaluated_at")).first()
        max_event_time = max(self.clock, batch_max_time or datetime.min)
        update = self.queue.revise(
            batch_df.drop("last_evaluated_at"),
            listed="coalesce(first_evaluated_at > due_at, due_at IS NOT NULL)",
            shown=f"due_at < {timestamp_literal(max_event_time)}",
        )
        update.notes = {"clock": max_event_time.isoformat()}
        return update

    @property
    def clock(self) -> datetime:
        return datetime.fromisoformat(
            self.store.notes.get("clock", datetime.min.isoformat())
        )


def _deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Deduplicate map-side so that ``dropDuplicates`` shuffles fewer rows for hot keys."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_DEDUP_GROUP)):
            table = pa.Table.from_batches(chunk)
            yield from table.group_by(table.column_names, False).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
