"""Streaming reports. Late rows update their own period, and redelivered rows are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from scorewright import schema
from scorewright.functions.columns import named_exprs, sum_columns
from scorewright.functions.scores import score_totals
from scorewright.operators import facts
from scorewright.operators.audits import INCOMPLETE_RESPONSE
from scorewright.operators.cleaning import clean
from scorewright.operators.ranges import sort_for_pruning, prune_by_id_ranges
from scorewright.operators.rows import merge_totals, union_by_name
from scorewright.operators.skew import join_parent, lookup
from scorewright.reports.models import rank_totals
from scorewright.sources.tables import load_tables
from scorewright.streaming.job import StreamJob, BatchUpdate, deduplicate_stream
from scorewright.workspace import materialize


def _write_lookup_table(responses_df: DataFrame, *label_columns: str) -> DataFrame:
    """Materialize response labels sorted by ID, so that each batch can prune by ID range."""
    return materialize(
        sort_for_pruning(
            responses_df.select("response_id", *label_columns), "response_id"
        )
    )


class CategoryRanking(StreamJob):
    """Incrementally update the model ranking per category as ratings arrive.

    The only state is the committed totals per category and model, which each batch is merged into.
    """

    name = "category_ranking"
    streams = (schema.EVALUATIONS.only("response_id", "score"),)
    keys = ("category", "model_name")
    totals = "category_totals"

    def prepare(self, ratings_df: DataFrame) -> DataFrame:
        labelled_df = facts.labelled_responses(
            clean(load_tables(self.store.spark, self.data_dir))
        )
        self._labels = _write_lookup_table(labelled_df, *self.keys)
        return ratings_df

    def write(self, batch_df: DataFrame) -> BatchUpdate:
        response_totals_df = materialize(
            batch_df.groupBy("response_id").agg(*score_totals())
        )
        (labels_df,) = prune_by_id_ranges(
            response_totals_df, "response_id", self._labels
        )
        totals_df = facts.totals_by(
            join_parent(labels_df, response_totals_df, "response_id"), *self.keys
        )
        if self.totals in self.store.tables:
            totals_df = merge_totals(
                self.store.table(self.totals), totals_df, self.keys
            )
        totals_files = self.store.write(self.totals, totals_df)
        ranking_files = self.store.write(
            self.name, rank_totals(self.store.read(totals_files))
        )
        return BatchUpdate(
            replace={self.totals: totals_files, self.name: ranking_files}
        )

    def result(self) -> DataFrame:
        return self.store.table(self.name)


class DailyScores(StreamJob):
    """Incrementally aggregate submitted scores by model and rating date."""

    name = "daily_scores"
    streams = (schema.INCOMING_EVALUATIONS,)
    keys = ("model_name", "rating_date")
    late_after = "INTERVAL 24 HOURS"

    def prepare(self, submissions_df: DataFrame) -> DataFrame:
        responses_df = facts.named_responses(
            load_tables(self.store.spark, self.data_dir)
        )
        self._models = _write_lookup_table(responses_df, "model_name")
        score_in_range = f"score BETWEEN {schema.MIN_SCORE} AND {schema.MAX_SCORE}"
        valid_df = submissions_df.filter(
            f"evaluated_at IS NOT NULL AND {score_in_range}"
        ).selectExpr(
            "submission_id",
            "response_id",
            "score",
            "date(evaluated_at) AS rating_date",
            f"received_at > evaluated_at + {self.late_after} AS late",
        )
        return deduplicate_stream(valid_df)

    def write(self, batch_df: DataFrame) -> BatchUpdate:
        measures = {
            "num_scores": "count(*)",
            "score_sum": "sum(score)",
            "num_late": "count_if(late)",
        }
        response_totals_df = materialize(
            batch_df.groupBy("response_id", "rating_date").agg(*named_exprs(**measures))
        )
        (models_df,) = prune_by_id_ranges(
            response_totals_df, "response_id", self._models
        )
        daily_df = (
            lookup(response_totals_df, models_df, "response_id")
            .groupBy(*self.keys)
            .agg(*sum_columns(*measures))
        )
        if self.name in self.store.tables:
            daily_df = merge_totals(self.store.table(self.name), daily_df, self.keys)
        daily_df = daily_df.selectExpr(
            "*", "double(score_sum) / num_scores AS mean_score"
        )
        return BatchUpdate(replace={self.name: self.store.write(self.name, daily_df)})

    def result(self) -> DataFrame:
        daily_df = self.store.table(self.name)
        return daily_df.select(*self.keys, "num_scores", "mean_score", "num_late")


class ResponseHealth(StreamJob):
    """Monitor latency and incomplete responses per model version over sliding windows."""

    name = "response_health"
    streams = (schema.INCOMING_RESPONSES,)
    keys = ("model_id", "period_start")
    period, step = "24 hours", "6 hours"

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        valid_df = responses_df.filter(
            "model_id IS NOT NULL AND generated_at IS NOT NULL"
        )
        incomplete_expr = f"{INCOMPLETE_RESPONSE} AS incomplete"
        return deduplicate_stream(
            valid_df.selectExpr(
                "submission_id",
                "model_id",
                "generated_at",
                "latency_ms",
                incomplete_expr,
            )
        )

    def write(self, batch_df: DataFrame) -> BatchUpdate:
        measures = {
            "num_responses": "count(*)",
            "num_incomplete": "count_if(incomplete)",
            "num_timed": "count(latency_ms)",
            "waited_ms": "sum(latency_ms)",
        }
        window_start = window("generated_at", self.period, self.step).start
        windows = batch_df.withColumn("period_start", window_start).groupBy(*self.keys)
        windows = windows.agg(
            *named_exprs(**measures, max_latency_ms="max(latency_ms)")
        )
        if self.name in self.store.tables:
            combined = union_by_name([self.store.table(self.name), windows]).groupBy(
                *self.keys
            )
            windows = combined.agg(
                *sum_columns(*measures),
                *named_exprs(max_latency_ms="max(max_latency_ms)"),
            )
        windows = windows.selectExpr(
            "*", "try_divide(waited_ms, num_timed) AS mean_latency_ms"
        )
        return BatchUpdate(replace={self.name: self.store.write(self.name, windows)})

    def result(self) -> DataFrame:
        metric_columns = (
            "num_responses",
            "num_incomplete",
            "mean_latency_ms",
            "max_latency_ms",
        )
        return self.store.table(self.name).select(*self.keys, *metric_columns)
