"""Jobs that create a store and load incoming submissions into it.

A batch job reads its feed from ``data_dir`` and appends to the store at ``output_dir``. Tables
missing from the store are initialized from ``data_dir``, which is never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scorewright import schema
from scorewright.dataset import Dataset
from scorewright.functions.dates import timestamp_literal
from scorewright.operators import facts, ingest, loader
from scorewright.operators.rows import assign_ids, count_rows, union_by_name
from scorewright.operators.skew import join_parent
from scorewright.reports import models, responses
from scorewright.sources.store import Store, TableFiles
from scorewright.sources.tables import (
    register_external_tables,
    load_tables,
    compute_source_fingerprint,
    list_table_names,
)
from scorewright.workspace import run_concurrently, materialize, scratch_space

# Default load timestamp for a batch of prompts: the end of January 2026.
BATCH_CLOSE = datetime(2026, 2, 1)
# Default cutoff: models and criteria count as new from this date onward.
NEW_SINCE = datetime(2025, 6, 1)

STARTER_REPORTS = {
    "model_leaderboard": models.model_leaderboard,
    "model_criterion_scores": models.model_criterion_scores,
    "response_rank_in_category": responses.response_rank_in_category,
}


def create_store(store: Store, data_dir: str, strict: bool = False) -> None:
    """Populate an empty store and write the starter reports. Idempotent for the same input."""
    spark = store.spark
    fingerprint = compute_source_fingerprint(spark, data_dir, schema.STORED_TABLES)
    if store.notes.get("initial_load") != fingerprint:
        source = load_tables(spark, data_dir, require=schema.STORED_TABLES)
        loader.load_initial_tables(
            store, source, strict, notes={"initial_load": fingerprint}
        )
    if not STARTER_REPORTS.keys() <= store.tables.keys():
        _write_starter_reports(store)


def _write_starter_reports(store: Store) -> None:
    with scratch_space(store.spark):
        dataset = facts.precompute_shared_totals(store.dataset())
        store.save({name: report(dataset) for name, report in STARTER_REPORTS.items()})


def initial_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Create a store from the six tables, rejecting invalid rows, and return row counts."""
    store = Store.for_output(spark, output_dir, "store")
    create_store(store, data_dir, strict)
    source = load_tables(spark, data_dir)
    dfs_by_table = {
        table.name: {
            "rows_read": source.table(table.name),
            "rows_rejected": store.table(loader.rejected_table_name(table)),
            "rows_loaded": store.table(table.name),
        }
        for table in schema.STORED_TABLES
    }
    return count_rows(dfs_by_table, "table_name")


def extend_store(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Add models and criteria to a populated store, retry rejected rows, and recompute rankings.

    Both tables are optional in ``data_dir``. Rows that are already stored are skipped.
    """
    store = Store(spark, output_dir)
    source = load_tables(spark, data_dir)
    available_tables = {schema.MODELS.name, schema.CRITERIA.name}.intersection(
        list_table_names(spark, data_dir)
    )
    loader.extend_store(store, {name: source.table(name) for name in available_tables})
    _write_starter_reports(store)
    return store.table("model_leaderboard")


def add_models_and_criteria(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = NEW_SINCE,
) -> DataFrame:
    """Load a store without the new models and criteria, add them, and report each model's gains.

    A model is new if it was released on or after ``since``, and a criterion is new if it has no
    earlier rating. Their responses and ratings are initially rejected, then recovered on retry.
    """
    store = Store.for_output(spark, output_dir, "store")
    source = load_tables(spark, data_dir, require=schema.STORED_TABLES)
    is_new_expr = (
        f"coalesce(release_date >= {timestamp_literal(since)}, false) AS is_new"
    )
    with scratch_space(spark):
        flagged_tables = {
            schema.MODELS.name: source.models.selectExpr("*", is_new_expr),
            schema.CRITERIA.name: materialize(_mark_new_criteria(source, since)),
        }
        old_tables, new_tables = (
            {
                name: df.filter(predicate).drop("is_new")
                for name, df in flagged_tables.items()
            }
            for predicate in ("NOT is_new", "is_new")
        )
        if "first version" not in store.notes:
            initial_notes = {"first version": store.version + 1}
            loader.load_initial_tables(
                store, source.replace(**old_tables), notes=initial_notes
            )
        loader.extend_store(store, new_tables)
        if store.notes.get("ranked version") != store.version:
            baseline = Store(spark, store.root, store.notes["first version"]).dataset()
            ranking_df = models.model_gains(baseline, store.dataset(), is_new_expr)
            store.save(
                {"model_ranking": ranking_df}, {"ranked version": store.version + 1}
            )
    return store.table("model_ranking")


def _mark_new_criteria(source: Dataset, since: datetime) -> DataFrame:
    prior_ratings_df = source.evaluations.filter(
        f"evaluated_at < {timestamp_literal(since)}"
    )
    used_criteria_df = prior_ratings_df.selectExpr(
        "criteria_id", "false AS is_new"
    ).distinct()
    return join_parent(
        source.criteria, used_criteria_df, "criteria_id", how="left"
    ).fillna({"is_new": True})


def _open_store_for_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feeds: Sequence[schema.Table],
) -> Store:
    """Open the output store and register the target tables of ``feeds`` and their parents."""
    store = Store.for_output(spark, output_dir, "store")
    register_external_tables(store, data_dir, schema.get_required_tables(feeds))
    return store


def append_feeds(
    store: Store,
    data_dir: str,
    feeds: Sequence[schema.Table],
    load_time: datetime | None = None,
) -> dict[str, TableFiles]:
    """Validate the feeds against the current store version and append new rows atomically."""
    source = load_tables(store.spark, data_dir, require=feeds)

    def stage_feed(feed: schema.Table) -> dict[str, TableFiles]:
        return loader.stage_batch(store, feed, source.table(feed.name), load_time)

    staged_files = {}
    for feed_files in run_concurrently(store.spark, stage_feed, feeds):
        staged_files.update(feed_files)
    store.publish(append=staged_files)
    return staged_files


def bulk_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Append all four feeds atomically, and return row counts that reconcile every submission.

    Submissions already processed by an earlier load count as skipped.
    """
    store = _open_store_for_feeds(spark, data_dir, output_dir, schema.FEEDS)
    source = load_tables(spark, data_dir)
    baseline = store.dataset()
    staged_files = append_feeds(store, data_dir, schema.FEEDS, load_time)
    dfs_by_table = {
        feed.target.name: {
            "submissions": source.table(feed.name).select(feed.key).distinct(),
            "rows_before": baseline.table(feed.target.name),
            "rows_rejected": store.read(staged_files[loader.rejected_table_name(feed)]),
            "rows_inserted": store.read(staged_files[feed.target.name]),
            "rows_after": store.table(feed.target.name),
        }
        for feed in schema.FEEDS
    }
    skipped_expr = "submissions - rows_rejected - rows_inserted AS rows_skipped"
    return count_rows(dfs_by_table, "table_name").selectExpr(
        "table_name",
        "rows_before",
        "rows_rejected",
        skipped_expr,
        "rows_inserted",
        "rows_after",
    )


def _load_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feed: schema.Table,
    load_time: datetime | None = None,
) -> Store:
    store = _open_store_for_feeds(spark, data_dir, output_dir, [feed])
    append_feeds(store, data_dir, [feed], load_time)
    return store


def load_evaluator_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the incoming evaluators, and return the full table."""
    return (
        _load_feed(spark, data_dir, output_dir, schema.INCOMING_EVALUATORS)
        .dataset()
        .evaluators
    )


def load_prompt_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime | None = BATCH_CLOSE,
) -> DataFrame:
    """Append the incoming prompts, and return the accepted rows with their assigned IDs.

    Rows are timestamped with ``load_time``, or with the current time if it is None.
    """
    store = _load_feed(spark, data_dir, output_dir, schema.INCOMING_PROMPTS, load_time)
    inserted_df = loader.read_submitted_rows(store, schema.PROMPTS)
    return inserted_df.select("submission_id", *schema.PROMPTS.columns)


def load_response_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the incoming responses, and return every submission with its load status."""
    feed = schema.INCOMING_RESPONSES
    store = _load_feed(spark, data_dir, output_dir, feed)
    inserted_df = loader.read_submitted_rows(store, feed.target).withColumn(
        "status", lit("inserted")
    )
    submissions_df = union_by_name(
        [inserted_df, store.table(loader.rejected_table_name(feed))]
    )
    return submissions_df.select("submission_id", "status", *feed.target.columns)


def load_evaluation_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the incoming ratings that are not already stored, and return the full table."""
    store = _load_feed(spark, data_dir, output_dir, schema.INCOMING_EVALUATIONS)
    return loader.with_submission_ids(store, schema.EVALUATIONS)


def merge_score_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming ratings, keeping the latest score; return the table with each action."""
    feed = schema.INCOMING_EVALUATIONS
    store = _open_store_for_feeds(spark, data_dir, output_dir, [feed])
    loader.apply_corrections(store, load_tables(spark, data_dir).table(feed.name))
    return store.table(feed.target.name, extra_columns="action string")


def _get_valid_submissions(
    spark: SparkSession, data_dir: str, feed: schema.Table
) -> DataFrame:
    tables = load_tables(spark, data_dir)
    validated_df = ingest.validate_submissions(tables.table(feed.name), feed, tables)
    return ingest.valid_submissions(validated_df, feed)


def preview_appended_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stored responses plus the valid incoming ones, which have no IDs yet."""
    batch_df = _get_valid_submissions(spark, data_dir, schema.INCOMING_RESPONSES)
    return ingest.append_rows(
        load_tables(spark, data_dir).responses, batch_df.distinct()
    )


def preview_response_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ID that a load would assign to each valid incoming response."""
    batch_df = _get_valid_submissions(
        spark, data_dir, schema.INCOMING_RESPONSES
    ).select("submission_id")
    max_id = ingest.get_max_id("response_id", [load_tables(spark, data_dir).responses])
    return assign_ids(
        materialize(batch_df.distinct()), "response_id", "submission_id", max_id
    )


def preview_prompt_defaults(
    spark: SparkSession, data_dir: str, load_time: datetime | None = BATCH_CLOSE
) -> DataFrame:
    """Preview the valid incoming prompts with defaults applied to omitted columns."""
    batch_df = _get_valid_submissions(spark, data_dir, schema.INCOMING_PROMPTS)
    return ingest.apply_defaults(batch_df.distinct(), schema.PROMPTS, load_time)


def preview_merged_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stored ratings plus the incoming ones a load would insert, without IDs."""
    batch_df = _get_valid_submissions(spark, data_dir, schema.INCOMING_EVALUATIONS)
    stored_df = load_tables(spark, data_dir).evaluations
    return ingest.insert_if_absent(
        stored_df, batch_df, schema.RATING_KEY, "submission_id"
    )
