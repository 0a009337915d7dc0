"""Jobs that publish views and tables for dashboards."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scorewright import schema
from scorewright.operators import loader
from scorewright.operators.cleaning import clean
from scorewright.operators.rows import merge_totals, union_by_name
from scorewright.plans.cleaning import write_cleaned
from scorewright.reports import responses, summary
from scorewright.session import create_isolated_session
from scorewright.sources.store import Store, publish_table
from scorewright.sources.tables import register_external_tables, load_tables
from scorewright.workspace import materialize, scratch_space

SUMMARY_TOTALS = "summary_totals"
LABEL_TABLES = (schema.MODELS, schema.PROMPTS, schema.RESPONSES, schema.CRITERIA)


def model_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the view of mean scores by model, category and criterion."""
    return summary.model_performance_summary(clean(load_tables(spark, data_dir)))


def summary_page(
    spark: SparkSession, data_dir: str, n: int = summary.PAGE_ROWS
) -> DataFrame:
    """Publish the summary view and return its first ``n`` rows."""
    model_performance_summary(spark, data_dir)
    return summary.summary_page(spark, n)


def save_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the summary view in a store, and return its rows."""
    store = Store(spark, data_dir)
    if not store.version:
        raise ValueError(
            f"{store.root} is no store. Load or clean its tables into one first."
        )
    summary.save_summary_view(store)
    return store.table(summary.SUMMARY_VIEW)


def persistent_summary_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cleaned store with a saved summary view, and query the view before and after a load.

    Each ``stage`` is queried as a dashboard would: by view name, in an isolated session that is
    given only the store path.
    """
    store = Store.for_output(spark, output_dir, "summary")

    def query_view(stage: str) -> DataFrame:
        reader_session = create_isolated_session(spark)
        load_tables(reader_session, store.root).create_views([summary.SUMMARY_VIEW])
        view_df = reader_session.sql(
            f"SELECT '{stage}' AS stage, * FROM {summary.SUMMARY_VIEW}"
        )
        return materialize(view_df, spark)

    write_cleaned(store, data_dir)
    summary.save_summary_view(store)
    published_df = query_view("published")
    feed = schema.INCOMING_EVALUATIONS
    batch_df = load_tables(spark, data_dir).table(feed.name)
    store.publish(append=loader.stage_batch(store, feed, batch_df))
    return union_by_name([published_df, query_view("after_load")])


def refresh_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the incoming ratings and incrementally refresh the saved summary.

    The store tracks which ratings directories the saved totals cover, so a refresh also picks up
    ratings appended by other loads. Any other change triggers a full recompute.
    """
    store = Store.for_output(spark, output_dir, "summary")
    register_external_tables(store, data_dir, schema.STORED_TABLES)
    update_summary(store)
    feed = schema.INCOMING_EVALUATIONS
    batch_df = load_tables(spark, data_dir).table(feed.name)
    store.publish(append=loader.stage_batch(store, feed, batch_df))
    update_summary(store)
    return summary.summarize(store.table(SUMMARY_TOTALS))


def update_summary(store: Store) -> None:
    """Update the store's saved summary totals to reflect its current ratings."""
    rating_files = store.tables[schema.EVALUATIONS.name]
    label_dirs = {
        table.name: store.tables[table.name].folders for table in LABEL_TABLES
    }
    checkpoint = store.notes.get(SUMMARY_TOTALS, {"labels": None, "ratings": []})
    num_processed = len(checkpoint["ratings"])
    is_append_only = checkpoint == {
        "labels": label_dirs,
        "ratings": rating_files.folders[:num_processed],
    }
    if is_append_only and num_processed == len(rating_files.folders):
        return
    pending_files = (
        replace(rating_files, folders=rating_files.folders[num_processed:])
        if is_append_only
        else rating_files
    )
    with scratch_space(store.spark):
        totals_df = summary.summary_totals(
            clean(store.dataset().replace(evaluations=store.read(pending_files)))
        )
        if is_append_only:
            totals_df = merge_totals(
                store.table(SUMMARY_TOTALS), totals_df, summary.SUMMARY_KEYS
            )
        checkpoint = {"labels": label_dirs, "ratings": rating_files.folders}
        store.save({SUMMARY_TOTALS: totals_df}, notes={SUMMARY_TOTALS: checkpoint})


def dashboard_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the summary with all subtotals, atomically replacing the previous export."""
    build = partial(summary.dashboard_totals, clean(load_tables(spark, data_dir)))
    return publish_table(spark, output_dir, "dashboard_totals", build)


def quality_tier_mix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each rated response's quality tier; return the distribution by model and category."""
    build = partial(responses.tiered_responses, clean(load_tables(spark, data_dir)))
    return responses.tier_distribution(
        publish_table(spark, output_dir, "response_tiers", build)
    )
