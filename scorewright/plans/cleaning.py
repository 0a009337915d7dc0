"""Jobs that run one cleaning step, clean one table, or publish a full cleaned snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from scorewright import schema
from scorewright.operators import cleaning
from scorewright.operators.cleaning import CLEANED_TABLES, clean
from scorewright.operators.rows import count_rows
from scorewright.reports.overview import category_volumes
from scorewright.sources.store import Store, TableFiles
from scorewright.sources.tables import load_tables, compute_source_fingerprint
from scorewright.workspace import run_concurrently, scratch_space

ALL_TABLES = (*CLEANED_TABLES, schema.MODELS, schema.EVALUATORS, schema.CRITERIA)


def write_cleaned(
    store: Store,
    data_dir: str,
    tables: Sequence[schema.Table] = ALL_TABLES,
    stop_after: schema.Table | None = None,
) -> None:
    """Write the cleaned tables of ``data_dir`` to ``store`` and publish them atomically.

    Each completed table is checkpointed immediately but not yet visible to readers. After a failure
    or a ``stop_after``, a later call on the same input resumes with the remaining tables.
    """
    spark = store.spark
    if Store(spark, data_dir).root == store.root:
        raise ValueError(
            "Cleaning leaves its input unchanged, so it needs another output folder."
        )
    fingerprint = compute_source_fingerprint(spark, data_dir, tables)
    checkpoint = store.notes.get("cleaning", {})
    completed = (
        checkpoint["finished"] if checkpoint.get("source") == fingerprint else {}
    )
    requested_tables = tables[: tables.index(stop_after) + 1] if stop_after else tables

    with scratch_space(spark):
        cleaned = clean(load_tables(spark, data_dir))
        pending = {
            table: cleaning.apply_repairs(cleaned.remaining(table.name))
            for table in requested_tables
            if table.name not in completed
        }
        write_results = run_concurrently(
            spark, lambda t: store.write(t.name, pending[t], t.ddl), pending
        )
        for table, table_files in zip(pending, write_results, strict=True):
            completed = {**completed, table.name: asdict(table_files)}
            store.publish(
                notes={"cleaning": {"source": fingerprint, "finished": completed}}
            )

    snapshot = {name: TableFiles(**entry) for name, entry in completed.items()}
    if not stop_after and any(
        store.tables.get(name) != snapshot[name] for name in snapshot
    ):
        store.publish(replace=snapshot)


def clean_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a cleaned snapshot of the six tables, and count the deleted and changed rows."""
    store = Store.for_output(spark, output_dir, "cleaned")
    write_cleaned(store, data_dir)
    raw = load_tables(spark, data_dir)
    dfs_by_table = {
        table.name: {
            "rows_before": raw.table(table.name),
            "rows_changed": store.table(table.name, "repaired boolean").filter(
                "repaired"
            ),
            "rows_after": store.table(table.name),
        }
        for table in CLEANED_TABLES
    }
    deleted_expr = "rows_before - rows_after AS rows_deleted"
    return count_rows(dfs_by_table, "table_name").selectExpr(
        "table_name", "rows_before", deleted_expr, "rows_changed", "rows_after"
    )


def resume_stopped_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a recovery: stop cleaning after the ratings, resume, and return category volumes."""
    store = Store.for_output(spark, output_dir, "cleaned")
    write_cleaned(store, data_dir, CLEANED_TABLES, stop_after=schema.EVALUATIONS)
    write_cleaned(Store(spark, store.root), data_dir, CLEANED_TABLES)
    return category_volumes(load_tables(spark, store.root))


def duplicate_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the prompt texts that were loaded more than once."""
    return cleaning.duplicate_prompts(load_tables(spark, data_dir))


def cleaned_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prompts deduplicated by text, with normalized categories."""
    return clean(load_tables(spark, data_dir)).prompts


def cleaned_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned responses, with text trimmed and word counts backfilled."""
    return clean(load_tables(spark, data_dir)).responses


def cleaned_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings, excluding those of responses to duplicate prompts."""
    return clean(load_tables(spark, data_dir)).evaluations


def dedup_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate prompts by text, keeping the first of each unmodified."""
    return cleaning.dedup_prompts(load_tables(spark, data_dir).prompts)


def cascade_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw responses, excluding those to duplicate prompts."""
    return clean(load_tables(spark, data_dir)).remaining(schema.RESPONSES.name)


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all prompts with normalized categories."""
    return cleaning.normalize_categories(load_tables(spark, data_dir).prompts)


def trim_response_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all responses with leading and trailing spaces trimmed from their text."""
    return cleaning.trim_response_text(load_tables(spark, data_dir).responses)


def backfill_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all responses with missing word counts backfilled."""
    return cleaning.backfill_word_count(load_tables(spark, data_dir).responses)
