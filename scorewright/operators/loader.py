"""Load validated rows into a store.

Inserted rows keep their ``submission_id`` in a column that is hidden from the table's schema.
Together with the rejected rows, this identifies the submissions already processed. Loads are
therefore idempotent: a rerun or an overlapping batch inserts no duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from copy import copy
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from scorewright.dataset import Dataset
from scorewright.operators import ingest
from scorewright.operators.keys import anti_join_target
from scorewright.operators.ranges import prune_by_id_ranges
from scorewright.operators.rows import assign_ids, union_by_name
from scorewright.operators.rules import Rule
from scorewright.operators.skew import join_parent, lookup
from scorewright.schema import (
    EVALUATIONS,
    FEEDS,
    INCOMING_EVALUATIONS,
    STORED_TABLES,
    TABLES,
    Table,
)
from scorewright.sources.store import Store, TableFiles
from scorewright.workspace import run_concurrently, materialize, scratch_space

SUBMISSION_ID_DDL = "submission_id bigint"
IGNORED_CORRECTIONS = "ignored_corrections"

# Selects the rows to insert, given the existing table and the valid submissions.
AdmitFn = Callable[[DataFrame, DataFrame], DataFrame]


class RejectedRowsError(ValueError):
    """Raised when rows fail validation during a strict load."""


def rejected_table_name(table: Table) -> str:
    """Return the name of the table that holds the rejected rows of ``table``."""
    return f"rejected_{table.name}"


def with_submission_ids(store: Store, table: Table) -> DataFrame:
    """Read a table with its ``submission_id`` column, which is null for rows loaded directly."""
    return store.table(table.name, extra_columns=SUBMISSION_ID_DDL)


def read_submitted_rows(store: Store, table: Table) -> DataFrame:
    """Read the rows of a table that came from submissions."""
    return with_submission_ids(store, table).filter("submission_id IS NOT NULL")


def load_initial_tables(
    store: Store,
    source: Dataset,
    strict: bool = False,
    notes: Mapping[str, Any] | None = None,
) -> None:
    """Load the six tables, preserving their ids, into a store that has none of them.

    Parent tables are written first and child tables validated against them, so rejections cascade
    to child rows. A strict load publishes nothing if any row is rejected.
    """
    if any(table.name in store.tables for table in STORED_TABLES):
        raise FileExistsError(f"{store.root} already holds tables")
    staged: dict[str, TableFiles] = {}
    staged_dataset = Dataset(lambda name: store.read(staged[name]))

    def stage_table(table: Table) -> dict[str, TableFiles]:
        return _stage_rows(store, table, source.table(table.name), staged_dataset)

    with scratch_space(store.spark):
        while ready_tables := [
            t
            for t in STORED_TABLES
            if t.name not in staged and t.parents <= staged.keys()
        ]:
            for written_files in run_concurrently(
                store.spark, stage_table, ready_tables
            ):
                staged.update(written_files)

    rejected_paths = [
        path
        for name in staged
        if name not in TABLES
        for path in store.paths(staged[name])
    ]
    if strict and rejected_paths:
        raise RejectedRowsError(
            f"Nothing was loaded. See the rows in {', '.join(rejected_paths)}"
        )
    store.publish(replace=staged, notes=notes)


def extend_store(store: Store, additions: Mapping[str, DataFrame]) -> None:
    """Add rows that already have ids, such as new models and criteria, and retry rejected rows.

    Parent tables are processed first, and each table's rejected rows before its rejected submissions.
    The usual validation rules apply, and existing rows take precedence in conflicts. An addition
    replaces a rejected row with the same id. Rows that still fail remain rejected, without being
    duplicated, and record their current violation. All tables are published atomically, and only
    if something changed.
    """
    draft, changed = copy(store), False
    draft.tables, draft.notes = dict(store.tables), dict(store.notes)

    def apply_staged(
        table: Table, rejected_name: str, staged_files: dict[str, TableFiles]
    ) -> bool:
        """Apply staged files to the draft. Return whether rows were loaded or rejection counts changed."""
        previous_counts = _count_rejections_by_rule(draft, rejected_name)
        existing_files = draft.tables[table.name]
        draft.tables[rejected_name] = staged_files[rejected_name]
        if store.read(staged_files[table.name]).isEmpty():
            return _count_rejections_by_rule(draft, rejected_name) != previous_counts
        folders = existing_files.folders + staged_files[table.name].folders
        draft.tables[table.name] = replace(existing_files, folders=folders)
        return True

    with scratch_space(store.spark):
        for table in (table for table in STORED_TABLES if table.name in store.tables):
            candidates_df = _get_candidate_rows(draft, table, additions.get(table.name))
            if not candidates_df.isEmpty():
                draft.notes[_max_id_metadata_key(table)] = _get_max_id(draft, table)
                staged = _stage_rows(draft, table, candidates_df, draft.dataset())
                changed |= apply_staged(table, rejected_table_name(table), staged)
            for feed in FEEDS:
                if feed.target is table and rejected_table_name(feed) in store.tables:
                    retry_df = store.table(rejected_table_name(feed)).select(
                        feed.columns
                    )
                    changed |= apply_staged(
                        table,
                        rejected_table_name(feed),
                        _validate_and_stage_batch(draft, feed, retry_df),
                    )
    if changed:
        store.publish(replace=draft.tables, notes=draft.notes)


def _get_candidate_rows(
    store: Store, table: Table, additions_df: DataFrame | None
) -> DataFrame:
    """Return a table's rejected rows, plus the additions that do not exactly match an existing row."""
    existing_df = store.table(table.name)
    rejected_name = rejected_table_name(table)
    rejected_df = (
        store.table(rejected_name).select(table.columns)
        if rejected_name in store.tables
        else existing_df.limit(0)
    )
    if additions_df is None:
        return rejected_df
    additions_df = materialize(additions_df.select(table.columns).subtract(existing_df))
    added_ids = additions_df.select(table.key).distinct()
    return union_by_name(
        [
            additions_df,
            lookup(
                rejected_df.subtract(additions_df),
                added_ids,
                table.key,
                how="left_anti",
            ),
        ]
    )


def _count_rejections_by_rule(store: Store, rejected_name: str) -> dict[str, int]:
    if rejected_name not in store.tables:
        return {}
    return dict(store.table(rejected_name).groupBy("broken_rule").count().collect())


def _stage_rows(
    store: Store, table: Table, df: DataFrame, parents: Dataset
) -> dict[str, TableFiles]:
    """Validate rows that already have ids, and write the accepted and rejected rows separately.

    Uniqueness conflicts are rare, so they are checked after writing and trigger a rewrite if found.
    """

    def write_by_outcome(validated_df: DataFrame) -> list[TableFiles]:
        outcomes_df = validated_df.selectExpr(
            "*", f"if({ingest.VALID_CONDITION}, 'loaded', 'rejected') AS outcome"
        )
        accepted_files, rejected_files = store.write_parts(
            table.name, outcomes_df, "outcome", ["loaded", "rejected"]
        )
        return [replace(accepted_files, schema=table.ddl), rejected_files]

    accepted_files, rejected_files = write_by_outcome(
        ingest.validate_table(df.select(table.columns), table, parents)
    )
    existing_df = store.table(table.name) if table.name in store.tables else None
    if (
        revalidated_df := ingest.validate_uniqueness(
            store.read(accepted_files), table, existing_df
        )
    ) is not None:
        accepted_files, conflict_files = write_by_outcome(revalidated_df)
        rejected_files = replace(
            rejected_files, folders=rejected_files.folders + conflict_files.folders
        )
    return {table.name: accepted_files, rejected_table_name(table): rejected_files}


def stage_batch(
    store: Store,
    feed: Table,
    batch_df: DataFrame,
    load_time: datetime | None = None,
    admit: AdmitFn | None = None,
    stored: Dataset | None = None,
) -> dict[str, TableFiles]:
    """Stage a batch's new and rejected rows for ``store.publish(append=...)``.

    New rows get ids above the current maximum, in submission order. Unless ``admit`` overrides the
    selection, a valid submission is skipped if it would violate the table's unique constraint.
    ``stored`` can replace the store's tables with a subset pruned to the keys the batch can match.
    """
    with scratch_space(store.spark):
        if rejected_table_name(feed) in store.tables:
            batch_df = _drop_processed_submissions(store, feed, batch_df)
        return _validate_and_stage_batch(
            store, feed, batch_df, load_time, admit, stored
        )


def _validate_and_stage_batch(
    store: Store,
    feed: Table,
    batch_df: DataFrame,
    load_time: datetime | None = None,
    admit: AdmitFn | None = None,
    stored: Dataset | None = None,
) -> dict[str, TableFiles]:
    target = feed.target
    stored = stored or store.dataset()
    existing_df = stored.table(target.name)
    validated_df = ingest.validate_submissions(batch_df, feed, stored)

    def write_inserted() -> TableFiles:
        valid_df = ingest.valid_submissions(validated_df, feed)
        if admit:
            inserts_df = admit(existing_df, valid_df)
        elif target.unique:
            inserts_df = ingest.select_new_rows(
                existing_df, valid_df, target.unique, feed.key
            )
        else:
            inserts_df = valid_df.distinct()
        inserts_df = assign_ids(
            materialize(inserts_df), target.key, feed.key, _get_max_id(store, target)
        )
        inserts_df = ingest.apply_defaults(inserts_df, target, load_time)
        return store.write(
            target.name, inserts_df.select(*target.columns, feed.key), target.ddl
        )

    def write_rejected() -> TableFiles:
        return store.write(
            rejected_table_name(feed), ingest.rejected_submissions(validated_df)
        )

    writers = {target.name: write_inserted, rejected_table_name(feed): write_rejected}
    written_files = run_concurrently(
        store.spark, lambda writer: writer(), writers.values()
    )
    return dict(zip(writers, written_files, strict=True))


def _max_id_metadata_key(table: Table) -> str:
    return f"highest {table.key} before a retry"


def _get_max_id(store: Store, table: Table) -> int:
    """Return the maximum id in use, including rejected rows, which a retry may still load.

    Ids increase with every load, so the latest non-empty folder holds the maximum. A retry appends
    older ids, so it first records the previous maximum in the store's metadata.
    """
    table_files = store.tables[table.name]
    rejected_name = rejected_table_name(table)
    recent_folder_lists = (
        table_files.folders[-(16**n) :]
        for n in range(len(table_files.folders).bit_length())
    )
    max_ids = [
        ingest.get_max_id(
            table.key,
            (store.read(replace(table_files, folders=f)) for f in recent_folder_lists),
        )
    ]
    if rejected_name in store.tables:
        max_ids.append(ingest.get_max_id(table.key, [store.table(rejected_name)]))
    return max(*max_ids, store.notes.get(_max_id_metadata_key(table), max_ids[0]))


def _drop_processed_submissions(
    store: Store, feed: Table, submissions: DataFrame
) -> DataFrame:
    """Drop submissions that an earlier load inserted or rejected. There are usually few of them."""
    processed = [
        read_submitted_rows(store, feed.target),
        store.table(rejected_table_name(feed)),
    ]
    processed = union_by_name(
        df.select(feed.key)
        for df in prune_by_id_ranges(submissions, feed.key, *processed)
    )
    batch_ids = submissions.select(feed.key).distinct()
    redelivered_ids = materialize(
        join_parent(processed, batch_ids, feed.key, how="left_semi")
    )
    return lookup(submissions, redelivered_ids, feed.key, how="left_anti")


def apply_corrections(store: Store, batch_df: DataFrame) -> None:
    """Upsert a batch into the evaluations table and publish it, keeping each rating's latest score.

    Invalid or undated submissions are deduplicated and appended to ``ignored_corrections``.
    """
    feed = INCOMING_EVALUATIONS
    stored = store.dataset()
    timestamp_rule = Rule("not_null", "evaluated_at", "undated", "evaluated_at IS NULL")
    with scratch_space(store.spark):
        validated_df = ingest.validate_submissions(
            batch_df, feed, stored, [timestamp_rule]
        )
        valid_df = ingest.valid_submissions(validated_df, feed)
        merged_df = ingest.merge_corrections(stored.evaluations, valid_df)
        ignored_df = ingest.rejected_submissions(validated_df)
        if IGNORED_CORRECTIONS in store.tables:
            ignored_df = anti_join_target(
                ignored_df, store.table(IGNORED_CORRECTIONS), [feed.key]
            )
        store.publish(
            replace={
                EVALUATIONS.name: store.write(
                    EVALUATIONS.name, merged_df, EVALUATIONS.ddl
                )
            },
            append={IGNORED_CORRECTIONS: store.write(IGNORED_CORRECTIONS, ignored_df)},
        )
