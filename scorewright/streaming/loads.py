"""Streaming ingestion. Each micro-batch goes through the same loader as a batch job.

These jobs deduplicate against the store, so they keep no state in Spark. When two submissions
conflict, the one from the earlier batch wins. Each batch is checked against narrow
``<table>_keys`` tables, which are built once and then appended to with each batch's keys.
"""

from __future__ import annotations

from typing import ClassVar

from pyspark.sql import DataFrame

from scorewright import schema
from scorewright.functions.text import text_digest
from scorewright.operators import ingest, loader
from scorewright.operators.cleaning import normalize_categories
from scorewright.operators.ranges import sort_for_pruning, prune_by_id_ranges
from scorewright.sources.store import TableFiles
from scorewright.sources.tables import register_external_tables
from scorewright.streaming.job import StreamJob, BatchUpdate

# Compact once batches have appended this many folders, so that tables stay fast to open.
COMPACTION_THRESHOLD = 128

PROMPT_DIGEST = f"{text_digest('prompt_text')} AS digest"


class FeedLoad(StreamJob):
    """Append a feed's valid submissions to its target and quarantine each rejected one once.

    ``keys`` maps each large table to the columns needed for validation. If ``ordered_by`` names an
    ID column, the key tables are sorted by it and each batch reads only the matching ID ranges.
    """

    order_matters = True
    admit: loader.AdmitFn | None = None
    keys: ClassVar[dict[str, tuple[str, ...]]]
    ordered_by: ClassVar[str | None] = None

    def prepare(self, submissions_df: DataFrame) -> DataFrame:
        register_external_tables(
            self.store, self.data_dir, schema.get_required_tables(self.streams)
        )
        for name in self.keys:
            self._refresh_keys(name)
        return submissions_df

    def write(self, batch_df: DataFrame) -> BatchUpdate:
        (feed,), store = self.streams, self.store
        key_dfs = [store.table(f"{name}_keys") for name in self.keys]
        if self.ordered_by:
            key_dfs = prune_by_id_ranges(batch_df, self.ordered_by, *key_dfs)
        existing = store.dataset().replace(**dict(zip(self.keys, key_dfs, strict=True)))
        staged = loader.stage_batch(
            store, feed, batch_df, admit=self.admit, stored=existing
        )

        target = feed.target.name
        new_keys_df = store.read(staged[target]).selectExpr(*self.keys[target])
        staged[f"{target}_keys"] = store.write(f"{target}_keys", new_keys_df)
        recent_folders = store.notes.get("recent appends", [])
        compacted = {}
        if len(recent_folders) >= COMPACTION_THRESHOLD:
            compacted = {name: self._fold(name, recent_folders) for name in staged}
            recent_folders = []
        new_folders = [
            folder for table_files in staged.values() for folder in table_files.folders
        ]
        metadata = {
            "recent appends": recent_folders + new_folders,
            **_key_coverage_metadata(target, staged[target]),
        }
        return BatchUpdate(compacted, staged, metadata)

    def _refresh_keys(self, name: str) -> None:
        """Rebuild a table's key table if it is missing or another writer has changed the table."""
        coverage = _key_coverage_metadata(name, self.store.tables[name])
        if any(
            self.store.notes.get(key) != last_folder
            for key, last_folder in coverage.items()
        ):
            keys_df = self.store.table(name).selectExpr(*self.keys[name])
            keys_df = (
                sort_for_pruning(keys_df, self.ordered_by)
                if self.ordered_by
                else keys_df
            )
            self.store.save({f"{name}_keys": keys_df}, coverage)

    def _fold(self, name: str, recent_folders: list[str]) -> TableFiles:
        """Compact a table's small, recently appended folders into one."""
        table = self.store.tables[name]
        small_folders = [folder for folder in table.folders if folder in recent_folders]
        hidden_ddl = loader.SUBMISSION_ID_DDL if name in schema.TABLES else ""
        compacted = self.store.write(
            name, self.store.read(TableFiles(table.schema, small_folders), hidden_ddl)
        )
        unchanged_folders = [
            folder for folder in table.folders if folder not in small_folders
        ]
        return TableFiles(table.schema, unchanged_folders + compacted.folders)

    def result(self) -> DataFrame:
        (feed,) = self.streams
        shared_columns = [name for name in feed.columns if name in feed.target.columns]
        return loader.read_submitted_rows(self.store, feed.target).select(
            feed.key, *shared_columns
        )


class EvaluationLoad(FeedLoad):
    """Insert ratings whose (response, evaluator, criterion) key does not exist yet."""

    name = "load_evaluations"
    streams = (schema.INCOMING_EVALUATIONS,)
    keys = {
        schema.EVALUATIONS.name: schema.RATING_KEY,
        schema.RESPONSES.name: ("response_id",),
    }
    ordered_by = "response_id"


class PromptLoad(FeedLoad):
    """Insert new prompts, deduplicated by text and with normalized categories."""

    name = "new_prompts"
    streams = (schema.INCOMING_PROMPTS,)
    keys = {schema.PROMPTS.name: (PROMPT_DIGEST,)}

    @staticmethod
    def admit(existing_df: DataFrame, valid_df: DataFrame) -> DataFrame:
        hashed_df = valid_df.selectExpr("*", PROMPT_DIGEST)
        new_df = ingest.select_new_rows(
            existing_df, hashed_df, ["digest"], "submission_id"
        )
        return normalize_categories(new_df.drop("digest"))


def _key_coverage_metadata(name: str, table: TableFiles) -> dict[str, list[str]]:
    """Return a key table's high-water mark: the table's last folder, which every write changes."""
    return {f"{name}_keys up to": table.folders[-1:]}
