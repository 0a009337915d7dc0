"""A merge-on-read table that supports streaming upserts and deletes without a full rewrite."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewright.operators.ranges import prune_by_id_ranges
from scorewright.operators.rows import deduplicate_by_key
from scorewright.operators.skew import join_parent
from scorewright.sources.store import Store
from scorewright.streaming.job import BatchUpdate

# After this many batches, the log is compacted to one row per key.
COMPACT_AFTER = 32


class ChangeLog:
    """An append-only ``<name>_log`` table with a view, ``name``, of the latest row per key."""

    def __init__(self, store: Store, name: str, key: str):
        self.store = store
        self.name = name
        self.key = key
        self.log = f"{name}_log"

    def revise(
        self, changes_df: DataFrame, listed: str, shown: str = "true"
    ) -> BatchUpdate:
        """Upsert ``changes_df``, which must be materialized and have one row per key.

        A row that does not satisfy ``listed`` is a tombstone that deletes its key. The view
        returns the remaining rows that satisfy ``shown``.
        """
        revisions_df = changes_df.selectExpr(
            "*",
            f"coalesce({listed}, false) AS is_listed",
            f"{self.store.version}L AS revision",
        )
        update = BatchUpdate(
            append={
                self.log: self.store.write(self.log, self._effective(revisions_df))
            },
            views={self.name: self._view(changes_df.columns, shown)},
        )
        log_files = self.store.tables.get(self.log)
        if log_files and len(log_files.folders) >= COMPACT_AFTER:
            compacted_df = self._listed(self.store.table(self.log))
            update.replace = {self.log: self.store.write(self.log, compacted_df)}
        return update

    def _effective(self, revisions_df: DataFrame) -> DataFrame:
        """Drop tombstones for keys that are not currently listed."""
        if self.log not in self.store.tables:
            return revisions_df.filter("is_listed")
        (log_df,) = prune_by_id_ranges(
            revisions_df, self.key, self.store.table(self.log)
        )
        listed_keys_df = self._listed(log_df).selectExpr(self.key, "true AS was_listed")
        joined_df = join_parent(revisions_df, listed_keys_df, self.key, how="left")
        return joined_df.filter("is_listed OR was_listed").select(revisions_df.columns)

    def _listed(self, log_df: DataFrame) -> DataFrame:
        return deduplicate_by_key(log_df, [self.key], "-revision").filter("is_listed")

    def _view(self, columns: list[str], shown: str) -> str:
        value_columns = [name for name in [*columns, "is_listed"] if name != self.key]
        latest_values_sql = ", ".join(
            f"max_by({name}, revision) AS {name}" for name in value_columns
        )
        return (
            f"SELECT {', '.join(columns)} "
            f"FROM (SELECT {self.key}, {latest_values_sql} FROM {{{self.log}}} GROUP BY {self.key}) "
            f"WHERE is_listed AND {shown}"
        )
