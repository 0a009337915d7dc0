"""Insert steps: validate rows, cast them to the table schema, and resolve key conflicts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from scorewright.dataset import Dataset
from scorewright.functions.dates import timestamp_literal
from scorewright.operators.audits import find_duplicate_keys
from scorewright.operators.keys import (
    anti_join_target,
    has_duplicate_keys,
    find_duplicate_candidates,
)
from scorewright.operators.rows import assign_ids, deduplicate_by_key, union_by_name
from scorewright.operators.rules import (
    Rule,
    foreign_key_rules,
    mark_missing_parents,
    value_rules,
    with_first_violation,
)
from scorewright.operators.sizes import materialize_for_reuse
from scorewright.operators.skew import join_parent, lookup
from scorewright.schema import EVALUATIONS, RATING_KEY, Table
from scorewright.workspace import materialize

VALID_CONDITION = "broken_rule IS NULL"


def validate_table(df: DataFrame, table: Table, parents: Dataset) -> DataFrame:
    """Validate rows that already have primary keys, adding ``status`` and ``broken_rule``.

    All rows with a duplicate key are rejected, since a foreign key to them would be ambiguous.
    """
    flagged_df = mark_missing_parents(df, table, parents)
    rules = [*value_rules(table), *foreign_key_rules(table)]
    if has_duplicate_keys(df, [table.key]):
        duplicate_keys = find_duplicate_keys(Dataset.of(**{table.name: df}), table)
        duplicate_keys = materialize_for_reuse(
            duplicate_keys.selectExpr(f"row_id AS {table.key}", "true AS _repeated")
        )
        flagged_df = lookup(flagged_df, duplicate_keys, table.key, how="left")
        rules.append(Rule("primary_key", table.key, "repeated_key", "_repeated"))
    return with_first_violation(flagged_df, rules).select(
        *df.columns, "status", "broken_rule"
    )


def validate_uniqueness(
    df: DataFrame, table: Table, existing_df: DataFrame | None
) -> DataFrame | None:
    """Add ``status`` and ``broken_rule`` to accepted rows, or return None if there are no conflicts.

    Rows in ``existing_df`` take precedence in primary key and unique constraint conflicts. Among
    new rows, the lowest id takes precedence.
    """
    key = table.key
    remaining_df = df.select(table.key, *table.unique)
    conflict_dfs = []
    if existing_df is not None:
        key_conflicts = materialize(
            join_parent(
                existing_df.select(key), remaining_df.select(key), key, how="left_semi"
            )
        )
        conflict_dfs.append(key_conflicts.selectExpr(key, "true AS _key_taken"))
        remaining_df = join_parent(remaining_df, key_conflicts, key, how="left_anti")
    if table.unique:
        candidates_df = remaining_df.selectExpr("*", "true AS _new")
        if existing_df is not None:
            candidates_df = candidates_df.union(
                existing_df.selectExpr(*remaining_df.columns, "false")
            )
        candidates_df = find_duplicate_candidates(candidates_df, table.unique)
        retained_keys = deduplicate_by_key(
            candidates_df, table.unique, f"struct(_new, {key})"
        ).select(key)
        unique_conflicts = join_parent(
            candidates_df.filter("_new"), retained_keys, key, how="left_anti"
        )
        conflict_dfs.append(unique_conflicts.selectExpr(key, "false AS _key_taken"))
    if (
        not conflict_dfs
        or (all_conflicts := materialize(union_by_name(conflict_dfs))).isEmpty()
    ):
        return None
    rules = [
        Rule("primary_key", key, "repeated_key", "_key_taken"),
        Rule("unique", ",".join(table.unique), "repeated_values", "NOT _key_taken"),
    ]
    validated_df = with_first_violation(
        join_parent(df, all_conflicts, key, how="left"), rules
    )
    return validated_df.select(*df.columns, "status", "broken_rule")


def validate_submissions(
    batch_df: DataFrame, feed: Table, parents: Dataset, extra_rules: Sequence[Rule] = ()
) -> DataFrame:
    """Validate submissions, adding ``status`` and ``broken_rule``. Both are null for valid rows."""
    rules = [*value_rules(feed), *foreign_key_rules(feed), *extra_rules]
    validated_df = with_first_violation(
        mark_missing_parents(batch_df, feed, parents), rules
    )
    return validated_df.select(*batch_df.columns, "status", "broken_rule")


def valid_submissions(validated_df: DataFrame, feed: Table) -> DataFrame:
    """Return valid submissions cast to the target schema. Redeliveries remain as exact duplicates."""
    return coerce_types(
        validated_df.filter(VALID_CONDITION).select(feed.columns), feed.target
    )


def rejected_submissions(validated_df: DataFrame) -> DataFrame:
    """Return the distinct submissions that failed validation."""
    return validated_df.filter(f"NOT {VALID_CONDITION}").distinct()


def coerce_types(df: DataFrame, table: Table) -> DataFrame:
    """Cast valid rows to the table's types, rounding numbers and trimming excess trailing spaces."""

    def build_cast_expr(name: str) -> str:
        if name not in table.columns:
            return name
        field = table.field(name)
        value = f"left({name}, {field.max_length})" if field.max_length else name
        return f"cast({value} AS {field.type}) AS {name}"

    return df.selectExpr(*map(build_cast_expr, df.columns))


def apply_defaults(
    df: DataFrame, table: Table, load_time: datetime | None = None
) -> DataFrame:
    """Add the non-key columns of ``table`` that are missing from ``df``.

    Missing timestamps default to the load time and other columns to null. Explicit nulls are kept.
    """
    load_time_expr = timestamp_literal(load_time) if load_time else "localtimestamp()"
    default_exprs = (
        f"cast({load_time_expr if field.defaults_to_load_time else 'NULL'} AS {field.type}) AS {field.name}"
        for field in table.fields[1:]
        if field.name not in df.columns
    )
    return df.selectExpr("*", *default_exprs)


def append_rows(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Append a batch by column name, dropping columns that are not in the target."""
    return union_by_name([target_df, batch_df]).select(target_df.columns)


def get_max_id(key: str, dfs: Iterable[DataFrame]) -> int:
    """Return the maximum id in the first non-empty DataFrame, or 0 if all are empty."""
    max_ids = (df.agg(F.max(key)).first()[0] for df in dfs)
    return next((max_id for max_id in max_ids if max_id is not None), 0)


def select_new_rows(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first batch row for each key that is not in ``target_df``."""
    return anti_join_target(
        materialize_for_reuse(deduplicate_by_key(batch_df, keys, order_by)),
        target_df,
        keys,
    )


def insert_if_absent(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Append the first batch row for each new key, leaving existing rows unchanged."""
    return append_rows(target_df, select_new_rows(target_df, batch_df, keys, order_by))


def merge_corrections(evaluations: DataFrame, submissions: DataFrame) -> DataFrame:
    """Upsert valid, timestamped submissions, keeping the latest version of each rating.

    Returns the full table with an ``action`` column: ``inserted``, ``updated`` or ``kept``. Timestamp
    ties go to the existing row, then to the earliest submission. Only the table's keys and timestamps
    are joined to the batch; its full rows are joined only to the updates.
    """
    value_columns = ("score", "comments", "evaluated_at")
    latest_first = "struct(TIMESTAMP_NTZ '1970-01-01' - evaluated_at, submission_id)"
    candidates_df = submissions.select("submission_id", *RATING_KEY, *value_columns)
    candidates_df = materialize_for_reuse(
        deduplicate_by_key(candidates_df, RATING_KEY, latest_first)
    )

    key = EVALUATIONS.key
    corrections_df = candidates_df.select(
        *RATING_KEY, struct(*value_columns).alias("sent")
    )
    existing_df = evaluations.select(key, *RATING_KEY, "evaluated_at")
    matched_df = materialize(lookup(existing_df, corrections_df, *RATING_KEY))
    updates_df = matched_df.filter(
        "evaluated_at IS NULL OR evaluated_at < sent.evaluated_at"
    )
    merged_df = join_parent(
        evaluations, updates_df.select(key, "sent"), key, how="left"
    ).selectExpr(
        key,
        *RATING_KEY,
        *(f"if(sent IS NULL, {name}, sent.{name}) AS {name}" for name in value_columns),
        "if(sent IS NULL, 'kept', 'updated') AS action",
    )
    unmatched_df = materialize(anti_join_target(candidates_df, matched_df, RATING_KEY))
    inserts_df = assign_ids(
        unmatched_df, key, "submission_id", get_max_id(key, [evaluations])
    )
    return append_rows(merged_df, inserts_df.withColumn("action", lit("inserted")))
