"""Translate a table's constraints into SQL predicates that are true for violating rows.

Parquet enforces no constraints, so audits and loaders both validate rows against these rules. As
in SQL, a null violates no rule other than ``not_null``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from scorewright.dataset import Dataset
from scorewright.functions.columns import sql_string_list
from scorewright.operators.sizes import is_broadcastable
from scorewright.operators.skew import join_parent, lookup
from scorewright.schema import Table
from scorewright.workspace import materialize


@dataclass(frozen=True)
class Rule:
    """A validation rule on one column. ``status`` is what a loader reports for a violating row."""

    name: str
    column: str
    status: str
    broken: str


def value_rules(table: Table) -> Iterator[Rule]:
    """Yield the row-level rules, which need no other rows or tables to evaluate."""
    for field in table.fields:
        column = field.name
        if field.required:
            yield Rule("not_null", column, "null_field", f"{column} IS NULL")
        if field.max_length:
            too_long = f"length(rtrim({column})) > {field.max_length}"
            yield Rule("max_length", column, "too_long", too_long)
        if field.allowed:
            not_allowed = f"{column} NOT IN ({sql_string_list(field.allowed)})"
            yield Rule("allowed_values", column, "unlisted_value", not_allowed)
        if field.bounds:
            cast_expr = (
                f"try_cast({column} AS {(table.target or table).field(column).type})"
            )
            overflow = f"{column} IS NOT NULL AND {cast_expr} IS NULL"
            yield Rule("numeric_overflow", column, "numeric_overflow", overflow)
            low, high = field.bounds
            yield Rule(
                "range",
                column,
                "out_of_range",
                f"{cast_expr} NOT BETWEEN {low} AND {high}",
            )


def foreign_key_rules(table: Table) -> Iterator[Rule]:
    """Yield the foreign key rules. They require the flags added by ``mark_missing_parents``."""
    for field in table.fields:
        if field.parent:
            status = f"unknown_{field.name.removesuffix('_id')}"
            yield Rule("foreign_key", field.name, status, f"_missing_{field.name}")


def mark_missing_parents(df: DataFrame, table: Table, parents: Dataset) -> DataFrame:
    """Add a flag for each foreign key that is true where the parent row does not exist.

    For a large parent, the distinct keys of ``df`` are anti-joined against it first. Usually few
    keys are missing, so they can be broadcast to avoid shuffling full rows with their text columns.
    """
    flagged_df = df
    for field in table.fields:
        if not field.parent:
            continue
        key = field.name
        lookup_keys = parents.table(field.parent).select(key)
        missing_condition = f"{key} IS NOT NULL AND _listed IS NULL"
        if not is_broadcastable(lookup_keys):
            referenced_keys = df.select(key).distinct()
            if is_broadcastable(referenced_keys):
                lookup_keys = join_parent(
                    lookup_keys, referenced_keys, key, how="left_semi"
                )
            lookup_keys = materialize(
                join_parent(referenced_keys, lookup_keys, key, how="left_anti")
            )
            missing_condition = "_listed IS NOT NULL"
        joined_df = lookup(
            flagged_df, lookup_keys.selectExpr(key, "true AS _listed"), key, how="left"
        )
        flagged_df = joined_df.selectExpr(
            *flagged_df.columns, f"{missing_condition} AS _missing_{key}"
        )
    return flagged_df


def with_first_violation(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``status`` and ``broken_rule`` for each row's first violation, or nulls if it has none."""
    status_cases = " ".join(
        f"WHEN {rule.broken} THEN '{rule.status}'" for rule in rules
    )
    rule_cases = " ".join(
        f"WHEN {rule.broken} THEN '{rule.name}({rule.column})'" for rule in rules
    )
    return df.selectExpr(
        "*",
        f"CASE {status_cases} END AS status",
        f"CASE {rule_cases} END AS broken_rule",
    )
