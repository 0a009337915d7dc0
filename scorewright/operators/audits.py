"""Data quality audits: find rows that violate a declared constraint or would distort an analysis.

The ``check_`` audits accept both stored tables and feeds. They return ``table_name``, ``rule``,
``column_name`` and ``row_id``, and report a submission once even if it was redelivered.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from scorewright.dataset import Dataset
from scorewright.functions.columns import named_exprs
from scorewright.operators.facts import SHARED_TOTALS
from scorewright.operators.keys import find_duplicate_candidates
from scorewright.operators.rows import union_by_name
from scorewright.operators.rules import (
    Rule,
    foreign_key_rules,
    mark_missing_parents,
    value_rules,
)
from scorewright.operators.sizes import materialize_for_reuse
from scorewright.operators.skew import join_parent, lookup, with_group_totals
from scorewright.schema import (
    EVALUATIONS,
    MAX_SCORE,
    MIN_SCORE,
    PROMPTS,
    RESPONSES,
    STORED_TABLES,
    Table,
)

RESPONSE_ID_COLUMNS = ("response_id", "prompt_id", "model_id")
INCOMPLETE_RESPONSE = (
    "response_text IS NULL OR word_count IS NULL OR latency_ms IS NULL"
)


def check_not_null(
    dataset: Dataset, tables: Iterable[Table] = STORED_TABLES
) -> DataFrame:
    """Find nulls in required columns and keys."""
    return _check_values(dataset, tables, "not_null")


def check_allowed_values(
    dataset: Dataset, tables: Iterable[Table] = STORED_TABLES
) -> DataFrame:
    """Find values outside their column's allowed set, and report each as ``bad_value``."""
    return _check_values(dataset, tables, "allowed_values", show_as="bad_value")


def check_type_bounds(
    dataset: Dataset, tables: Iterable[Table] = STORED_TABLES
) -> DataFrame:
    """Find strings that exceed their maximum length and numbers that overflow their stored type."""
    return _check_values(dataset, tables, "max_length", "numeric_overflow")


def check_foreign_keys(
    dataset: Dataset, tables: Iterable[Table] = STORED_TABLES
) -> DataFrame:
    """Find foreign keys with no matching parent row, and report each as ``missing_id``."""
    findings = []
    for table in tables:
        if rules := list(foreign_key_rules(table)):
            keys = dataset.table(table.name).select(
                table.key, *(rule.column for rule in rules)
            )
            flagged = mark_missing_parents(keys, table, dataset)
            findings.append(_find_violations(flagged, table, rules, "missing_id"))
    return union_by_name(findings)


def check_unique_keys(
    dataset: Dataset, tables: Iterable[Table] = STORED_TABLES
) -> DataFrame:
    """Find duplicate keys, and report the row count of each as ``num_rows``.

    A feed's unique columns are also checked against its target table, as if it had been appended.
    """
    findings = []
    for table in tables:
        findings.append(find_duplicate_keys(dataset, table))
        if table.unique:
            findings.append(find_unique_violations(dataset, table))
    return union_by_name(findings)


def find_duplicate_keys(dataset: Dataset, table: Table) -> DataFrame:
    """Find duplicate values of a table's primary key (its first column)."""
    counts = (
        dataset.table(table.name)
        .groupBy(table.key)
        .agg(*named_exprs(num_rows="count(*)"))
    )
    return counts.filter(f"num_rows > 1 AND {table.key} IS NOT NULL").selectExpr(
        f"'{table.name}' AS table_name",
        "'primary_key' AS rule",
        f"'{table.key}' AS column_name",
        f"{table.key} AS row_id",
        "num_rows",
    )


def find_unique_violations(dataset: Dataset, table: Table) -> DataFrame:
    """Find all rows that violate the table's unique constraint. Keys with a null never conflict."""

    def select_keys(source: Table) -> DataFrame:
        keys = dataset.table(source.name).selectExpr(
            f"{source.key} AS row_id", *table.unique
        )
        keys = materialize_for_reuse(keys.distinct()) if source.target else keys
        return keys.selectExpr("*", f"{source.target is not None} AS _waiting")

    stored_table = table.target or table
    keys = union_by_name(map(select_keys, dict.fromkeys([stored_table, table]))).dropna(
        subset=list(table.unique)
    )
    candidates = find_duplicate_candidates(keys, table.unique)
    with_counts = with_group_totals(
        candidates, {table.unique: {"num_rows": "count(*)"}}
    )
    return with_counts.filter("num_rows > 1").selectExpr(
        f"if(_waiting, '{table.name}', '{stored_table.name}') AS table_name",
        "'unique' AS rule",
        f"'{','.join(table.unique)}' AS column_name",
        "row_id",
        "num_rows",
    )


def incomplete_responses(dataset: Dataset) -> DataFrame:
    """Find responses with a null text, word count or latency.

    The text is checked in a separate scan, which can skip all row groups that have no null text.
    """
    responses, derived_columns = dataset.before_repairs(RESPONSES)
    numeric_columns = [
        name for name in ("word_count", "latency_ms") if name not in derived_columns
    ]
    has_null_numeric = " OR ".join(f"{name} IS NULL" for name in numeric_columns)
    predicates = (
        has_null_numeric,
        f"response_text IS NULL AND NOT ({has_null_numeric})",
    )
    incomplete = union_by_name(
        responses.filter(predicate).select(*RESPONSE_ID_COLUMNS)
        for predicate in predicates
    )
    return dataset.apply_deletes(RESPONSES, incomplete)


def out_of_range_scores(
    dataset: Dataset, low: float = MIN_SCORE, high: float = MAX_SCORE
) -> DataFrame:
    """Return all columns of the ratings whose score is not between ``low`` and ``high``."""
    out_of_range = dataset.before_deletes(EVALUATIONS).filter(
        f"score NOT BETWEEN {low} AND {high}"
    )
    return dataset.apply_deletes(EVALUATIONS, out_of_range)


def unevaluated_responses(dataset: Dataset) -> DataFrame:
    """Find responses with no ratings. A rating with a null score still counts as a rating."""
    id_columns = ("response_id", "model_id", "prompt_id")
    if SHARED_TOTALS in dataset.precomputed:
        return (
            dataset.precomputed[SHARED_TOTALS]
            .filter("rated IS NULL")
            .select(*id_columns)
        )
    rated_ids = dataset.before_deletes(EVALUATIONS).select("response_id").distinct()
    return join_parent(
        dataset.responses.select(*id_columns), rated_ids, "response_id", how="left_anti"
    )


def orphan_responses(dataset: Dataset) -> DataFrame:
    """Find responses whose prompt does not exist. Cleaning neither creates nor deletes orphans."""
    responses = dataset.before_deletes(RESPONSES).select(*RESPONSE_ID_COLUMNS)
    prompts = dataset.before_deletes(PROMPTS).select("prompt_id")
    return lookup(responses, prompts, "prompt_id", how="left_anti").select(
        *RESPONSE_ID_COLUMNS
    )


# Audits to run before an analysis, keyed by the check name reported in their findings.
ANALYSIS_AUDITS = {
    "incomplete_response": incomplete_responses,
    "score_out_of_range": out_of_range_scores,
    "unevaluated_response": unevaluated_responses,
    "orphan_response": orphan_responses,
}


def run_audits(dataset: Dataset) -> dict[str, DataFrame]:
    """Return the findings of each audit in ``ANALYSIS_AUDITS``, keyed by check name."""
    return {name: audit(dataset) for name, audit in ANALYSIS_AUDITS.items()}


def combine_findings(findings: dict[str, DataFrame]) -> DataFrame:
    """Union the results of ``ANALYSIS_AUDITS`` into one DataFrame."""
    combined = union_by_name(
        df.selectExpr(f"'{name}' AS check_name", "*") for name, df in findings.items()
    )
    row_id = "coalesce(evaluation_id, response_id) AS row_id"
    return combined.selectExpr(
        "check_name", row_id, "response_id", "prompt_id", "model_id", "score"
    )


def validate(dataset: Dataset) -> DataFrame:
    """Run all ``ANALYSIS_AUDITS`` and return their combined findings."""
    return combine_findings(run_audits(dataset))


def _check_values(
    dataset: Dataset,
    tables: Iterable[Table],
    *rule_names: str,
    show_as: str | None = None,
) -> DataFrame:
    findings = []
    for table in tables:
        if rules := [rule for rule in value_rules(table) if rule.name in rule_names]:
            findings.append(
                _find_violations(dataset.table(table.name), table, rules, show_as)
            )
    return union_by_name(findings)


def _find_violations(
    df: DataFrame, table: Table, rules: Sequence[Rule], show_as: str | None
) -> DataFrame:
    """Evaluate all rules in a single scan, and return one row per violation."""
    violation_exprs = ", ".join(
        f"if({rule.broken}, named_struct('rule', '{rule.name}', 'column_name', '{rule.column}', "
        f"'value', {rule.column if show_as else 0}), NULL)"
        for rule in rules
    )
    invalid_df = df.filter(" OR ".join(f"({rule.broken})" for rule in rules))
    violations = invalid_df.selectExpr(
        table.key, f"inline(array_compact(array({violation_exprs})))"
    ).selectExpr(
        f"'{table.name}' AS table_name",
        "rule",
        "column_name",
        f"{table.key} AS row_id",
        *([f"value AS {show_as}"] if show_as else []),
    )
    return violations.distinct() if table.target else violations
