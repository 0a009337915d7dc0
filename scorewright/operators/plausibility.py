"""Audits for data quality issues that violate no declared constraint and are not fixed by cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewright.dataset import Dataset
from scorewright.functions.columns import named_exprs
from scorewright.functions.text import text_digest, folded, word_count
from scorewright.operators.rows import union_by_name
from scorewright.operators.sizes import materialize_for_reuse
from scorewright.operators.skew import lookup, with_group_totals
from scorewright.schema import EVALUATIONS, MODELS, PROMPTS, RESPONSES, Table

# (table, time column, parent table, parent time column): a row must not predate its parent.
TIME_ORDER_RULES = (
    (RESPONSES, "generated_at", PROMPTS, "created_at"),
    (RESPONSES, "generated_at", MODELS, "release_date"),
    (EVALUATIONS, "evaluated_at", RESPONSES, "generated_at"),
)


def check_time_order(dataset: Dataset) -> DataFrame:
    """Find rows dated before their parent, which trend reports would assign to the wrong period."""

    def find_violations(
        table: Table, time_column: str, parent: Table, parent_time_column: str
    ) -> DataFrame:
        child_df = dataset.table(table.name).select(table.key, parent.key, time_column)
        earliest_expr = (
            f"cast({parent_time_column} AS timestamp_ntz) AS earliest_possible"
        )
        parent_df = dataset.table(parent.name).selectExpr(parent.key, earliest_expr)
        violations_df = lookup(child_df, parent_df, parent.key).filter(
            f"{time_column} < earliest_possible"
        )
        return violations_df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_id",
            f"'{parent.name}' AS parent_table",
            f"{time_column} AS dated",
            "earliest_possible",
        )

    return union_by_name(find_violations(*rule) for rule in TIME_ORDER_RULES)


def word_count_mismatches(dataset: Dataset) -> DataFrame:
    """Find responses whose reported word count differs from the count that cleaning would compute."""
    word_count_expr = f"{word_count('response_text')} AS counted_words"
    responses = dataset.responses.selectExpr(
        "response_id", "model_id", "word_count", word_count_expr
    )
    return responses.filter("word_count != counted_words")


def prompt_variants(dataset: Dataset) -> DataFrame:
    """Find near-duplicate prompts that differ only in case or whitespace, which cleaning keeps."""
    digest_exprs = named_exprs(
        text=text_digest("prompt_text"), wording=text_digest(folded("prompt_text"))
    )
    deduplicated_df = (
        dataset.prompts.groupBy(*digest_exprs)
        .agg(*named_exprs(prompt_id="min(prompt_id)"))
        .drop("text")
    )
    first_id_agg = {("wording",): {"first_prompt_id": "min(prompt_id)"}}
    grouped_df = with_group_totals(materialize_for_reuse(deduplicated_df), first_id_agg)
    return grouped_df.filter("prompt_id > first_prompt_id").drop("wording")
