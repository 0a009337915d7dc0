"""Performance summary by model, category and criterion, used by dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.dataset import Dataset
from scorewright.functions.columns import named_exprs, sum_columns
from scorewright.functions.scores import (
    TOTAL_COLUMNS,
    rounded_mean,
    score_totals,
    tenths,
)
from scorewright.functions.text import normalize_category
from scorewright.operators import facts
from scorewright.operators.rows import top_n
from scorewright.operators.skew import repartition_unless_skewed, join_parent
from scorewright.schema import EVALUATIONS
from scorewright.sources.store import Store

SUMMARY_VIEW = "model_performance_summary"
SUMMARY_KEYS = ("model_name", "category", "criteria_name")
PAGE_ROWS = 20

# Both large joins read directly from a shuffle, so AQE can split their skewed partitions.
SUMMARY_VIEW_SQL = f"""
SELECT model_name, {normalize_category()} AS category, criteria_name,
    {rounded_mean(f"sum({tenths()})", "count(score)")} AS avg_score,
    count(*) AS num_evaluations
FROM {{ai_responses}}
JOIN {{prompts}} USING (prompt_id)
JOIN {{llm_models}} USING (model_id)
JOIN {{evaluations}} USING (response_id)
JOIN {{evaluation_criteria}} USING (criteria_id)
GROUP BY ALL
"""


def summary_totals(dataset: Dataset) -> DataFrame:
    """Aggregate rating totals by model, category and criterion."""
    responses = facts.labelled_responses(dataset)
    return facts.criterion_totals_by(dataset, responses, "model_name", "category")


def summarize(totals: DataFrame) -> DataFrame:
    """Compute mean scores and rating counts from the output of ``summary_totals``."""
    return totals.select(
        *SUMMARY_KEYS, *named_exprs(avg_score=rounded_mean(), num_evaluations="rated")
    )


def model_performance_summary(dataset: Dataset) -> DataFrame:
    """Register the summary as a temporary view, without materializing it, and return the view."""
    summary = summarize(summary_totals(dataset))
    summary.createOrReplaceTempView(SUMMARY_VIEW)
    return summary.sparkSession.table(SUMMARY_VIEW)


def save_summary_view(store: Store) -> None:
    """Persist the view definition in the store so later sessions can query it on the latest data."""
    store.publish(views={SUMMARY_VIEW: SUMMARY_VIEW_SQL})


def summary_page(spark: SparkSession, n: int | None = PAGE_ROWS) -> DataFrame:
    """Return the first ``n`` rows of the registered summary view, ordered by its keys."""
    return top_n(spark.table(SUMMARY_VIEW), n, *SUMMARY_KEYS)


def dashboard_totals(dataset: Dataset) -> DataFrame:
    """Return the summary with all subtotals. A null key marks a total over that dimension.

    Each response has one model and one category, so distinct response counts are additive across
    those dimensions. They are not additive across criteria, so those subtotals count each response
    only at its first criterion. This lets the cube run on a few pre-aggregated rows instead of
    the individual ratings.
    """
    ratings = repartition_unless_skewed(
        dataset.before_deletes(EVALUATIONS), "response_id"
    )
    items = facts.with_criteria_name(dataset, ratings).groupBy(
        "response_id", "criteria_name"
    )
    is_first_expr = "row_number() OVER (PARTITION BY response_id ORDER BY criteria_name) = 1 AS is_first"
    items = items.agg(*score_totals()).selectExpr("*", is_first_expr)
    group_totals = (
        join_parent(items, facts.labelled_responses(dataset), "response_id")
        .groupBy(*SUMMARY_KEYS)
        .agg(
            *sum_columns(*TOTAL_COLUMNS),
            *named_exprs(responses="count(*)", firsts="count_if(is_first)"),
        )
    )
    return group_totals.cube(*SUMMARY_KEYS).agg(
        *named_exprs(
            avg_score=rounded_mean("sum(total)", "sum(scored)"),
            num_evaluations="sum(rated)",
            num_responses="if(grouping(criteria_name) = 1, sum(firsts), sum(responses))",
        )
    )
