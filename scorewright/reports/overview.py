"""Data profiling reports: previews, row counts, rating coverage and the impact of cleaning."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, to_json

from scorewright.dataset import Dataset
from scorewright.functions.columns import named_exprs
from scorewright.functions.scores import rounded_mean
from scorewright.functions.text import text_digest
from scorewright.operators import facts
from scorewright.operators.cleaning import clean
from scorewright.operators.generate import expand_grid
from scorewright.operators.ranges import prune_by_id_ranges
from scorewright.operators.rows import union_by_name, top_n
from scorewright.operators.sizes import materialize_for_reuse
from scorewright.operators.skew import join_parent, lookup
from scorewright.schema import (
    EVALUATIONS,
    EVALUATORS,
    PROMPTS,
    RESPONSES,
    STORED_TABLES,
    Table,
)

COUNTED_TABLES = {
    "total_prompts": PROMPTS,
    "total_responses": RESPONSES,
    "total_evaluators": EVALUATORS,
    "total_evaluations": EVALUATIONS,
}
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def first_rows_by_key(df: DataFrame, key: str, n: int | None) -> DataFrame:
    """Return the ``n`` rows with the lowest ``key``.

    The upper bound is computed first from the key column alone. Filtering on it lets Parquet skip
    row groups, which avoids scanning a large table's text columns to return a few rows.
    """
    if n is not None:
        max_key = top_n(df.select(key), n, key).agg(F.max(key)).scalar()
        df = df.filter(col(key) <= max_key)
    return top_n(df, n, key)


def table_preview(
    dataset: Dataset, n: int = 10, tables: Iterable[Table] = STORED_TABLES
) -> DataFrame:
    """Return the first ``n`` rows of each table, serialized as JSON."""
    return union_by_name(
        first_rows_by_key(dataset.table(table.name), table.key, n).select(
            *named_exprs(table_name=f"'{table.name}'", row_id=table.key),
            to_json(expr("struct(*)"), JSON_OPTIONS).alias("row_json"),
        )
        for table in tables
    )


def table_row_counts(dataset: Dataset) -> DataFrame:
    """Count prompts, responses, evaluators and ratings, with one row per table."""
    return union_by_name(
        dataset.table(table.name).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS count"
        )
        for table in COUNTED_TABLES.values()
    )


def table_totals(dataset: Dataset) -> DataFrame:
    """Count prompts, responses, evaluators and ratings, pivoted into a single row."""
    total_exprs = {
        column: f"sum(count) FILTER (WHERE table_name = '{table.name}')"
        for column, table in COUNTED_TABLES.items()
    }
    return table_row_counts(dataset).agg(*named_exprs(**total_exprs))


def distinct_categories(**stages: Dataset) -> DataFrame:
    """Return the distinct categories in each named stage, such as ``raw=`` and ``cleaned=``."""
    categories = union_by_name(
        dataset.prompts.selectExpr(f"'{stage}' AS stage", "category")
        for stage, dataset in stages.items()
    )
    return categories.distinct().orderBy(desc("stage"), "category")


def prompt_distribution(dataset: Dataset) -> DataFrame:
    """Count prompts by category and difficulty, without normalizing either column."""
    grouped = dataset.prompts.groupBy("category", "difficulty_level")
    counts = grouped.agg(*named_exprs(num_prompts="count(*)"))
    return counts.orderBy("category", asc_nulls_last("difficulty_level"))


def responses_per_model(dataset: Dataset) -> DataFrame:
    """Count responses per model name, returning 0 for models with no responses."""
    counts = dataset.responses.groupBy("model_id").count()
    models = dataset.models.join(counts, "model_id", "left")
    return models.groupBy("model_name").agg(
        *named_exprs(num_responses="coalesce(sum(count), 0)")
    )


def response_details(dataset: Dataset, n: int | None = 10) -> DataFrame:
    """Return the first ``n`` responses with their model name and category.

    The limit is applied without the text column, which is then joined for the selected rows only.
    """
    labelled = facts.labelled_responses(dataset)
    if n is not None:
        labels = labelled.select("response_id", "model_name", "category")
        labels = materialize_for_reuse(top_n(labels, n, "response_id"))
        texts = dataset.before_deletes(RESPONSES).select("response_id", "response_text")
        (texts,) = prune_by_id_ranges(labels, "response_id", texts)
        labelled = join_parent(texts, labels, "response_id")
    return top_n(labelled, n, "response_id").select(
        "model_name", "category", "response_text"
    )


def repeated_responses(dataset: Dataset) -> DataFrame:
    """Find prompt/model pairs with multiple responses and count their distinct texts."""
    text_counts = dataset.responses.groupBy(
        "prompt_id", "model_id", expr(text_digest("response_text"))
    ).agg(*named_exprs(copies="count(*)", first_id="min(response_id)"))
    response_counts = text_counts.groupBy("prompt_id", "model_id").agg(
        *named_exprs(
            num_responses="sum(copies)",
            num_texts="count(*)",
            first_response_id="min(first_id)",
        )
    )
    return response_counts.filter("num_responses > 1")


def cleaning_impact(raw: Dataset) -> DataFrame:
    """Report, per model, the rows dropped by prompt deduplication and the mean before and after."""
    deleted_prompts = clean(raw).deleted_prompt_ids.selectExpr(
        "prompt_id", "true AS deleted"
    )
    responses = lookup(
        facts.named_responses(raw), deleted_prompts, "prompt_id", how="left"
    )
    retained_filter = "FILTER (WHERE deleted IS NULL)"
    impact_exprs = named_exprs(
        responses_dropped="count(deleted)",
        evaluations_dropped="coalesce(sum(rated) FILTER (WHERE deleted), 0)",
        avg_before=rounded_mean("sum(total)", "sum(scored)"),
        avg_after=rounded_mean(
            f"sum(total) {retained_filter}", f"sum(scored) {retained_filter}"
        ),
    )
    return (
        facts.with_totals(raw, responses, "left")
        .groupBy("model_name")
        .agg(*impact_exprs)
    )


def rating_coverage(dataset: Dataset) -> DataFrame:
    """Count the responses with zero, one and multiple scores for every model and criterion."""
    group_keys = ["model_name", "criteria_name"]
    scores = facts.with_criteria_name(dataset, facts.scored_ratings(dataset))
    item_counts = scores.groupBy("response_id", "criteria_name").count()
    scored_counts = (
        join_parent(item_counts, facts.named_responses(dataset), "response_id")
        .groupBy(*group_keys)
        .agg(*named_exprs(once="count_if(count = 1)", more="count_if(count > 1)"))
    )
    grid = expand_grid(
        dataset.models.select("model_name").distinct(),
        dataset.criteria.select("criteria_name").distinct(),
    )
    coverage = grid.join(responses_per_model(dataset), "model_name").join(
        scored_counts, group_keys, "left"
    )
    return coverage.selectExpr(
        *group_keys,
        "num_responses - coalesce(once + more, 0) AS unscored",
        "coalesce(once, 0) AS scored_once",
        "coalesce(more, 0) AS scored_more",
    )


def category_volumes(dataset: Dataset) -> DataFrame:
    """Count the prompts, responses, words and ratings in each category."""
    volume_exprs = {
        "num_responses": "count(*)",
        "total_words": "sum(word_count)",
        "num_evaluations": "sum(rated)",
    }
    responses = facts.with_totals(dataset, dataset.before_deletes(RESPONSES), "left")
    per_prompt = responses.groupBy("prompt_id").agg(*named_exprs(**volume_exprs))
    by_category = dataset.prompts.join(per_prompt, "prompt_id", "left").groupBy(
        "category"
    )
    total_exprs = {name: f"coalesce(sum({name}), 0)" for name in volume_exprs}
    return by_category.agg(*named_exprs(num_prompts="count(*)", **total_exprs))
