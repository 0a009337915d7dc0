"""Joins shared across reports: ratings to responses, and responses to their labels.

Ratings far outnumber responses, so they are pre-aggregated per response before any join wherever a
report allows it. The resulting join is one-to-one and has no hot keys.
"""

from __future__ import annotations

from copy import copy

from pyspark.sql import Column, DataFrame

from scorewright.dataset import Dataset
from scorewright.functions.columns import sum_columns, sql_string_list
from scorewright.functions.scores import TOTAL_COLUMNS, mean, score_totals, tenths
from scorewright.functions.text import normalize_category
from scorewright.operators.sizes import is_small
from scorewright.operators.skew import (
    CountedHotKeys,
    join_parent,
    lookup,
    with_group_totals,
)
from scorewright.schema import (
    EVALUATIONS,
    ITEM_KEY,
    JUDGE_TYPE,
    HUMAN_EVALUATOR_TYPES,
    RESPONSES,
)
from scorewright.workspace import materialize

RATED_RESPONSES = "rated_responses"
SHARED_TOTALS = "shared_totals"


def scored_ratings(dataset: Dataset) -> DataFrame:
    """Return the ratings with a non-null score."""
    return dataset.evaluations.filter("score IS NOT NULL")


def with_model_name(dataset: Dataset, df: DataFrame) -> DataFrame:
    """Add ``model_name``, which all versions of a model share. Unmatched rows are dropped."""
    return lookup(df, dataset.models.select("model_id", "model_name"), "model_id")


def with_criteria_name(dataset: Dataset, df: DataFrame) -> DataFrame:
    """Add ``criteria_name``. Unmatched rows are dropped."""
    return lookup(
        df, dataset.criteria.select("criteria_id", "criteria_name"), "criteria_id"
    )


def with_evaluator_type(dataset: Dataset, df: DataFrame) -> DataFrame:
    """Add ``evaluator_type``. Unmatched rows are dropped."""
    return lookup(
        df, dataset.evaluators.select("evaluator_id", "evaluator_type"), "evaluator_id"
    )


def prompt_labels(dataset: Dataset) -> DataFrame:
    """Return each prompt's normalized category and its difficulty level."""
    category = f"{normalize_category()} AS category"
    return dataset.prompts.selectExpr("prompt_id", category, "difficulty_level")


def with_prompt_labels(dataset: Dataset, df: DataFrame) -> DataFrame:
    """Join ``prompt_labels`` to a DataFrame already aggregated to a few rows per prompt."""
    return join_parent(df, prompt_labels(dataset), "prompt_id")


def active_evaluator_ids(dataset: Dataset) -> DataFrame:
    """Return the distinct evaluator ids in the ratings, even those not in the evaluators table."""
    return dataset.evaluations.select("evaluator_id").distinct()


def named_responses(dataset: Dataset, where: str = "true") -> DataFrame:
    """Return the responses whose model exists, with ``model_name`` added."""
    return with_model_name(dataset, dataset.responses.filter(where))


def labelled_responses(dataset: Dataset, where: str = "true") -> DataFrame:
    """Return the responses whose model and prompt exist, with model name, category and difficulty.

    ``where`` filters the responses before the join, so the predicate is pushed down to their scan.
    """
    responses = dataset.before_deletes(RESPONSES).filter(where)
    return with_model_name(
        dataset, lookup(responses, prompt_labels(dataset), "prompt_id")
    )


def response_totals(dataset: Dataset) -> DataFrame:
    """Aggregate score totals by ``response_id``, for joining to the responses."""
    return (
        dataset.before_deletes(EVALUATIONS).groupBy("response_id").agg(*score_totals())
    )


def with_totals(
    dataset: Dataset, responses: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each response's score totals. An inner join drops unrated responses."""
    return join_parent(responses, response_totals(dataset), "response_id", how=how)


def rated_responses(
    dataset: Dataset, labelled: bool = False, where: str = "true"
) -> DataFrame:
    """Return the rated ``named_responses`` (or ``labelled_responses``) with their score totals."""
    if RATED_RESPONSES in dataset.precomputed:
        rated = dataset.precomputed[RATED_RESPONSES].filter(where)
        return rated.filter("has_prompt") if labelled else rated
    get_responses = labelled_responses if labelled else named_responses
    if SHARED_TOTALS in dataset.precomputed:
        rated = dataset.precomputed[SHARED_TOTALS].filter("rated IS NOT NULL")
        return get_responses(dataset.replace(ai_responses=rated), where)
    return with_totals(dataset, get_responses(dataset, where))


def precompute_shared_totals(dataset: Dataset) -> Dataset:
    """Materialize score totals once, for audits and reports that need only a response's id columns.

    Unlike ``precompute_rated_responses``, this keeps every response, with null totals if unrated.
    """
    if is_small(dataset.evaluations):
        return dataset
    ids = dataset.responses.select("response_id", "prompt_id", "model_id")
    prepared = copy(dataset)
    prepared.precomputed = {
        SHARED_TOTALS: materialize(with_totals(dataset, ids, "left"))
    }
    return prepared


def precompute_rated_responses(dataset: Dataset) -> Dataset:
    """Materialize ``rated_responses`` once, so that reports can skip the ratings scan and joins."""
    labels = prompt_labels(dataset).selectExpr("*", "true AS has_prompt")
    responses = named_responses(dataset).drop("response_text")
    rated = with_totals(dataset, lookup(responses, labels, "prompt_id", how="left"))
    prepared = copy(dataset)
    prepared.precomputed = {RATED_RESPONSES: materialize(rated)}
    return prepared


def totals_by(rated: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum the score totals, grouped by ``keys``."""
    return rated.groupBy(*keys).agg(*sum_columns(*TOTAL_COLUMNS))


def criterion_totals_by(
    dataset: Dataset, responses: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate the ratings of ``responses`` by the response columns ``keys`` and ``criteria_name``.

    A response has few ratings per criterion, so pre-aggregating would only add a shuffle.
    """
    ratings = dataset.before_deletes(EVALUATIONS).select(*ITEM_KEY, "score")
    shared_totals = dataset.precomputed.get(SHARED_TOTALS)
    skew = None if shared_totals is None else CountedHotKeys(shared_totals, "rated")
    labelled = lookup(
        ratings, responses.select("response_id", *keys), "response_id", skew=skew
    )
    totals_by_id = labelled.groupBy(*keys, "criteria_id").agg(*score_totals())
    return totals_by(with_criteria_name(dataset, totals_by_id), *keys, "criteria_name")


def prompt_scores(dataset: Dataset, model: str = "model_name") -> DataFrame:
    """Return the score totals and their mean, ``prompt_score``, for each prompt and model.

    The result has at most one row per prompt and model, regardless of the number of responses.
    """
    totals = totals_by(rated_responses(dataset), "prompt_id", model)
    return totals.filter("scored > 0").selectExpr("*", f"{mean()} AS prompt_score")


def judge_human_pairs(dataset: Dataset) -> DataFrame:
    """Pair each automated judge's score ``x`` with the mean human score ``y`` for the same item."""
    is_human = f"evaluator_type IN ({sql_string_list(HUMAN_EVALUATOR_TYPES)})"
    ratings = (
        with_evaluator_type(dataset, scored_ratings(dataset))
        .filter(f"{is_human} OR evaluator_type = '{JUDGE_TYPE}'")
        .selectExpr(
            *ITEM_KEY, "evaluator_id", "evaluated_at", "score", f"{is_human} AS person"
        )
    )
    human_aggs = {
        "total": f"sum(if(person, {tenths()}, 0))",
        "scored": "count_if(person)",
    }
    with_human_totals = with_group_totals(ratings, {ITEM_KEY: human_aggs})
    return with_human_totals.filter("NOT person AND scored > 0").selectExpr(
        "evaluator_id",
        "criteria_id",
        "evaluated_at",
        "double(score) AS x",
        f"{mean()} AS y",
    )
