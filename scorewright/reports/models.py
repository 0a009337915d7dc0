"""Model rankings and score breakdowns. Versions that share a name are treated as one model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_first, desc_nulls_last, struct

from scorewright.dataset import Dataset
from scorewright.functions.columns import named_exprs, sum_columns
from scorewright.functions.scores import (
    AVG_SCORE,
    TOTAL_COLUMNS,
    mean,
    precise_ratio,
    rounded_mean,
    variance_numerator,
    score_totals,
    widen_integer,
)
from scorewright.operators import facts
from scorewright.operators.skew import join_parent, lookup
from scorewright.schema import EVALUATIONS


def model_leaderboard(dataset: Dataset) -> DataFrame:
    """Return each model's mean score across all ratings, in descending order."""
    totals = facts.totals_by(facts.rated_responses(dataset), "model_name")
    means = totals.selectExpr("model_name", AVG_SCORE, "rated AS num_evaluations")
    return means.orderBy(desc_nulls_first("avg_score"), "model_name")


def model_criterion_scores(dataset: Dataset) -> DataFrame:
    """Return the mean score per model and criterion, in descending order within each model."""
    totals = facts.criterion_totals_by(
        dataset, facts.named_responses(dataset), "model_name"
    )
    means = totals.selectExpr("model_name", "criteria_name", AVG_SCORE)
    return means.orderBy("model_name", desc_nulls_first("avg_score"), "criteria_name")


def category_totals(dataset: Dataset) -> DataFrame:
    """Aggregate rating totals by category and model."""
    return facts.totals_by(
        facts.rated_responses(dataset, labelled=True), "category", "model_name"
    )


def weak_model_categories(dataset: Dataset, below: float = 6) -> DataFrame:
    """Return model/category pairs whose unrounded mean is less than ``below``, lowest first."""
    low_scoring = category_totals(dataset).filter(f"total < {below}BD * 10 * scored")
    means = low_scoring.selectExpr(
        "model_name", "category", AVG_SCORE, "rated AS num_scores"
    )
    return means.orderBy("avg_score", "model_name", "category")


def rank_totals(totals: DataFrame) -> DataFrame:
    """Rank the rows of ``category_totals`` within each category by their unrounded mean."""
    window_spec = f"PARTITION BY category ORDER BY {precise_ratio()} DESC NULLS FIRST"
    ranked = totals.selectExpr(
        "category",
        "model_name",
        AVG_SCORE,
        "rated AS num_evaluations",
        f"bigint(rank() OVER ({window_spec})) AS rank_in_category",
    )
    return ranked.orderBy("category", "rank_in_category", "model_name")


def model_rank_in_category(dataset: Dataset) -> DataFrame:
    """Rank the models within each category. Ties share a rank and leave a gap in the sequence."""
    return rank_totals(category_totals(dataset)).drop("num_evaluations")


def score_range(dataset: Dataset) -> DataFrame:
    """Return the minimum and maximum score for each model."""
    per_response = dataset.before_deletes(EVALUATIONS).groupBy("response_id")
    ranges = per_response.agg(*named_exprs(low="min(score)", high="max(score)"))
    responses = join_parent(facts.named_responses(dataset), ranges, "response_id")
    return responses.groupBy("model_name").agg(
        *named_exprs(min_score="min(low)", max_score="max(high)")
    )


def standardized_leaderboard(dataset: Dataset) -> DataFrame:
    """Rank models by mean z-score, standardized per evaluator to correct for leniency.

    The sum of z-scores is derived from the totals per evaluator and model, so one pass is enough.
    Scores with no matching model are retained under a null model name so that they still
    contribute to their evaluator's statistics.
    """
    scores = facts.scored_ratings(dataset).select(
        "response_id", "evaluator_id", "score"
    )
    models = facts.named_responses(dataset).select("response_id", "model_name")
    grouped = lookup(scores, models, "response_id", how="left").groupBy(
        "evaluator_id", "model_name"
    )
    evaluator_window = "OVER (PARTITION BY evaluator_id)"
    with_evaluator_totals = grouped.agg(*score_totals(squares=True)).selectExpr(
        "*",
        *(
            f"sum({name}) {evaluator_window} AS own_{name}"
            for name in ("scored", "total", "squares")
        ),
    )
    var_numerator = variance_numerator("own_scored", "own_total", "own_squares")
    stddev = f"sqrt(double({var_numerator}) / own_scored / (own_scored - 1))"
    deviation_sum = f"double({widen_integer('total')} * own_scored - {widen_integer('own_total')} * scored) / own_scored"
    return (
        with_evaluator_totals.filter(f"model_name IS NOT NULL AND {var_numerator} > 0")
        .selectExpr("model_name", "scored", "total", f"{deviation_sum} / {stddev} AS z")
        .groupBy("model_name")
        .agg(*sum_columns("scored", "total", "z"))
        .select(
            "model_name",
            *named_exprs(num_scores="scored", mean_score=mean(), mean_z="z / scored"),
        )
        .orderBy(desc("mean_z"), "model_name")
    )


def model_gains(before: Dataset, after: Dataset, *labels: str) -> DataFrame:
    """Rank all model versions in ``after``, with counts of the rows added since ``before``.

    ``labels`` are additional columns or SQL expressions to select from the models table.
    """

    def aggregate_totals(dataset: Dataset, alias: str) -> DataFrame:
        by_model = facts.with_totals(dataset, dataset.responses, "left").groupBy(
            "model_id"
        )
        return by_model.agg(
            struct(
                *named_exprs(responses="count(*)"), *sum_columns(*TOTAL_COLUMNS)
            ).alias(alias)
        )

    def delta_expr(column: str) -> str:
        return f"coalesce(later.{column}, 0) - coalesce(earlier.{column}, 0)"

    versions = after.models
    for dataset, alias in ((before, "earlier"), (after, "later")):
        versions = join_parent(
            versions, aggregate_totals(dataset, alias), "model_id", how="left"
        )
    ranking = versions.selectExpr(
        "model_id",
        "model_name",
        *labels,
        f"{delta_expr('responses')} AS responses_added",
        f"{delta_expr('rated')} AS evaluations_added",
        "coalesce(later.rated, 0) AS num_evaluations",
        f"{rounded_mean('later.total', 'later.scored')} AS avg_score",
    )
    return ranking.orderBy(desc_nulls_last("avg_score"), "model_id")
