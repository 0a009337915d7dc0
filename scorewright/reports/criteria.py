"""Consistency, reliability and correlation statistics for the scoring criteria."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewright.dataset import Dataset
from scorewright.functions.columns import named_exprs, sum_columns
from scorewright.functions.scores import (
    rounded_stddev,
    variance_numerator,
    score_totals,
    tenths,
    widen_integer,
)
from scorewright.operators import facts
from scorewright.operators.pairs import aggregate_pairs
from scorewright.operators.skew import repartition_unless_skewed

MOMENT_COLUMNS = ("scored", "total", "squares")

# Sum of squared deviations of a group's scores from the group mean.
SUM_SQUARED_DEVIATIONS = "(squares - double(total) * total / scored)"


def criterion_consistency(dataset: Dataset) -> DataFrame:
    """Compute the standard deviation of scores per criterion."""
    totals = dataset.evaluations.groupBy("criteria_id").agg(*score_totals(squares=True))
    totals = (
        facts.with_criteria_name(dataset, totals)
        .groupBy("criteria_name")
        .agg(*sum_columns(*MOMENT_COLUMNS))
    )
    return totals.selectExpr("criteria_name", f"{rounded_stddev()} AS score_stddev")


def criterion_reliability(dataset: Dataset) -> DataFrame:
    """Compute Krippendorff's interval alpha per criterion: 1 is perfect agreement, 0 is chance.

    The pairwise squared differences between a response's scores are derived from its aggregates.
    """
    within_disagreement = f"sum(scored * {SUM_SQUARED_DEVIATIONS} / (scored - 1))"
    criterion_stats = (
        facts.with_criteria_name(dataset, facts.scored_ratings(dataset))
        .groupBy("criteria_name", "response_id")
        .agg(*score_totals(squares=True))
        .filter("scored > 1")
        .groupBy("criteria_name")
        .agg(
            *sum_columns(*MOMENT_COLUMNS),
            *named_exprs(num_responses="count(*)", within=within_disagreement),
        )
    )
    alpha = f"1 - try_divide(within * (scored - 1), double({variance_numerator()})) AS alpha"
    return criterion_stats.selectExpr(
        "criteria_name", "num_responses", "scored AS num_scores", alpha
    )


def score_variance_sources(dataset: Dataset) -> DataFrame:
    """Decompose each criterion's variance into response, evaluator and residual components.

    Uses the method-of-moments estimates for crossed random effects from Gao and Owen (2017), which
    need only per-response and per-evaluator aggregates. The estimates can be negative, and are null
    when the three components are not identifiable from the design.
    """
    group_totals = (
        facts.with_criteria_name(dataset, facts.scored_ratings(dataset))
        .selectExpr(
            "criteria_name",
            "score",
            "stack(2, true, response_id, false, evaluator_id) AS (is_response, id)",
        )
        .groupBy("criteria_name", "is_response", "id")
        .agg(*score_totals(squares=True))
    )
    response_filter = "FILTER (WHERE is_response)"
    evaluator_filter = "FILTER (WHERE NOT is_response)"

    def pooled_variance(agg_filter: str) -> str:
        return f"try_divide(sum({SUM_SQUARED_DEVIATIONS}) {agg_filter}, sum(scored - 1) {agg_filter})"

    def count_between_group_pairs(agg_filter: str) -> str:
        num_scores = f"sum(scored) {agg_filter}"
        return f"{widen_integer(num_scores)} * {num_scores} - sum({widen_integer('scored')} * scored) {agg_filter}"

    criterion_stats = group_totals.groupBy("criteria_name").agg(
        *named_exprs(
            **{name: f"sum({name}) {response_filter}" for name in MOMENT_COLUMNS},
            within_response=pooled_variance(response_filter),
            within_evaluator=pooled_variance(evaluator_filter),
            response_pairs=count_between_group_pairs(response_filter),
            evaluator_pairs=count_between_group_pairs(evaluator_filter),
        )
    )
    weighted_within = (
        "within_evaluator * response_pairs + within_response * evaluator_pairs"
    )
    crossed_pairs = (
        f"response_pairs + evaluator_pairs - {widen_integer('scored')} * (scored - 1)"
    )
    residual = f"try_divide({weighted_within} - double({variance_numerator()}), double({crossed_pairs})) AS noise"
    return criterion_stats.selectExpr("*", residual).selectExpr(
        "criteria_name",
        "scored AS num_scores",
        "(within_evaluator - noise) / 100 AS response_variance",
        "(within_response - noise) / 100 AS evaluator_variance",
        "noise / 100 AS residual_variance",
    )


def criterion_correlations(dataset: Dataset) -> DataFrame:
    """Correlate each pair of criteria over the responses that the same evaluator scored on both.

    An evaluator's repeated scores for an item are averaged without rounding.
    """
    group_keys = ["response_id", "evaluator_id"]
    scores = repartition_unless_skewed(
        facts.scored_ratings(dataset).select(*group_keys, "criteria_id", "score"),
        *group_keys,
    )
    mean_scores = (
        facts.with_criteria_name(dataset, scores)
        .groupBy(*group_keys, "criteria_name")
        .agg(*named_exprs(tenths=f"avg({tenths()})"))
    )
    measures = {
        "x": lambda a, b: a.tenths,
        "y": lambda a, b: b.tenths,
        "xx": lambda a, b: a.tenths * a.tenths,
        "yy": lambda a, b: b.tenths * b.tenths,
        "xy": lambda a, b: a.tenths * b.tenths,
    }
    # Floating-point sums accumulate rounding error, so use min and max to detect zero variance.
    max_measures = {
        "top_x": lambda a, b: a.tenths,
        "top_y": lambda a, b: b.tenths,
        "top_minus_x": lambda a, b: -a.tenths,
        "top_minus_y": lambda a, b: -b.tenths,
    }
    num_criteria = dataset.criteria.count()
    totals = aggregate_pairs(
        mean_scores,
        group_keys,
        "criteria_name",
        num_criteria,
        ["tenths"],
        measures,
        peaks=max_measures,
    )
    has_variance = "top_x > -top_minus_x AND top_y > -top_minus_y"
    denominator = "sqrt((shared * xx - x * x) * (shared * yy - y * y))"
    return totals.selectExpr(
        "a AS criterion_a",
        "b AS criterion_b",
        "shared AS num_pairs",
        f"if({has_variance}, try_divide(shared * xy - x * y, {denominator}), NULL) AS correlation",
    )
