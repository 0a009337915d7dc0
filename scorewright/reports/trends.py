"""Score trends over time. Windows run over daily or monthly aggregates, never individual ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from scorewright.dataset import Dataset
from scorewright.functions.columns import named_exprs, sql_string_list
from scorewright.functions.dates import month_start
from scorewright.functions.scores import (
    mean,
    precise_ratio,
    rounded_mean,
    widen_integer,
)
from scorewright.operators import facts
from scorewright.operators.skew import lookup
from scorewright.schema import DIFFICULTY_LEVELS

# Distinct counts use HyperLogLog sketches with 2 ** SKETCH_BITS registers (standard error < 1%).
SKETCH_BITS = 14


def _aggregate_daily_totals(rated_responses: DataFrame, model_column: str) -> DataFrame:
    return facts.totals_by(
        rated_responses, model_column, *named_exprs(response_date="date(generated_at)")
    )


def running_model_average(dataset: Dataset) -> DataFrame:
    """Return each model's mean score per response date and the running average of those means.

    Days are weighted equally, regardless of their score count. Null dates sort last.
    """
    totals = _aggregate_daily_totals(facts.rated_responses(dataset), "model_name")
    cumulative_window = (
        "OVER (PARTITION BY model_name ORDER BY response_date NULLS LAST)"
    )
    running_tenths = (
        f"avg(cast({precise_ratio()} AS decimal(23, 19))) {cumulative_window}"
    )
    # The inner round absorbs precision loss from repeating decimals so exact halves round correctly.
    running_avg = f"double(round(round({running_tenths}, 16), 1) / 10)"
    averages = totals.select(
        "model_name",
        "response_date",
        *named_exprs(daily_avg_score=rounded_mean(), running_avg_score=running_avg),
    )
    return averages.orderBy("model_name", asc_nulls_last("response_date"))


def difficulty_trend(dataset: Dataset) -> DataFrame:
    """Compare monthly means per model and difficulty with easy prompts and the previous month."""
    is_valid_difficulty = f"difficulty_level IN ({sql_string_list(DIFFICULTY_LEVELS)})"
    dated_responses = facts.rated_responses(
        dataset, labelled=True, where="generated_at IS NOT NULL"
    )
    responses = dated_responses.filter(is_valid_difficulty).withColumn(
        "month_start", expr(month_start("generated_at"))
    )
    group_keys = ["model_name", "month_start", "difficulty_level"]
    totals = facts.totals_by(responses, *group_keys).filter("scored > 0")

    easy_mean = (
        "max(if(difficulty_level = 'easy', mean_score, NULL)) "
        "OVER (PARTITION BY model_name, month_start)"
    )
    prev_month_mean = (
        "max(mean_score) OVER (PARTITION BY model_name, difficulty_level "
        "ORDER BY year(month_start) * 12 + month(month_start) "
        "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    return totals.select(
        *group_keys, *named_exprs(num_scores="scored", mean_score=mean())
    ).selectExpr(
        "*",
        f"mean_score - {easy_mean} AS gap_to_easy",
        f"mean_score - {prev_month_mean} AS change_from_last_month",
    )


def score_drop_alerts(
    dataset: Dataset, min_drop: float = 1, baseline_days: int = 28, min_scores: int = 20
) -> DataFrame:
    """Flag days when a model version's mean is at least ``min_drop`` below its trailing baseline."""
    baseline_window = (
        "OVER (PARTITION BY model_id ORDER BY unix_date(response_date) "
        f"RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"
    )
    dated_responses = facts.with_totals(
        dataset, dataset.responses.filter("generated_at IS NOT NULL")
    )
    daily_totals = _aggregate_daily_totals(dated_responses, "model_id").selectExpr(
        "*",
        f"sum(total) {baseline_window} AS base_total",
        f"sum(scored) {baseline_window} AS base_scored",
    )
    drop_numerator = f"{widen_integer('base_total')} * scored - {widen_integer('total')} * base_scored"
    alerts = daily_totals.filter(
        f"scored >= {min_scores} AND base_scored >= {min_scores} "
        f"AND {drop_numerator} >= {widen_integer('scored')} * base_scored * 10 * {min_drop}BD"
    )
    return alerts.select(
        "model_id",
        "response_date",
        *named_exprs(
            num_scores="scored",
            day_mean=mean(),
            baseline_mean=mean("base_total", "base_scored"),
        ),
    )


def approx_rating_reach(dataset: Dataset) -> DataFrame:
    """Estimate the number of distinct responses and prompts scored on each criterion, by month.

    HyperLogLog sketches are built once per month and merged to produce the cumulative counts.
    """
    scores = facts.scored_ratings(dataset).filter("evaluated_at IS NOT NULL")
    scores = facts.with_criteria_name(dataset, scores).selectExpr(
        "response_id", "criteria_name", f"{month_start('evaluated_at')} AS month_start"
    )
    sketch_exprs = named_exprs(
        num_scores="count(*)",
        responses=f"hll_sketch_agg(response_id, {SKETCH_BITS})",
        prompts=f"hll_sketch_agg(prompt_id, {SKETCH_BITS})",
    )
    scores = lookup(
        scores, dataset.responses.select("response_id", "prompt_id"), "response_id"
    )
    monthly_sketches = scores.groupBy("criteria_name", "month_start").agg(*sketch_exprs)
    cumulative_window = "OVER (PARTITION BY criteria_name ORDER BY month_start)"
    return monthly_sketches.selectExpr(
        "criteria_name",
        "month_start",
        "num_scores",
        "hll_sketch_estimate(responses) AS month_responses",
        f"hll_sketch_estimate(hll_union_agg(responses) {cumulative_window}) AS responses_to_date",
        f"hll_sketch_estimate(hll_union_agg(prompts) {cumulative_window}) AS prompts_to_date",
    )
