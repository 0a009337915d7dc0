"""Paired model comparisons on shared prompts, and confidence intervals for mean scores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewright.dataset import Dataset
from scorewright.functions.columns import named_exprs
from scorewright.functions.scores import mean
from scorewright.operators import facts
from scorewright.operators.pairs import aggregate_pairs
from scorewright.operators.sizes import materialize_for_reuse
from scorewright.operators.skew import lookup


def compute_pairwise_results(
    dataset: Dataset, prompt_scores: DataFrame, by: str | None = None
) -> DataFrame:
    """Count wins and sum score differences for each model pair (``a``, ``b``) on shared prompts."""
    return aggregate_pairs(
        prompt_scores,
        group=["prompt_id"],
        member="model_name",
        max_members=dataset.models.count(),
        values=["prompt_score"],
        measures={
            "wins_a": lambda a, b: a.prompt_score > b.prompt_score,
            "wins_b": lambda a, b: a.prompt_score < b.prompt_score,
            "gap": lambda a, b: a.prompt_score - b.prompt_score,
        },
        by=by,
    )


def head_to_head(dataset: Dataset) -> DataFrame:
    """Compare each pair of models, using only the prompts on which both were scored."""
    return compute_pairwise_results(dataset, facts.prompt_scores(dataset)).selectExpr(
        "a AS model_a",
        "b AS model_b",
        "wins_a",
        "wins_b",
        "shared - wins_a - wins_b AS ties",
        "gap / shared AS mean_gap",
    )


def version_changes(dataset: Dataset) -> DataFrame:
    """Compare each model version with the previous release, per category."""
    release_window = "OVER (PARTITION BY model_name ORDER BY release_date, model_id)"
    versions = dataset.models.filter("release_date IS NOT NULL").selectExpr(
        "model_id",
        "model_name",
        "release_date",
        f"lag(model_id) {release_window} AS previous_model_id",
    )
    scores = facts.with_prompt_labels(dataset, facts.prompt_scores(dataset, "model_id"))
    prompt_window = (
        "OVER (PARTITION BY prompt_id, model_name ORDER BY release_date, model_id)"
    )
    changes = lookup(scores, versions, "model_id").selectExpr(
        "*",
        f"lag(model_id) {prompt_window} AS compared_with",
        f"prompt_score - lag(prompt_score) {prompt_window} AS change",
    )
    agg_exprs = named_exprs(
        num_prompts="count(*)",
        num_better="count_if(change > 0)",
        num_worse="count_if(change < 0)",
        mean_change="avg(change)",
    )
    consecutive_changes = changes.filter("compared_with = previous_model_id")
    return consecutive_changes.groupBy("model_id", "previous_model_id", "category").agg(
        *agg_exprs
    )


def model_score_intervals(dataset: Dataset, z: float = 1.96) -> DataFrame:
    """Compute a confidence interval of ``z`` standard errors around each model's category mean.

    Scores on the same prompt are not independent, so the standard error is clustered by prompt. It
    is computed in two passes because the one-pass formula suffers from catastrophic cancellation
    when the variance is near zero.
    """
    group_keys = ["category", "model_name"]
    scores = facts.with_prompt_labels(dataset, facts.prompt_scores(dataset))
    scores = materialize_for_reuse(
        scores.select(*group_keys, "total", "scored", "prompt_score")
    )
    means = scores.groupBy(*group_keys).agg(
        *named_exprs(
            num_prompts="count(*)", mean_score=mean("sum(total)", "sum(scored)")
        )
    )
    residual_ss = "sum(pow(scored * (prompt_score - mean_score), 2))"
    std_errors = (
        lookup(
            scores, materialize_for_reuse(means.filter("num_prompts > 1")), *group_keys
        )
        .groupBy(*group_keys, "num_prompts", "mean_score")
        .agg(
            *named_exprs(
                std_error=f"sqrt(num_prompts / (num_prompts - 1) * {residual_ss}) / sum(scored)"
            )
        )
    )
    intervals = std_errors.selectExpr(
        "*",
        f"mean_score - {z}D * std_error AS ci_low",
        f"mean_score + {z}D * std_error AS ci_high",
    )
    may_be_best = "ci_high >= max(ci_low) OVER (PARTITION BY category) AS may_be_best"
    return intervals.selectExpr("*", may_be_best)
