"""Score-based rankings of responses and prompts, and response quality tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_first, expr, struct

from scorewright.dataset import Dataset
from scorewright.functions.columns import named_exprs, sum_columns
from scorewright.functions.scores import (
    AVG_SCORE,
    TIER_THRESHOLDS,
    mean,
    tier_name,
    widen_integer,
)
from scorewright.operators import facts
from scorewright.operators.rows import top_n, compute_value_ranks
from scorewright.operators.sizes import materialize_for_reuse
from scorewright.operators.skew import join_parent, lookup
from scorewright.schema import EVALUATIONS, RESPONSES


def above_average_responses(dataset: Dataset, n: int | None = 20) -> DataFrame:
    """Return the top ``n`` responses whose mean score exceeds the mean of all scores."""
    totals = facts.response_totals(dataset)
    totals = materialize_for_reuse(
        dataset.apply_deletes(EVALUATIONS, totals, skewed=False)
    )
    overall_totals = totals.agg(struct(*sum_columns("total", "scored"))).scalar()
    above_average = totals.withColumn("overall", overall_totals).filter(
        f"{widen_integer('total')} * overall.scored > {widen_integer('overall.total')} * scored"
    )
    responses = facts.with_model_name(dataset, dataset.before_deletes(RESPONSES))
    joined = join_parent(responses, above_average, "response_id")
    means = joined.selectExpr("response_id", "model_name", AVG_SCORE)
    return top_n(means, n, desc("avg_score"), "response_id")


def tiered_responses(
    dataset: Dataset, cuts: Sequence[float] = TIER_THRESHOLDS
) -> DataFrame:
    """Assign each rated response a quality tier based on its rounded mean score."""
    totals = facts.rated_responses(dataset, labelled=True)
    means = totals.selectExpr("response_id", "model_name", "category", AVG_SCORE)
    return means.withColumn("quality_tier", expr(tier_name("avg_score", cuts)))


def response_quality_tiers(
    dataset: Dataset, cuts: Sequence[float] = TIER_THRESHOLDS, n: int | None = 30
) -> DataFrame:
    """Return the top ``n`` responses with their tier. Those with only null scores sort first."""
    tiered = tiered_responses(dataset, cuts)
    return top_n(tiered, n, desc_nulls_first("avg_score"), "response_id").drop(
        "response_id"
    )


def tier_distribution(tiered: DataFrame) -> DataFrame:
    """Compute each tier's share per model and category from the output of ``tiered_responses``."""
    grouped = tiered.groupBy("model_name", "category", "quality_tier")
    share_expr = "num_responses / sum(num_responses) OVER (PARTITION BY model_name, category) AS share"
    return grouped.agg(*named_exprs(num_responses="count(*)")).selectExpr(
        "*", share_expr
    )


def response_rank_in_category(dataset: Dataset) -> DataFrame:
    """Rank rated responses within each category by descending mean score, nulls first.

    A rank window would sort each category in a single task. Instead, ranks are computed over the
    small set of distinct means and joined back.
    """
    # Scores are always below 100, so this sentinel sorts null means first and avoids null join keys.
    sort_key = f"0 - coalesce({mean()}, 100) AS sort_key"
    totals = facts.rated_responses(dataset, labelled=True)
    label_columns = ("category", "model_name", "response_id")
    means = materialize_for_reuse(
        totals.selectExpr(*label_columns, AVG_SCORE, sort_key)
    )
    value_ranks = compute_value_ranks(
        means, "category", "sort_key", band="floor(sort_key * 100)"
    )
    ranks = materialize_for_reuse(
        value_ranks.selectExpr("category", "sort_key", "below + 1 AS rank_in_category")
    )
    ranked = lookup(means, ranks, "category", "sort_key")
    return ranked.select(*label_columns, "avg_score", "rank_in_category")


def hardest_prompts(dataset: Dataset, n: int = 20, min_models: int = 2) -> DataFrame:
    """Return the ``n`` prompts with the lowest pooled mean score in each category.

    A prompt needs scores for at least ``min_models`` model versions, since a single weak model
    is not evidence that the prompt is hard.
    """
    responses = facts.with_totals(dataset, dataset.before_deletes(RESPONSES))
    prompts = (
        facts.totals_by(responses, "prompt_id", "model_id")
        .filter("scored > 0")
        .groupBy("prompt_id")
        .agg(*sum_columns("total", "scored"), *named_exprs(num_models="count(*)"))
        .filter(f"num_models >= {min_models}")
        .join(facts.prompt_labels(dataset), "prompt_id")
    )
    # Spark's window group limit keeps only n rows per category in each task before the shuffle.
    rank_expr = f"row_number() OVER (PARTITION BY category ORDER BY {mean()}, prompt_id) AS place"
    hardest = prompts.selectExpr("*", rank_expr).filter(f"place <= {n}")
    return hardest.selectExpr(
        "category",
        "bigint(place) AS place",
        "prompt_id",
        "difficulty_level",
        "num_models",
        AVG_SCORE,
    )
