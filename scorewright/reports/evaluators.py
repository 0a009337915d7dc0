"""Evaluator agreement and bias reports."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, struct

from scorewright.dataset import Dataset
from scorewright.functions.columns import named_exprs
from scorewright.functions.dates import month_start
from scorewright.functions.scores import (
    TIER_THRESHOLDS,
    mean,
    rounded_stddev,
    score_totals,
    tenths,
    widen_integer,
)
from scorewright.operators import facts
from scorewright.operators.pairs import aggregate_pairs
from scorewright.operators.rows import top_n, compute_value_ranks
from scorewright.operators.sizes import materialize_for_reuse
from scorewright.operators.skew import (
    repartition_unless_skewed,
    lookup,
    with_group_totals,
)
from scorewright.schema import EVALUATIONS, ITEM_KEY, RATING_KEY
from scorewright.workspace import materialize


def evaluator_disagreement(dataset: Dataset, n: int | None = 20) -> DataFrame:
    """List the top ``n`` responses by score standard deviation, among those with multiple raters.

    Scores are pooled across criteria, so a response whose scores vary by criterion also ranks high.
    """
    disagreement = (
        dataset.before_deletes(EVALUATIONS)
        .groupBy("response_id")
        .agg(
            *score_totals(squares=True),
            *named_exprs(num_evaluators="count(DISTINCT evaluator_id)"),
        )
        .filter("num_evaluators > 1")
        .join(facts.named_responses(dataset), "response_id")
        .selectExpr(
            "response_id",
            "model_name",
            f"{rounded_stddev()} AS score_disagreement",
            "num_evaluators",
        )
    )
    return top_n(disagreement, n, desc_nulls_last("score_disagreement"), "response_id")


def judge_vs_human(dataset: Dataset) -> DataFrame:
    """Measure each automated judge's agreement with humans on the same items, per criterion."""
    has_variance = "min(x) < max(x) AND min(y) < max(y)"
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    agreement_metrics = named_exprs(
        num_pairs="count(*)",
        mean_gap="avg(x - y)",
        mean_abs_gap="avg(abs(x - y))",
        correlation=f"if({has_variance}, {pearson}, NULL)",
    )
    pairs = facts.with_criteria_name(dataset, facts.judge_human_pairs(dataset))
    return pairs.groupBy("evaluator_id", "criteria_name").agg(*agreement_metrics)


def evaluator_leniency(dataset: Dataset) -> DataFrame:
    """Compute each evaluator's monthly mean score difference from their peers on the same items."""
    scores = facts.scored_ratings(dataset).selectExpr(
        *RATING_KEY,
        f"{tenths()} AS tenths",
        f"{month_start('evaluated_at')} AS month_start",
    )
    scores = with_group_totals(
        scores,
        {
            ITEM_KEY: {"total": "sum(tenths)", "scored": "count(*)"},
            (*ITEM_KEY, "evaluator_id"): {
                "own_total": "sum(tenths)",
                "own_scored": "count(*)",
            },
        },
    )
    peer_diff = f"tenths / 10 - {mean('total - own_total', 'scored - own_scored')}"
    by_evaluator_month = scores.filter("scored > own_scored").groupBy(
        "evaluator_id", "month_start"
    )
    return by_evaluator_month.agg(
        *named_exprs(
            num_scores="count(*)",
            mean_gap=f"avg({peer_diff})",
            mean_abs_gap=f"avg(abs({peer_diff}))",
        )
    )


def evaluator_pair_agreement(dataset: Dataset) -> DataFrame:
    """Compute each evaluator pair's mean absolute difference and Cohen's kappa on shared items.

    Kappa is computed over quality tiers. An evaluator's repeated scores for an item are averaged
    without rounding.
    """
    scores = repartition_unless_skewed(
        facts.scored_ratings(dataset).select(*RATING_KEY, "score"), *ITEM_KEY
    )
    mean_scores = scores.groupBy(*RATING_KEY).agg(
        *named_exprs(tenths=f"avg({tenths()})")
    )

    cutoffs = [10 * cutoff for cutoff in TIER_THRESHOLDS]
    measures = {
        "gap": lambda a, b: abs(a.tenths - b.tenths),
        "same_tier": lambda a, b: sum(
            (a.tenths >= cutoff) != (b.tenths >= cutoff) for cutoff in cutoffs
        )
        == 0,
    }
    for cutoff in cutoffs:
        measures[f"a_from_{cutoff}"] = lambda a, b, cutoff=cutoff: a.tenths >= cutoff
        measures[f"b_from_{cutoff}"] = lambda a, b, cutoff=cutoff: b.tenths >= cutoff
    num_evaluators = facts.active_evaluator_ids(dataset).count()
    totals = aggregate_pairs(
        mean_scores, ITEM_KEY, "evaluator_id", num_evaluators, ["tenths"], measures
    )

    def tier_count_exprs(side: str) -> list[str]:
        cumulative_counts = [
            "0",
            *(f"{side}_from_{cutoff}" for cutoff in cutoffs),
            "shared",
        ]
        return [
            widen_integer(f"{lower} - {higher}")
            for higher, lower in pairwise(cumulative_counts)
        ]

    chance_agreement = " + ".join(
        f"{a} * {b}"
        for a, b in zip(tier_count_exprs("a"), tier_count_exprs("b"), strict=True)
    )
    kappa_numerator = (
        f"double({widen_integer('same_tier')} * shared - ({chance_agreement}))"
    )
    kappa_denominator = (
        f"double({widen_integer('shared')} * shared - ({chance_agreement}))"
    )
    return totals.selectExpr(
        "a AS evaluator_a",
        "b AS evaluator_b",
        "shared AS num_items",
        f"{mean('gap', 'shared')} AS mean_abs_gap",
        f"try_divide({kappa_numerator}, {kappa_denominator}) AS kappa",
    )


def length_bias(dataset: Dataset) -> DataFrame:
    """Compute Spearman's correlation between word count and score per evaluator type.

    Ratings are pre-aggregated by type, word count and score, so only distinct values are ranked.
    """
    word_counts = dataset.responses.filter("word_count IS NOT NULL").select(
        "response_id", "word_count"
    )
    scores = facts.scored_ratings(dataset).select(
        "response_id", "evaluator_id", *named_exprs(tenths=tenths())
    )
    enriched_scores = facts.with_evaluator_type(
        dataset, lookup(scores, word_counts, "response_id")
    )
    counts = enriched_scores.groupBy("evaluator_type", "word_count", "tenths").count()
    # Wrap the evaluator type in a struct to make the join key null-safe.
    counts = materialize(counts).withColumn("type", struct("evaluator_type"))

    ranked = counts
    for value_col, rank_col in (("word_count", "x"), ("tenths", "y")):
        value_ranks = compute_value_ranks(
            counts, "type", value_col, f"shiftright({value_col}, 16)", "count"
        )
        centred_ranks = value_ranks.selectExpr(
            "type", value_col, f"below + (tied - size) / 2 AS {rank_col}"
        )
        ranked = lookup(ranked, materialize_for_reuse(centred_ranks), "type", value_col)
    spearman = (
        "try_divide(sum(count * x * y), sqrt(sum(count * x * x) * sum(count * y * y)))"
    )
    return ranked.groupBy("evaluator_type").agg(
        *named_exprs(num_scores="sum(count)", rank_correlation=spearman)
    )
