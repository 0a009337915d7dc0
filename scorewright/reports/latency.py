"""Latency statistics and quality-latency trade-offs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewright.dataset import Dataset
from scorewright.functions.columns import named_exprs, sum_columns
from scorewright.functions.scores import mean, precise_ratio, widen_integer
from scorewright.operators import facts
from scorewright.operators.rows import compute_value_ranks

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def recommend_model_per_category(dataset: Dataset, margin: float = 0.1) -> DataFrame:
    """Select, per category, the fastest model whose mean score is within ``margin`` of the best."""
    model_totals = (
        facts.with_totals(dataset, facts.labelled_responses(dataset), "left")
        .groupBy("category", "model_name")
        .agg(
            *sum_columns("total", "scored"),
            *named_exprs(waited="sum(latency_ms)", timed="count(latency_ms)"),
        )
        .filter("scored > 0")
    )
    quality_window = f"OVER (PARTITION BY category ORDER BY {precise_ratio()} DESC)"
    scaled_score_diff = f"{widen_integer('best.total')} * scored - {widen_integer('total')} * best.scored"
    candidates = model_totals.selectExpr(
        "*", f"first(struct(total, scored)) {quality_window} AS best"
    ).filter(
        f"{scaled_score_diff} <= {widen_integer('scored')} * best.scored * 10 * {margin}BD"
    )

    latency_order = f"{precise_ratio('waited', 'timed')} NULLS LAST, {precise_ratio()} DESC, model_name"
    ranked = candidates.select(
        "category",
        "model_name",
        *named_exprs(
            mean_score=mean(),
            mean_latency_ms="try_divide(waited, timed)",
            num_contenders="count(*) OVER (PARTITION BY category)",
            place=f"row_number() OVER (PARTITION BY category ORDER BY {latency_order})",
        ),
    )
    return ranked.filter("place = 1").drop("place")


def median_latency(dataset: Dataset) -> DataFrame:
    """Compute each model version's exact median latency from the counts of distinct latencies."""
    with_latency = dataset.responses.filter("latency_ms IS NOT NULL")
    value_ranks = compute_value_ranks(
        with_latency, "model_id", "latency_ms", band="shiftright(latency_ms, 16)"
    )
    middle_values = value_ranks.filter(
        "2 * below <= size AND 2 * (below + tied) >= size"
    )
    return middle_values.groupBy("model_id").agg(
        *named_exprs(median_latency_ms="avg(latency_ms)")
    )


def quality_latency_frontier(dataset: Dataset) -> DataFrame:
    """Flag the model versions on the quality-latency Pareto frontier.

    The final window runs in a single partition, but its input has only one row per version.
    """
    totals = facts.totals_by(facts.rated_responses(dataset), "model_id", "model_name")
    with_latency = totals.filter("scored > 0").join(median_latency(dataset), "model_id")
    versions = with_latency.selectExpr(
        "*", f"struct({precise_ratio()}, 0 - median_latency_ms) AS merit"
    )
    # A version is dominated if another is at least as fast and scores higher, or ties and is faster.
    on_frontier = "merit = max(merit) OVER (ORDER BY median_latency_ms) AS on_frontier"
    return versions.selectExpr(
        "model_id",
        "model_name",
        f"{mean()} AS mean_score",
        "median_latency_ms",
        on_frontier,
    )


def approx_latency_percentiles(dataset: Dataset) -> DataFrame:
    """Estimate p50, p95 and p99 latency per model and category, using mergeable sketches."""
    percentiles = (
        f"approx_percentile(latency_ms, array(0.5, 0.95, 0.99), {PERCENTILE_ACCURACY})"
    )
    return (
        facts.labelled_responses(dataset, where="latency_ms IS NOT NULL")
        .groupBy("model_name", "category")
        .agg(*named_exprs(num_responses="count(*)", at=percentiles))
        .select("*", *named_exprs(p50_ms="at[0]", p95_ms="at[1]", p99_ms="at[2]"))
        .drop("at")
    )
