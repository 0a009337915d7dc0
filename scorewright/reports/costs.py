"""Response costs and cost-quality trade-offs. Monetary amounts are summed as exact decimals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewright.dataset import Dataset
from scorewright.functions.columns import named_exprs, sum_columns
from scorewright.functions.dates import month_start
from scorewright.functions.scores import mean, precise_ratio
from scorewright.operators import facts
from scorewright.operators.cleaning import clean
from scorewright.operators.rows import deduplicate_by_key
from scorewright.operators.skew import (
    SampledHotKeys,
    repartition_unless_skewed,
    join_parent,
    lookup,
)
from scorewright.schema import PRICES, USAGE

MONEY_TYPE = "decimal(38, 10)"
IS_PRICED = "unpriced_reason IS NULL"

# Reasons a response cannot be priced, in order of precedence. The first match is reported.
UNPRICED_REASONS = {
    "undated": "generated_at IS NULL",
    "no_price": "price IS NULL",
    "no_usage": "num_calls IS NULL",
    "null_token_count": "uncounted",
}


def price_responses(dataset: Dataset, responses: DataFrame) -> DataFrame:
    """Add ``price_id``, token totals and either ``cost`` or ``unpriced_reason`` to responses.

    Each response uses its model's latest price as of the generation date. If several prices take
    effect on the same day, the last one entered is used. Billed calls are deduplicated, so
    redelivered records count only once.
    """
    skew = SampledHotKeys(dataset.responses)
    with_prices = lookup(
        responses, _build_price_histories(dataset), "model_id", how="left", skew=skew
    )
    price_expr = "try_element_at(filter(history, p -> p.valid_from <= date(generated_at)), -1) AS price"
    with_prices = with_prices.selectExpr(*responses.columns, price_expr)
    with_usage = join_parent(
        with_prices, _aggregate_usage(dataset), "response_id", how="left"
    )

    cost_micros = (
        "cast(input_tokens AS decimal(19, 0)) * price.input_price"
        " + cast(output_tokens AS decimal(19, 0)) * price.output_price"
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in UNPRICED_REASONS.items()
    )
    return with_usage.selectExpr(
        *responses.columns,
        *("price.price_id", "num_calls", "input_tokens", "output_tokens"),
        f"cast(if(uncounted, NULL, ({cost_micros}) * 0.000001BD) AS {MONEY_TYPE}) AS cost",
        f"CASE {when_clauses} END AS unpriced_reason",
    )


def build_cost_ledger(dataset: Dataset) -> DataFrame:
    """Price every response, flagging responses to duplicate prompts and unrated responses."""
    responses = dataset.responses.select(
        "response_id", "prompt_id", "model_id", "generated_at"
    )
    duplicates = clean(dataset).deleted_prompt_ids.selectExpr(
        "prompt_id", "true AS is_duplicate"
    )
    priced = price_responses(
        dataset, lookup(responses, duplicates, "prompt_id", how="left")
    )
    rated_ids = dataset.evaluations.selectExpr(
        "response_id", "false AS is_unevaluated"
    ).distinct()
    flagged = join_parent(priced, rated_ids, "response_id", how="left")
    return flagged.fillna({"is_duplicate": False, "is_unevaluated": True})


def unmatched_usage(dataset: Dataset) -> DataFrame:
    """Return the distinct billed calls that have no matching response."""
    response_ids = dataset.responses.select("response_id")
    unmatched_calls = lookup(
        dataset.table(USAGE.name), response_ids, "response_id", how="left_anti"
    )
    return unmatched_calls.select(USAGE.columns).distinct()


def monthly_spend(ledger: DataFrame) -> DataFrame:
    """Aggregate the output of ``build_cost_ledger`` per model version and month.

    A response can count toward both ``duplicate_cost`` and ``unevaluated_cost``.
    """

    def sum_cost_where(condition: str) -> str:
        return (
            f"coalesce(sum(cost) FILTER (WHERE {condition}), cast(0 AS {MONEY_TYPE}))"
        )

    return ledger.groupBy(
        "model_id", *named_exprs(month_start=month_start("generated_at"))
    ).agg(
        *named_exprs(
            num_responses="count(*)",
            num_unpriced="count(unpriced_reason)",
            total_cost=sum_cost_where("true"),
            duplicate_cost=sum_cost_where("is_duplicate"),
            unevaluated_cost=sum_cost_where("is_unevaluated"),
        )
    )


def cost_quality_frontier(dataset: Dataset) -> DataFrame:
    """Flag the model versions on each category's cost-quality Pareto frontier.

    Both means are computed over the same responses: those that have a cost and a score.
    """
    group_keys = ("category", "model_id", "model_name")
    responses = facts.labelled_responses(dataset).select(
        "response_id", "generated_at", *group_keys
    )
    totals = (
        facts.with_totals(
            dataset, price_responses(dataset, responses).filter(IS_PRICED)
        )
        .filter("scored > 0")
        .groupBy(*group_keys)
        .agg(
            *sum_columns("total", "scored", "cost"),
            *named_exprs(num_responses="count(*)"),
        )
        .selectExpr("*", "cast(cost * 10000000000 AS decimal(32, 0)) AS units")
    )
    # Sort mean costs by integer quotient, then fractional remainder, to avoid rounding them.
    remainder = "pmod(units, num_responses)"
    neg_cost_key = f"({remainder} - units) / num_responses, -{precise_ratio(remainder, 'num_responses')}"
    with_sort_key = totals.selectExpr(
        "*", f"struct({precise_ratio()}, {neg_cost_key}) AS merit"
    )
    cost_window = f"OVER (PARTITION BY category ORDER BY struct({neg_cost_key}) DESC)"
    return with_sort_key.selectExpr(
        *group_keys,
        "num_responses",
        f"{mean()} AS mean_score",
        "double(cost) / num_responses AS mean_cost",
        f"merit = max(merit) {cost_window} AS on_frontier",
    )


def _build_price_histories(dataset: Dataset) -> DataFrame:
    """Collect each model's prices into an array sorted by date, with at most one per day."""
    daily_prices = deduplicate_by_key(
        dataset.table(PRICES.name), ["model_id", "valid_from"], "~price_id"
    )
    history = "sort_array(collect_list(struct(valid_from, price_id, input_price, output_price)))"
    return daily_prices.groupBy("model_id").agg(*named_exprs(history=history))


def _aggregate_usage(dataset: Dataset) -> DataFrame:
    calls = repartition_unless_skewed(
        dataset.table(USAGE.name), "response_id"
    ).distinct()
    return calls.groupBy("response_id").agg(
        *sum_columns("input_tokens", "output_tokens"),
        *named_exprs(
            num_calls="count(*)",
            uncounted="bool_or(input_tokens IS NULL OR output_tokens IS NULL)",
        ),
    )
