"""Jointly estimate true quality tiers and evaluator accuracy with Dawid-Skene (1979) EM.

Each score is a vote for a tier. An item's tier probabilities are initialized to its vote shares.
Each iteration estimates every evaluator's confusion matrix, then updates the item posteriors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from scorewright.dataset import Dataset
from scorewright.functions.columns import named_exprs, sum_columns
from scorewright.functions.scores import TIER_NAMES, tier_index
from scorewright.operators import facts
from scorewright.operators.skew import (
    repartition_unless_skewed,
    lookup,
    with_group_totals,
)
from scorewright.schema import ITEM_KEY, RATING_KEY
from scorewright.sources.tables import create_literal_df
from scorewright.workspace import materialize

TIER_PROB_COLUMNS = ["p_" + name.lower().replace(" ", "_") for name in TIER_NAMES]
TIER_PROB_DDL = ", ".join(f"{tier} double" for tier in TIER_PROB_COLUMNS)

# Up to this many evaluators, votes are packed into one array per item and tasks receive the model.
ROSTER_LIMIT = 4096
VOTE_CODE_BITS = (ROSTER_LIMIT * len(TIER_PROB_COLUMNS)).bit_length()

PosteriorFn = Callable[[pa.Array], np.ndarray]


class TierFit(NamedTuple):
    """``items`` has the tier probabilities; ``evaluators`` has ``num_votes`` and ``accuracy``."""

    items: DataFrame
    evaluators: DataFrame


def fit_tiers(dataset: Dataset, iterations: int = 10) -> TierFit:
    """Fit the model to the items that have at least two scores."""
    votes = facts.scored_ratings(dataset).selectExpr(
        *RATING_KEY, f"{tier_index('score')} AS vote"
    )
    evaluator_rows = facts.active_evaluator_ids(dataset).take(ROSTER_LIMIT + 1)
    if len(evaluator_rows) > ROSTER_LIMIT:
        return _fit_with_joins(votes, iterations)
    return _fit_with_encoded_votes(
        votes, sorted(evaluator_id for (evaluator_id,) in evaluator_rows), iterations
    )


def _fit_with_encoded_votes(
    votes: DataFrame, evaluator_ids: list[int], iterations: int
) -> TierFit:
    """Run EM without shuffling votes per iteration, evaluating each distinct vote pattern once."""
    items_df = materialize(_collect_vote_codes(votes, evaluator_ids))
    patterns_df = materialize(items_df.groupBy("ballots").count())

    posterior_fn = _make_posterior_fn(None)
    soft_counts, prior = _sum_posteriors(patterns_df, posterior_fn, len(evaluator_ids))
    for _ in range(iterations):
        likelihoods = (1 + soft_counts) / (
            len(TIER_PROB_COLUMNS) + soft_counts.sum(axis=1, keepdims=True)
        )
        with np.errstate(divide="ignore"):
            posterior_fn = _make_posterior_fn(
                (np.log(prior), np.log(likelihoods).reshape(-1, len(TIER_PROB_COLUMNS)))
            )
        soft_counts, prior = _sum_posteriors(
            patterns_df, posterior_fn, len(evaluator_ids)
        )

    num_votes = soft_counts.sum(axis=(1, 2)).round()
    num_correct = soft_counts.trace(axis1=1, axis2=2)
    accuracy_rows = [
        (evaluator_id, int(n), correct / n)
        for evaluator_id, n, correct in zip(
            evaluator_ids, num_votes, num_correct, strict=True
        )
        if n
    ]
    schema = "evaluator_id bigint, num_votes bigint, accuracy double"
    return TierFit(
        _predict_tier_probs(items_df, posterior_fn),
        create_literal_df(votes.sparkSession, accuracy_rows, schema),
    )


def _collect_vote_codes(votes: DataFrame, evaluator_ids: list[int]) -> DataFrame:
    """Collect the distinct vote codes of each item with multiple votes into a ``ballots`` array.

    A vote code encodes an (evaluator, tier) pair as an integer. Its count is packed into the higher
    bits, so the array size is bounded by the number of evaluators rather than the number of votes.
    """
    evaluator_index_df = create_literal_df(
        votes.sparkSession, enumerate(evaluator_ids), "seat int, evaluator_id bigint"
    )
    packed_expr = f"shiftleft(count, {VOTE_CODE_BITS}) + ballot"
    return (
        repartition_unless_skewed(votes, *ITEM_KEY)
        .join(broadcast(evaluator_index_df), "evaluator_id")
        .groupBy(
            *ITEM_KEY, *named_exprs(ballot=f"seat * {len(TIER_PROB_COLUMNS)} + vote")
        )
        .count()
        .groupBy(*ITEM_KEY)
        .agg(
            *named_exprs(
                ballots=f"sort_array(collect_list({packed_expr}))", votes="sum(count)"
            )
        )
        .filter("votes > 1")
        .drop("votes")
    )


def _make_posterior_fn(model: tuple[np.ndarray, np.ndarray] | None) -> PosteriorFn:
    """Build a function that maps packed votes to posterior tier probabilities.

    ``model`` holds the log priors and log likelihoods; if it is None, vote shares are used. Task
    functions in this module are closures so that executors do not need to import this package.
    """

    def compute_posteriors(packed_votes: pa.Array) -> np.ndarray:
        counts, codes = np.divmod(
            packed_votes.flatten().to_numpy(), 1 << VOTE_CODE_BITS
        )
        lengths = packed_votes.value_lengths().to_numpy()
        evidence = (
            np.eye(len(TIER_PROB_COLUMNS))[codes % len(TIER_PROB_COLUMNS)]
            if model is None
            else model[1][codes]
        )
        posteriors = np.add.reduceat(
            evidence * counts[:, None], np.cumsum(lengths) - lengths
        )
        if model is not None:
            posteriors += model[0]
            posteriors = np.exp(posteriors - posteriors.max(axis=1, keepdims=True))
        return posteriors / posteriors.sum(axis=1, keepdims=True)

    return compute_posteriors


def _sum_posteriors(
    patterns_df: DataFrame, posterior_fn: PosteriorFn, num_evaluators: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the tier probabilities per (evaluator, vote) pair and across all items."""
    num_codes = num_evaluators * len(TIER_PROB_COLUMNS)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(TIER_PROB_COLUMNS), num_codes + 1))
        for batch in batches:
            posteriors = posterior_fn(batch["ballots"]).T * batch["count"].to_numpy()
            counts, codes = np.divmod(
                batch["ballots"].flatten().to_numpy(), 1 << VOTE_CODE_BITS
            )
            lengths = batch["ballots"].value_lengths().to_numpy()
            for tier, posterior in enumerate(posteriors):
                totals[tier, :-1] += np.bincount(
                    codes, np.repeat(posterior, lengths) * counts, num_codes
                )
            totals[:, -1] += posteriors.sum(axis=1)
        yield pa.record_batch(
            [np.arange(num_codes + 1), *totals], names=["ballot", *TIER_PROB_COLUMNS]
        )

    partial_sums_df = patterns_df.mapInArrow(
        sum_partition, f"ballot bigint, {TIER_PROB_DDL}"
    )
    sums = np.zeros((num_codes + 1, len(TIER_PROB_COLUMNS)))
    for code, *tier_sums in (
        partial_sums_df.groupBy("ballot")
        .agg(*sum_columns(*TIER_PROB_COLUMNS))
        .collect()
    ):
        sums[code] = tier_sums
    return (
        sums[:-1].reshape(
            num_evaluators, len(TIER_PROB_COLUMNS), len(TIER_PROB_COLUMNS)
        ),
        sums[-1],
    )


def _predict_tier_probs(items_df: DataFrame, posterior_fn: PosteriorFn) -> DataFrame:
    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [
                *(batch[key] for key in ITEM_KEY),
                *posterior_fn(batch["ballots"]).T,
            ]
            yield pa.record_batch(columns, names=[*ITEM_KEY, *TIER_PROB_COLUMNS])

    return items_df.mapInArrow(
        predict_partition, f"response_id bigint, criteria_id bigint, {TIER_PROB_DDL}"
    )


def _fit_with_joins(votes: DataFrame, iterations: int) -> TierFit:
    """Run EM with the model stored as a DataFrame, which scales to any number of evaluators."""
    counted_df = with_group_totals(votes, {ITEM_KEY: {"votes": "count(*)"}})
    votes = materialize(counted_df.filter("votes > 1").drop("votes"))
    share_aggs = {
        tier: f"avg(int(vote = {index}))"
        for index, tier in enumerate(TIER_PROB_COLUMNS)
    }
    items_df = materialize(votes.groupBy(*ITEM_KEY).agg(*named_exprs(**share_aggs)))
    for _ in range(iterations):
        items_df = materialize(_update_posteriors(votes, items_df))
    accuracy_aggs = named_exprs(
        num_votes="count(*)",
        accuracy=f"avg(array({', '.join(TIER_PROB_COLUMNS)})[vote])",
    )
    return TierFit(
        items_df,
        lookup(votes, items_df, *ITEM_KEY).groupBy("evaluator_id").agg(*accuracy_aggs),
    )


def _update_posteriors(votes: DataFrame, items_df: DataFrame) -> DataFrame:
    def build_tier_exprs(template: str) -> list[Column]:
        return named_exprs(
            **{tier: template.format(p=tier) for tier in TIER_PROB_COLUMNS}
        )

    vote_key = ("evaluator_id", "vote")
    soft_counts_df = (
        lookup(votes, items_df, *ITEM_KEY)
        .groupBy(*vote_key)
        .agg(*sum_columns(*TIER_PROB_COLUMNS))
    )
    log_likelihood_template = f"ln((1 + {{p}}) / ({len(TIER_PROB_COLUMNS)} + sum({{p}}) OVER (PARTITION BY evaluator_id)))"
    log_likelihoods_df = materialize(
        soft_counts_df.select(*vote_key, *build_tier_exprs(log_likelihood_template))
    )
    log_posterior_aggs = {
        tier: f"sum({tier}) + ln({prior}D)" if prior else "double('-inf')"
        for tier, prior in items_df.agg(*sum_columns(*TIER_PROB_COLUMNS))
        .first()
        .asDict()
        .items()
    }
    return (
        lookup(votes, log_likelihoods_df, *vote_key)
        .groupBy(*ITEM_KEY)
        .agg(*named_exprs(**log_posterior_aggs))
        .select(
            *ITEM_KEY,
            *build_tier_exprs(f"exp({{p}} - greatest({', '.join(TIER_PROB_COLUMNS)}))"),
        )
        .select(
            *ITEM_KEY, *build_tier_exprs(f"{{p}} / ({' + '.join(TIER_PROB_COLUMNS)})")
        )
    )
