"""Estimate leaderboard uncertainty with a Poisson bootstrap over prompts.

Instead of sampling prompts, each resample assigns every prompt a Poisson(1) weight derived from
the seed and the prompt id. All resamples are computed in a single pass without duplicating rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorewright.dataset import Dataset
from scorewright.functions.columns import named_exprs, sum_columns
from scorewright.operators import facts
from scorewright.operators.sizes import choose_partition_count

# Maximum number of prompt scores whose weights a task holds in memory at once.
SCORES_PER_BATCH = 1024
# Resampled means within this tolerance are tied, since summation order affects the last digits.
TIE_TOLERANCE = 1e-10


def bootstrap_leaderboard(
    dataset: Dataset, resamples: int = 500, seed: int = 0
) -> DataFrame:
    """Return each model's mean prompt score, 95% confidence interval, and first-place share."""
    scores_df = facts.prompt_scores(dataset).selectExpr(
        f"xxhash64({int(seed)}L, prompt_id) AS prompt", "model_name", "prompt_score"
    )
    scores_df = scores_df.repartition(choose_partition_count(scores_df), "prompt")
    schema = "model_name string, resample bigint, weight double, points double"
    means_df = (
        scores_df.sortWithinPartitions("prompt")
        .mapInArrow(_make_resample_fn(resamples), schema)
        .groupBy("model_name", "resample")
        .agg(*sum_columns("weight", "points"))
        .filter("weight > 0")
        .selectExpr("*", "points / weight AS mean")
    )
    resample_window = "OVER (PARTITION BY resample)"
    ranked_df = means_df.selectExpr(
        "*", f"int(mean > max(mean) {resample_window} - {TIE_TOLERANCE}) AS leads"
    )
    ranked_df = ranked_df.selectExpr(
        "*", f"leads / sum(leads) {resample_window} AS first"
    )

    observed_filter = "FILTER (WHERE resample = 0)"
    resampled_filter = "FILTER (WHERE resample > 0)"
    summary_df = ranked_df.groupBy("model_name").agg(
        *named_exprs(
            num_prompts=f"bigint(sum(weight) {observed_filter})",
            mean_score=f"sum(mean) {observed_filter}",
            ci_low=f"percentile(mean, 0.025) {resampled_filter}",
            ci_high=f"percentile(mean, 0.975) {resampled_filter}",
            firsts=f"coalesce(sum(first) {resampled_filter}, 0)",
        )
    )
    # With very few prompts a resample can be empty, so normalize by the non-empty resamples.
    share_expr = "try_divide(firsts, sum(firsts) OVER ()) AS first_share"
    return summary_df.selectExpr("*", share_expr).drop("firsts")


def _make_resample_fn(resamples: int) -> Callable:
    """Build a partition function summing weights and weighted scores. Resample 0 is unweighted."""
    # Inverse CDF lookup table that maps 16 random bits to a Poisson weight.
    cdf = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
    quantiles = np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(
        np.uint8
    )

    def draw_weights(prompt_hashes: np.ndarray) -> np.ndarray:
        """Draw weights with SplitMix64 seeded by each prompt hash, four per 64-bit output."""
        steps = np.arange(1, resamples // 4 + 2, dtype=np.uint64)
        bits = prompt_hashes.view(np.uint64)[:, None] + steps * np.uint64(
            0x9E3779B97F4A7C15
        )
        bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
        weights = quantiles[(bits ^ (bits >> 31)).view(np.uint16)[:, : resamples + 1]]
        weights[:, 0] = 1
        return weights.astype(float)

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros((2, resamples + 1)))
        for batch in batches:
            for start in range(0, len(batch), SCORES_PER_BATCH):
                chunk = batch.slice(start, SCORES_PER_BATCH)
                prompt_hashes, prompt_idx = np.unique(
                    chunk["prompt"].to_numpy(), return_inverse=True
                )
                model_names = chunk["model_name"].dictionary_encode()
                model_idx = model_names.indices.to_numpy()
                counts_and_scores = np.zeros(
                    (len(model_names.dictionary), 2, len(prompt_hashes))
                )
                counts_and_scores[model_idx, 0, prompt_idx] = 1
                counts_and_scores[model_idx, 1, prompt_idx] = chunk[
                    "prompt_score"
                ].to_numpy()
                chunk_totals = np.tensordot(
                    counts_and_scores, draw_weights(prompt_hashes), axes=1
                )
                for name, total in zip(
                    model_names.dictionary.to_pylist(), chunk_totals, strict=True
                ):
                    totals[name] += total
        for name, (weight_sums, score_sums) in totals.items():
            key_columns = {
                "model_name": [name] * len(weight_sums),
                "resample": np.arange(len(weight_sums)),
            }
            yield pa.record_batch(
                {**key_columns, "weight": weight_sums, "points": score_sums}
            )

    return resample_partition
