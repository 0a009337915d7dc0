"""Bradley-Terry model strengths, which remain comparable when models answered different prompts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from scorewright.dataset import Dataset
from scorewright.operators import facts
from scorewright.reports.comparisons import compute_pairwise_results

TOLERANCE = 1e-11
MAX_ITERATIONS = 200


def fit_model_strengths(dataset: Dataset) -> DataFrame:
    """Fit Bradley-Terry strengths per category from pairwise comparisons on shared prompts.

    Spark aggregates the comparisons to one row per category and model pair, then fits each category
    within a single task. Adding one tie for every model pair keeps the solution finite and unique.
    """

    def fit_category(pdf: pd.DataFrame) -> pd.DataFrame:
        model_names = pd.Index(pd.concat([pdf.a, pdf.b]).unique()).sort_values()
        a = model_names.get_indexer(pdf.a)
        b = model_names.get_indexer(pdf.b)
        win_margin = pdf.wins_a - pdf.wins_b
        wins = np.zeros((len(model_names), len(model_names)))
        wins[a, b], wins[b, a] = (pdf.shared + win_margin) / 2, (
            pdf.shared - win_margin
        ) / 2
        num_games = (wins + wins.T).sum(axis=1).astype(np.int64)
        wins += (1 - np.eye(len(model_names))) / 2

        # Newton's method on the log strengths. They are only defined up to an additive constant,
        # so their sum is fixed at zero.
        log_strength = np.zeros(len(model_names))
        for _ in range(MAX_ITERATIONS):
            win_prob = 1 / (1 + np.exp(log_strength[None, :] - log_strength[:, None]))
            gradient = (wins * win_prob.T - wins.T * win_prob).sum(axis=1)
            variance = (wins + wins.T) * win_prob * win_prob.T
            step = np.linalg.solve(
                np.diag(variance.sum(axis=1)) - variance + variance.mean(), gradient
            )
            log_strength += step / max(1, abs(step).max())
            if abs(step).max() < TOLERANCE:
                break
        else:
            raise ArithmeticError(
                f"The strengths did not settle in {MAX_ITERATIONS} iterations."
            )
        strength = np.exp(log_strength - log_strength.max())
        return pd.DataFrame(
            {
                "category": pdf.category.iloc[0],
                "model_name": model_names,
                "num_games": num_games,
                "strength": strength / strength.sum(),
            }
        )

    scores = facts.with_prompt_labels(dataset, facts.prompt_scores(dataset))
    pairwise_results = compute_pairwise_results(dataset, scores, by="category")
    schema = "category string, model_name string, num_games bigint, strength double"
    return pairwise_results.groupBy("category").applyInPandas(fit_category, schema)
