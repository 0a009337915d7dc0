"""Estimate each prompt's difficulty and how well it discriminates strong models from weak ones.

This is an item response model for continuous scores: a model version's score on a prompt is the
global mean, minus the prompt's difficulty, plus its discrimination times the version's ability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewright.dataset import Dataset
from scorewright.fitting.offsets import fit_offsets
from scorewright.functions.columns import named_exprs
from scorewright.operators import facts
from scorewright.operators.skew import lookup
from scorewright.schema import DIFFICULTY_LEVELS
from scorewright.workspace import materialize

# L2 penalty on abilities, as a pseudo-count of prompts. Only matters for models with few scores.
ABILITY_PENALTY = 1
# Lower bound on the prior variance of the true discriminations.
MIN_DISCRIMINATION_VARIANCE = 0.01
# Flag a level if the difficulty is closer to another even when shifted this many standard errors.
MISMATCH_STD_ERRORS = 2


def fit_prompt_discrimination(dataset: Dataset) -> DataFrame:
    """Fit every scored prompt and compare its estimated difficulty with its assigned level.

    ``difficulty`` is in points below the average prompt, for a model of average ability.
    ``discrimination`` is 1 for a typical prompt and 0 when ability has no effect; with few
    responses it is shrunk toward 1. ``fitted_level`` is the level with the closest mean difficulty,
    and ``level_in_doubt`` flags a significant mismatch with the assigned level.
    """
    prompts_df = materialize(
        facts.with_prompt_labels(dataset, _fit_prompt_regressions(dataset))
    )
    level_mean_aggs = {
        name: f"avg(level) FILTER (WHERE difficulty_level = '{name}')"
        for name in DIFFICULTY_LEVELS
    }
    stats = prompts_df.agg(
        *named_exprs(
            centre="avg(level)",
            noise="try_divide(sum(unexplained), sum(freedom))",
            tilt="sum(pow(rise - spread, 2))",
            spread="sum(spread)",
            spread_squared="sum(spread * spread)",
            **level_mean_aggs,
        )
    ).first()
    global_mean = stats.centre or 0.0
    noise_variance = max(stats.noise or 1.0, 1e-6)

    # Estimate the true slope variance as the observed variance around 1 minus the sampling noise.
    slope_variance = MIN_DISCRIMINATION_VARIANCE
    if stats.spread_squared:
        slope_variance = max(
            slope_variance,
            (stats.tilt - noise_variance * stats.spread) / stats.spread_squared,
        )
    prior_weight = f"{noise_variance / slope_variance}D"
    fitted_df = prompts_df.select(
        "prompt_id",
        "category",
        "difficulty_level",
        "num_models",
        *named_exprs(
            difficulty=f"{global_mean}D - level",
            difficulty_error=f"sqrt({noise_variance}D / num_models)",
            discrimination=f"(rise + {prior_weight}) / (spread + {prior_weight})",
            discrimination_error=f"sqrt({noise_variance}D / (spread + {prior_weight}))",
        ),
    )
    difficulty_by_level = {
        name: global_mean - stats[name]
        for name in level_mean_aggs
        if stats[name] is not None
    }
    return _with_fitted_level(fitted_df, difficulty_by_level)


def _fit_prompt_regressions(dataset: Dataset) -> DataFrame:
    """Fit model abilities, then compute per-prompt regression statistics of score on ability."""
    scores_df = facts.prompt_scores(dataset, "model_id")
    cells_df = scores_df.selectExpr(
        "prompt_id", "model_id", "1L AS weight", "prompt_score AS mean"
    )
    cells_df = materialize(cells_df)
    abilities_df = fit_offsets(
        cells_df, "prompt_id", "model_id", dataset.models.count(), ABILITY_PENALTY
    )
    regression_aggs = named_exprs(
        num_models="count(*)",
        level="avg(mean - offset)",
        spread="count(*) * var_pop(offset)",
        rise="count(*) * covar_pop(mean, offset)",
        scatter="count(*) * var_pop(mean)",
    )
    with_ability_df = lookup(cells_df, abilities_df, "model_id", how="left").fillna(
        {"offset": 0}
    )
    regressions_df = with_ability_df.groupBy("prompt_id").agg(*regression_aggs)
    return regressions_df.selectExpr(
        "*",
        "scatter - if(spread > 0, rise * rise / spread, 0) AS unexplained",
        "num_models - if(spread > 0, 2, 1) AS freedom",
    )


def _with_fitted_level(
    fitted_df: DataFrame, difficulty_by_level: dict[str, float]
) -> DataFrame:
    def build_nearest_level_expr(difficulty: str) -> str:
        candidates = (
            f"named_struct('distance', abs({difficulty} - {value}D), 'level', '{level}')"
            for level, value in difficulty_by_level.items()
        )
        return (
            f"array_min(array({', '.join(candidates)})).level"
            if difficulty_by_level
            else "string(NULL)"
        )

    when_clauses = " ".join(
        f"WHEN '{level}' THEN {value}D" for level, value in difficulty_by_level.items()
    )
    assigned_difficulty = (
        f"CASE difficulty_level {when_clauses} END"
        if difficulty_by_level
        else "double(NULL)"
    )
    margin = f"{MISMATCH_STD_ERRORS} * difficulty_error"
    clamped_difficulty = f"least(greatest({assigned_difficulty}, difficulty - {margin}), difficulty + {margin})"
    mismatch_expr = f"if({assigned_difficulty} IS NULL, NULL, {build_nearest_level_expr(clamped_difficulty)} != difficulty_level)"
    return fitted_df.select(
        "*",
        *named_exprs(
            fitted_level=build_nearest_level_expr("difficulty"),
            level_in_doubt=mismatch_expr,
        ),
    )
