"""Predict the score that an evaluator would give a response on a criterion.

A prediction is the evaluator's baseline for the criterion (global mean plus biases), plus two
signals from other evaluators' residuals: one for the response and one for the specific item.
Evaluators differ in how closely they agree with others, so each has their own two signal weights.

The predictor is a small set of tables fitted in a fixed number of passes. In every step, ``skew``
holds the hot keys of the ratings that the input is derived from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewright.functions.columns import named_exprs, sum_columns
from scorewright.functions.scores import round_prediction, tenths
from scorewright.operators.sizes import materialize_for_reuse
from scorewright.operators.skew import SampledHotKeys, lookup, with_group_totals
from scorewright.schema import ITEM_KEY, MID_SCORE, RATING_KEY
from scorewright.sources.store import Store
from scorewright.workspace import materialize

# Pseudo-counts that shrink each effect toward zero.
BIAS_PRIOR = 10
RESPONSE_PRIOR = 2
ITEM_PRIOR = 2
# Strength of the shrinkage of each evaluator's two weights toward the pooled weights.
WEIGHT_PRIOR = 30

BIAS_TABLES = {
    "criterion_habit": ("criteria_id",),
    "evaluator_habit": ("evaluator_id",),
    "own_habit": ("evaluator_id", "criteria_id"),
}
RESIDUAL_SCOPES = {"response": ("response_id",), "item": ITEM_KEY}
SIGNAL_COLUMNS = ("response_signal", "item_signal")


def hold_out_last_evaluator(
    evaluations_df: DataFrame, skew: SampledHotKeys
) -> DataFrame:
    """Flag the last evaluator's scores as ``held_out`` for responses with multiple evaluators."""
    scores_df = evaluations_df.filter("score IS NOT NULL").select(
        "evaluation_id", *RATING_KEY, "score"
    )
    evaluator_aggs = {
        "last": "max_by(evaluator_id, evaluation_id)",
        "lowest": "min(evaluator_id)",
        "highest": "max(evaluator_id)",
    }
    held_out_expr = "lowest < highest AND evaluator_id = last AS held_out"
    with_stats_df = with_group_totals(
        scores_df, {("response_id",): evaluator_aggs}, skew
    )
    return with_stats_df.selectExpr(*scores_df.columns, held_out_expr)


def fit_rating_predictor(
    scores_df: DataFrame, store: Store, skew: SampledHotKeys
) -> None:
    """Fit the predictor and publish its tables to ``store``. All scores must be non-null."""
    global_mean, biases_df = _fit_biases(scores_df)
    residual_expr = (
        f"double(score) - {global_mean}D - ({' + '.join(BIAS_TABLES)}) AS surprise"
    )
    residuals_df = lookup(
        scores_df, biases_df, "evaluator_id", "criteria_id", skew=skew
    )
    residuals_df = residuals_df.selectExpr(*RATING_KEY, residual_expr)
    pooled_weights, evaluator_weights_df = _fit_signal_weights(residuals_df, skew)

    tables = {
        name: biases_df.select(*keys, name).distinct()
        for name, keys in BIAS_TABLES.items()
    }
    tables["signal_weights"] = evaluator_weights_df
    for scope, keys in RESIDUAL_SCOPES.items():
        tables[f"{scope}_surprise"] = residuals_df.groupBy(*keys).agg(
            *named_exprs(**_residual_aggregates(scope))
        )
    store.save(tables, notes={"centre": global_mean, "usual_weights": pooled_weights})


def _fit_biases(scores_df: DataFrame) -> tuple[float, DataFrame]:
    """Return the global mean and the biases, each fitted to the residuals of the previous ones."""
    cells_df = scores_df.groupBy("evaluator_id", "criteria_id")
    cells_df = materialize(
        cells_df.agg(*named_exprs(n="count(*)", points=f"sum({tenths()}) / 10"))
    )
    (global_mean,) = cells_df.selectExpr(
        f"coalesce(sum(points) / sum(n), {MID_SCORE}D)"
    ).first()

    cells_df = cells_df.selectExpr(
        "evaluator_id", "criteria_id", "n", f"points - n * {global_mean}D AS rest"
    )
    for bias_col, keys in BIAS_TABLES.items():
        totals_df = with_group_totals(
            cells_df, {keys: {"all_rest": "sum(rest)", "all_n": "sum(n)"}}
        )
        bias_expr = f"all_rest / (all_n + {BIAS_PRIOR})"
        passthrough_cols = (name for name in cells_df.columns if name != "rest")
        cells_df = totals_df.selectExpr(
            *passthrough_cols,
            f"{bias_expr} AS {bias_col}",
            f"rest - n * {bias_expr} AS rest",
        )
        cells_df = materialize_for_reuse(cells_df)
    return global_mean, materialize(cells_df)


def _fit_signal_weights(
    residuals_df: DataFrame, skew: SampledHotKeys
) -> tuple[dict[str, float], DataFrame]:
    """Return the pooled signal weights and the per-evaluator weights.

    To match prediction time, each evaluator's own scores are excluded from the training signals.
    """
    scopes = {**RESIDUAL_SCOPES, "own": ("response_id", "evaluator_id")}
    aggs_by_keys = {keys: _residual_aggregates(scope) for scope, keys in scopes.items()}
    leave_one_out_df = (
        with_group_totals(residuals_df, aggs_by_keys, skew)
        .filter("response_n > own_n")
        .selectExpr(
            "evaluator_id",
            "surprise",
            "response_sum - own_sum AS response_sum",
            "response_n - own_n AS response_n",
            "item_sum - surprise AS item_sum",
            "item_n - 1 AS item_n",
        )
    )
    moment_aggs = {f"{s}_fit": f"sum({s} * surprise)" for s in SIGNAL_COLUMNS}
    moment_aggs |= {f"{s}_size": f"sum({s} * {s})" for s in SIGNAL_COLUMNS}
    moments_df = materialize(
        _with_signals(leave_one_out_df)
        .groupBy("evaluator_id")
        .agg(*named_exprs(**moment_aggs))
    )
    pooled_moments = moments_df.agg(*sum_columns(*moment_aggs)).fillna(0).first()
    pooled_weights = {
        s: (pooled_moments[f"{s}_fit"] + 1) / (pooled_moments[f"{s}_size"] + 1)
        for s in SIGNAL_COLUMNS
    }
    weight_exprs = {
        f"{s}_weight": f"({s}_fit + {WEIGHT_PRIOR * pooled_weights[s]}D) / ({s}_size + {WEIGHT_PRIOR})"
        for s in SIGNAL_COLUMNS
    }
    return pooled_weights, moments_df.select(
        "evaluator_id", *named_exprs(**weight_exprs)
    )


def predict_ratings(
    store: Store, targets_df: DataFrame, skew: SampledHotKeys
) -> DataFrame:
    """Add ``predicted_score`` for any combination of response, evaluator and criterion."""
    features_df = targets_df
    join_keys_by_table = {
        **BIAS_TABLES,
        "signal_weights": ("evaluator_id",),
        **{f"{scope}_surprise": keys for scope, keys in RESIDUAL_SCOPES.items()},
    }
    for name, keys in join_keys_by_table.items():
        features_df = lookup(
            features_df, store.table(name), *keys, how="left", skew=skew
        )
    defaults = dict.fromkeys(
        [*BIAS_TABLES, "response_sum", "response_n", "item_sum", "item_n"], 0
    )
    defaults |= {
        f"{s}_weight": weight for s, weight in store.notes["usual_weights"].items()
    }
    terms = [
        f"{store.notes['centre']}D",
        *BIAS_TABLES,
        *(f"{s} * {s}_weight" for s in SIGNAL_COLUMNS),
    ]
    prediction_expr = f"{round_prediction(' + '.join(terms))} AS predicted_score"
    return _with_signals(features_df.fillna(defaults)).selectExpr(
        *targets_df.columns, prediction_expr
    )


def _residual_aggregates(scope: str) -> dict[str, str]:
    return {f"{scope}_sum": "sum(surprise)", f"{scope}_n": "count(*)"}


def _with_signals(df: DataFrame) -> DataFrame:
    """Add the shrunken mean residuals of the response and of the item relative to its response."""
    response_mean = "response_sum / greatest(response_n, 1)"
    return df.selectExpr(
        "*",
        f"response_sum / (response_n + {RESPONSE_PRIOR}) AS response_signal",
        f"(item_sum - item_n * {response_mean}) / (item_n + {ITEM_PRIOR}) AS item_signal",
    )
