"""Calibrate each automated judge's scores against human scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from scorewright.dataset import Dataset
from scorewright.functions.columns import named_exprs
from scorewright.functions.dates import timestamp_literal
from scorewright.functions.scores import clamp_to_scale
from scorewright.operators import facts
from scorewright.operators.sizes import materialize_for_reuse
from scorewright.operators.skew import lookup
from scorewright.schema import RATING_KEY


def fit_judge_calibration(dataset: Dataset, train_before: datetime) -> DataFrame:
    """Fit a linear regression per judge on earlier judge-human pairs and test it on later ones.

    Judges with only one distinct score in the training set cannot be fitted and are excluded.
    """
    is_train_expr = f"evaluated_at < {timestamp_literal(train_before)} AS trains"
    timestamped_df = facts.judge_human_pairs(dataset).filter("evaluated_at IS NOT NULL")
    pairs_df = materialize_for_reuse(
        timestamped_df.selectExpr("evaluator_id", "x", "y", is_train_expr)
    )
    regression_aggs = named_exprs(
        varied="min(x) < max(x)",
        slope="regr_slope(y, x)",
        intercept="regr_intercept(y, x)",
    )
    coefficients_df = materialize_for_reuse(
        pairs_df.filter("trains")
        .groupBy("evaluator_id")
        .agg(*regression_aggs)
        .filter("varied")
    )

    def build_rmse_expr(prediction: str) -> str:
        return f"sqrt(avg(pow({prediction} - y, 2)) FILTER (WHERE NOT trains))"

    metric_aggs = named_exprs(
        num_train="count_if(trains)",
        num_test="count_if(NOT trains)",
        slope="any_value(slope)",
        intercept="any_value(intercept)",
        rmse_before=build_rmse_expr("x"),
        rmse_after=build_rmse_expr(clamp_to_scale("intercept + slope * x")),
    )
    return (
        lookup(pairs_df, coefficients_df, "evaluator_id")
        .groupBy("evaluator_id")
        .agg(*metric_aggs)
    )


def calibrate(evaluations_df: DataFrame, coefficients_df: DataFrame) -> DataFrame:
    """Return every score from judges with fitted coefficients, with its ``calibrated_score``."""
    scores_df = lookup(
        evaluations_df.filter("score IS NOT NULL"), coefficients_df, "evaluator_id"
    )
    calibrated_expr = clamp_to_scale("intercept + slope * double(score)")
    return scores_df.selectExpr(
        "evaluation_id", *RATING_KEY, "score", f"{calibrated_expr} AS calibrated_score"
    )
