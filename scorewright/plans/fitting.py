"""Jobs that fit statistical models to the stored ratings and save the results."""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from scorewright import schema
from scorewright.fitting import (
    accuracy,
    bootstrap,
    calibration,
    discrimination,
    evaluator_scores,
    offsets,
    response_scores,
    strengths,
    themes,
)
from scorewright.functions.dates import timestamp_literal
from scorewright.operators.sizes import materialize_for_reuse
from scorewright.operators.skew import SampledHotKeys
from scorewright.sources.store import Store, publish_table
from scorewright.sources.tables import load_tables
from scorewright.workspace import materialize, scratch_space

# Default train/test cutoff: jobs train on rows before this time and test on the rest.
TRAIN_BEFORE = datetime(2025, 11, 1)


def model_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one strength per model and category from pairwise comparisons."""
    return strengths.fit_model_strengths(load_tables(spark, data_dir))


def bootstrap_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncertainty of the overall ranking by bootstrapping over prompts."""
    return bootstrap.bootstrap_leaderboard(load_tables(spark, data_dir))


def rater_adjusted_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each evaluator's leniency, and return leniency-adjusted response scores."""
    tables = load_tables(spark, data_dir)
    leniency_df = publish_table(
        spark, output_dir, "leniency", lambda: offsets.fit_leniency(tables)
    )
    return offsets.adjust_scores(tables, leniency_df)


def evaluator_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each item's inferred true tier, and return evaluator accuracy against those tiers."""
    store = Store.for_output(spark, output_dir, "accuracy")
    with scratch_space(spark):
        fit = accuracy.fit_tiers(load_tables(spark, data_dir))
        store.save({"item_tiers": fit.items, "evaluator_accuracy": fit.evaluators})
    return store.table("evaluator_accuracy")


def calibrate_judges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Write automated judges' scores calibrated to the human scale, and return each judge's fit."""
    store = Store.for_output(spark, output_dir, "calibration")
    tables = load_tables(spark, data_dir)
    with scratch_space(spark):
        calibration_files = store.write(
            "judge_lines", calibration.fit_judge_calibration(tables, train_before)
        )
    calibrated_df = calibration.calibrate(
        tables.evaluations, store.read(calibration_files)
    )
    score_files = store.write("calibrated_scores", calibrated_df)
    store.publish(
        replace={"judge_lines": calibration_files, "calibrated_scores": score_files}
    )
    return store.table("judge_lines")


def predict_response_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Train and save a predictor on scored responses before the cutoff, and score the rest."""
    store = Store.for_output(spark, output_dir, "response_predictor")
    train_filter = (
        f"actual_score IS NOT NULL AND generated_at < {timestamp_literal(train_before)}"
    )
    model_subdir = f"predictor/{uuid4().hex}"
    with scratch_space(spark):
        examples_df = materialize(
            response_scores.build_labelled_examples(load_tables(spark, data_dir))
        )
        predictor = response_scores.fit_response_predictor(
            examples_df.filter(train_filter)
        )
        predictor.save(f"{store.root}/{model_subdir}")
        inference_df = examples_df.filter(f"({train_filter}) IS NOT TRUE").drop(
            "generated_at"
        )
        predictions_df = response_scores.predict_responses(predictor, inference_df)
        store.save({"predictions": predictions_df}, notes={"predictor": model_subdir})
    return store.table("predictions")


def apply_response_predictor(
    spark: SparkSession, data_dir: str, predictor_dir: str
) -> DataFrame:
    """Score all responses with the predictor saved by ``predict_response_scores``."""
    store = Store(spark, predictor_dir)
    predictor = PipelineModel.load(f"{store.root}/{store.notes['predictor']}")
    features_df = response_scores.featurize_responses(load_tables(spark, data_dir))
    return response_scores.predict_responses(predictor, features_df)


def predict_evaluator_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hold out each response's last evaluator, fit and save a predictor, and score the holdout."""
    store = Store.for_output(spark, output_dir, "rating_predictor")
    ratings_df = load_tables(spark, data_dir).evaluations
    skew = SampledHotKeys(ratings_df)
    with scratch_space(spark):
        scores_df = materialize(
            evaluator_scores.hold_out_last_evaluator(ratings_df, skew)
        )
        evaluator_scores.fit_rating_predictor(
            scores_df.filter("NOT held_out"), store, skew
        )
        predictions_df = evaluator_scores.predict_ratings(
            store, scores_df.filter("held_out"), skew
        )
        columns = ("evaluation_id", "score AS actual_score", "predicted_score")
        store.save({"predictions": predictions_df.selectExpr(*columns)})
    return store.table("predictions")


def apply_rating_predictor(
    spark: SparkSession, data_dir: str, predictor_dir: str
) -> DataFrame:
    """Return each incoming score's residual under the model from ``predict_evaluator_scores``."""
    feed = schema.INCOMING_EVALUATIONS
    incoming_df = load_tables(spark, data_dir).table(feed.name)
    incoming_df = materialize_for_reuse(
        incoming_df.select(feed.key, *schema.RATING_KEY, "score").dropna().distinct()
    )
    predictions_df = evaluator_scores.predict_ratings(
        Store(spark, predictor_dir), incoming_df, SampledHotKeys(incoming_df)
    )
    return predictions_df.selectExpr("*", "double(score) - predicted_score AS surprise")


def comment_themes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the themes and keywords of low-score comments, and return theme counts per model."""
    store = Store.for_output(spark, output_dir, "themes")
    with scratch_space(spark):
        result = themes.find_themes(load_tables(spark, data_dir))
        store.save({"theme_words": result.words, "model_themes": result.per_model})
    return store.table("model_themes")


def prompt_discrimination(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each prompt's fitted difficulty and discrimination alongside its assigned level."""
    tables = load_tables(spark, data_dir)
    return publish_table(
        spark,
        output_dir,
        "prompt_fits",
        lambda: discrimination.fit_prompt_discrimination(tables),
    )
