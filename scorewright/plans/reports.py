"""Report entry points that load their input from a data directory.

Rankings and summaries read the cleaned data, so duplicate prompts are not double-counted.
Exploratory reports, evaluator analyses and pairwise model comparisons read the raw data. To use
a different input, or to change other settings, call the function of the same name in
``scorewright.reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.operators.cleaning import clean
from scorewright.reports import (
    comparisons,
    criteria,
    evaluators,
    latency,
    models,
    overview,
    responses,
    trends,
)
from scorewright.sources.tables import load_tables


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct category values before and after cleaning."""
    raw = load_tables(spark, data_dir)
    return overview.distinct_categories(raw=raw, cleaned=clean(raw))


def table_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows of each table."""
    return overview.table_preview(load_tables(spark, data_dir), n=n)


def table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prompt, response, evaluator and rating counts as a single row."""
    return overview.table_totals(load_tables(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prompt, response, evaluator and rating counts, one row per table."""
    return overview.table_row_counts(load_tables(spark, data_dir))


def prompt_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw prompts per category and difficulty."""
    return overview.prompt_distribution(load_tables(spark, data_dir))


def responses_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw responses per model."""
    return overview.responses_per_model(load_tables(spark, data_dir))


def repeated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find models that answered a prompt more than once."""
    return overview.repeated_responses(load_tables(spark, data_dir))


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data cleaning removes for each model."""
    return overview.cleaning_impact(load_tables(spark, data_dir))


def rating_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rating coverage per model and criterion."""
    return overview.rating_coverage(load_tables(spark, data_dir))


def response_details(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` responses with their model and category."""
    return overview.response_details(clean(load_tables(spark, data_dir)), n=n)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by their overall mean score."""
    return models.model_leaderboard(clean(load_tables(spark, data_dir)))


def model_criterion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's scores by criterion."""
    return models.model_criterion_scores(clean(load_tables(spark, data_dir)))


def weak_model_categories(
    spark: SparkSession, data_dir: str, below: float = 6
) -> DataFrame:
    """List the categories in which a model's mean score is less than ``below``."""
    return models.weak_model_categories(
        clean(load_tables(spark, data_dir)), below=below
    )


def model_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models within each category."""
    return models.model_rank_in_category(clean(load_tables(spark, data_dir)))


def score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's minimum and maximum score."""
    return models.score_range(clean(load_tables(spark, data_dir)))


def standardized_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models on scores standardized to correct for evaluator leniency."""
    return models.standardized_leaderboard(load_tables(spark, data_dir))


def above_average_responses(
    spark: SparkSession, data_dir: str, n: int = 20
) -> DataFrame:
    """List the top ``n`` responses that score above the overall mean."""
    return responses.above_average_responses(clean(load_tables(spark, data_dir)), n=n)


def response_quality_tiers(
    spark: SparkSession, data_dir: str, n: int = 30
) -> DataFrame:
    """Return the top ``n`` responses with their quality tier."""
    return responses.response_quality_tiers(clean(load_tables(spark, data_dir)), n=n)


def response_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every rated response within its category."""
    return responses.response_rank_in_category(clean(load_tables(spark, data_dir)))


def hardest_prompts(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """List the ``n`` lowest-scoring prompts in each category."""
    return responses.hardest_prompts(clean(load_tables(spark, data_dir)), n=n)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the prompts that both answered."""
    return comparisons.head_to_head(load_tables(spark, data_dir))


def version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each model version improved or regressed from the previous version."""
    return comparisons.version_changes(load_tables(spark, data_dir))


def model_score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals to distinguish significant leads from statistical ties."""
    return comparisons.model_score_intervals(load_tables(spark, data_dir))


def recommend_model_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend, per category, the fastest model that scores at or near the best."""
    return latency.recommend_model_per_category(clean(load_tables(spark, data_dir)))


def quality_latency_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the model versions on the quality-latency Pareto frontier."""
    return latency.quality_latency_frontier(load_tables(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per model and category."""
    return latency.approx_latency_percentiles(load_tables(spark, data_dir))


def running_model_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily mean score and its running average."""
    return trends.running_model_average(clean(load_tables(spark, data_dir)))


def difficulty_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly score trends by prompt difficulty."""
    return trends.difficulty_trend(load_tables(spark, data_dir))


def score_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a model version scored far below its recent baseline."""
    return trends.score_drop_alerts(load_tables(spark, data_dir))


def approx_rating_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative number of distinct responses and prompts rated per criterion."""
    return trends.approx_rating_reach(load_tables(spark, data_dir))


def evaluator_disagreement(
    spark: SparkSession, data_dir: str, n: int = 20
) -> DataFrame:
    """List the ``n`` responses with the highest score standard deviation."""
    return evaluators.evaluator_disagreement(clean(load_tables(spark, data_dir)), n=n)


def judge_vs_human(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each automated judge's agreement with human evaluators."""
    return evaluators.judge_vs_human(load_tables(spark, data_dir))


def evaluator_leniency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each evaluator's monthly mean score difference from their peers."""
    return evaluators.evaluator_leniency(load_tables(spark, data_dir))


def evaluator_pair_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between each pair of evaluators."""
    return evaluators.evaluator_pair_agreement(load_tables(spark, data_dir))


def length_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the correlation between response length and score per evaluator type."""
    return evaluators.length_bias(load_tables(spark, data_dir))


def criterion_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of scores per criterion."""
    return criteria.criterion_consistency(clean(load_tables(spark, data_dir)))


def criterion_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-rater reliability (Krippendorff's alpha) per criterion."""
    return criteria.criterion_reliability(load_tables(spark, data_dir))


def score_variance_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each criterion's variance into response, evaluator and residual components."""
    return criteria.score_variance_sources(load_tables(spark, data_dir))


def criterion_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score correlation between each pair of criteria."""
    return criteria.criterion_correlations(load_tables(spark, data_dir))
