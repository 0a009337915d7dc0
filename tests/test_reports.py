"""Report tests on small, hand-checkable datasets, covering rounding, ties, nulls and ordering."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from scorewright import clean, load_tables, schema
from scorewright.operators.cleaning import duplicate_prompts
from scorewright.operators.facts import precompute_rated_responses
from scorewright.reports import (
    comparisons,
    criteria,
    evaluators,
    latency,
    models,
    overview,
    responses,
    summary,
    trends,
)
from tests.support import (
    assert_same_rows,
    dataset,
    with_sequential_ids,
    make_ratings,
    sql_rows,
    collect_tuples,
)


def make_single_prompt_dataset(spark, scores_by_model, latencies=None):
    """Build a dataset in which each model in ``scores_by_model`` has one response to the same prompt."""
    latencies = latencies or [None] * len(scores_by_model)
    return dataset(
        spark,
        llm_models=with_sequential_ids(zip(scores_by_model)),
        prompts=[(1, "text", "code")],
        ai_responses=[
            (n, 1, n, "text", 1, latency_ms)
            for n, latency_ms in with_sequential_ids(zip(latencies))
        ],
        evaluation_criteria=[(1, "truth")],
        evaluations=make_ratings(
            dict(with_sequential_ids(zip(scores_by_model.values())))
        ),
    )


def make_daily_response_dataset(spark, scores_by_day):
    timestamps = [day and datetime(2025, 1, day, 23, 59) for day in scores_by_day]
    return dataset(
        spark,
        llm_models=[(1, "alpha")],
        ai_responses=with_sequential_ids(
            (1, 1, "text", 1, 1, timestamp) for timestamp in timestamps
        ),
        evaluations=make_ratings(
            dict(with_sequential_ids(zip(scores_by_day.values())))
        ),
    )


def test_reports_match_hand_computed_results(spark):
    ratings = {
        1: [(1, 1, 8.5), (1, 2, 9), (2, 1, 8)],
        2: [(1, 1, 9), (1, 2, 9), (2, 1, 9.5)],
        3: [(1, 4, 9.5), (1, 5, 9)],
        4: [(1, 4, 10), (1, 5, 10)],
        5: [(2, 1, 9), (2, 3, 8.5)],
    }
    data = dataset(
        spark,
        llm_models=with_sequential_ids(zip("abc")),
        prompts=[(1, "p", "digest"), (3, "q", "usage"), (4, "r", "code")],
        ai_responses=with_sequential_ids(
            [(1, 1, ""), (1, 2, ""), (3, 1, ""), (3, 2, ""), (4, 3, "")]
        ),
        evaluation_criteria=with_sequential_ids(zip("vwxyz")),
        evaluations=with_sequential_ids(
            (response_id, *rating)
            for response_id in ratings
            for rating in ratings[response_id]
        ),
    )
    leaderboard_df = models.model_leaderboard(data)
    assert collect_tuples(leaderboard_df) == [
        ("b", 9.5, 5),
        ("a", 8.8, 5),
        ("c", 8.75, 2),
    ]
    assert collect_tuples(models.model_criterion_scores(data))[:4] == [
        ("a", "y", 9.5),
        ("a", "w", 9.0),
        ("a", "z", 9.0),
        ("a", "v", 8.25),
    ]
    assert collect_tuples(responses.above_average_responses(data)) == [
        (4, "b", 10.0),
        (3, "a", 9.25),
        (2, "b", 9.17),
    ]
    disagreement_df = evaluators.evaluator_disagreement(data)
    assert collect_tuples(disagreement_df) == [(1, "a", 0.5, 2), (2, "b", 0.29, 2)]
    assert collect_tuples(models.model_rank_in_category(data)) == [
        ("code", "c", 8.75, 1),
        ("digest", "b", 9.17, 1),
        ("digest", "a", 8.5, 2),
        ("usage", "b", 10.0, 1),
        ("usage", "a", 9.25, 2),
    ]
    assert summary.model_performance_summary(data).count() == 10
    assert collect_tuples(summary.summary_page(spark, n=1)) == [
        ("a", "digest", "v", 8.25, 2)
    ]


def test_ranks_use_unrounded_means_with_nulls_first_and_gaps_after_ties(spark):
    scores = {"a": [8], "b": [7, 9], "c": [7] * 29 + [7.1], "d": [7], "e": [None]}
    data = make_single_prompt_dataset(spark, scores)
    expected = [
        ("e", None, 1),
        ("a", 8.0, 2),
        ("b", 8.0, 2),
        ("c", 7.0, 4),
        ("d", 7.0, 5),
    ]
    columns = ("model_name", "avg_score", "rank_in_category")
    assert collect_tuples(models.model_rank_in_category(data), *columns) == expected
    assert_same_rows(
        collect_tuples(responses.response_rank_in_category(data), *columns), expected
    )
    assert collect_tuples(models.model_leaderboard(data))[0] == ("e", None, 1)


def test_tiers_use_rounded_mean_and_thresholds_use_unrounded_mean(spark):
    scores = {"a": [8.9] + [9] * 19, "b": [5.9] + [6] * 19, "c": [6], "d": [None]}
    data = make_single_prompt_dataset(spark, scores)
    assert collect_tuples(responses.response_quality_tiers(data, n=2)) == [
        ("d", "code", None, "Needs Improvement"),
        ("a", "code", 9.0, "Excellent"),
    ]
    strict_tiers_df = responses.response_quality_tiers(data, cuts=(9.5, 9, 6), n=None)
    assert [row.quality_tier for row in strict_tiers_df.collect()][1:] == [
        "Good",
        "Average",
        "Average",
    ]
    assert collect_tuples(models.weak_model_categories(data)) == [
        ("b", "code", 6.0, 20)
    ]
    assert models.weak_model_categories(data, below=6.01).count() == 2


def test_above_average_excludes_responses_equal_to_overall_mean(spark):
    data = make_single_prompt_dataset(
        spark, {"a": [7.1], "b": [7, 7.2], "c": [7.2], "d": [7]}
    )
    assert collect_tuples(responses.above_average_responses(data, n=None)) == [
        (3, "c", 7.2)
    ]


def test_disagreement_requires_two_evaluators_and_sorts_nulls_last(spark):
    data = make_single_prompt_dataset(
        spark, {"a": [5, None], "b": [5], "c": [5, 5], "d": [5, 5]}
    )
    disagreement_df = evaluators.evaluator_disagreement(data)
    assert collect_tuples(disagreement_df, "model_name", "score_disagreement") == [
        ("c", 0),
        ("d", 0),
        ("a", None),
    ]


def test_running_average_weights_days_equally_and_rounds_half_up(spark):
    data = make_daily_response_dataset(
        spark, {None: [1], 1: [10], 2: [4, 4, 4], 3: [None]}
    )
    assert collect_tuples(trends.running_model_average(data).drop("model_name")) == [
        (date(2025, 1, 1), 10.0, 10.0),
        (date(2025, 1, 2), 4.0, 7.0),
        (date(2025, 1, 3), None, 7.0),
        (None, 1.0, 5.0),
    ]
    rounding_data = make_daily_response_dataset(
        spark, {1: [7, 7, 7.1], 2: [7, 7, 7.1], 3: [7, 7, 7.1], 4: [7]}
    )
    assert (
        trends.running_model_average(rounding_data).collect()[-1].running_avg_score
        == 7.03
    )


@pytest.mark.parametrize(
    ("day", "scores", "alerts"),
    [
        (29, [6.1] * 20, 1),
        (30, [6.1] * 20, 0),
        (29, [6.1] * 19, 0),
        (29, [6.1] * 19 + [6.2], 0),
    ],
)
def test_alert_requires_one_point_drop_min_sample_size_and_recent_baseline(
    spark, day, scores, alerts
):
    data = make_daily_response_dataset(spark, {1: [7.1] * 20, day: scores})
    assert trends.score_drop_alerts(data).count() == alerts


def test_recommendation_picks_fastest_model_within_inclusive_score_margin(spark):
    scores = {"best": [7.2], "near": [7.1], "too far": [7.1, 7.1, 7], "untimed": [7.2]}
    data = make_single_prompt_dataset(spark, scores, latencies=[900, 500, 1, None])
    recommended_df = latency.recommend_model_per_category(data)
    assert collect_tuples(recommended_df) == [("code", "near", 7.1, 500.0, 3)]


def test_pareto_frontier_keeps_ties_and_excludes_dominated_models(spark):
    scores = {
        "a": [8],
        "twin": [8],
        "slower": [8],
        "worse": [7],
        "fast": [1],
        "best": [9],
    }
    data = make_single_prompt_dataset(spark, scores, latencies=[5, 5, 6, 5, -1, 99])
    frontier_df = latency.quality_latency_frontier(data).filter("on_frontier")
    assert sorted(collect_tuples(frontier_df, "model_name")) == [
        ("a",),
        ("best",),
        ("fast",),
        ("twin",),
    ]


def test_equal_prompt_means_give_zero_standard_error(spark):
    data = dataset(
        spark,
        llm_models=[(1, "alpha")],
        prompts=[(1, "p", "code"), (2, "q", "code")],
        ai_responses=[(1, 1, 1, ""), (2, 2, 1, "")],
        evaluations=make_ratings({1: [7, 7, 7.1], 2: [7, 7, 7.1] * 7}),
    )
    assert collect_tuples(comparisons.model_score_intervals(data), "std_error") == [
        (0.0,)
    ]


def test_constant_scores_give_null_coefficients_instead_of_errors(spark):
    data = dataset(
        spark,
        ai_responses=[(1, 1, 1, "", 5), (2, 1, 1, "", 9)],
        evaluators=[(1, "ann", "human"), (2, "bot", "llm_judge")],
        evaluation_criteria=[(1, "truth"), (2, "tone")],
        evaluations=with_sequential_ids(
            (r, v, c, 7.1) for r in (1, 2) for v in (1, 2) for c in (1, 2)
        ),
    )
    for report, column in [
        (evaluators.judge_vs_human, "correlation"),
        (evaluators.evaluator_pair_agreement, "kappa"),
        (evaluators.length_bias, "rank_correlation"),
        (criteria.criterion_reliability, "alpha"),
        (criteria.criterion_correlations, "correlation"),
    ]:
        assert set(collect_tuples(report(data), column)) == {(None,)}


def test_variance_components_are_null_with_one_score_per_evaluator(spark):
    data = make_single_prompt_dataset(spark, {"a": [3, 5, 9]})
    assert collect_tuples(criteria.score_variance_sources(data)) == [
        ("truth", 3, None, None, None)
    ]


def test_evaluator_with_duplicate_ratings_is_not_compared_to_self(spark):
    data = dataset(
        spark,
        evaluations=with_sequential_ids([(1, 1, 1, 4), (1, 1, 1, 6), (1, 2, 1, 9)]),
    )
    leniency_df = evaluators.evaluator_leniency(data)
    assert_same_rows(
        collect_tuples(leniency_df, "evaluator_id", "mean_gap"), [(1, -4.0), (2, 4.0)]
    )
    assert collect_tuples(evaluators.evaluator_pair_agreement(data))[0][:4] == (
        1,
        2,
        1,
        4.0,
    )


def test_listings_sort_by_code_point_with_nulls_last(spark, awkward_dir):
    raw = load_tables(spark, awkward_dir)
    groups = collect_tuples(overview.prompt_distribution(raw))
    assert groups == sorted(groups, key=lambda row: (row[0], row[1] is None, row[1]))
    categories = collect_tuples(overview.distinct_categories(raw=raw))
    assert categories == sorted(categories)
    duplicate_counts = collect_tuples(duplicate_prompts(raw), "num_copies")
    assert duplicate_counts == sorted(duplicate_counts, reverse=True)


@pytest.mark.parametrize(
    "report",
    [trends.difficulty_trend, comparisons.version_changes, models.model_leaderboard],
)
def test_precomputed_totals_preserve_results_and_skip_ratings_scan(
    spark, awkward_dir, report
):
    cleaned = clean(load_tables(spark, awkward_dir))
    report_df = report(precompute_rated_responses(cleaned))
    assert_same_rows(collect_tuples(report_df), collect_tuples(report(cleaned)))
    assert not any("evaluations" in path for path in report_df.inputFiles())


def test_table_preview_returns_first_rows_with_all_columns(spark, awkward_dir):
    preview_rows = overview.table_preview(load_tables(spark, awkward_dir)).collect()
    for table in schema.STORED_TABLES:
        actual = [
            json.loads(row.row_json)
            for row in preview_rows
            if row.table_name == table.name
        ]
        expected = sql_rows(awkward_dir, f"FROM {table.name} ORDER BY 1 LIMIT 10")
        assert actual == [
            dict(zip(table.columns, map(as_json, row), strict=True)) for row in expected
        ]


def as_json(value):
    if isinstance(value, datetime):
        return value.isoformat(timespec="microseconds")
    if isinstance(value, date):
        return value.isoformat()
    return value if value is None or isinstance(value, int | str) else float(value)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_latency_percentiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = sql_rows(
        data_dir,
        """SELECT model_name, lower(trim(category, ' ')), list(latency_ms)
        FROM ai_responses JOIN llm_models USING (model_id) JOIN prompts USING (prompt_id)
        WHERE latency_ms IS NOT NULL GROUP BY ALL ORDER BY 1, 2""",
    )
    estimates = sorted(
        collect_tuples(latency.approx_latency_percentiles(load_tables(spark, data_dir)))
    )
    for (*key, latencies), (*estimate_key, size, p50, p95, p99) in zip(
        groups, estimates, strict=True
    ):
        assert (key, len(latencies)) == (estimate_key, size)
        for quantile, value in ((0.5, p50), (0.95, p95), (0.99, p99)):
            assert value in latencies
            assert (
                sum(latency_ms < value for latency_ms in latencies) / size
                <= quantile + 0.002
            )
            assert (
                sum(latency_ms <= value for latency_ms in latencies) / size
                >= quantile - 0.002
            )


def test_latency_percentiles_are_accurate_for_large_group_across_partitions(spark):
    num_rows = 500_000
    latency_expr = f"int(id * 7919 % {num_rows}) AS latency_ms"
    responses_df = spark.range(num_rows, numPartitions=16).selectExpr(
        "1L prompt_id", "1L model_id", latency_expr
    )
    data = make_single_prompt_dataset(spark, {"alpha": []}).replace(
        ai_responses=responses_df
    )
    (row,) = collect_tuples(latency.approx_latency_percentiles(data))
    assert row[3:] == pytest.approx(
        (0.5 * num_rows, 0.95 * num_rows, 0.99 * num_rows), abs=0.002 * num_rows
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_approx_rating_reach_is_close_to_exact_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts = sql_rows(
        data_dir,
        """SELECT DISTINCT criteria_name, date_trunc('month', evaluated_at)::DATE AS month,
            count(*) OVER this, count(DISTINCT response_id) OVER this,
            count(DISTINCT response_id) OVER so_far, count(DISTINCT prompt_id) OVER so_far
        FROM evaluations
        JOIN ai_responses USING (response_id) JOIN evaluation_criteria USING (criteria_id)
        WHERE score IS NOT NULL AND evaluated_at IS NOT NULL
        WINDOW this AS (PARTITION BY criteria_name, month),
            so_far AS (PARTITION BY criteria_name ORDER BY month)
        ORDER BY ALL""",
    )
    estimates = sorted(
        collect_tuples(trends.approx_rating_reach(load_tables(spark, data_dir)))
    )
    for estimate, expected in zip(estimates, exact_counts, strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_pareto_frontier_excludes_unscored_models(spark):
    data = make_single_prompt_dataset(
        spark, {"scored": [8], "unscored": [None]}, latencies=[9, 1]
    )
    assert collect_tuples(latency.quality_latency_frontier(data), "model_name") == [
        ("scored",)
    ]


def test_pair_agreement_uses_unrounded_mean_of_duplicate_ratings(spark):
    ratings = [(1, 1, 1, 8.9), (1, 1, 1, 9), (1, 2, 1, 9), (2, 1, 1, 2), (2, 2, 1, 2)]
    agreement_df = evaluators.evaluator_pair_agreement(
        dataset(spark, evaluations=with_sequential_ids(ratings))
    )
    assert_same_rows(collect_tuples(agreement_df), [(1, 2, 2, 0.05 / 2, 1 / 3)])


def test_correlations_detect_small_variance_and_are_null_for_constant_means(spark):
    score_fns = {
        1: lambda r: [7, 7, 7.1],
        2: lambda r: [5, 5, 5 + r % 2 / 10],
        3: lambda r: [r % 2],
    }
    ratings = [
        (r, 1, c, score)
        for r in range(50)
        for c in score_fns
        for score in score_fns[c](r)
    ]
    data = dataset(
        spark,
        evaluation_criteria=with_sequential_ids(zip("abc")),
        evaluations=with_sequential_ids(ratings),
    )
    assert_same_rows(
        collect_tuples(criteria.criterion_correlations(data)),
        [("a", "b", 50, None), ("a", "c", 50, None), ("b", "c", 50, 1.0)],
    )
