"""Check fitted models against brute-force fits, synthetic ground truth and held-out data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from fractions import Fraction
from itertools import permutations
from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml import PipelineModel

from scorewright import Store, load_tables
from scorewright.fitting import (
    accuracy,
    bootstrap,
    discrimination,
    offsets,
    response_scores,
    ridge,
    strengths,
    themes,
)
from scorewright.operators import skew
from scorewright.plans import fitting
from scorewright.sources.tables import create_literal_df
from scorewright.workspace import materialize
from tests.awkward_data import build_edge_case_tables
from tests.support import (
    assert_same_rows,
    dataset,
    with_sequential_ids,
    make_ratings,
    sql_rows,
    collect_tuples,
    write_tables,
)

SCORES_SQL = """SELECT response_id, evaluator_id, criteria_id, score::DOUBLE, evaluation_id
    FROM evaluations WHERE score IS NOT NULL ORDER BY evaluation_id"""
PROMPT_SCORES_SQL = """SELECT lower(trim(category, ' ')), prompt_id, model_name, sum(score), count(*)
    FROM evaluations JOIN ai_responses USING (response_id) JOIN llm_models USING (model_id)
    LEFT JOIN prompts USING (prompt_id) WHERE score IS NOT NULL GROUP BY ALL"""


def rmse(pairs) -> float:
    return np.sqrt(
        np.mean([(float(actual) - predicted) ** 2 for actual, predicted in pairs])
    )


@pytest.mark.parametrize(
    "job",
    [
        fitting.model_strengths,
        fitting.bootstrap_leaderboard,
        fitting.rater_adjusted_scores,
        fitting.evaluator_accuracy,
        fitting.predict_response_scores,
        fitting.predict_evaluator_scores,
        fitting.comment_themes,
        fitting.prompt_discrimination,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_strengths_match_reference_fixed_point_iteration(big_spark, awkward_dir):
    scores_by_prompt = defaultdict(dict)
    for category, prompt, model, total, count in sql_rows(
        awkward_dir, PROMPT_SCORES_SQL
    ):
        if category is not None:
            scores_by_prompt[category, prompt][model] = Fraction(total) / count
    wins = defaultdict(Counter)
    for (category, _), scores in scores_by_prompt.items():
        for a, b in permutations(scores, 2):
            wins[category][a, b] += (scores[a] > scores[b]) + (
                scores[a] == scores[b]
            ) / 2

    expected = []
    for category, win_counts in wins.items():
        names = sorted({a for a, _ in win_counts})
        observed = np.array([[win_counts[a, b] for b in names] for a in names])
        smoothed, strength = observed + (1 - np.eye(len(names))) / 2, np.ones(
            len(names)
        )
        for _ in range(3000):
            strength = smoothed.sum(1) / (
                (smoothed + smoothed.T) / np.add.outer(strength, strength)
            ).sum(1)
            strength /= strength.sum()
        comparisons = (observed + observed.T).sum(1)
        expected += [
            (category, n, int(c), float(s))
            for n, c, s in zip(names, comparisons, strength)
        ]
    assert_same_rows(
        collect_tuples(fitting.model_strengths(big_spark, awkward_dir)), expected
    )


def least_squares(scores):
    """Solve jointly for response quality and rater leniency using the full design matrix."""
    responses, raters = (sorted({row[i] for row in scores}) for i in (0, 1))
    design = np.zeros((len(scores) + len(raters), len(responses) + len(raters)))
    for row_index, (response, rater, *_) in enumerate(scores):
        design[
            row_index, [responses.index(response), len(responses) + raters.index(rater)]
        ] = 1
    design[len(scores) :, len(responses) :] = np.sqrt(5) * np.eye(len(raters))
    solution = np.linalg.lstsq(design, [row[3] for row in scores] + [0] * len(raters))[
        0
    ].tolist()
    return list(zip(responses, solution)), list(zip(raters, solution[len(responses) :]))


def test_adjusted_scores_match_regularised_least_squares(
    big_spark, awkward_dir, tmp_path
):
    qualities, leniencies = least_squares(sql_rows(awkward_dir, SCORES_SQL))
    adjusted_df = fitting.rater_adjusted_scores(big_spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        collect_tuples(adjusted_df, "response_id", "adjusted_score"), qualities
    )
    assert_same_rows(
        collect_tuples(Store(big_spark, str(tmp_path)).table("leniency")), leniencies
    )


@pytest.mark.parametrize("direct_solve_limit", [1024, 2])
def test_both_solvers_handle_isolated_raters_and_disjoint_groups(
    spark, monkeypatch, direct_solve_limit
):
    monkeypatch.setattr(offsets, "DIRECT_SOLVE_LIMIT", direct_solve_limit)
    group_scores = [
        (1, 1, 1, 9),
        (1, 1, 2, 8),
        (1, 2, 1, 4),
        (2, 2, 1, 3),
        (2, 3, 1, 7),
        (3, 4, 1, 2),
    ]
    scores = [*group_scores, (3, 5, 1, 6), (4, 6, 1, 10)]
    leniency_df = offsets.fit_leniency(
        dataset(spark, evaluations=with_sequential_ids(scores))
    )
    assert_same_rows(collect_tuples(leniency_df), least_squares(scores)[1])


def dawid_skene(scores, iterations):
    votes = defaultdict(list)
    for response, rater, criterion, score, _ in scores:
        votes[response, criterion].append(
            (rater, sum(score < cutoff for cutoff in (9, 7, 5)))
        )
    votes = {
        item: item_votes for item, item_votes in votes.items() if len(item_votes) > 1
    }
    posteriors = {
        item: np.mean([np.eye(4)[v] for _, v in item_votes], 0)
        for item, item_votes in votes.items()
    }
    for _ in range(iterations):
        prior, confusion = np.mean(list(posteriors.values()), 0), defaultdict(
            lambda: np.zeros((4, 4))
        )
        for item, item_votes in votes.items():
            for rater, vote in item_votes:
                confusion[rater][vote] += posteriors[item]
        for item, item_votes in votes.items():
            joint = prior * np.prod(
                [
                    (1 + confusion[r][v]) / (4 + confusion[r].sum(0))
                    for r, v in item_votes
                ],
                0,
            )
            posteriors[item] = joint / joint.sum()
    correct_probs = defaultdict(list)
    for item, item_votes in votes.items():
        for rater, vote in item_votes:
            correct_probs[rater].append(posteriors[item][vote])
    items = [(*item, *posterior.tolist()) for item, posterior in posteriors.items()]
    return items, [
        (rater, len(probs), float(np.mean(probs)))
        for rater, probs in correct_probs.items()
    ]


def test_accuracy_matches_reference_dawid_skene(spark, tmp_path):
    ratings = build_edge_case_tables()["evaluations"]
    data_dir = write_tables(
        tmp_path / "in", evaluations=ratings + ratings[:50] + ratings[:1] * 40
    )
    items, raters = dawid_skene(sql_rows(data_dir, SCORES_SQL), iterations=10)
    output_dir = str(tmp_path / "out")
    assert_same_rows(
        collect_tuples(fitting.evaluator_accuracy(spark, data_dir, output_dir)), raters
    )
    assert_same_rows(
        collect_tuples(Store(spark, output_dir).table("item_tiers")), items
    )


def test_accuracy_when_evaluator_count_exceeds_per_task_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(accuracy, "ROSTER_LIMIT", 3)
    items, raters = dawid_skene(sql_rows(awkward_dir, SCORES_SQL), iterations=2)
    fit = accuracy.fit_tiers(load_tables(spark, awkward_dir), iterations=2)
    assert_same_rows(collect_tuples(fit.evaluators), raters)
    assert_same_rows(collect_tuples(fit.items), items)


def test_bootstrap_matches_multinomial_prompt_resampling(spark, sample_dir):
    scores = sql_rows(sample_dir, PROMPT_SCORES_SQL)
    prompt_index, model_index = (
        {key: n for n, key in enumerate({row[i] for row in scores})} for i in (1, 2)
    )
    score_matrix, has_score = np.zeros((2, len(prompt_index), len(model_index)))
    for _, prompt, name, total, count in scores:
        score_matrix[prompt_index[prompt], model_index[name]] = total / count
        has_score[prompt_index[prompt], model_index[name]] = 1
    num_prompts = len(prompt_index)
    draws = np.random.default_rng(0).multinomial(
        num_prompts, [1 / num_prompts] * num_prompts, 4000
    )
    with np.errstate(invalid="ignore"):
        means = draws @ score_matrix / (draws @ has_score)

    rows = fitting.bootstrap_leaderboard(spark, sample_dir).collect()
    assert len(rows) == len(model_index) and sum(
        row.first_share for row in rows
    ) == pytest.approx(1)
    for row in rows:
        column = model_index[row.model_name]
        assert row.num_prompts == has_score[:, column].sum()
        assert row.mean_score == pytest.approx(
            score_matrix[:, column].sum() / row.num_prompts
        )
        ci_bounds = np.nanpercentile(means[:, column], [2.5, 97.5])
        std_error = np.nanstd(means[:, column])
        assert [row.ci_low, row.ci_high] == pytest.approx(
            ci_bounds, abs=0.5 * std_error
        )
        assert row.first_share == pytest.approx(
            np.mean(np.nanargmax(means, 1) == column), abs=0.08
        )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    rerun_df = fitting.bootstrap_leaderboard(other_session, sample_dir)
    assert_same_rows(collect_tuples(rerun_df), map(tuple, rows))


def test_tied_models_share_first_place(spark):
    data = dataset(
        spark,
        llm_models=with_sequential_ids(zip("abc")),
        ai_responses=with_sequential_ids(
            (prompt, model, "") for prompt in (1, 2) for model in (1, 2, 3)
        ),
        evaluations=make_ratings(
            {1: [7.1], 2: [7.1], 3: [1], 4: [8.3], 5: [8.3], 6: [2]}
        ),
    )
    shares = collect_tuples(
        bootstrap.bootstrap_leaderboard(data), "model_name", "first_share"
    )
    assert_same_rows(shares, [("a", 0.5), ("b", 0.5), ("c", 0.0)])


def test_saved_response_predictor_beats_training_mean_baseline(
    spark, sample_dir, tmp_path
):
    labels = sql_rows(
        sample_dir,
        """SELECT response_id, avg(score), (avg(score) IS NOT NULL AND generated_at < '2025-11-01')
        FROM ai_responses LEFT JOIN evaluations USING (response_id) GROUP BY 1, generated_at""",
    )
    rows = collect_tuples(
        fitting.predict_response_scores(spark, sample_dir, str(tmp_path))
    )
    assert_same_rows(
        [row[:2] for row in rows], [row[:2] for row in labels if not row[2]]
    )
    assert all(1 <= predicted <= 10 for *_, predicted in rows)
    train_mean = np.mean([label for _, label, is_train in labels if is_train])
    labelled_pairs = [row[1:] for row in rows if row[1] is not None]
    assert rmse(labelled_pairs) < 0.8 * rmse(
        (actual, train_mean) for actual, _ in labelled_pairs
    )

    reloaded = dict(
        collect_tuples(
            fitting.apply_response_predictor(spark, sample_dir, str(tmp_path))
        )
    )
    assert_same_rows([(r, reloaded[r]) for r, *_ in rows], [(r, p) for r, _, p in rows])


def test_response_predictor_defaults_to_scale_midpoint_without_training_data(
    spark, awkward_dir
):
    predictions_df = fitting.predict_response_scores(
        spark, awkward_dir, None, datetime(1900, 1, 1)
    )
    assert set(collect_tuples(predictions_df, "predicted_score")) == {(5.5,)}


def test_rating_predictor_beats_response_mean_baseline(spark, sample_dir, tmp_path):
    ratings_by_response = defaultdict(list)
    for response, *rating in sql_rows(sample_dir, SCORES_SQL):
        ratings_by_response[response].append(rating)
    baseline = {}
    for ratings in ratings_by_response.values():
        last_rater = ratings[-1][0]
        if other_scores := [
            score for rater, _, score, _ in ratings if rater != last_rater
        ]:
            baseline |= {
                n: (score, np.mean(other_scores))
                for rater, _, score, n in ratings
                if rater == last_rater
            }

    rows = collect_tuples(
        fitting.predict_evaluator_scores(spark, sample_dir, str(tmp_path))
    )
    assert sorted(row[0] for row in rows) == sorted(baseline)
    assert rmse(row[1:] for row in rows) < 0.85 * rmse(baseline.values())

    unseen_dir = write_tables(
        tmp_path / "sent", incoming_evaluations=[(1, -1, -1, -1, 1)] * 2
    )
    (prediction,) = fitting.apply_rating_predictor(
        spark, unseen_dir, str(tmp_path)
    ).collect()
    assert (
        5 < prediction.predicted_score < 9
        and prediction.surprise == 1 - prediction.predicted_score
    )


@pytest.mark.parametrize(
    ("job", "key"),
    [(fitting.predict_response_scores, 1), (fitting.predict_evaluator_scores, 0)],
)
def test_held_out_scores_do_not_leak_into_predictions(
    big_spark, awkward_dir, tmp_path, job, key
):
    before = {row[0]: row[2] for row in collect_tuples(job(big_spark, awkward_dir))}
    assert before and all(1 <= predicted <= 10 for predicted in before.values())
    tables = build_edge_case_tables()
    tables["evaluations"] = [
        (*row[:4], 1.5, *row[5:]) if row[key] in before and row[4] is not None else row
        for row in tables["evaluations"]
    ]
    after = collect_tuples(job(big_spark, write_tables(tmp_path, **tables)))
    assert {row[0]: row[2] for row in after} == before


def test_synthetic_themes_are_detected_and_attributed_to_correct_model(spark):
    # Synthetic comments: filler, plus factuality words for model 1 and length words for model 2.
    fact_words = ["wrong", "facts", "invented", "source"]
    length_words = ["long", "rambling", "padding"]
    filler = "the a is it and of this very answer text".split()
    rng = Random(0)
    ratings = []
    for i in range(900):
        model, is_low_score = 1 + i % 2, i % 3 == 0
        words = rng.sample(filler, 4)
        if is_low_score:
            topic = (fact_words, length_words)[model - 1] if rng.random() < 0.5 else []
            words += rng.sample(topic, min(3, len(topic))) + ["Awful!"] * (
                rng.random() < 0.2
            )
        ratings.append((model, i, 1, 2 if is_low_score else 8, " ".join(words)))
    data = dataset(
        spark,
        llm_models=with_sequential_ids(zip("ab")),
        ai_responses=[(1, 1, 1, ""), (2, 1, 2, "")],
        evaluations=with_sequential_ids(
            [*ratings, (1, 0, 2, 1, "  "), (1, 0, 3, None, "wrong"), (9, 0, 1, 1, "a")]
        ),
    )
    result = themes.find_themes(data)
    words_by_theme = defaultdict(set)
    for theme, word, _ in collect_tuples(result.words):
        words_by_theme[theme].add(word)
    assert sorted(map(sorted, words_by_theme.values())) == sorted(
        map(sorted, [["awful"], fact_words, length_words])
    )

    expected = Counter(
        ("ab"[model - 1], theme)
        for model, _, _, score, comment in ratings
        for theme, words in words_by_theme.items()
        if score < 5 and words & set(comment.lower().strip("!").split())
    )
    all_theme_words = set().union(*words_by_theme.values())
    expected.update(
        ("ab"[model - 1], themes.NO_THEME)
        for model, _, _, score, comment in ratings
        if score < 5 and not all_theme_words & set(comment.lower().strip("!").split())
    )
    actual = collect_tuples(
        result.per_model, "model_name", "theme", "num_comments", "share"
    )
    assert_same_rows(
        actual, [(*key, count, count / 150) for key, count in expected.items()]
    )
    lifts_df = result.per_model.filter(f"theme NOT IN ('awful', '{themes.NO_THEME}')")
    assert [row.lift for row in lifts_df.collect()] == pytest.approx([2, 2])


def test_recovers_ground_truth_difficulty_and_discrimination(spark):
    """Weak models answer fewer hard prompts, which would bias unadjusted means."""
    rng = Random(0)
    levels = {"easy": -1.5, "medium": 0, "hard": 1.5}
    truth = {n: (rng.choice(list(levels)), rng.choice([0, 1, 2])) for n in range(150)}
    responses = [
        (
            prompt,
            model,
            5.5 - levels[level] + slope * (model - 5.5) / 4 + rng.gauss(0, 0.3),
        )
        for prompt, (level, slope) in truth.items()
        for model in range(3 if level == "hard" and slope == 1 else 1, 11)
    ]
    mislabelled_id = next(n for n in truth if truth[n][0] == "hard")
    assigned_levels = {n: truth[n][0] for n in truth} | {
        mislabelled_id: "easy",
        149: None,
    }
    data = dataset(
        spark,
        llm_models=[(model, "name") for model in range(1, 11)],
        prompts=[(n, "text", "code", level) for n, level in assigned_levels.items()],
        ai_responses=with_sequential_ids(
            (prompt, model, "") for prompt, model, _ in responses
        ),
        evaluations=make_ratings(
            {n: [round(score, 1)] for n, *_, score in with_sequential_ids(responses)}
        ),
    )
    rows = discrimination.fit_prompt_discrimination(data).collect()
    assert len(rows) == len(truth)
    assert all(row.fitted_level == truth[row.prompt_id][0] for row in rows)
    assert [row.prompt_id for row in rows if row.level_in_doubt] == [mislabelled_id]
    assert [row.prompt_id for row in rows if row.level_in_doubt is None] == [149]
    assert rmse((truth[row.prompt_id][1], row.discrimination) for row in rows) < 0.2


@pytest.mark.parametrize("other_score", [2, 8])
def test_detects_only_rare_theme_among_more_frequent_noise_words(spark, other_score):
    # Synthetic comments: 1,200 filler words, each about twice as frequent as the theme.
    rng = Random(0)
    theme_words = ["citation", "fake", "invented"]
    ratings = []
    for i in range(12_000):
        words = [f"w{rng.randrange(1200)}" for _ in range(20 if i else 5000)]
        words[7:7] = theme_words if i % 240 == 2 else []
        ratings.append((1, i, 1, other_score if i % 2 else 2, " ".join(words)))
    data = dataset(
        spark,
        llm_models=[(1, "a")],
        ai_responses=[(1, 1, 1, "")],
        evaluations=with_sequential_ids(ratings),
    )
    result = themes.find_themes(data)
    assert sorted(collect_tuples(result.words)) == [
        (" ".join(theme_words), word, 50) for word in theme_words
    ]


def test_both_solvers_learn_thousands_of_predictive_words(spark, monkeypatch):
    def true_score(word_id: int) -> float:
        return 5.5 + (-1) ** word_id * (4.5 - word_id / 5000)

    num_responses = 2200 * 12
    data = dataset(
        spark,
        ai_responses=[(n, 1, 1, f"word{n % 2200}") for n in range(num_responses)],
        evaluations=make_ratings(
            {n: [round(true_score(n % 2200), 1)] for n in range(num_responses)}
        ),
    )
    examples_df = response_scores.build_labelled_examples(data)

    def fit_and_predict() -> list[tuple]:
        predictor = response_scores.fit_response_predictor(examples_df)
        predictions_df = response_scores.predict_responses(predictor, examples_df)
        return collect_tuples(
            predictions_df.filter("response_id < 2200"),
            "response_id",
            "predicted_score",
        )

    direct_predictions = fit_and_predict()
    assert (
        sum(
            (predicted - 5.5) * (-1) ** word_id > 2
            for word_id, predicted in direct_predictions
        )
        >= 2180
    )
    monkeypatch.setattr(response_scores, "SOLVER", "l-bfgs")
    assert_same_rows(fit_and_predict(), direct_predictions, error=1e-5)


def make_examples_with_many_prompts(spark, num_prompts: int):
    """Give each prompt just enough responses for a feature, collinear with its attributes."""
    rng = Random(0)
    num_responses = num_prompts * response_scores.MIN_RESPONSES
    levels = ["easy", "medium", "hard"]
    responses = [
        (n, n % num_prompts, int(rng.expovariate(0.3))) for n in range(num_responses)
    ]
    scores = {n: [round(2 + p % 5 + m % 3 + rng.random(), 1)] for n, p, m in responses}
    data = dataset(
        spark,
        prompts=[
            (n, "text", f"kind {int(rng.expovariate(0.5))}", rng.choice(levels))
            for n in range(num_prompts)
        ],
        ai_responses=[(*ids, "." * rng.randrange(50)) for ids in responses],
        evaluations=make_ratings(scores),
    )
    return materialize(response_scores.build_labelled_examples(data))


def test_fits_thousands_of_collinear_features_in_few_spark_jobs(spark):
    examples_df = make_examples_with_many_prompts(spark, 4500)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "many weights")
    try:
        predictor = response_scores.fit_response_predictor(examples_df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(predictor.stages[0].vocabulary) > 4500
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("many weights")) < 80


def test_saved_predictor_with_many_features_matches_direct_solver(
    spark, tmp_path, monkeypatch
):
    examples_df = make_examples_with_many_prompts(spark, ridge.CORE_FEATURES + 200)

    def collect_predictions(predictor) -> list[tuple]:
        predictions_df = response_scores.predict_responses(
            predictor, examples_df.unionByName(unseen_df, True)
        )
        return collect_tuples(predictions_df, "response_id", "predicted_score")

    unseen_df = spark.sql("SELECT -1L AS response_id, array('unseen') AS terms")
    response_scores.fit_response_predictor(examples_df).save(
        str(tmp_path / "predictor")
    )
    saved_predictions = collect_predictions(
        PipelineModel.load(str(tmp_path / "predictor"))
    )
    monkeypatch.setattr(response_scores, "SOLVER", "normal")
    direct_predictions = collect_predictions(
        response_scores.fit_response_predictor(examples_df)
    )
    assert_same_rows(saved_predictions, direct_predictions, error=2e-6)


def test_prompt_weights_are_collected_only_once(spark, monkeypatch):
    collected, original_total = [], ridge._total

    def spy_total(*args):
        collected.append(original_total(*args))
        return collected[-1]

    monkeypatch.setattr(ridge, "_total", spy_total)
    response_scores.fit_response_predictor(make_examples_with_many_prompts(spark, 2000))
    _, *iteration_sizes, final_size = map(len, collected)
    assert max(iteration_sizes) < 500 and final_size > 2000


@pytest.mark.parametrize(
    "core, shared, scale", [(3, 6, 1), (3, 10, 1), (3, 16, 1), (50, 6, 1), (3, 6, 0)]
)
def test_ridge_weights_solve_normal_equations(spark, monkeypatch, core, shared, scale):
    rng = np.random.default_rng(0)
    num_rows = 3 * ridge.ROWS_PER_BATCH
    multi_hot = rng.random((num_rows, 6)) < [1, 0.5, 0.3, 0.1, 0.001, 0]
    one_hot = rng.integers(-2, 9, (num_rows, 1)) == np.arange(10)
    features = np.hstack([multi_hot, one_hot])
    labels = scale * (features @ np.arange(16) + rng.normal(5, 1, num_rows))
    rows = zip(
        (np.flatnonzero(mask).tolist() for mask in features),
        labels.tolist(),
        strict=True,
    )
    df = create_literal_df(spark, rows, "indices array<int>, label double").repartition(
        3
    )
    monkeypatch.setattr(ridge, "CORE_FEATURES", core)
    intercept, weights = ridge.fit_ridge(
        df, 16, shared, 2.5, max_iterations=50, tolerance=1e-12
    )

    design = np.column_stack([np.ones(num_rows), features])
    expected = np.linalg.solve(
        design.T @ design + np.diag([0] + [2.5] * 16), design.T @ labels
    )
    assert [intercept, *weights] == pytest.approx(expected, abs=1e-7)


def test_ridge_warns_on_non_convergence(spark):
    df = create_literal_df(
        spark, [([0], 1.0), ([], 2.0)], "indices array<int>, label double"
    )
    with pytest.warns(UserWarning, match="did not settle"):
        ridge.fit_ridge(df, 1, 1, 1.0, max_iterations=0, tolerance=1e-12)


def test_rating_predictor_samples_ratings_once_per_key(
    big_spark, awkward_dir, monkeypatch
):
    calls, original_hot_keys = [], skew.hot_keys

    def spy_hot_keys(df, keys):
        if "response_id" in df.columns:
            calls.append((keys, *df.inputFiles()))
        return original_hot_keys(df, keys)

    monkeypatch.setattr(skew, "hot_keys", spy_hot_keys)
    fitting.predict_evaluator_scores(big_spark, awkward_dir)
    assert calls and len(calls) == len(set(calls))
    assert all(
        path.endswith("/evaluations.parquet") for _, *paths in calls for path in paths
    )


def test_strengths_raise_on_non_convergence(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(strengths, "MAX_ITERATIONS", 1)
    with pytest.raises(PythonException, match="did not settle"):
        fitting.model_strengths(spark, awkward_dir).collect()
