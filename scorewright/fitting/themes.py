"""Extract themes from evaluators' comments on low scores.

Words are clustered when they co-occur in comments far more often than expected by chance. A cluster
or single word is a theme if it is significantly more frequent with low scores than with other scores,
either overall or for one model. No predefined vocabulary is needed, so this works for any language
with word delimiters.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, struct

from scorewright.dataset import Dataset
from scorewright.functions.columns import named_exprs, sum_columns
from scorewright.functions.text import words
from scorewright.operators import facts
from scorewright.operators.rows import deduplicate_by_key, union_by_name
from scorewright.operators.skew import join_parent, lookup, with_group_totals
from scorewright.workspace import materialize

# Minimum number of low-score comments a word must appear in to be part of a theme.
MIN_COMMENTS = 3
# Maximum distance between co-occurring words. Keeps the number of pairs linear in comment length.
COOCCURRENCE_WINDOW = 8
# Minimum ratio of observed to expected co-occurrences for clusters to merge, and minimum ratio of a
# theme's frequency with low scores to its frequency with other scores.
MIN_PAIR_LIFT, MIN_THEME_LIFT = 2, 1.5
# Family-wise error rate, applied separately to the tests on pairs, on clusters and on words.
SIGNIFICANCE_LEVEL = 0.01
WORDS_IN_LABEL = 3
NO_THEME = "(no theme)"

SCORE_BAND_COUNTS = {"lows": "count_if(low)", "others": "count_if(NOT low)"}


class Themes(NamedTuple):
    """``words`` maps each word to its theme; ``per_model`` holds the theme counts for each model."""

    words: DataFrame
    per_model: DataFrame


def find_themes(dataset: Dataset, low_score: float = 5) -> Themes:
    """Find themes in comments with a score below ``low_score`` and count them per model.

    A comment counts toward every theme whose words it mentions, or toward ``NO_THEME`` if there is
    none. ``share`` is the fraction of the model's low-score comments that count toward the theme, and
    ``lift`` is the ratio of that share to the share across all models.
    """
    comments = facts.scored_ratings(dataset).filter("comments IS NOT NULL")
    comments = comments.selectExpr(
        "evaluation_id",
        "response_id",
        "score",
        f"score < {low_score} AS low",
        f"array_distinct({words('comments')}) AS words",
    )
    response_models = facts.named_responses(dataset).select("response_id", "model_name")
    comments = materialize(lookup(comments, response_models, "response_id", how="left"))
    comments = comments.filter("size(words) > 0")
    theme_words = materialize(_label_themes(materialize(_find_theme_words(comments))))
    low_comments = comments.filter("low AND model_name IS NOT NULL")
    return Themes(theme_words, _count_per_model(low_comments, theme_words))


def _find_theme_words(comments: DataFrame) -> DataFrame:
    """Return each theme ``word`` with its low-score count (``lows``) and cluster ID (``head``).

    If all comments have low scores, every multi-word cluster is treated as a theme.
    """
    tokens = comments.selectExpr(
        "evaluation_id", "model_name", "low", "explode(words) AS word"
    )
    word_counts = materialize(
        tokens.groupBy("word").agg(*named_exprs(**SCORE_BAND_COUNTS))
    )
    num_words = max(word_counts.count(), 1)
    vocabulary = word_counts.filter(f"lows >= {MIN_COMMENTS}").select("word", "lows")
    clusters = _cluster_words(
        vocabulary,
        _count_cooccurrences(comments, vocabulary),
        tests=num_words * num_words,
    )
    multiword_clusters = materialize(
        clusters.groupBy("head").count().filter("count > 1")
    )
    if comments.filter("NOT low").isEmpty():
        return lookup(clusters, multiword_clusters.select("head"), "head")

    mentions = lookup(tokens, clusters.drop("lows"), "word").drop("word").distinct()
    scope_totals = materialize(
        _count_by_scope(comments).toDF("scope", "all_lows", "all_others")
    )
    mention_counts = lookup(
        materialize(_count_by_scope(mentions, "head")), scope_totals, "scope"
    )
    half_deviance = " + ".join(
        _half_poisson_deviance(
            band, f"(lows + others) / (all_lows + all_others) * all_{band}"
        )
        for band in SCORE_BAND_COUNTS
    )
    num_tests = f"{scope_totals.count()}D * if(count IS NULL, {num_words}, {multiword_clusters.count()})"
    themes = (
        lookup(mention_counts, multiword_clusters, "head", how="left")
        .filter(f"double(lows) * all_others >= {MIN_THEME_LIFT}D * others * all_lows")
        .filter(f"{half_deviance} >= ln({num_tests} / {SIGNIFICANCE_LEVEL})")
    )
    return lookup(clusters, themes.select("head").distinct(), "head")


def _count_by_scope(df: DataFrame, *keys: str) -> DataFrame:
    """Count rows with low and with other scores, both per model and across all models."""
    scope = "explode(array_compact(array('all', 'model ' || model_name))) AS scope"
    return (
        df.selectExpr(*keys, "low", scope)
        .groupBy("scope", *keys)
        .agg(*named_exprs(**SCORE_BAND_COUNTS))
    )


def _half_poisson_deviance(observed: str, expected: str) -> str:
    """Return half the Poisson deviance, d. The probability of a count this high is at most exp(-d)."""
    log_ratio = f"ln(try_divide({observed}, {expected}))"
    return f"(coalesce(({observed}) * {log_ratio}, 0) - ({observed}) + {expected})"


def _count_cooccurrences(comments: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count co-occurrences of words ``a`` and ``b``, with one row for each order of the pair."""
    shifted_words = "slice(words, gap + 1, size(words))"
    pairs = (
        comments.selectExpr(
            "low", "words", f"explode(sequence(1, {COOCCURRENCE_WINDOW})) AS gap"
        )
        .selectExpr("low", f"inline(arrays_zip(words, {shifted_words})) AS (a, b)")
        .filter("b IS NOT NULL")
        .groupBy(*named_exprs(a="least(a, b)", b="greatest(a, b)"))
        .agg(*named_exprs(**SCORE_BAND_COUNTS))
    )
    for side in "ab":
        pairs = lookup(
            materialize(pairs), vocabulary.selectExpr(f"word AS {side}"), side
        )
    return materialize(
        pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)", *SCORE_BAND_COUNTS)
    )


def _cluster_words(
    vocabulary: DataFrame, cooccurrences: DataFrame, tests: int
) -> DataFrame:
    """Add each word's cluster ID (``head``), merging clusters until no significant merge remains."""
    totals = cooccurrences.agg(*sum_columns(*SCORE_BAND_COUNTS)).first()
    clusters = vocabulary.withColumn("head", col("word"))
    while not (
        merges := _find_cluster_merges(cooccurrences, totals.asDict(), tests)
    ).isEmpty():
        clusters = materialize(_apply_cluster_merges(clusters, "head", merges))
        for side in "ab":
            merged = _apply_cluster_merges(cooccurrences, side, merges).groupBy(
                "a", "b"
            )
            cooccurrences = materialize(merged.agg(*sum_columns(*SCORE_BAND_COUNTS)))
    return clusters


def _find_cluster_merges(
    cooccurrences: DataFrame, totals: dict[str, int | None], tests: int
) -> DataFrame:
    """Map each cluster to its most significant neighbour, if that one is larger and not itself merging.

    Expected counts are based on each cluster's total co-occurrences, which corrects for long comments.
    They are computed separately for low and other scores, so that two themes do not merge just because
    both occur with low scores.
    """
    marginals = materialize(
        cooccurrences.groupBy("a").agg(struct(*sum_columns(*SCORE_BAND_COUNTS)))
    )
    pairs = cooccurrences.filter("a != b")
    for side in "ab":
        pairs = lookup(pairs, marginals.toDF(side, f"{side}_size"), side)
    expected = " + ".join(
        f"a_size.{band} / {totals[band] or 1} * b_size.{band}"
        for band in SCORE_BAND_COUNTS
    )
    a_size, b_size = (
        f"struct({side}_size.lows + {side}_size.others AS n, {side} AS word)"
        for side in "ab"
    )
    significant_pairs = (
        pairs.filter(f"lows + others >= {MIN_PAIR_LIFT} * ({expected})")
        .selectExpr(
            "a",
            "b",
            f"{_half_poisson_deviance('lows + others', expected)} AS surprise",
            f"{a_size} < {b_size} AS upward",
        )
        .filter(f"surprise >= {math.log(tests / SIGNIFICANCE_LEVEL)}D")
    )
    best_pairs = deduplicate_by_key(
        significant_pairs, ["a"], "struct(-round(surprise, 6), b)"
    )
    candidates = materialize(best_pairs.filter("upward").select("a", "b"))
    return materialize(
        lookup(candidates, candidates.selectExpr("a AS b"), "b", how="left_anti")
    )


def _apply_cluster_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = lookup(
        df, merges.selectExpr(f"a AS {column}", "b AS target"), column, how="left"
    )
    return joined.withColumn(column, coalesce("target", column)).drop("target")


def _label_themes(theme_words: DataFrame) -> DataFrame:
    """Label each theme with its most frequent words."""
    rank_expr = (
        "row_number() OVER (PARTITION BY head ORDER BY lows DESC, word) AS place"
    )
    top_words = theme_words.selectExpr("head", "word", rank_expr).filter(
        f"place <= {WORDS_IN_LABEL}"
    )
    label_expr = "array_join(sort_array(collect_list(struct(place, word))).word, ' ')"
    labels = top_words.groupBy("head").agg(*named_exprs(theme=label_expr))
    return lookup(theme_words, labels, "head").selectExpr(
        "theme", "word", "lows AS num_comments"
    )


def _count_per_model(low_comments: DataFrame, theme_words: DataFrame) -> DataFrame:
    comment_cols = ["evaluation_id", "model_name", "score"]
    tokens = low_comments.selectExpr(*comment_cols, "explode(words) AS word")
    mentions = materialize(
        lookup(tokens, theme_words, "word").select(*comment_cols, "theme").distinct()
    )
    matched_ids = mentions.select("evaluation_id").distinct()
    unmatched = join_parent(
        low_comments.select(comment_cols), matched_ids, "evaluation_id", how="left_anti"
    )
    counts = union_by_name([mentions, unmatched.withColumn("theme", lit(NO_THEME))])
    counts = counts.groupBy("model_name", "theme").agg(
        *named_exprs(
            num_comments="count(*)",
            mean_score="double(sum(score)) / count(*)",
            example_evaluation_id="min(evaluation_id)",
        )
    )
    counts = with_group_totals(
        materialize(counts), {("theme",): {"of_theme": "sum(num_comments)"}}
    )
    model_totals = low_comments.groupBy("model_name").agg(
        *named_exprs(of_model="count(*)")
    )
    themes = lookup(counts, model_totals, "model_name").selectExpr(
        "model_name",
        "theme",
        "num_comments",
        "num_comments / of_model AS share",
        f"num_comments / of_model * {low_comments.count()} / of_theme AS lift",
        "mean_score",
        "example_evaluation_id",
    )
    return themes.orderBy("model_name", desc("num_comments"), "theme")
