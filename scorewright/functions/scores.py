"""Exact arithmetic on scores.

Floating-point averages can round the wrong way when the mean ends in 5, and Spark's decimal ``avg``
is already rounded. Scores are therefore aggregated as integer tenths into additive totals:

``rated``    number of ratings, with or without a score
``scored``   number of non-null scores
``total``    sum of the scores, in tenths
``squares``  sum of their squares, when a variance is needed

Because partial totals can be summed, jobs can pre-aggregate before joining, and saved reports can
be updated incrementally without rereading old ratings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column

from scorewright.functions.columns import named_exprs, sql_string_list
from scorewright.schema import MAX_SCORE, MIN_SCORE

TOTAL_COLUMNS = ("rated", "scored", "total")

# Quality tiers from best to worst, and the minimum scores for the first three.
TIER_NAMES = ("Excellent", "Good", "Average", "Needs Improvement")
TIER_THRESHOLDS = (9, 7, 5)


def tenths(score: str = "score") -> str:
    """Convert a one-decimal score to integer tenths. Exact, and faster than decimal arithmetic."""
    return f"bigint(rint(double({score}) * 10))"


def score_totals(squares: bool = False) -> list[Column]:
    """Aggregate the ``score`` column into totals."""
    exprs = {"rated": "count(*)", "scored": "count(score)", "total": f"sum({tenths()})"}
    if squares:
        exprs["squares"] = f"sum({tenths()} * {tenths()})"
    return named_exprs(**exprs)


def widen_integer(expr: str) -> str:
    """Cast an integer to ``decimal(38, 0)`` so that multiplying it by another cannot overflow."""
    return f"cast({expr} AS decimal(38, 0))"


def mean(total: str = "total", scored: str = "scored") -> str:
    """Return the mean score as the nearest double, so equal means compare equal. Null if no scores."""
    return f"try_divide({total}, 10 * ({scored}))"


def precise_ratio(total: str = "total", count: str = "scored") -> str:
    """Divide to 19 decimal places, for ordering large groups where double precision is insufficient."""
    return (
        f"try_divide(cast({total} AS decimal(19, 0)), cast({count} AS decimal(19, 0)))"
    )


def rounded_mean(total: str = "total", scored: str = "scored") -> str:
    """Return the mean score, rounded half away from zero to two decimals. Null if no scores."""
    hundredths = f"(20 * abs({total}) + ({scored})) div nullif(2 * ({scored}), 0)"
    return f"(if({total} < 0, -1, 1) * ({hundredths}) / 100)"


AVG_SCORE = f"{rounded_mean()} AS avg_score"


def variance_numerator(
    scored: str = "scored", total: str = "total", squares: str = "squares"
) -> str:
    """Return the sample variance of n scores times n * (n - 1). Exactly 0 if all scores are equal."""
    return f"({widen_integer(scored)} * {squares} - {widen_integer(total)} * {total})"


def rounded_stddev() -> str:
    """Return the sample standard deviation, rounded half up to two decimals.

    Null if there are fewer than two scores. For a variance v in squared tenths, the result in
    hundredths is ``(floor(sqrt(400 v)) + 1) div 2``, which depends only on the integer part of ``400 v``.
    """
    variance_400 = f"(400 * {variance_numerator()}) div nullif({widen_integer('scored')} * (scored - 1), 0)"
    return f"(((floor(sqrt({variance_400})) + 1) div 2) / 100)"


def tier_index(score: str, cuts: Sequence[float] = TIER_THRESHOLDS) -> str:
    """Return the index of a score's tier in ``TIER_NAMES``. Null scores map to the last tier."""
    if len(cuts) != len(TIER_THRESHOLDS) or list(cuts) != sorted(cuts, reverse=True):
        raise ValueError(
            f"Expected {len(TIER_THRESHOLDS)} tier cuts from high to low, got {cuts}"
        )
    cases = " ".join(
        f"WHEN {score} >= {threshold} THEN {tier}"
        for tier, threshold in enumerate(cuts)
    )
    return f"CASE {cases} ELSE {len(cuts)} END"


def tier_name(score: str, cuts: Sequence[float] = TIER_THRESHOLDS) -> str:
    """Return the name of a score's quality tier."""
    return f"elt(1 + {tier_index(score, cuts)}, {sql_string_list(TIER_NAMES)})"


def round_prediction(value: str) -> str:
    """Clamp a prediction to the score range and round to six decimals to remove summation-order noise."""
    return f"(rint({clamp_to_scale(value)} * 1e6) / 1e6)"


def clamp_to_scale(value: str) -> str:
    """Clamp an estimate to the valid score range."""
    return f"least(greatest({value}, {MIN_SCORE}D), {MAX_SCORE}D)"
