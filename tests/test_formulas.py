"""Check the shared SQL expressions against exact arithmetic and edge cases."""

from __future__ import annotations

import statistics
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorewright.functions import scores, text
from scorewright.functions.columns import sql_string_list
from scorewright.functions.dates import month_start, timestamp_literal
from scorewright.sources.tables import create_literal_df
from tests.support import collect_tuples


def round_to_two_decimals(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_tenths_conversion_is_exact_for_full_decimal_range(spark):
    scores_df = spark.range(-999, 1000).selectExpr(
        "id", "cast(id * 0.1 AS decimal(3,1)) AS score"
    )
    assert scores_df.filter(f"{scores.tenths()} = id").count() == 1999


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(-999, 999), min_size=2, max_size=20), min_size=40))
def test_rounded_mean_and_stddev_are_exact(spark, groups):
    totals = [(len(g), sum(g), sum(x * x for x in g)) for g in groups]
    df = create_literal_df(spark, totals, "scored bigint, total bigint, squares bigint")
    decimal_groups = [[Decimal(x) / 10 for x in group] for group in groups]
    assert collect_tuples(
        df.selectExpr(scores.rounded_mean(), scores.rounded_stddev())
    ) == [
        (
            round_to_two_decimals(statistics.mean(g)),
            round_to_two_decimals(statistics.stdev(g)),
        )
        for g in decimal_groups
    ]


@pytest.mark.parametrize(
    ("total", "scored", "expected"),
    [
        (1000 * 69 + 18_999 * 70, 19_999, 6.99),
        (89 + 19 * 90, 20, 9.0),
        (-(89 + 19 * 90), 20, -9.0),
        (6995 * 10**11 - 1, 10**13, 6.99),
        (6995 * 10**11, 10**13, 7.0),
        (None, 0, None),
    ],
)
def test_rounded_mean_near_rounding_boundary(spark, total, scored, expected):
    df = create_literal_df(spark, [(total, scored)], "total bigint, scored bigint")
    assert collect_tuples(df.selectExpr(scores.rounded_mean())) == [(expected,)]


def test_stddev_rounds_half_up_and_handles_large_groups(spark):
    boundary_scores = [70] * 15 + [71]
    totals = [
        (
            len(boundary_scores),
            sum(boundary_scores),
            sum(x * x for x in boundary_scores),
        ),
        (2 * 10**12, 110 * 10**12, 10_100 * 10**12),
        (1, 70, 4900),
        (0, None, None),
    ]
    df = create_literal_df(spark, totals, "scored bigint, total bigint, squares bigint")
    assert collect_tuples(df.selectExpr(scores.rounded_stddev())) == [
        (0.03,),
        (4.5,),
        (None,),
        (None,),
    ]


def test_precise_ratio_orders_means_beyond_double_precision(spark):
    n = 10**9
    df = create_literal_df(
        spark, [(70 * n + 1, n), (70 * n + 71, n + 1)], "total long, scored long"
    )
    first, second = collect_tuples(df.selectExpr(scores.mean(), scores.precise_ratio()))
    assert first[0] == second[0] and first[1] > second[1]


def test_tier_thresholds_must_be_descending(spark):
    with pytest.raises(ValueError, match="high to low"):
        scores.tier_name("score", cuts=(5, 7, 9))


def test_word_count_includes_empty_tokens_and_ignores_unicode_spaces(spark):
    cases = {"": 1, "   ": 1, " a  b ": 2, "\ta b\n": 4, "a\x0bb\x0cc": 3}
    cases["a\N{NO-BREAK SPACE}b\N{EM SPACE}c"] = 1
    df = create_literal_df(spark, zip(cases), "body string")
    assert dict(collect_tuples(df.selectExpr("body", text.word_count("body")))) == cases


def test_words_tokenises_unicode_text(spark):
    df = create_literal_df(spark, [("Déjà-vu, 2x: ПРИВЕТ!",)], "body string")
    assert collect_tuples(df.selectExpr(text.words("body"))) == [
        (["déjà", "vu", "2x", "привет"],)
    ]


def test_string_literals_escape_quotes_and_backslashes(spark):
    texts = ["it's", "a\\b", "\\'", "", "line\nbreak", "${spark.app.name}"]
    assert spark.sql(f"SELECT array({sql_string_list(texts)})").first()[0] == texts


def test_month_start_uses_wall_clock_time(spark):
    month_end = timestamp_literal(datetime(2025, 3, 31, 23, 59, 59, 999_999))
    assert spark.sql(f"SELECT {month_start(month_end)}").first()[0] == date(2025, 3, 1)
