"""Tests that bitmap-based key checks are exact, including at block boundaries."""

from __future__ import annotations

import pytest

from scorewright.operators import keys
from scorewright.sources.tables import create_literal_df
from tests.support import assert_same_rows, collect_tuples

IDS = [*range(-130, 130), -(2**63), 2**63 - 1, None]
SCHEMA = "part string, id bigint"


@pytest.mark.parametrize("repeated", [None, 0, 63, -1, -(2**63)])
def test_detects_single_duplicate_key(spark, repeated):
    df = create_literal_df(
        spark, [(part, n) for part in "ab" for n in [*IDS, repeated]], SCHEMA
    )
    assert keys.has_duplicate_keys(df, ["part", "id"]) == (repeated is not None)


def test_duplicate_candidates_are_limited_to_affected_block(big_spark):
    df = create_literal_df(
        big_spark, [*((part, n) for part in "ab" for n in IDS), ("b", -1)], SCHEMA
    )
    candidates_df = keys.find_duplicate_candidates(df, ["part", "id"])
    assert_same_rows(
        collect_tuples(candidates_df), [("b", n) for n in [*range(-64, 0), -1]]
    )


@pytest.mark.parametrize("session", ["spark", "big_spark"])
@pytest.mark.parametrize("key", [["part", "id"], ["id", "part"]])
def test_anti_join_target_matches_left_anti_join(request, session, key):
    spark = request.getfixturevalue(session)
    source_df = create_literal_df(
        spark, [(part, n) for part in "ab" for n in IDS], SCHEMA
    )
    target_df = create_literal_df(
        spark, [("a", n) for n in [*IDS[::3], *IDS[::5], None]], SCHEMA
    )
    expected_df = source_df.join(target_df, key, "left_anti").select(source_df.columns)
    assert_same_rows(
        collect_tuples(keys.anti_join_target(source_df, target_df, key)),
        collect_tuples(expected_df),
    )
