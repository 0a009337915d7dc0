from __future__ import annotations

import pytest

from scorewright.llm import queries
from scorewright.llm.sql import load_sql
from tests.support import arrow_rows, assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.substring_dedup,
        queries.url_verdicts,
        queries.near_duplicate_components,
        queries.nearest_vectors,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    actual = query(spark, sample_dir).toArrow()
    expected = run_sql(sample_dir, load_sql(query.__name__))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(arrow_rows(actual), arrow_rows(expected))
