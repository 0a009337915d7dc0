"""Tests for ID assignment, deduplication, ranking and pair aggregation against brute-force results."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from scorewright.operators import pairs
from scorewright.operators.rows import (
    assign_ids,
    deduplicate_by_key,
    compute_value_ranks,
)
from scorewright.sources.tables import create_literal_df
from tests.support import assert_same_rows, get_executed_plan, collect_tuples


@pytest.mark.parametrize("partitions", [1, 7])
def test_assigned_ids_are_contiguous_and_ordered_for_clustered_keys(spark, partitions):
    keys = [*range(-50, 900, 3), *range(2**62, 2**62 + 300), -(2**63), 2**63 - 1]
    Random(0).shuffle(keys)
    df = create_literal_df(spark, zip(keys), "arrival bigint").repartition(partitions)
    with_ids_df = assign_ids(df, "id", "arrival", after=2**40)
    assert sorted(collect_tuples(with_ids_df)) == list(
        enumerate(sorted(keys), start=2**40 + 1)
    )
    assert "SinglePartition" not in get_executed_plan(
        assign_ids(spark.range(99), "n", "id")
    )


def test_deduplicate_by_key_preserves_nulls_in_first_row(spark):
    rows = [(1, 9, "later"), (1, 2, None), (1, 2, None), (None, 5, "no key")]
    df = create_literal_df(spark, rows, "key int, arrival int, note string")
    assert_same_rows(
        collect_tuples(deduplicate_by_key(df, ["key"], "arrival")), rows[2:]
    )


def test_value_ranks_accumulate_across_buckets(spark):
    rng = Random(1)
    choices = ("ab", range(-40, 40), range(1, 4))
    rows = [tuple(map(rng.choice, choices)) for _ in range(300)]
    df = create_literal_df(spark, rows, "name string, value int, weight bigint")

    def sum_weights(name, predicate):
        return sum(w for n, v, w in rows if n == name and predicate(v))

    expected = {
        (
            name,
            value,
            sum_weights(name, value.__gt__),
            sum_weights(name, value.__eq__),
            sum_weights(name, repr),
        )
        for name, value, _ in rows
    }
    ranks_df = compute_value_ranks(
        df, "name", "value", "shiftright(value, 3)", "weight"
    )
    assert_same_rows(collect_tuples(ranks_df), expected)


@pytest.mark.parametrize("block_size", [1024, 4])
def test_aggregate_pairs_matches_brute_force(big_spark, monkeypatch, block_size):
    """Use small limits so groups span Arrow batches and chunks, and multiple tiles at block size 4."""
    monkeypatch.setattr(pairs, "BLOCK_SIZE", block_size)
    monkeypatch.setattr(pairs, "COMPARISONS_AT_ONCE", 10)
    session = big_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    rng = Random(2)
    names = [*"abcdefghijklmnopqrstuvw", "", "Z", "～", "\U0001f642"]
    groups = {
        (index // 2, index % 2): {
            m: rng.randrange(-5, 9) for m in rng.sample(names, size)
        }
        for index, size in enumerate(
            [len(names), 1, 1, *rng.choices(range(1, 7), k=20)]
        )
    }
    rows = [
        (*key, f"part {key[0] % 2}", *entry)
        for key in groups
        for entry in groups[key].items()
    ]
    df = create_literal_df(
        session, rows, "x long, y long, kind string, name string, value long"
    )

    expected = defaultdict(Counter)
    for key, members in groups.items():
        for a, b in combinations(sorted(members), 2):
            increments = {
                "n": 1,
                "wins": members[a] > members[b],
                "gap": (members[a] - members[b]) / 4,
            }
            expected[f"part {key[0] % 2}", a, b].update(increments)
    measures = {
        "wins": lambda a, b: a.value > b.value,
        "gap": lambda a, b: (a.value - b.value) / 4,
    }
    totals_df = pairs.aggregate_pairs(
        df, ["x", "y"], "name", len(names), ["value"], measures, "kind"
    )
    assert_same_rows(
        collect_tuples(totals_df),
        [(*key, t["n"], int(t["wins"]), t["gap"]) for key, t in expected.items()],
    )
