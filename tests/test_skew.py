"""Tests that salting distributes hot keys across partitions without changing results."""

from __future__ import annotations

import pytest

from scorewright.operators.ranges import MAX_RANGES, build_id_range_filter
from scorewright.operators.sizes import (
    is_broadcastable,
    estimate_input_bytes,
    is_small,
    materialize_for_reuse,
)
from scorewright.operators.skew import (
    CountedHotKeys,
    repartition_unless_skewed,
    hot_keys,
    lookup,
    with_group_totals,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    get_explain_plan,
    collect_tuples,
)

NUM_ROWS = 24_000


def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 7 and all other keys are rare."""
    key_expr = "if(id % 3 = 0, 7, id % 4000) AS key"
    return spark.range(NUM_ROWS, numPartitions=24).selectExpr(
        "id", key_expr, "id % 5 AS part"
    )


def max_partition_share(df) -> float:
    partition_sizes = (
        df.selectExpr("*", "spark_partition_id() AS task")
        .toArrow()["task"]
        .value_counts()
    )
    return max(partition_sizes.field("counts").to_pylist()) / NUM_ROWS


def test_detects_only_hot_keys(big_spark):
    (num_salts,) = hot_keys(skewed(big_spark), ["key"]).values()
    assert num_salts >= 8
    assert hot_keys(skewed(big_spark), ["id"]) == {}
    assert hot_keys(skewed(big_spark).filter("false"), ["key"]) == {}


def test_hot_keys_from_counts_match_hot_keys_from_rows(big_spark):
    df = skewed(big_spark)
    for subset_df in (df, df.filter("key != 7"), df.filter("false")):
        counted_hot_keys = CountedHotKeys(subset_df.groupBy("key").count(), "count")
        assert counted_hot_keys.of(("key",)) == hot_keys(subset_df, ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_parent", [0, 1])
def test_salted_lookup_matches_plain_join(big_spark, how, first_parent):
    df = skewed(big_spark).selectExpr("id", "if(id % 10 = 1, NULL, key) AS key")
    parent_df = big_spark.range(first_parent, 3000, 2).selectExpr(
        "id AS key", "-id AS label"
    )
    expected_df = df.join(parent_df, "key", how)
    actual_df = lookup(df, parent_df, "key", how=how)
    assert actual_df.columns == expected_df.columns
    assert_same_rows(collect_tuples(actual_df), collect_tuples(expected_df))


def test_lookup_distributes_hot_key_across_partitions(big_spark):
    df = skewed(big_spark)
    parent_df = big_spark.range(4000).selectExpr("id AS key")
    parent_df = parent_df.repartition(8, "key")
    big_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert max_partition_share(df.join(parent_df, "key")) > 1 / 3
        assert max_partition_share(lookup(df, parent_df, "key")) < 1 / 4
        assert (
            max_partition_share(with_group_totals(df, {("key",): {"n": "count(*)"}}))
            < 1 / 4
        )
    finally:
        big_spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_lookup_broadcasts_only_small_parent_tables(spark, big_spark):
    def get_lookup_plan(session):
        return get_executed_plan(lookup(session.range(500), session.range(100), "id"))

    assert "BroadcastHashJoin" in get_lookup_plan(spark)
    assert "Broadcast" not in get_lookup_plan(big_spark)


def test_group_totals_match_window_aggregates_with_and_without_hot_keys(
    spark, big_spark
):
    aggregations = {
        ("key",): {"n": "count(*)", "nothing": "max(nullif(id, id))"},
        ("key", "part"): {"top": "max(id)"},
        ("id",): {"alone": "count(*)"},
    }
    expected_df = skewed(spark).selectExpr(
        "*",
        "count(*) OVER (PARTITION BY key) AS n",
        "NULL AS nothing",
        "max(id) OVER (PARTITION BY key, part) AS top",
        "1 AS alone",
    )
    for session in (spark, big_spark):
        assert_same_rows(
            collect_tuples(with_group_totals(skewed(session), aggregations)),
            collect_tuples(expected_df),
        )


def test_repartition_unless_skewed_keeps_hot_key_distributed(big_spark):
    assert (
        max_partition_share(repartition_unless_skewed(skewed(big_spark), "key")) < 1 / 4
    )


def test_materialize_for_reuse_writes_only_large_dataframes(spark, big_spark):
    assert (
        is_small(skewed(spark))
        and materialize_for_reuse(skewed(spark)).inputFiles() == []
    )
    materialized_df = materialize_for_reuse(skewed(big_spark))
    assert materialized_df.inputFiles() and materialized_df.count() == NUM_ROWS


def test_small_file_with_high_row_count_is_not_broadcast(spark, tmp_path):
    spark.range(5_000_000).selectExpr("id DIV 100000 AS id").write.parquet(
        f"{tmp_path}/a b"
    )
    df = spark.read.parquet(f"{tmp_path}/a b")
    assert estimate_input_bytes(df) < 100_000 and not is_broadcastable(df)
    assert "Broadcast" not in get_explain_plan(lookup(spark.range(10), df, "id"))


def test_size_estimate_counts_distinct_inputs_of_equal_size(spark):
    first_df = spark.range(100)
    second_df = spark.range(100, 200)
    assert estimate_input_bytes(
        first_df.union(second_df).union(first_df)
    ) == 2 * estimate_input_bytes(first_df)


def test_id_range_filter_covers_batch_and_stays_selective(spark):
    outliers_df = spark.range(-60, 63).selectExpr(
        "bigint(sign(id)) * shiftleft(1L, int(abs(id))) AS id"
    )
    batch_df = spark.range(50_000, 51_000).union(outliers_df)
    range_filter = build_id_range_filter(batch_df, "id")
    assert (
        range_filter.count("BETWEEN") <= MAX_RANGES
        and batch_df.filter(f"NOT ({range_filter})").isEmpty()
    )
    single_outlier_filter = build_id_range_filter(
        spark.range(50_000, 51_000).union(spark.range(1)), "id"
    )
    assert spark.range(100_000).filter(single_outlier_filter).count() == 1001
    assert build_id_range_filter(spark.range(0), "id") == "false"
