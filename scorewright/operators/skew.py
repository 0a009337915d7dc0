"""Skew-resistant joins and group aggregates.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and
nothing downstream relies on its partitioning. Joins with an aggregate, which are most joins here,
do not qualify. These operators detect hot keys themselves and salt them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    desc,
    struct,
    xxhash64,
)

from scorewright.functions.columns import named_exprs
from scorewright.operators.sizes import (
    is_broadcastable,
    estimate_input_bytes,
    is_small,
    is_auto_broadcastable,
    shuffle_partitions,
    choose_partition_count,
)
from scorewright.sources.tables import create_literal_df

# Hot key detection samples about this many input bytes per shuffle partition.
SAMPLE_BYTES_PER_PARTITION = 64 << 10
# A key is hot if its row count exceeds this fraction of an average shuffle partition.
HOT_KEY_LOAD_THRESHOLD = 0.25
# Use a shuffle hash join instead of a sort-merge join up to this many input bytes per partition.
HASHED_BYTES_PER_PARTITION = 16 << 20

# Salt by source partition ID so that a retried task routes its rows the same way.
SALT_EXPR = "spark_partition_id() % coalesce(_ways, 1)"
REPLICATE_SALT_EXPR = "explode(sequence(0, coalesce(_ways, 1) - 1))"


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt buckets.

    Sampling only affects partitioning: results are the same whichever keys are detected. At most
    ``partitions / HOT_KEY_LOAD_THRESHOLD`` keys can be hot.
    """
    if is_small(rows):
        return {}
    partitions = shuffle_partitions(rows.sparkSession)
    max_buckets = math.ceil(partitions / HOT_KEY_LOAD_THRESHOLD)
    fraction = (
        partitions * SAMPLE_BYTES_PER_PARTITION / max(estimate_input_bytes(rows), 1)
    )
    top_counts = (
        rows.select(*keys)
        .sample(min(max(fraction, 1e-5), 1.0), seed=0)
        .rollup(xxhash64(*keys).alias("hash"))
        .count()
        .orderBy(desc("count"), asc_nulls_first("hash"))
        .take(max_buckets + 1)
    )
    if not top_counts:
        return {}
    (_, sample_size), *key_counts = top_counts
    salt_buckets = {
        key: math.ceil(count * max_buckets / sample_size) for key, count in key_counts
    }
    return {
        key: num_buckets for key, num_buckets in salt_buckets.items() if num_buckets > 1
    }


class SampledHotKeys:
    """Cache of a base DataFrame's hot keys, sampled at most once per set of key columns.

    Sampling the result of a join would recompute that join, so operations on DataFrames derived
    from the base use this cache instead.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._found: dict[tuple[str, ...], dict[int, int]] = {}

    def of(self, keys: tuple[str, ...]) -> dict[int, int]:
        if keys not in self._found:
            unskewed_keys = (
                cols for cols, salt_buckets in self._found.items() if not salt_buckets
            )
            has_unskewed_subset = any(set(cols) <= set(keys) for cols in unskewed_keys)
            self._found[keys] = (
                {} if has_unskewed_subset else hot_keys(self._rows, keys)
            )
        return self._found[keys]


class CountedHotKeys(SampledHotKeys):
    """Hot keys derived from a precomputed per-key ``count`` column instead of a sample."""

    def __init__(self, counts_df: DataFrame, count: str):
        super().__init__(counts_df)
        self._count = col(count)

    def of(self, keys: tuple[str, ...]) -> dict[int, int]:
        max_buckets = math.ceil(
            shuffle_partitions(self._rows.sparkSession) / HOT_KEY_LOAD_THRESHOLD
        )
        total = self._rows.agg(F.sum(self._count)).first()[0] or 0
        hot_df = self._rows.filter(self._count > total // max_buckets).select(
            xxhash64(*keys), self._count
        )
        return {
            key: math.ceil(count * max_buckets / total)
            for key, count in hot_df.collect()
        }


def join_parent(
    rows: DataFrame, parent: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join unskewed ``rows`` to a ``parent`` that has at most one row per join key.

    Broadcast the parent if it is small, or use a shuffle hash join if its partitions are. Otherwise
    Spark broadcasts ``rows`` or uses a sort-merge join. ``how`` must be an inner or left join type.
    """
    max_hash_join_bytes = HASHED_BYTES_PER_PARTITION * shuffle_partitions(
        rows.sparkSession
    )
    if is_broadcastable(parent):
        parent = broadcast(parent)
    elif is_auto_broadcastable(parent):
        parent = parent.hint("merge")
    elif estimate_input_bytes(parent) <= max_hash_join_bytes and not is_small(rows):
        parent = parent.hint("shuffle_hash")
    return rows.join(parent, list(keys), how)


def lookup(
    rows: DataFrame,
    parent: DataFrame,
    *keys: str,
    how: str = "inner",
    skew: SampledHotKeys | None = None,
) -> DataFrame:
    """Join like ``join_parent``, salting any hot keys in ``rows``.

    Each hot key is split into several salt buckets, and its parent row is replicated to each.
    Spark cannot push filters down past the salt, so filter ``rows`` before the join.
    """
    if is_broadcastable(parent):
        return rows.join(broadcast(parent), list(keys), how)
    salt_buckets = (skew or SampledHotKeys(rows)).of(keys)
    if not salt_buckets:
        return join_parent(rows, parent, *keys, how=how)
    salted_df = _add_salt(rows, keys, salt_buckets, SALT_EXPR)
    replicated_df = _add_salt(parent, keys, salt_buckets, REPLICATE_SALT_EXPR)
    return join_parent(salted_df, replicated_df, *keys, "_salt", how=how).drop("_salt")


def with_group_totals(
    rows: DataFrame,
    aggregates_by_keys: Mapping[tuple[str, ...], Mapping[str, str]],
    skew: SampledHotKeys | None = None,
) -> DataFrame:
    """Add named group aggregates to each row. List the groupings from coarsest to finest.

    Window functions need only one shuffle but process each group in a single task. Hot groups are
    therefore salted, and their totals (one row per group) are aggregated separately and broadcast.
    Keys must not be null.
    """
    result, skew = rows, skew or SampledHotKeys(rows)
    for keys, aggregates in aggregates_by_keys.items():
        salt_buckets = skew.of(keys)
        existing_cols, partition_by = result.columns, ", ".join(keys)
        if salt_buckets:
            hot_totals = _join_hot_keys(rows, keys, salt_buckets, "inner").groupBy(
                *keys
            )
            hot_totals = hot_totals.agg(
                struct(*named_exprs(**aggregates)).alias("_totals")
            )
            salted_df = _add_salt(result, keys, salt_buckets, SALT_EXPR)
            result = salted_df.join(broadcast(hot_totals), list(keys), "left")
            agg_exprs = (
                f"if(_totals IS NULL, {sql} OVER (PARTITION BY {partition_by}, _salt), _totals.{name})"
                f" AS {name}"
                for name, sql in aggregates.items()
            )
        else:
            agg_exprs = (
                f"{sql} OVER (PARTITION BY {partition_by}) AS {name}"
                for name, sql in aggregates.items()
            )
        result = result.selectExpr(*existing_cols, *agg_exprs)
    return result


def repartition_unless_skewed(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so that several aggregations share one shuffle, unless a key is hot.

    Skewed input is returned unchanged, so each aggregation reduces it with a partial aggregate
    before shuffling.
    """
    if hot_keys(rows, keys):
        return rows
    return rows.repartition(choose_partition_count(rows), *keys)


def _join_hot_keys(
    rows: DataFrame, keys: Sequence[str], salt_buckets: dict[int, int], how: str
) -> DataFrame:
    buckets_df = create_literal_df(
        rows.sparkSession, salt_buckets.items(), "_hash bigint, _ways int"
    )
    return rows.join(broadcast(buckets_df), xxhash64(*keys) == col("_hash"), how)


def _add_salt(
    rows: DataFrame, keys: Sequence[str], salt_buckets: dict[int, int], salt_expr: str
) -> DataFrame:
    joined_df = _join_hot_keys(rows, keys, salt_buckets, "left")
    return joined_df.selectExpr("*", f"{salt_expr} AS _salt").drop("_hash", "_ways")
