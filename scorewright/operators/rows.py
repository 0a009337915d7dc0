"""General DataFrame operations: union, counting, deduplication, id assignment and ranking."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from scorewright.functions.columns import named_exprs, sum_columns, sql_string_list
from scorewright.operators.sizes import materialize_for_reuse, choose_partition_count
from scorewright.sources.tables import create_literal_df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows(
    dfs: Mapping[str, Mapping[str, DataFrame]], label_column: str
) -> DataFrame:
    """Count many DataFrames in one query. Each output cell is the count of ``dfs[row][column]``."""
    counts_df = union_by_name(
        df.selectExpr(
            f"{sql_string_list([row_label])} AS {label_column}", f"count(*) AS {column}"
        )
        for row_label, dfs_by_column in dfs.items()
        for column, df in dfs_by_column.items()
    )
    return counts_df.groupBy(label_column).agg(*sum_columns(*counts_df.columns[1:]))


def merge_totals(
    existing_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge two tables of additive aggregates by summing them per key."""
    measures = [name for name in new_df.columns if name not in keys]
    return (
        union_by_name([existing_df, new_df]).groupBy(*keys).agg(*sum_columns(*measures))
    )


def top_n(df: DataFrame, n: int | None, *order_by: Column | str) -> DataFrame:
    """Sort rows and keep the first ``n``, or all of them if ``n`` is None."""
    sorted_df = df.orderBy(*order_by)
    return sorted_df if n is None else sorted_df.limit(n)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the lowest ``order_by`` for each key. Tied rows must be exact duplicates.

    Map-side aggregation leaves one row per key and task before the shuffle, so hot keys are safe.
    """
    agg_exprs = {
        name: f"min_by({name}, {order_by})" for name in df.columns if name not in keys
    }
    return df.groupBy(*keys).agg(*named_exprs(**agg_exprs)).select(df.columns)


def assign_ids(
    df: DataFrame, id_column: str, order_by: str, after: int = 0
) -> DataFrame:
    """Assign consecutive ids from ``after + 1``, ordered by the unique numeric column ``order_by``.

    Rows are split into ranges of similar size. Each range is numbered independently and offset by
    the row count of the preceding ranges. ``df`` is scanned three times, twice for one column only.
    """
    num_ranges = 2 * choose_partition_count(df)
    quantiles = df.approxQuantile(
        order_by, [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    splits = [-inf, *sorted({0.0, *quantiles}), inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=order_by, outputCol="_range"
    ).transform(df)
    bucketed_df = bucketed_df.withColumn("_range", expr("int(_range)"))

    range_sizes = dict(sorted(bucketed_df.groupBy("_range").count().collect()))
    range_offsets = zip(
        range_sizes, accumulate(range_sizes.values(), initial=after), strict=False
    )
    offsets_df = create_literal_df(
        df.sparkSession, range_offsets, "_range int, _offset bigint"
    )
    id_expr = f"_offset + row_number() OVER (PARTITION BY _range ORDER BY {order_by})"
    joined_df = bucketed_df.join(broadcast(offsets_df), "_range")
    return joined_df.selectExpr(f"{id_expr} AS {id_column}", *df.columns)


def compute_value_ranks(
    df: DataFrame, group: str, value: str, band: str, weight: str = "1"
) -> DataFrame:
    """Rank each distinct ``value`` within its group, without sorting the group's rows.

    Returns ``group``, ``value`` and three row counts: ``below`` the value, ``tied`` with it, and
    the group's ``size``. Exact ranks and medians follow from these. Neither input column may be null.

    ``band`` is an order-preserving SQL expression that buckets the value. Each window partition
    holds either the distinct values of one band or the bands of one group, never a whole group.
    """
    value_counts = materialize_for_reuse(
        df.groupBy(group, value).agg(*named_exprs(tied=f"sum({weight})"))
    )
    value_counts = value_counts.withColumn("_band", expr(band))
    band_offsets = (
        value_counts.groupBy(group, "_band")
        .agg(*sum_columns("tied"))
        .selectExpr(
            group,
            "_band",
            f"sum(tied) OVER (PARTITION BY {group} ORDER BY _band) - tied AS _below_band",
            f"sum(tied) OVER (PARTITION BY {group}) AS size",
        )
    )
    below_in_band_expr = (
        f"sum(tied) OVER (PARTITION BY {group}, _band ORDER BY {value}) - tied"
    )
    return value_counts.join(band_offsets, [group, "_band"]).selectExpr(
        group, value, f"_below_band + {below_in_band_expr} AS below", "tied", "size"
    )
