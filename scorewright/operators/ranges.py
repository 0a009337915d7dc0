"""Prune scans of a large table to the id ranges that a small batch can match.

Parquet stores min/max statistics for every row group and page, so a range filter skips nearly all
of a table that is sorted by those ids.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame

from scorewright.functions.columns import named_exprs
from scorewright.operators.sizes import is_small

MAX_RANGES = 32
# Ids are first bucketed into log-scale bands by distance from the median, so that a few outliers
# do not coarsen the ranges for the rest. This gives at most about a thousand bands.
BANDS_PER_DOUBLING = 8


def build_id_range_filter(batch_df: DataFrame, key: str) -> str:
    """Build a SQL predicate of a few ranges that covers every non-null ``key`` in ``batch_df``."""
    ids_df = batch_df.select(key).dropna()
    (median,) = ids_df.selectExpr(f"approx_percentile(double({key}), 0.5, 100)").first()
    if median is None:
        return "false"
    distance_expr = f"({key} - {median}D)"
    band_expr = f"sign({distance_expr}) * ceil({BANDS_PER_DOUBLING} * log2(1 + abs({distance_expr})))"
    bands = ids_df.groupBy(*named_exprs(band=band_expr)).agg(
        *named_exprs(low=f"min({key})", high=f"max({key})")
    )
    bands = sorted(bands.select("low", "high").collect())
    indices_by_gap = sorted(
        range(1, len(bands)), key=lambda i: bands[i - 1].high - bands[i].low
    )
    split_indices = [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(bands)]
    return " OR ".join(
        f"{key} BETWEEN {bands[start].low}L AND {bands[end - 1].high}L"
        for start, end in pairwise(split_indices)
    )


def prune_by_id_ranges(
    batch_df: DataFrame, key: str, *dfs: DataFrame
) -> list[DataFrame]:
    """Prune each of ``dfs`` by id range, keeping at least the rows whose ``key`` is in the batch."""
    predicate = (
        "true" if all(map(is_small, dfs)) else build_id_range_filter(batch_df, key)
    )
    return [df.filter(predicate) for df in dfs]


def sort_for_pruning(df: DataFrame, key: str) -> DataFrame:
    """Sort ``df`` before writing so ``prune_by_id_ranges`` can skip data, unless it is small."""
    return df if is_small(df) else df.orderBy(key)
